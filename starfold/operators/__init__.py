"""DataFrame-to-DataFrame operators of the warehouse: history, facts, ingestion,
quality, reviews and reports."""
