"""starfold: a PySpark warehouse toolkit for keyed JSON ingestion, type 2 history,
daily snapshot facts and SQL-defined data-quality rules with an issue ledger.

Every operator is a function from DataFrames to a DataFrame built on Spark's public
API; writes are kept apart from transforms and always go to caller-given or
session-configured shared locations.
"""

__version__ = "0.1.0"
