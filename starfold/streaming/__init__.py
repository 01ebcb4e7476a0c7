"""Structured Streaming jobs: landed tables read as streams and folded into durable
state with ``foreachBatch``, idempotently per micro-batch."""
