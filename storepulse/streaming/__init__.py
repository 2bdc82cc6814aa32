"""Structured Streaming jobs over the order, line and restock feeds.

Every job reads its feed folder with the declared schema, keeps its progress
in a checkpoint location, and writes its result as committed versions of an
output table from ``foreachBatch``.  A micro-batch replayed after a failure
produces the same rows (aggregates are emitted with their full running
values, or the batch is recognised by its id), so stopping and restarting a
job neither loses nor repeats rows.
"""
