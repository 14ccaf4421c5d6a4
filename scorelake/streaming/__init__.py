"""Structured Streaming versions of the incremental loads.

Both loaders use ``foreachBatch`` with idempotent merges, so a micro-batch
replayed after a failure (Spark's checkpoint gives at-least-once delivery to
``foreachBatch``) changes nothing the first attempt already stored.
"""
