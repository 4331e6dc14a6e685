"""Incremental and streaming maintenance of current orders, the sales fact and
monthly results.

Micro-batches arrive through Structured Streaming's ``foreachBatch``; each
batch is appended to keyed Parquet tables
(see :mod:`orderlens.streaming.change_table`), and the stream's checkpoint
records which batches were applied.
"""
