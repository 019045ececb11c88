"""Structured Streaming variants of the log processing.

Provider logs arrive as Parquet files in landing folders, in any order.
Each job keeps its per-key state in Spark's state store (no watermark, so a
row that arrives late still counts) and writes the changed keys of every
micro-batch with ``foreachBatch`` into a batch-keyed table.  A micro-batch
that is retried after a failure overwrites its own folder, so the sink is
idempotent, and the checkpoint lets a stopped job resume without losing or
repeating rows.  A job either processes what has landed and stops (for
scheduled runs) or, given an interval, keeps running with a processing-time
trigger.  Readers compact that table into the current answer.
"""
