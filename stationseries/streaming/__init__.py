"""Structured Streaming versions of ingest and rollup upkeep.

Sources are folders where Parquet files land (``readStream`` with a glob),
progress is kept in a checkpoint folder, and every sink is either Spark's
exactly-once file sink or a ``foreachBatch`` whose writes are idempotent
(insert-if-absent), so a restart from the checkpoint neither loses nor
repeats anything.  No event-time watermark is used: late rows are never
dropped.

State: ingest and the hourly refresh keep their state in the store's
tables, not in the stream.  Verdict counts, de-duplication and late alerts
remember every ``doc_seq`` seen (copies may land at any time), so their
state grows with the number of documents; run them with the RocksDB state
store so it is kept on disk.  The latest-reading stream keeps one row per
station.
"""
