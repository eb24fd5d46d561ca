"""One entry per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the stored tables as ``<name>.parquet``.  Jobs that
write (loads, refreshes, compaction) first copy the tables they change into
a new store under the session's ``spark.checkpoint.dir`` and return what
they read back from it; the input folder is never modified.
"""
