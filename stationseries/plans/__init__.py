"""Jobs with side effects on a table store: ingest, refresh, compaction."""
