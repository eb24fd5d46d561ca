"""Weather-station time series on Spark.

Observation documents (CoverageJSON responses of an EDR weather API) are
validated and unnested into ten-minute readings, loaded first-wins into a
day-partitioned readings table, and rolled up into hourly averages that are
refreshed by range, by policy window, incrementally, or from a stream.

Layout:

- ``schema``      table schemas and the eight measure names
- ``functions``   column expressions (time buckets, float coercion, geodesy)
- ``sources``     table readers, the request planner and fetcher, JDBC sink
- ``operators``   DataFrame -> DataFrame building blocks
- ``plans``       multi-step jobs with side effects on a table store
- ``streaming``   Structured Streaming versions of ingest and upkeep
- ``jobs``        one ``(spark, tables_dir) -> DataFrame`` entry per query
"""

from stationseries.schema import PARAMS

__all__ = ["PARAMS"]
