"""Integrity checks that a database would enforce with constraints.

Parquet enforces no key, uniqueness or reference, so these reports find
what a constraint would have refused: null or repeated keys, readings and
rollup rows of unknown stations, and rollup buckets that disagree with the
readings they summarise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.functions.time import utc_day
from stationseries.schema import PARAMS


def _not_null(df: DataFrame, table: str, check: str, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("n_rows")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(0).cast("long").alias("n_keys"), "n_rows"
    )


def _unique(df: DataFrame, table: str, check: str, cols: list[str]) -> DataFrame:
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    repeated = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return repeated.agg(
        F.count(F.lit(1)).alias("n_keys"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows")
    ).select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "n_keys", "n_rows")


def key_violations(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Eight rows: the not-null and unique checks of both tables, zero counts included."""
    s, r = "station_locations", "ten_minute_readings"
    parts = [
        _not_null(locations, s, "not_null_id", "id"),
        _not_null(locations, s, "not_null_x_coordinate", "x_coordinate"),
        _not_null(locations, s, "not_null_y_coordinate", "y_coordinate"),
        _unique(locations, s, "unique_id", ["id"]),
        _unique(locations, s, "unique_x_y", ["x_coordinate", "y_coordinate"]),
        _not_null(readings, r, "not_null_timestamp", "timestamp"),
        _not_null(readings, r, "not_null_location_id", "location_id"),
        _unique(readings, r, "unique_timestamp_location_id", ["timestamp", "location_id"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def _station_ids(locations: DataFrame) -> DataFrame:
    return locations.select(F.col("id").alias("location_id")).where(F.col("location_id").isNotNull()).distinct()


def unknown_stations(rows: DataFrame, locations: DataFrame, table: str, time_col: str) -> DataFrame:
    """Distinct rows whose ``location_id`` is not a station id, per id."""
    orphans = rows.join(_station_ids(locations), "location_id", "left_anti").dropDuplicates()
    return orphans.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time")
    ).select(F.lit(table).alias("table_name"), "location_id", "n_rows", "first_time", "last_time")


def foreign_key_check(readings: DataFrame, hourly: DataFrame, locations: DataFrame) -> DataFrame:
    return unknown_stations(readings, locations, "ten_minute_readings", "timestamp").unionByName(
        unknown_stations(hourly, locations, "hourly_rollup", "hour_bucket")
    )


def day_partition_stats(readings: DataFrame) -> DataFrame:
    """Rows, distinct rows, stations and load-time extremes per UTC day.

    Rows are clustered once by (day, station); the per-key and per-station
    steps run inside that partitioning, and only one row per station-day
    reaches the final grouping by day.
    """
    rows = readings.withColumn("day", utc_day("timestamp")).repartition("day", "location_id")
    per_key = rows.groupBy("day", "location_id", "timestamp").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("inserted_at").alias("_first"),
        F.max("inserted_at").alias("_last"),
    )
    per_station = per_key.groupBy("day", "location_id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_keys"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return per_station.groupBy("day").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_keys").cast("long").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_stations"),
        F.min("_first").alias("first_inserted_at"),
        F.max("_last").alias("last_inserted_at"),
    )


def _differs(a: Column, b: Column, rel: float) -> Column:
    both_nan = F.coalesce(F.isnan(a) & F.isnan(b), F.lit(False))
    one_null = a.isNull() != b.isNull()
    far = F.abs(a - b) > F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    nan_mismatch = F.coalesce(F.isnan(a) != F.isnan(b), F.lit(False))
    equal = F.coalesce(a == b, F.lit(False))  # also two equal infinities, whose difference is NaN
    return ~equal & ~both_nan & (one_null | F.coalesce(far, F.lit(False)) | nan_mismatch)


def rollup_drift(stored: DataFrame, current: DataFrame, rel: float = 1e-9, params=PARAMS) -> DataFrame:
    """Buckets where the stored rollup and the current readings disagree."""
    s = stored.select("hour_bucket", "location_id", F.col("n_readings").alias("stored_n"), *[F.col(p).alias(f"s_{p}") for p in params])
    c = current.select("hour_bucket", "location_id", F.col("n_readings").alias("current_n"), *[F.col(p).alias(f"c_{p}") for p in params])
    both = s.join(c, ["hour_bucket", "location_id"], "full_outer")
    value = reduce(lambda a, b: a | b, [_differs(F.col(f"s_{p}"), F.col(f"c_{p}"), rel) for p in params])
    status = (
        F.when(F.col("stored_n").isNull(), "missing")
        .when(F.col("current_n").isNull(), "orphan")
        .when(F.col("stored_n") != F.col("current_n"), "count")
        .when(value, "value")
    )
    return both.select("hour_bucket", "location_id", status.alias("status"), "stored_n", "current_n").where(
        F.col("status").isNotNull()
    )
