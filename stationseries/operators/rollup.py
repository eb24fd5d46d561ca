"""Hourly averages and the refresh rules of the stored rollup.

A bucket is (UTC hour, station).  Every measure gets a plain mean of its
non-null values (NaN when any is NaN), direction included, and
``n_readings`` counts the distinct readings in the bucket.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.functions.time import hour_bucket, utc_day
from stationseries.schema import HOURLY_COLUMNS, PARAMS
from stationseries.session import dealt_by

HOUR = dt.timedelta(hours=1)


def clustered_distinct(readings: DataFrame, group: list[str], key=("location_id", "timestamp")) -> DataFrame:
    """Drop exact repeated readings, leaving rows hash-partitioned by ``group``.

    ``group`` holds the readings' station column plus columns derived from
    the timestamp (an hour or a day), so one shuffle serves both the
    de-duplication and a following aggregate or window over ``group``.
    """
    keys = list(dict.fromkeys([*key, *group]))
    return dealt_by(readings, *group).dropDuplicates(keys)


def hourly_means(readings: DataFrame, key=("location_id",), params=PARAMS, **more: Column) -> DataFrame:
    """Hourly means of already distinct readings, grouped by ``key``; ``more`` names further aggregates."""
    df = readings.withColumn("hour_bucket", hour_bucket("timestamp"))
    aggs = [F.avg(p).alias(p) for p in params] + [F.count(F.lit(1)).alias("n_readings")]
    aggs += [a.alias(name) for name, a in more.items()]
    return df.groupBy("hour_bucket", *key).agg(*aggs)


def hourly_averages(readings: DataFrame, params=PARAMS) -> DataFrame:
    """Hourly means of stored readings; exact repeated rows count once."""
    df = readings.withColumn("hour_bucket", hour_bucket("timestamp"))
    df = clustered_distinct(df, ["location_id", "hour_bucket"])
    aggs = [F.avg(p).alias(p) for p in params] + [F.count(F.lit(1)).alias("n_readings")]
    return df.groupBy("hour_bucket", "location_id").agg(*aggs).select(*HOURLY_COLUMNS)


def hourly_counts(readings: DataFrame) -> DataFrame:
    """Distinct readings per bucket, without computing means."""
    df = readings.withColumn("hour_bucket", hour_bucket("timestamp"))
    df = clustered_distinct(df, ["location_id", "hour_bucket"])
    return df.groupBy("hour_bucket", "location_id").agg(F.count(F.lit(1)).alias("current_n"))


# -- refresh windows ----------------------------------------------------


def _utc(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


class EmptyRefreshWindow(ValueError):
    pass


def align_window(start, end) -> tuple[dt.datetime, dt.datetime]:
    """Round ``start`` up and ``end`` down to whole UTC hours.

    Raises :class:`EmptyRefreshWindow` when no whole hour is left.
    """
    start, end = _utc(start), _utc(end)
    floor = start.replace(minute=0, second=0, microsecond=0)
    start_h = floor if floor == start else floor + HOUR
    end_h = end.replace(minute=0, second=0, microsecond=0)
    if start_h >= end_h:
        raise EmptyRefreshWindow(f"no whole hour between {start.isoformat()} and {end.isoformat()}")
    return start_h, end_h


def minus_months(value, months: int) -> dt.datetime:
    """Calendar months back, keeping the day of month (clamped to the month's end)."""
    value = _utc(value)
    total = value.year * 12 + (value.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(value.day, calendar.monthrange(year, month)[1])
    return value.replace(year=year, month=month, day=day)


def policy_window(now, start_offset_months: int = 1, end_offset=dt.timedelta(hours=12)):
    """The moving window ``[now - 1 month, now - 12 hours)``, not yet aligned."""
    now = _utc(now)
    return minus_months(now, start_offset_months), now - end_offset


def in_window(col: str, start: dt.datetime, end: dt.datetime):
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def refreshed_range(stored: DataFrame, readings: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The rollup after recomputing ``[start, end)`` (already aligned).

    Stored buckets outside the window stay; inside it, exactly the buckets
    with readings, with fresh means and counts.
    """
    inside = hourly_averages(readings.where(in_window("timestamp", start, end)))
    outside = stored.where(~in_window("hour_bucket", start, end)).select(*HOURLY_COLUMNS)
    return outside.unionByName(inside)


def changed_buckets(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Buckets whose distinct reading count differs from the stored one.

    A side without the bucket counts 0.  Returns ``hour_bucket,
    location_id, stored_n, current_n``.
    """
    current = hourly_counts(readings)
    kept = stored.select("hour_bucket", "location_id", F.col("n_readings").alias("stored_n"))
    both = current.join(kept, ["hour_bucket", "location_id"], "full_outer")
    return both.where(F.coalesce("stored_n", F.lit(0)) != F.coalesce("current_n", F.lit(0)))


def refreshed_changed(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """The rollup after recomputing only the changed buckets."""
    changed = changed_buckets(stored, readings).select("hour_bucket", "location_id")
    keep = stored.join(changed, ["hour_bucket", "location_id"], "left_anti").select(*HOURLY_COLUMNS)
    with_bucket = readings.withColumn("hour_bucket", hour_bucket("timestamp"))
    affected = with_bucket.join(changed, ["hour_bucket", "location_id"], "left_semi").drop("hour_bucket")
    return keep.unionByName(hourly_averages(affected))


def with_day(df: DataFrame, col: str = "hour_bucket") -> DataFrame:
    return df.withColumn("day", utc_day(col))
