"""What a series of scheduled refreshes leaves behind, without running each.

A bucket is last computed by the last run whose window holds it, from the
readings loaded by then.  Both follow from the runs' times alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseries.functions.time import MICROS_PER_HOUR, add_calendar_months, add_micros, hour_bucket
from stationseries.operators.rollup import hourly_averages


def last_refresh_of_hours(spark: SparkSession, first_run: dt.datetime, last_run: dt.datetime, every_minutes: int = 10, months: int = 1, hours: int = 12) -> DataFrame:
    """``hour_bucket, run``: for each hour that some run's window holds, the last such run.

    Runs whose windows hold the same whole hours are taken together, so the
    work grows with the hours of the schedule.
    """
    step = every_minutes * 60_000_000
    count = (last_run - first_run) // dt.timedelta(minutes=every_minutes) + 1
    runs = spark.range(max(0, count)).select(add_micros(F.lit(first_run), F.col("id") * F.lit(step)).alias("run"))
    up = lambda t: hour_bucket(add_micros(t, F.lit(MICROS_PER_HOUR - 1)))
    windows = runs.groupBy(
        up(add_calendar_months("run", -months)).alias("start"), hour_bucket(add_micros("run", F.lit(-hours * MICROS_PER_HOUR))).alias("end")
    ).agg(F.max("run").alias("run"))
    span = F.sequence(F.unix_micros("start"), F.unix_micros("end") - MICROS_PER_HOUR, F.lit(MICROS_PER_HOUR))
    held = windows.where("start < end").select(F.explode(span).alias("hour"), "run")
    return held.groupBy(F.timestamp_micros("hour").alias("hour_bucket")).agg(F.max("run").alias("run"))


def known_at_last_refresh(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """Hourly averages of each refreshed hour, from the readings loaded by its last refresh."""
    known = readings.withColumn("hour_bucket", hour_bucket("timestamp")).join(hours, "hour_bucket").where("inserted_at <= run")
    return hourly_averages(known.drop("hour_bucket", "run"))
