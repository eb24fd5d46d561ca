"""Gap-free hourly grid per station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.functions.time import MICROS_PER_HOUR, day_start, utc_day
from stationseries.operators.rollup import hourly_averages
from stationseries.schema import HOURLY_COLUMNS, PARAMS


def hourly_grid(readings: DataFrame) -> DataFrame:
    """Every UTC hour from a station's first to its last reading.

    Hours with readings carry the hourly means; empty hours have null
    measures and ``n_readings`` 0.  The hours are generated per station-day
    (after spreading the station's days over tasks), so a long series is
    not expanded in a single task.
    """
    hourly = hourly_averages(readings)
    span = readings.groupBy("location_id").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    days = span.select(
        "location_id", "_first", "_last",
        F.explode(F.sequence(utc_day("_first"), utc_day("_last"))).alias("_day"),
    ).repartition("location_id", "_day")
    first_h = F.unix_micros("_first") - F.pmod(F.unix_micros("_first"), F.lit(MICROS_PER_HOUR))
    last_h = F.unix_micros("_last") - F.pmod(F.unix_micros("_last"), F.lit(MICROS_PER_HOUR))
    d0 = F.unix_micros(day_start("_day"))
    lo = F.greatest(d0, first_h)
    hi = F.least(d0 + F.lit(23 * MICROS_PER_HOUR), last_h)
    hours = days.select(
        "location_id",
        F.explode(F.sequence(lo, hi, F.lit(MICROS_PER_HOUR))).alias("_h"),
    ).select("location_id", F.timestamp_micros("_h").alias("hour_bucket"))
    out = hours.join(hourly, ["hour_bucket", "location_id"], "left")
    return out.select(
        "hour_bucket", "location_id", *PARAMS, F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings")
    ).select(*HOURLY_COLUMNS)
