"""Per-station statistics of stored ten-minute readings.

Stored readings can hold exact repeated rows; every function here counts a
reading once.  De-duplication and grouping share one shuffle: rows are
hash-partitioned by the group (station plus a bucket derived from the
timestamp) and then de-duplicated and aggregated inside that partitioning.
NaN-aware extremes ignore null and NaN (Spark orders NaN above every number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.functions.time import hour_bucket, utc_day
from stationseries.functions.values import usable
from stationseries.operators.rollup import clustered_distinct
from stationseries.schema import PARAMS


def _ok(col: str) -> Column:
    return F.when(usable(col), F.col(col))


def by_day(readings: DataFrame) -> DataFrame:
    """Distinct readings with ``day``, partitioned by (location_id, day)."""
    return clustered_distinct(readings.withColumn("day", utc_day("timestamp")), ["location_id", "day"])


def by_hour(readings: DataFrame) -> DataFrame:
    """Distinct readings with ``hour_bucket``, partitioned by (location_id, hour_bucket)."""
    return clustered_distinct(readings.withColumn("hour_bucket", hour_bucket("timestamp")), ["location_id", "hour_bucket"])


def daily_means(readings: DataFrame, params=PARAMS) -> DataFrame:
    aggs = [F.avg(p).alias(p) for p in params] + [F.count(F.lit(1)).alias("n_readings")]
    return by_day(readings).groupBy("location_id", "day").agg(*aggs)


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Min temperature, max temperature and the strongest gust with its earliest time."""
    gust = F.struct(_ok("fx_10m_10").alias("v"), (-F.unix_micros("timestamp")).alias("nt"))
    out = by_day(readings).groupBy("location_id", "day").agg(
        F.min(_ok("tn_dryb_10")).alias("min_temperature"),
        F.max(_ok("tx_dryb_10")).alias("max_temperature"),
        F.max(gust).alias("_gust"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    best = F.col("_gust")["v"]
    return out.select(
        "location_id",
        "day",
        "min_temperature",
        "max_temperature",
        best.alias("max_gust"),
        F.when(best.isNotNull(), F.timestamp_micros(-F.col("_gust")["nt"])).alias("max_gust_time"),
        "n_readings",
    )


def hourly_extremes(readings: DataFrame) -> DataFrame:
    return by_hour(readings).groupBy("hour_bucket", "location_id").agg(
        F.min(_ok("tn_dryb_10")).alias("min_temperature"),
        F.max(_ok("tx_dryb_10")).alias("max_temperature"),
        F.max(_ok("fx_10m_10")).alias("max_gust"),
        F.min(_ok("p_nap_msl_10")).alias("min_pressure"),
        F.max(_ok("p_nap_msl_10")).alias("max_pressure"),
    )


def hourly_wind_vector(readings: DataFrame) -> DataFrame:
    """Vector-mean wind: direction averaged as unit vectors weighted by speed."""
    rows = by_hour(readings).where(usable("dd_10") & usable("ff_10m_10"))
    rad = F.radians("dd_10")
    agg = rows.groupBy("hour_bucket", "location_id").agg(
        F.avg("ff_10m_10").alias("mean_speed"),
        F.avg(F.col("ff_10m_10") * F.sin(rad)).alias("_u"),
        F.avg(F.col("ff_10m_10") * F.cos(rad)).alias("_v"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    # Sines and cosines of whole degrees are inexact, so opposite winds
    # leave a residue near 1e-16 m/s and a northerly mean can land just
    # below 360 degrees; both are rounded away at ``eps``.
    eps = 1e-9
    speed = F.sqrt(F.col("_u") * F.col("_u") + F.col("_v") * F.col("_v"))
    speed = F.when(speed < eps * F.greatest(F.lit(1.0), F.col("mean_speed")), F.lit(0.0)).otherwise(speed)
    direction = F.pmod(F.degrees(F.atan2("_u", "_v")), F.lit(360.0))
    direction = F.when((direction >= 360.0 - eps) | (direction < eps), F.lit(0.0)).otherwise(direction)
    return agg.select(
        "hour_bucket",
        "location_id",
        "mean_speed",
        speed.alias("vector_speed"),
        F.when(speed != 0, direction).alias("vector_direction"),
        "n_readings",
    )


def frost(readings: DataFrame) -> DataFrame:
    """Frost readings, frost hours and ground-frost readings per station-day."""
    air = usable("tn_dryb_10") & (F.col("tn_dryb_10") < 0)
    ground = usable("tn_10cm_past_6h_10") & (F.col("tn_10cm_past_6h_10") < 0)
    return by_day(readings).groupBy("location_id", "day").agg(
        F.count_if(F.coalesce(air, F.lit(False))).alias("frost_readings"),
        F.count_distinct(F.when(air, hour_bucket("timestamp"))).alias("frost_hours"),
        F.count_if(F.coalesce(ground, F.lit(False))).alias("ground_frost_readings"),
    )


def degree_days(readings: DataFrame, base: float = 18.0) -> DataFrame:
    rows = by_day(readings).where(usable("t_dryb_10"))
    agg = rows.groupBy("location_id", "day").agg(
        F.avg("t_dryb_10").alias("mean_temperature"), F.count(F.lit(1)).alias("n_readings")
    )
    hdd = F.greatest(F.lit(0.0), F.lit(float(base)) - F.col("mean_temperature"))
    return agg.select("location_id", "day", "mean_temperature", hdd.alias("heating_degree_days"), "n_readings")


# Upper bounds of the wind-rose speed classes in m/s; the last class is open.
SPEED_CLASS_LIMITS = (2.0, 5.0, 8.0, 11.0)


def wind_rose(readings: DataFrame, sectors: int = 16) -> DataFrame:
    """Share of readings per direction sector and speed class, per station.

    Calm (speed 0) is sector -1; sector 0 is centred on north.
    """
    width = 360.0 / sectors
    rows = by_day(readings).where(usable("dd_10") & usable("ff_10m_10"))
    sector = F.when(F.col("ff_10m_10") == 0, F.lit(-1)).otherwise(
        F.floor(F.pmod(F.col("dd_10") + width / 2, F.lit(360.0)) / width).cast("int")
    )
    speed_class = F.lit(len(SPEED_CLASS_LIMITS))
    for i, limit in reversed(list(enumerate(SPEED_CLASS_LIMITS))):
        speed_class = F.when(F.col("ff_10m_10") < limit, F.lit(i)).otherwise(speed_class)
    cells = rows.groupBy("location_id", sector.alias("sector"), speed_class.cast("int").alias("speed_class")).agg(
        F.count(F.lit(1)).alias("n_readings")
    )
    totals = cells.groupBy("location_id").agg(F.sum("n_readings").alias("_total"))
    return cells.join(totals, "location_id").select(
        "location_id", "sector", "speed_class", "n_readings", (F.col("n_readings") / F.col("_total")).alias("fraction")
    )


def range_flags(readings: DataFrame) -> DataFrame:
    """Named plausibility rules that fire per reading, in a fixed order."""
    temps = ["tn_10cm_past_6h_10", "t_dryb_10", "tn_dryb_10", "tx_dryb_10"]

    def outside(c, lo, hi):
        return usable(c) & ((F.col(c) < lo) | (F.col(c) > hi))

    def lt(a, b):
        return usable(a) & usable(b) & (F.col(a) < F.col(b))

    rules = [
        ("dd_range", outside("dd_10", 0, 360)),
        ("ff_range", outside("ff_10m_10", 0, 75)),
        ("fx_range", outside("fx_10m_10", 0, 100)),
        ("gust_below_mean", lt("fx_10m_10", "ff_10m_10")),
        ("p_range", outside("p_nap_msl_10", 900, 1080)),
        ("t_range", F.greatest(*[F.coalesce(outside(c, -50, 50), F.lit(False)) for c in temps])),
        ("t_order", lt("t_dryb_10", "tn_dryb_10") | lt("tx_dryb_10", "t_dryb_10")),
        ("nan", F.greatest(*[F.coalesce(F.isnan(p), F.lit(False)) for p in PARAMS])),
    ]
    flags = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    flagged = readings.select("timestamp", "location_id", flags.alias("flags")).where(F.size("flags") > 0)
    # Flags depend on the row alone, so copies are dropped among flagged rows only.
    return flagged.dropDuplicates(["location_id", "timestamp"])


def network_hourly(readings: DataFrame, params=PARAMS) -> DataFrame:
    """Means over all stations per UTC hour."""
    rows = by_hour(readings)
    per_station = rows.groupBy("hour_bucket", "location_id").agg(
        *[F.sum(p).alias(f"_s_{p}") for p in params],
        *[F.count(p).alias(f"_c_{p}") for p in params],
        F.count(F.lit(1)).alias("_n"),
    )
    out = per_station.groupBy("hour_bucket").agg(
        *[(F.sum(f"_s_{p}") / F.sum(f"_c_{p}")).alias(p) for p in params],
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("_n").alias("n_readings"),
    )
    return out


def latest_per_station(readings: DataFrame, columns: list[str]) -> DataFrame:
    """Each station's reading with the greatest timestamp; repeated rows count once.

    Only the latest times are aggregated.  They are as few as the stations,
    so the readings are then picked by them without a shuffle.
    """
    latest = readings.groupBy("location_id").agg(F.max("timestamp").alias("timestamp")).alias("latest")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"latest.{c}")) for c in ("location_id", "timestamp")]
    return readings.alias("r").join(latest, same, "left_semi").select(*columns).dropDuplicates(["location_id", "timestamp"])


def station_summary(locations: DataFrame, readings: DataFrame) -> DataFrame:
    per = by_day(readings).groupBy("location_id", "day").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    stats = per.groupBy("location_id").agg(
        F.min("_first").alias("first_timestamp"),
        F.max("_last").alias("last_timestamp"),
        F.sum("_n").alias("n_readings"),
        F.count(F.lit(1)).alias("n_days"),
    )
    stations = locations.select(F.col("id").alias("location_id"), "knmi_id", "name", "x_coordinate", "y_coordinate")
    return stations.join(stats, "location_id", "full_outer").select(
        "location_id",
        "knmi_id",
        "name",
        "x_coordinate",
        "y_coordinate",
        "first_timestamp",
        "last_timestamp",
        F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
        F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
    )
