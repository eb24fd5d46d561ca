"""Per-station models for hourly wind speed and for missing ten-minute values.

Both are fitted with aggregates and equi-joins only, so they scale with the
readings and never hold a station's history in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationseries.functions.time import MICROS_PER_HOUR, SLOT_MICROS, add_micros, day_start, utc_day, utc_hour_of_day
from stationseries.functions.values import finite, usable
from stationseries.operators import series, spatial
from stationseries.operators.rollup import hourly_averages
from stationseries.schema import PARAMS


def hourly_speed_history(readings: DataFrame, stored_hourly: DataFrame | None = None) -> DataFrame:
    """Hourly mean wind speed per station: from readings, else from the stored rollup."""
    fresh = hourly_averages(readings).where(usable("ff_10m_10")).select(
        "hour_bucket", "location_id", F.col("ff_10m_10").alias("speed")
    )
    if stored_hourly is None:
        return fresh
    stored = stored_hourly.where(usable("ff_10m_10")).select(
        "hour_bucket", "location_id", F.col("ff_10m_10").alias("speed")
    )
    return fresh.unionByName(stored.join(fresh, ["hour_bucket", "location_id"], "left_anti"))


def wind_speed_forecast(history: DataFrame, horizon_hours: int = 24, as_of=None) -> DataFrame:
    """Forecast each station's hourly mean wind speed for the next hours.

    Model per station: the mean speed of each UTC hour of day (daily
    cycle) plus an anomaly that decays by a fitted first-order
    autoregression, ``phi`` = sum(a_t a_{t-1}) / sum(a_{t-1}^2) over
    consecutive hours.  Forecasts start after the station's last hour
    (before ``as_of`` when given) and are never negative.

    Returns ``location_id, issued_hour, forecast_hour, horizon,
    forecast_speed, climatology, phi``.
    """
    h = history
    if as_of is not None:
        cutoff = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of).replace("Z", "+00:00"))
        h = h.where(F.col("hour_bucket") < F.lit(cutoff))
    # Written out, as it is used five times: the readings behind it are averaged once.
    h = h.withColumn("hod", utc_hour_of_day("hour_bucket")).checkpoint()
    clim = h.groupBy("location_id", "hod").agg(F.avg("speed").alias("clim"))
    clim_b = clim
    anom = h.join(clim_b, ["location_id", "hod"]).withColumn("a", F.col("speed") - F.col("clim"))
    mean = h.groupBy("location_id").agg(F.avg("speed").alias("mean"))
    prev = anom.select(
        "location_id", add_micros("hour_bucket", F.lit(MICROS_PER_HOUR)).alias("hour_bucket"), F.col("a").alias("a_prev")
    )
    pairs = anom.join(prev, ["location_id", "hour_bucket"])
    phi = pairs.groupBy("location_id").agg(
        F.try_divide(F.sum(F.col("a") * F.col("a_prev")), F.sum(F.col("a_prev") * F.col("a_prev"))).alias("phi")
    )
    phi = phi.select("location_id", F.coalesce(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), "phi")), F.lit(0.0)).alias("phi"))
    last = anom.groupBy("location_id").agg(F.max(F.struct("hour_bucket", "a")).alias("_l")).select(
        "location_id", F.col("_l.hour_bucket").alias("issued_hour"), F.col("_l.a").alias("a0")
    )
    steps = last.join(phi, "location_id", "left").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("horizon")
    )
    steps = steps.withColumn("forecast_hour", add_micros("issued_hour", F.col("horizon").cast("long") * F.lit(MICROS_PER_HOUR)))
    steps = steps.withColumn("hod", utc_hour_of_day("forecast_hour")).join(clim_b, ["location_id", "hod"], "left")
    # An hour of day that the station never reported has the station's mean.
    steps = steps.join(mean, "location_id").withColumn("clim", F.coalesce("clim", "mean"))
    phi_col = F.coalesce(F.col("phi"), F.lit(0.0))
    value = F.col("clim") + F.pow(phi_col, F.col("horizon")) * F.col("a0")
    return steps.select(
        "location_id",
        "issued_hour",
        "forecast_hour",
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.lit(0.0), value).alias("forecast_speed"),
        F.col("clim").alias("climatology"),
        phi_col.alias("phi"),
    )


#: Hours that the station's mean counts for in its mean of an hour of day, and a weight that keeps factors learned from little near 0.
PRIOR_HOURS, PRIOR_ERROR = 3.0, 20.0


def forecast_backtest(history: DataFrame, first_origin: dt.datetime) -> DataFrame:
    """Day-ahead forecasts for past hours, each as it could have been made at the midnight before.

    ``history`` has ``location_id, hour_bucket, speed``.  A station's forecast
    for an hour of day is its mean there, drawn towards its mean of all hours
    while days are few, plus a part of how far its latest hour lies from that.
    The part is what would have been best on the days before.  Everything is
    a running sum over earlier days, so no model is fitted anew for any
    midnight and later readings change nothing.

    Returns ``location_id, hour_bucket, origin, actual, persistence,
    forecast`` from ``first_origin``, a UTC midnight, on, for stations with
    an earlier hour.
    """
    h = history.select("location_id", "hour_bucket", "speed", utc_day("hour_bucket").alias("day"), utc_hour_of_day("hour_bucket").alias("hod"))
    daily = h.groupBy("location_id", "day").agg(F.max_by("speed", "hour_bucket").alias("last"), F.sum("speed").alias("total"), F.count(F.lit(1)).alias("n"))
    # One row a day here, and one a day and hour below: no window holds more than a station's days.
    before = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = daily.select("location_id", "day", F.last("last").over(before).alias("persistence"), (F.sum("total").over(before) / F.sum("n").over(before)).alias("mean"))
    same_hour = Window.partitionBy("location_id", "hod").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda value: F.coalesce(F.sum(value).over(same_hour), F.lit(0.0))
    usual = (earlier(F.col("speed")) + F.col("mean") * PRIOR_HOURS) / (earlier(F.lit(1.0)) + PRIOR_HOURS)
    rows = h.join(known.where("persistence is not null"), ["location_id", "day"]).withColumn("usual", usual)
    rows = rows.withColumn("apart", F.col("persistence") - F.col("usual"))
    part = earlier(F.col("apart") * (F.col("speed") - F.col("usual"))) / (earlier(F.col("apart") * F.col("apart")) + PRIOR_ERROR)
    value = F.col("usual") + F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("part"))) * F.col("apart")
    return rows.withColumn("part", part).where(F.col("hour_bucket") >= F.lit(first_origin)).select(
        "location_id",
        "hour_bucket",
        day_start("day").alias("origin"),
        F.col("speed").alias("actual"),
        "persistence",
        F.greatest(F.lit(0.0), value).alias("forecast"),
    )


#: Ten-minute slots of a day, and how many of them one task fills at a time.
DAY_SLOTS, SLOTS_AT_ONCE = 144, 12
LINEAR_MEASURES = [p for p in PARAMS if p != "dd_10"]


def impute_gaps(readings: DataFrame, stations: DataFrame, max_gap: int | None = None, radius_km: float = 50.0) -> DataFrame:
    """Fill missing ten-minute values from the station's history and its neighbours.

    Filled are the slots between two grid readings of a station, in gaps of
    at most ``max_gap`` slots if that is given, and the null and NaN cells of
    grid readings, whose other cells stay as they are.  Each linear measure is the station's mean
    for that UTC hour of day plus the mean anomaly (value minus their own
    hour-of-day mean) of stations within ``radius_km`` that reported the
    slot; without such neighbours the hour-of-day mean alone.  Wind
    direction is the neighbours' vector-mean direction, else the station's for
    that hour of day.  A measure that the station never reported at that hour
    stays null.
    ``method`` says which applied; ``n_neighbours`` how many reported.

    A reading is sent to the few areas that need it, not to each neighbour:
    their number grows with the density of the network.
    """
    grid = series.grid_readings(readings)
    pairs = series.consecutive_pairs(grid, [])
    span = F.col("slot") - F.col("prev_slot")
    gaps = pairs.where(span > 1 if max_gap is None else (span > 1) & (span <= max_gap + 1))
    first, last = F.col("prev_slot") + 1, F.col("slot") - 1
    # A gap can last for years: its days are dealt out before their slots are listed.
    day_of = lambda slot: F.floor(slot / DAY_SLOTS)
    days = gaps.select("location_id", first.alias("first"), last.alias("last"), F.explode(F.sequence(day_of(first), day_of(last))).alias("gap_day"))
    begin = F.col("gap_day") * DAY_SLOTS
    inside = F.sequence(F.greatest("first", begin), F.least("last", begin + DAY_SLOTS - 1))
    empty = days.repartition("location_id", "gap_day").select("location_id", F.explode(inside).alias("slot"), F.lit(False).alias("reported"))
    stored = grid.select("location_id", "slot", F.lit(True).alias("reported"), *[F.when(usable(p), F.col(p)).alias(f"s_{p}") for p in PARAMS])
    timestamp = F.timestamp_micros(F.col("slot") * F.lit(SLOT_MICROS))
    slots = stored.unionByName(empty, allowMissingColumns=True).withColumn("hod", utc_hour_of_day(timestamp))

    known = lambda p: F.when(finite(p), F.col(p))
    normals = grid.groupBy("location_id", utc_hour_of_day("timestamp").alias("hod")).agg(
        *[F.avg(known(p)).alias(f"n_{p}") for p in LINEAR_MEASURES],
        F.avg(F.sin(F.radians(known("dd_10")))).alias("n_s"),
        F.avg(F.cos(F.radians(known("dd_10")))).alias("n_c"),
    )
    # Stations without a position have no neighbours; they are dealt out by their ids.
    placed = slots.join(normals, ["location_id", "hod"], "left").join(spatial.areas(stations, radius_km), "location_id", "left")
    placed = placed.withColumn("inside", F.coalesce("inside", F.lit(True))).where("inside or reported")
    placed = placed.withColumn("area", F.coalesce("area", F.pmod("location_id", F.lit(64)).cast("string")))
    made = [f"m_{p}" for p in LINEAR_MEASURES] + ["_s", "_c"]

    def mix(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        _, first, station = np.unique(column("location_id"), return_index=True, return_inverse=True)
        times, slot = np.unique(column("slot"), return_inverse=True)
        towards = np.radians(column("s_dd_10").astype(float))
        apart = [column(f"s_{p}").astype(float) - column(f"n_{p}").astype(float) for p in LINEAR_MEASURES]
        with np.errstate(invalid="ignore"):
            cells = np.stack([*apart, np.sin(towards), np.cos(towards), np.where(column("reported"), 1.0, np.nan)], axis=1)
        held = np.isfinite(cells)
        # Sums and counts of all measures and slots at once: one row for each station.
        parts = np.zeros((len(first), len(times), 2, cells.shape[1]))
        parts[station, slot, 0], parts[station, slot, 1] = np.where(held, cells, 0), held
        flat, mixed = parts.reshape(len(first), -1), np.zeros(parts.shape)
        points = np.stack([column(c)[first].astype(float) for c in ("cx", "cy", "cz")], axis=1)
        asked = np.flatnonzero(column("inside")[first] & ~np.isnan(points[:, 0]))
        for own, around, near in spatial.neighbours(points, asked, radius_km):
            mixed[own] = (near.astype(float) @ flat[around]).reshape(len(own), *parts.shape[1:])
        total, n = mixed[station, slot, 0], mixed[station, slot, 1]
        means = np.divide(total, n, out=np.full(total.shape, np.nan), where=n > 0)
        found = table.select(kept)
        for i, name in enumerate(made):
            found = found.append_column(name, pa.array(means[:, i], from_pandas=True))
        found = found.append_column("n_neighbours", pa.array(n[:, -1].astype(np.int64)))
        lacking = reduce(np.logical_or, (np.isnan(column(f"s_{p}").astype(float)) for p in PARAMS))
        return found.filter(pa.array(column("inside") & lacking))

    kept = ["location_id", "slot", *[f"s_{p}" for p in PARAMS], *[f"n_{p}" for p in LINEAR_MEASURES], "n_s", "n_c"]
    types = [f"{name} {placed.schema[name].dataType.simpleString()}" for name in kept] + [f"{name} double" for name in made]
    out = placed.groupBy("area", F.floor(F.col("slot") / SLOTS_AT_ONCE).alias("part")).applyInArrow(mix, ", ".join([*types, "n_neighbours long"]))
    direction = F.pmod(F.degrees(F.coalesce(F.atan2("_s", "_c"), F.atan2("n_s", "n_c"))), F.lit(360.0))
    return out.select(
        timestamp.alias("timestamp"),
        "location_id",
        F.coalesce("s_dd_10", direction).alias("dd_10"),
        *[F.coalesce(f"s_{p}", F.col(f"n_{p}") + F.coalesce(F.col(f"m_{p}"), F.lit(0.0))).alias(p) for p in LINEAR_MEASURES],
        "n_neighbours",
        F.when(F.col("n_neighbours") > 0, F.lit("neighbours")).otherwise(F.lit("climatology")).alias("method"),
    ).select("timestamp", "location_id", *PARAMS, "n_neighbours", "method")
