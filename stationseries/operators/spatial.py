"""Station geometry without all-pairs comparisons.

Distances are searched among stations in the same or adjacent cells of a
cubic grid laid through the globe, an equi-join on cell coordinates.  Cells
in space have one size everywhere, so neither the poles nor the date line
are special.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationseries.functions.geo import EARTH_RADIUS_KM, TIE_DECIMALS, haversine_km
from stationseries.functions.time import utc_day
from stationseries.operators.graph import connected_components

#: Cell width, in earth radii, with which the nearest-station search starts (about 28 km).
START_WIDTH = 0.0044


def _straight(radius_km: float) -> float:
    """The straight line, in earth radii, between points ``radius_km`` apart on the globe."""
    return 2 * math.sin(min(math.pi, radius_km / EARTH_RADIUS_KM) / 2)


def _unit(lon, lat) -> dict:
    """Coordinates in space of a place on a globe of radius 1."""
    return {"cx": F.cos(lat) * F.cos(lon), "cy": F.cos(lat) * F.sin(lon), "cz": F.sin(lat)}


def _near(points: DataFrame, stations: DataFrame, width: float) -> DataFrame:
    """Pairs (a from ``points``, b from ``stations``), a != b, in adjacent cells ``width`` earth radii wide.

    Every pair whose straight distance is at most ``width`` is among them.
    """

    def placed(df: DataFrame, side: str) -> DataFrame:
        unit = _unit(F.radians("x"), F.radians("y"))
        named = [F.col(c).alias(f"{c}_{side}") for c in ("id", "x", "y")]
        return df.select(*named, *(F.floor(u / width).cast("long").alias(c) for c, u in unit.items()))

    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    around = F.explode(F.array(*(F.struct(*((F.col(c) + d).alias(c) for c, d in zip(("cx", "cy", "cz"), step))) for step in steps)))
    a = placed(points, "a").select("id_a", "x_a", "y_a", around.alias("n")).select("id_a", "x_a", "y_a", "n.*")
    return a.join(placed(stations, "b"), ["cx", "cy", "cz"]).where("id_a <> id_b").drop("cx", "cy", "cz")


def _cells(df: DataFrame, size_deg: float, prefix: str) -> DataFrame:
    return df.withColumn(f"{prefix}cx", F.floor(F.col(f"{prefix}x") / size_deg).cast("long")).withColumn(
        f"{prefix}cy", F.floor(F.col(f"{prefix}y") / size_deg).cast("long")
    )


def _neighbour_cells(df: DataFrame) -> DataFrame:
    """Each row once per cell of its 3 x 3 neighbourhood (``ncx``, ``ncy``)."""
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    out = df.select("*", F.inline(offsets))
    return out.withColumn("ncx", F.col("cx") + F.col("dx")).withColumn("ncy", F.col("cy") + F.col("dy")).drop("dx", "dy")


def candidate_pairs(stations: DataFrame, size_deg: float) -> DataFrame:
    """Ordered pairs (a, b), a != b, of stations in the same or adjacent cells in degrees.

    ``stations`` has ``id, x, y``.  Output columns: ``id_a, x_a, y_a,
    id_b, x_b, y_b``.
    """
    cells = _cells(stations.select("id", "x", "y"), size_deg, "")
    a = _neighbour_cells(cells).select(F.col("id").alias("id_a"), F.col("x").alias("x_a"), F.col("y").alias("y_a"), "ncx", "ncy")
    b = cells.select(F.col("id").alias("id_b"), F.col("x").alias("x_b"), F.col("y").alias("y_b"), F.col("cx").alias("ncx"), F.col("cy").alias("ncy"))
    return a.join(b, ["ncx", "ncy"]).where(F.col("id_a") != F.col("id_b")).drop("ncx", "ncy")


def pairs_within(stations: DataFrame, radius_km: float) -> DataFrame:
    """Ordered pairs of distinct stations at most ``radius_km`` apart, with ``distance_km``."""
    straight = _straight(radius_km)
    d = haversine_km(F.col("x_a"), F.col("y_a"), F.col("x_b"), F.col("y_b"))
    return _near(stations, stations, straight * (1 + 1e-9) + 1e-12).withColumn("distance_km", d).where(F.col("distance_km") <= radius_km)


#: Most stations whose neighbours are looked up at once.
BLOCK = 256


def areas(stations: DataFrame, radius_km: float) -> DataFrame:
    """``location_id, area, inside, cx, cy, cz``: the areas in which a station's values are needed.

    A station lies ``inside`` one area and is needed in each other one that
    has a station of its own and begins within ``radius_km``.  Areas are four
    times as wide as that, so a station is in two or three on average,
    however dense the network is.
    """
    reach = _straight(radius_km)
    width = max(4 * reach, 1e-6)
    placed = stations.dropDuplicates(["id"]).select(F.col("id").alias("location_id"), *(u.alias(c) for c, u in _unit(F.radians("x_coordinate"), F.radians("y_coordinate")).items()))
    cell = lambda shift: [F.floor((F.col(c) + shift) / width) for c in ("cx", "cy", "cz")]
    homes = placed.withColumn("home", F.concat_ws(" ", *cell(0)))
    spread = homes
    for axis, first, last in zip("xyz", cell(-reach), cell(reach)):
        spread = spread.withColumn(f"_{axis}", F.explode(F.sequence(first, last)))
    spread = spread.withColumn("area", F.concat_ws(" ", "_x", "_y", "_z")).join(homes.select(F.col("home").alias("area")).distinct(), "area", "left_semi")
    return spread.select("location_id", "area", (F.col("area") == F.col("home")).alias("inside"), "cx", "cy", "cz")


def neighbours(points: np.ndarray, asked: np.ndarray, radius_km: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which ``points`` lie within ``radius_km`` of those ``asked`` for, a block at a time.

    Yields the numbers of some points asked for, of the points around them,
    and a matrix that is true where two of these are neighbours.
    """
    reach = max(_straight(radius_km), 1e-12)
    if not len(asked):
        return
    block = np.unique(np.floor(points[asked] / reach), axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(block, kind="stable")
    for members in np.split(asked[order], np.flatnonzero(np.diff(block[order])) + 1):
        for own in np.split(members, range(BLOCK, len(members), BLOCK)):
            at = points[own]
            around = np.flatnonzero(((points >= at.min(axis=0) - reach) & (points <= at.max(axis=0) + reach)).all(axis=1))
            apart = sum((at[:, None, i] - points[around, i]) ** 2 for i in range(3))
            yield own, around, (apart <= reach * reach) & (own[:, None] != around)


def nearest_station(stations: DataFrame) -> DataFrame:
    """For every station its nearest other station (ties to the lowest id).

    ``stations`` has ``id, x, y``.  Rounds widen the cells fourfold.  A
    station is settled once its best candidate is no farther than a cell is
    wide, so nothing outside the adjacent cells can be nearer.  Cells as wide
    as the globe settle the rest (a lone station gets nulls).
    """
    pending = stations.select("id", "x", "y")
    settled = []
    width = START_WIDTH
    while True:
        d = haversine_km(F.col("x_a"), F.col("y_a"), F.col("x_b"), F.col("y_b"))
        pairs = _near(pending, stations, width).withColumn("d", d)
        best = pairs.groupBy("id_a").agg(F.min(F.struct(F.round("d", TIE_DECIMALS).alias("k"), "id_b", "d")).alias("_b"))
        best = best.select(F.col("id_a").alias("id"), F.col("_b.id_b").alias("nearest_id"), F.col("_b.d").alias("distance_km"))
        joined = pending.join(best, "id", "left")
        if width >= 2:
            settled.append(joined.select("id", "nearest_id", "distance_km"))
            break
        covered = 2 * EARTH_RADIUS_KM * math.asin(width / 2) * (1 - 1e-9)
        joined = joined.withColumn("_ok", F.coalesce(F.col("distance_km") <= covered, F.lit(False))).checkpoint(eager=True)
        settled.append(joined.where("_ok").select("id", "nearest_id", "distance_km"))
        pending = joined.where(~F.col("_ok")).select("id", "x", "y")
        if pending.isEmpty():
            break
        width = min(width * 4, 2.0)
    return reduce(DataFrame.unionByName, settled)


def nearest_stations(points: DataFrame, stations: DataFrame, k: int) -> DataFrame:
    """``id, station_id, distance_km, place``: the ``k`` nearest stations of each point, nearest first.

    Both tables have ``id, x, y``; equal distances go to the lower id, and a
    point is not its own neighbour.  The search widens as in
    :func:`nearest_station`, until ``k`` candidates lie within a cell's width.
    """
    pending, settled, width = points.select("id", "x", "y"), [], START_WIDTH
    d = F.round(haversine_km(F.col("x_a"), F.col("y_a"), F.col("x_b"), F.col("y_b")), TIE_DECIMALS)
    order = Window.partitionBy("id").orderBy("distance_km", "station_id")
    while True:
        pairs = _near(pending, stations, width).select(F.col("id_a").alias("id"), F.col("id_b").alias("station_id"), d.alias("distance_km"))
        best = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).checkpoint()
        if width >= 2:
            settled.append(best)
            break
        covered = 2 * EARTH_RADIUS_KM * math.asin(width / 2) * (1 - 1e-9)
        done = best.where((F.col("place") == k) & (F.col("distance_km") <= covered)).select("id")
        settled.append(best.join(done, "id", "left_semi"))
        pending = pending.join(done, "id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        width = min(width * 4, 2.0)
    return reduce(DataFrame.unionByName, settled)


def estimate_at(sites: DataFrame, stations: DataFrame, hourly: DataFrame, measures: list[str], k: int = 3) -> DataFrame:
    """Hourly measures at ``sites`` from the ``k`` nearest stations that reported in the hour.

    ``hourly`` has ``hour_bucket, location_id`` and the measures, all usable.
    Stations weigh by the inverse square of their distance; one at the site
    itself counts alone.  Adds ``n_stations`` and ``nearest_km``.

    First each site's eight nearest stations are looked at.  Only sites with
    hours in which too few of those reported are searched farther, eight
    times as many stations at a time.
    """
    known = stations.select("id", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"))
    seen = hourly.join(known.select(F.col("id").alias("location_id")), "location_id", "left_semi").withColumnRenamed("location_id", "station_id").checkpoint()
    reporting = known.join(seen.select(F.col("station_id").alias("id")).distinct(), "id", "left_semi").checkpoint()
    hours = seen.groupBy("hour_bucket").agg(F.least(F.count(F.lit(1)), F.lit(k)).alias("wanted")).checkpoint()
    n_hours, n_stations = hours.count(), reporting.count()
    pending = sites.select("id", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"))
    key, looked_at, found = ["site_id", "hour_bucket"], 8, []
    at_site = F.min("distance_km") == 0
    weight = F.lit(1.0) / (F.col("distance_km") * F.col("distance_km"))
    while True:
        near = nearest_stations(pending, reporting, looked_at).withColumnRenamed("id", "site_id")
        offered = near.join(seen, "station_id")
        if found:
            offered = offered.join(reduce(DataFrame.unionByName, found).select(*key), key, "left_anti")
        chosen = offered.withColumn("n", F.row_number().over(Window.partitionBy(*key).orderBy("place"))).where(F.col("n") <= k)
        chosen = chosen.withColumn("weight", F.when(F.col("distance_km") > 0, weight))
        means = [F.when(at_site, F.min_by(m, "place")).otherwise(F.sum(F.col(m) * F.col("weight")) / F.sum("weight")).alias(m) for m in measures]
        counts = [F.count(F.lit(1)).alias("_taken"), F.when(at_site, 1).otherwise(F.count(F.lit(1))).cast("long").alias("n_stations")]
        made = chosen.groupBy(*key).agg(*means, *counts, F.min("distance_km").alias("nearest_km"))
        found.append(made.join(hours, "hour_bucket").where("_taken = wanted").drop("_taken", "wanted").checkpoint())
        full = reduce(DataFrame.unionByName, found).groupBy(F.col("site_id").alias("id")).count().where(F.col("count") == n_hours)
        pending = pending.join(full, "id", "left_anti").checkpoint()
        if looked_at >= n_stations or pending.isEmpty():
            return reduce(DataFrame.unionByName, found)
        looked_at *= 8


def proximity_components(stations: DataFrame, radius_km: float = 10.0) -> DataFrame:
    pts = stations.select("id", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"))
    linked = connected_components(pairs_within(pts, radius_km).select("id_a", "id_b"))
    labels = pts.select("id").join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component_id"), "component_size")


def near_duplicates(stations: DataFrame, eps: float = 0.002) -> DataFrame:
    """Pairs of distinct positions within ``eps`` degrees in both x and y."""
    pts = stations.select("id", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"), "knmi_id")
    pairs = candidate_pairs(pts.select("id", "x", "y"), eps)
    close = (
        (F.col("id_a") < F.col("id_b"))
        & (F.abs(F.col("x_a") - F.col("x_b")) <= eps)
        & (F.abs(F.col("y_a") - F.col("y_b")) <= eps)
        & ~((F.col("x_a") == F.col("x_b")) & (F.col("y_a") == F.col("y_b")))
    )
    found = pairs.where(close)
    names = pts.select("id", "knmi_id")
    return (
        found.join(names.withColumnRenamed("id", "id_a").withColumnRenamed("knmi_id", "knmi_id_a"), "id_a")
        .join(names.withColumnRenamed("id", "id_b").withColumnRenamed("knmi_id", "knmi_id_b"), "id_b")
        .select(
            "id_a",
            "id_b",
            "knmi_id_a",
            "knmi_id_b",
            F.greatest(F.abs(F.col("x_a") - F.col("x_b")), F.abs(F.col("y_a") - F.col("y_b"))).alias("distance"),
        )
    )


def medians(values: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``near`` the median of the ``values`` it marks, and their number; NaN is no value."""
    order = np.argsort(values)[: np.count_nonzero(~np.isnan(values))]
    if not len(order):
        return np.full(len(near), np.nan), np.zeros(len(near), np.int64)
    rank = near[:, order].cumsum(axis=1, dtype=np.int32)
    n, ordered = rank[:, -1].astype(np.int64), values[order]
    middle = [ordered[np.minimum((rank <= place[:, None]).sum(axis=1), len(order) - 1)] for place in ((n - 1) // 2, n // 2)]
    return np.where(n > 0, middle[0] * 0.5 + middle[1] * 0.5, np.nan), n


def neighbour_outliers(
    hourly_t: DataFrame, stations: DataFrame, radius_km: float = 25.0, limit: float = 5.0, min_neighbours: int = 3
) -> DataFrame:
    """Hourly values far from the median of neighbouring stations' values.

    ``hourly_t`` has ``hour_bucket, location_id, value``.  A day's values
    are sent to the few areas that need them, not to every neighbour, whose
    number grows with the density of the network.  The median per (hour,
    station) is exact.
    """

    def compare(table: pa.Table) -> pa.Table:
        _, first, station = np.unique(table.column("location_id").to_numpy(), return_index=True, return_inverse=True)
        hours, hour = np.unique(table.column("hour_bucket").cast(pa.int64()).to_numpy(), return_inverse=True)
        values = np.full((len(hours), len(first)), np.nan)
        values[hour, station] = table.column("value").to_numpy()
        points = np.stack([table.column(c).to_numpy()[first] for c in ("cx", "cy", "cz")], axis=1)
        inside = table.column("inside").to_numpy()
        median, n = np.full(values.shape, np.nan), np.zeros(values.shape, np.int64)
        for own, around, near in neighbours(points, np.flatnonzero(inside[first]), radius_km):
            for i, row in enumerate(values):
                median[i, own], n[i, own] = medians(row[around], near)
        found = table.select(["hour_bucket", "location_id", "value"])
        found = found.append_column("neighbour_median", pa.array(median[hour, station])).append_column("n_neighbours", pa.array(n[hour, station]))
        return found.filter(pa.array(inside & (n[hour, station] >= min_neighbours)))

    rows = hourly_t.join(areas(stations, radius_km), "location_id").withColumn("day", utc_day("hour_bucket"))
    id_type = hourly_t.schema["location_id"].dataType.simpleString()
    schema = f"hour_bucket timestamp, location_id {id_type}, value double, neighbour_median double, n_neighbours long"
    return rows.groupBy("area", "day").applyInArrow(compare, schema).where(F.abs(F.col("value") - F.col("neighbour_median")) > limit)
