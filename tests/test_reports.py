"""Queries without reference SQL, against brute-force versions in plain Python."""

import collections
import datetime as dt
import math

import numpy as np
import pytest

from stationseries.jobs import  readings
from stationseries.sources import tables
from tests.conftest import data_dir
from tests.rules import PARAMS, check, first_number, path, same_float

UTC = dt.timezone.utc


def _distinct_readings(spark, name):
    rows = {}
    for r in tables.ten_minute_readings(spark, data_dir(name)).collect():
        rows.setdefault((r["location_id"], r["timestamp"].astimezone(UTC)), r)
    return rows


def _usable(v):
    return v is not None and not math.isnan(v)


def test_sigma_clip_days(spark):
    name = "odd"
    groups = collections.defaultdict(list)
    for (loc, ts), r in _distinct_readings(spark, name).items():
        if _usable(r["t_dryb_10"]):
            groups[(loc, ts.date())].append(r["t_dryb_10"])
    got = {(r["location_id"], r["day"]): r for r in readings.sigma_clip_days(spark, data_dir(name)).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        kept = list(values)
        passes = 0
        while True:
            passes += 1
            m = sum(kept) / len(kept)
            s = math.sqrt(sum((v - m) ** 2 for v in kept) / len(kept))
            nxt = [v for v in kept if abs(v - m) <= 3 * s]
            if len(nxt) == len(kept):
                break
            kept = nxt
        g = got[key]
        assert (g["n_kept"], g["n_removed"], g["n_passes"]) == (len(kept), len(values) - len(kept), passes)
        assert same_float(g["clipped_mean"], m, 1e-9) and same_float(g["clipped_std"], s, 1e-7)


def _haversine(x1, y1, x2, y2):
    p1, p2 = math.radians(y1), math.radians(y2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(x2 - x1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


@pytest.mark.parametrize("radius", [10.0, 150.0])
def test_station_proximity_components(spark, radius):
    name = "sf0.1"
    stations = tables.station_locations(spark, data_dir(name)).collect()
    parent = {s["id"]: s["id"] for s in stations}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a in stations:
        for b in stations:
            if a["id"] < b["id"] and _haversine(a["x_coordinate"], a["y_coordinate"], b["x_coordinate"], b["y_coordinate"]) <= radius:
                ra, rb = find(a["id"]), find(b["id"])
                parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for s in stations:
        members[find(s["id"])].append(s["id"])
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = readings.station_proximity_components(spark, data_dir(name), radius)
    assert {r["id"]: (r["component_id"], r["component_size"]) for r in got.collect()} == want


def test_nearest_station_on_larger_table(spark):
    name = "sf0.1"
    stations = tables.station_locations(spark, data_dir(name)).collect()
    got = {r["id"]: r for r in readings.nearest_station(spark, data_dir(name)).collect()}
    for a in stations:
        best = min(
            ((_haversine(a["x_coordinate"], a["y_coordinate"], b["x_coordinate"], b["y_coordinate"]), b["id"]) for b in stations if b["id"] != a["id"]),
            default=(None, None),
        )
        assert got[a["id"]]["nearest_id"] == best[1]
        assert same_float(got[a["id"]]["distance_km"], best[0])


def test_approx_wind_quantiles_within_rank_tolerance(spark):
    name = "sf0.01"
    groups = collections.defaultdict(list)
    for (loc, ts), r in _distinct_readings(spark, name).items():
        if _usable(r["ff_10m_10"]):
            groups[(loc, ts.date())].append(r["ff_10m_10"])
    got = {(r["location_id"], r["day"]): r for r in readings.approx_wind_quantiles(spark, data_dir(name)).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        g = got[key]
        assert g["n_values"] == n
        for q, col in ((0.5, "median_speed"), (0.9, "p90_speed")):
            target = math.ceil(q * n)
            v = g[col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            slack = max(1, 0.01 * n)
            assert v in values and lo - slack <= target <= hi + slack


def test_sample_per_station_law_and_seed(spark):
    name = "sf0.1"
    fraction = 0.05
    a = readings.sample_readings_per_station(spark, data_dir(name), fraction, 7)
    b = readings.sample_readings_per_station(spark, data_dir(name), fraction, 7)
    def keys(df):
        return sorted((r["location_id"], r["timestamp"]) for r in df.collect())

    assert keys(a) == keys(b)
    per = collections.Counter(loc for loc, _ in _distinct_readings(spark, name))
    kept = collections.Counter(r["location_id"] for r in a.collect())
    for loc, n in per.items():
        mu = n * fraction
        assert abs(kept.get(loc, 0) - mu) <= 3 * math.sqrt(mu * (1 - fraction)) + 1


def test_hourly_wind_vector(spark):
    name = "odd"
    groups = collections.defaultdict(list)
    for (loc, ts), r in _distinct_readings(spark, name).items():
        if _usable(r["dd_10"]) and _usable(r["ff_10m_10"]):
            groups[(ts.replace(minute=0, second=0, microsecond=0, tzinfo=None), loc)].append((r["dd_10"], r["ff_10m_10"]))
    got = {(r["hour_bucket"], r["location_id"]): r for r in readings.hourly_wind_vector(spark, data_dir(name)).collect()}
    assert set(got) == set(groups)
    for key, obs in groups.items():
        u = sum(f * math.sin(math.radians(d)) for d, f in obs) / len(obs)
        v = sum(f * math.cos(math.radians(d)) for d, f in obs) / len(obs)
        speed = math.hypot(u, v)
        g = got[key]
        assert g["n_readings"] == len(obs)
        assert same_float(g["vector_speed"], speed, 1e-7) or speed < 1e-9
        if speed > 1e-6:
            want = math.degrees(math.atan2(u, v)) % 360.0
            diff = abs((g["vector_direction"] - want + 180) % 360 - 180)
            assert diff < 1e-6


def test_gap_interpolation(spark):
    name = "sf0.01"
    slot = 600
    series = collections.defaultdict(dict)
    for (loc, ts), r in _distinct_readings(spark, name).items():
        e = int(ts.timestamp())
        if e % slot == 0:
            series[loc][e // slot] = r
    want = {}
    for loc, rows in series.items():
        slots = sorted(rows)
        for a, b in zip(slots, slots[1:]):
            gap = b - a
            if 1 < gap <= 4:
                for k in range(1, gap):
                    frac = k / gap
                    vals = {}
                    for p in PARAMS:
                        va, vb = rows[a][p], rows[b][p]
                        if va is None or vb is None:
                            vals[p] = None
                        elif p == "dd_10":
                            d = (vb - va + 540.0) % 360.0 - 180.0
                            d = 180.0 if d == -180.0 else d
                            vals[p] = (va + d * frac) % 360.0
                        else:
                            vals[p] = va + (vb - va) * frac
                    want[(dt.datetime.fromtimestamp((a + k) * slot, UTC).replace(tzinfo=None), loc)] = vals
    got = {(r["timestamp"], r["location_id"]): r for r in readings.gap_interpolation(spark, data_dir(name)).collect()}
    assert set(got) == set(want)
    for key, vals in want.items():
        for p, v in vals.items():
            assert same_float(got[key][p], v, 1e-9), (key, p, got[key][p], v)


def _docs(spark, name):
    seen = {}
    for r in tables.api_responses(spark, data_dir(name)).collect():
        seen.setdefault(r["doc_seq"], r)
    return seen


def _accepted(spark, name):
    out = []
    for seq, r in sorted(_docs(spark, name).items()):
        reason, doc = check(r["status"], r["body"])
        if reason is None:
            x = first_number(path(doc, "domain", "axes", "x", "values"))
            y = first_number(path(doc, "domain", "axes", "y", "values"))
            out.append((seq, r, doc, (x, y)))
    return out


def test_wind_speed_forecast_beats_a_flat_mean_on_held_out_hours(spark):
    from stationseries.operators import forecast, rollup

    name = "sf0.1"
    r = tables.ten_minute_readings(spark, data_dir(name))
    history = forecast.hourly_speed_history(r)
    cutoff = dt.datetime(2024, 10, 25, tzinfo=UTC)
    fc = forecast.wind_speed_forecast(history, 6, as_of=cutoff)
    actual = rollup.hourly_averages(r).select("hour_bucket", "location_id", "ff_10m_10")
    joined = fc.join(actual, (fc.forecast_hour == actual.hour_bucket) & (fc.location_id == actual.location_id)).collect()
    assert joined
    means = {row["location_id"]: row["m"] for row in history.where(history.hour_bucket < cutoff).groupBy("location_id").agg({"speed": "avg"}).withColumnRenamed("avg(speed)", "m").collect()}
    model = np.mean([abs(j["forecast_speed"] - j["ff_10m_10"]) for j in joined])
    flat = np.mean([abs(means[j["location_id"]] - j["ff_10m_10"]) for j in joined])
    assert model <= flat * 1.05


def test_gap_imputation_beats_station_mean_on_held_out_slots(spark, tmp_path):
    from pyspark.sql import functions as F

    from stationseries.operators import forecast

    name = "sf0.1"
    r = tables.ten_minute_readings(spark, data_dir(name)).dropDuplicates(["location_id", "timestamp"])
    # Hold out every 37th on-grid reading to make gaps with known answers.
    held = r.where((F.unix_timestamp("timestamp") % 600 == 0) & ((F.unix_timestamp("timestamp") / 600) % 37 == 0))
    train = r.join(held.select("location_id", "timestamp"), ["location_id", "timestamp"], "left_anti")
    imputed = forecast.impute_gaps(train, tables.station_locations(spark, data_dir(name)), max_gap=3)
    pairs = imputed.alias("i").join(held.alias("h"), ["location_id", "timestamp"]).select(
        "location_id", F.col("i.t_dryb_10").alias("guess"), F.col("h.t_dryb_10").alias("truth")
    ).where(F.col("truth").isNotNull() & ~F.isnan("truth") & F.col("guess").isNotNull()).collect()
    assert pairs
    means = {row["location_id"]: row["m"] for row in train.where(~F.isnan("t_dryb_10")).groupBy("location_id").agg(F.avg("t_dryb_10").alias("m")).collect()}
    model = np.mean([abs(p["guess"] - p["truth"]) for p in pairs])
    flat = np.mean([abs(means[p["location_id"]] - p["truth"]) for p in pairs])
    assert model < flat


def test_long_gaps_and_unusable_cells_are_imputed(spark):
    from pyspark.sql import functions as F

    from stationseries import schema
    from stationseries.operators import forecast

    # Made-up readings: a day of values, three days without any, another day; one has a null and a NaN cell.
    start = dt.datetime(2024, 10, 1, tzinfo=UTC)
    slots = [*range(144), *range(4 * 144, 5 * 144)]
    rows = spark.createDataFrame([(1, start + dt.timedelta(minutes=10 * s), s) for s in slots], "location_id int, timestamp timestamp, s int")
    value = {p: F.lit(5.0) for p in schema.PARAMS}
    value["t_dryb_10"] = F.when(F.col("s") != 7, 5.0)
    value["ff_10m_10"] = F.when(F.col("s") == 7, float("nan")).otherwise(5.0)
    value["dd_10"] = F.when(F.col("s") == 7, 9.0).otherwise(5.0)
    readings = rows.select("location_id", "timestamp", *(c.alias(p) for p, c in value.items()))
    stations = spark.createDataFrame([(1, 5.0, 52.0)], "id int, x_coordinate double, y_coordinate double")
    got = {(r["timestamp"].replace(tzinfo=UTC) - start) // dt.timedelta(minutes=10): r for r in forecast.impute_gaps(readings, stations).collect()}
    assert sorted(got) == [7, *range(144, 4 * 144)]
    assert all(r[p] == pytest.approx(9.0 if (s, p) == (7, "dd_10") else 5.0, abs=0.5) for s, r in got.items() for p in schema.PARAMS)
