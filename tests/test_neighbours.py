"""Values of neighbouring stations in a dense network, against brute force."""

import datetime as dt
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationseries.operators import forecast, spatial

START = dt.datetime(2024, 10, 20, tzinfo=dt.timezone.utc)


def distance_km(a, b):
    (x1, y1), (x2, y2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.fixture(scope="module")
def network():
    """Made-up stations: many close together, and some across the date line."""
    rng = np.random.default_rng(3)
    near = [(float(x), float(y)) for x, y in zip(rng.uniform(4, 6.5, 150), rng.uniform(51, 53, 150))]
    return dict(enumerate([*near, near[0], (179.95, 10.0), (-179.95, 10.0), (179.9, 10.1), (-179.9, 9.9)]))


def table(spark, network):
    return spark.createDataFrame([(i, *p) for i, p in network.items()], "id long, x_coordinate double, y_coordinate double")


def test_values_go_to_few_areas_however_dense_the_network(spark, network):
    found = spatial.areas(table(spark, network), 25.0).collect()
    assert len(found) < 4 * len(network)
    home = {r["location_id"]: r["area"] for r in found if r["inside"]}
    held = {(r["location_id"], r["area"]) for r in found}
    assert len(home) == len(network)
    assert all((b, home[a]) in held for a, p in network.items() for b, q in network.items() if distance_km(p, q) <= 25)


def test_medians_of_neighbours(spark, network):
    rng = np.random.default_rng(5)
    values = {(h, i): float(rng.integers(0, 60)) / 4 for h in (0, 5, 30) for i in network if rng.random() < 0.7}
    rows = spark.createDataFrame([(START + dt.timedelta(hours=h), i, v) for (h, i), v in values.items()], "hour_bucket timestamp, location_id long, value double")
    expected = {}
    for (h, i), v in values.items():
        others = [values[h, j] for j, q in network.items() if j != i and (h, j) in values and distance_km(network[i], q) <= 25]
        if len(others) >= 3 and abs(v - statistics.median(others)) > 2:
            expected[h, i] = (v, statistics.median(others), len(others))
    found = spatial.neighbour_outliers(rows, table(spark, network), 25.0, 2.0).collect()
    hour = lambda r: round((r["hour_bucket"].timestamp() - START.timestamp()) / 3600)
    assert expected and {(hour(r), r["location_id"]): tuple(r)[2:] for r in found} == expected


def test_gaps_take_the_mean_anomaly_of_neighbours(spark, network):
    # Station 0 misses the slots of one hour; station 999 has no position.
    series = {(i, s): 10.0 + i % 7 + (s * (i + 3)) % 5 for i in [*network, 999] for s in range(12) if not (i in (0, 999) and 3 <= s < 6)}
    measures = ", ".join(f"{p} double" for p in forecast.PARAMS)
    rows = [(START + dt.timedelta(minutes=10 * s), i, *[v] * len(forecast.PARAMS), START) for (i, s), v in series.items()]
    readings = spark.createDataFrame(rows, f"timestamp timestamp, location_id long, {measures}, inserted_at timestamp")
    found = forecast.impute_gaps(readings, table(spark, network)).withColumn("slot", (F.minute("timestamp") / 10).cast("int")).collect()
    normal = lambda i: statistics.mean(v for (j, s), v in series.items() if j == i and s < 6)
    others = [i for i, p in network.items() if i and distance_km(p, network[0]) <= 50]
    assert len(found) == 6
    for r in found:
        apart = statistics.mean(series[i, r["slot"]] - normal(i) for i in others) if r["location_id"] == 0 else 0
        assert r["t_dryb_10"] == pytest.approx(normal(r["location_id"]) + apart)
        assert (r["n_neighbours"], r["method"]) == ((len(others), "neighbours") if r["location_id"] == 0 else (0, "climatology"))
