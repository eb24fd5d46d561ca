"""Station bookkeeping and fetch planning, against brute-force versions."""

import collections
import datetime as dt

from stationseries.jobs import store as store_jobs
from stationseries.operators import spatial
from stationseries.sources import tables
from tests.conftest import data_dir
from tests.rules import check, first_number, path

UTC = dt.timezone.utc


def _accepted(spark, name):
    seen = {}
    for r in tables.api_responses(spark, data_dir(name)).collect():
        seen.setdefault(r["doc_seq"], r)
    out = []
    for seq in sorted(seen):
        r = seen[seq]
        reason, doc = check(r["status"], r["body"])
        if reason is None:
            xy = (first_number(path(doc, "domain", "axes", "x", "values")), first_number(path(doc, "domain", "axes", "y", "values")))
            out.append((seq, r, doc["inspiregloss:Identifier"], xy))
    return out


def test_upsert_locations_keeps_stored_rows(spark):
    name = "sf0.01"
    stored = {tuple(r) for r in tables.station_locations(spark, data_dir(name)).collect()}
    after = {tuple(r) for r in store_jobs.upsert_locations(spark, data_dir(name)).collect()}
    assert stored <= after
    new = after - stored
    top = max(r[0] for r in stored)
    assert sorted(r[0] for r in new) == list(range(top + 1, top + 1 + len(new)))
    assert all(r[2] is None for r in new)
    assert len({(r[3], r[4]) for r in after}) == len(after)


def test_distances_across_the_date_line_and_at_the_poles(spark):
    points = {1: (179.99, 10.0), 2: (-179.99, 10.0), 3: (179.8, 10.0), 4: (0.0, 89.99), 5: (180.0, 89.99), 6: (90.0, -89.99), 7: (-90.0, -89.99), 8: (5.0, 50.0)}
    df = spark.createDataFrame([(i, *p) for i, p in points.items()], "id long, x double, y double")
    near = {r["id"]: r["nearest_id"] for r in spatial.nearest_station(df).collect()}
    assert near == {1: 2, 2: 1, 3: 1, 4: 5, 5: 4, 6: 7, 7: 6, 8: 4}
    linked = {(r["id_a"], r["id_b"]) for r in spatial.pairs_within(df, 5.0).collect()}
    assert linked == {(1, 2), (2, 1), (4, 5), (5, 4), (6, 7), (7, 6)}
