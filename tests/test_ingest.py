"""Loading documents into a store, against a brute-force statement of the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationseries.jobs import store as store_jobs
from stationseries.sources import tables
from tests.conftest import data_dir
from tests.rules import PARAMS, as_float, as_instant, check, first_number, path

NOW = dt.datetime(2025, 2, 16, tzinfo=dt.timezone.utc)


def expected_load(spark, name):
    """(new stations {(x, y): (id, knmi_id)}, new readings {(ts, id): (doc_seq, pos, values)})."""
    responses = {}
    for r in tables.api_responses(spark, data_dir(name)).collect():
        responses.setdefault(r["doc_seq"], r)
    stations = {(r["x_coordinate"], r["y_coordinate"]): r["id"] for r in tables.station_locations(spark, data_dir(name)).collect()}
    top = max(stations.values())
    accepted = []
    for seq in sorted(responses):
        reason, doc = check(responses[seq]["status"], responses[seq]["body"])
        if reason is None:
            accepted.append((seq, doc))
    new = {}
    for seq, doc in accepted:
        xy = (first_number(path(doc, "domain", "axes", "x", "values")), first_number(path(doc, "domain", "axes", "y", "values")))
        if xy not in stations and xy not in new:
            top += 1
            new[xy] = (top, doc["inspiregloss:Identifier"])
    ids = dict(stations)
    ids.update({xy: v[0] for xy, v in new.items()})
    stored = {(r["timestamp"].astimezone(dt.timezone.utc), r["location_id"]) for r in tables.ten_minute_readings(spark, data_dir(name)).collect()}
    readings = {}
    for seq, doc in accepted:
        xy = (first_number(path(doc, "domain", "axes", "x", "values")), first_number(path(doc, "domain", "axes", "y", "values")))
        for pos, raw in enumerate(path(doc, "domain", "axes", "t", "values")):
            key = (as_instant(raw), ids[xy])
            if key in stored or key in readings:
                continue
            readings[key] = (seq, pos, [as_float(path(doc, "ranges", p, "values")[pos]) for p in PARAMS])
    return new, readings


def test_ingest_result_keeps_stored_rows_once(spark):
    name = "odd"
    out = store_jobs.ingest_documents(spark, data_dir(name))
    stored = tables.ten_minute_readings(spark, data_dir(name)).dropDuplicates()
    assert out.groupBy("timestamp", "location_id").count().where("count > 1").count() == 0
    old = out.join(stored.select("timestamp", "location_id"), ["timestamp", "location_id"], "left_semi")
    assert old.count() == stored.count()
    unknown = out.where(F.col("x_coordinate").isNull())
    ids = tables.station_locations(spark, data_dir(name)).select(F.col("id").alias("location_id"))
    assert unknown.join(ids, "location_id", "left_semi").count() == 0


def test_insert_new_readings_equals_what_a_load_appends(spark):
    name = "odd"
    _, new_readings = expected_load(spark, name)
    got = store_jobs.insert_new_readings(spark, data_dir(name), now="2025-02-16T00:00:00Z").collect()
    assert {(r["timestamp"].astimezone(dt.timezone.utc), r["location_id"]): (r["doc_seq"], r["pos"]) for r in got} == {
        k: (v[0], v[1]) for k, v in new_readings.items()
    }


def test_station_table_is_written_by_several_tasks(spark, tmp_path):
    from pathlib import Path

    from pyspark.sql import functions as F

    from stationseries import schema
    from stationseries.plans.store import Store

    # Made-up stations.
    row = [F.col("id").cast(f.dataType).alias(f.name) if f.name == "id" else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.STATION_LOCATIONS.fields]
    stations = spark.range(0, 400, 1, 4).select(*row)
    store = Store.create(spark, str(tmp_path / "a"), stations)
    written = lambda path: len(list(Path(path).glob("part-*")))
    assert written(store.locations_path) == 4 and store.locations().count() == 400
    store.append_locations(stations)
    assert written(store.locations_path) == 8 and store.locations().count() == 800
