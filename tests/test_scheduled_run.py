"""Fetching, landing, loading and refreshing as one run; rejects and second chances."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stationseries import schema as S
from stationseries.jobs import store as store_jobs
from stationseries.operators import rollup
from stationseries.plans.store import Store
from stationseries.session import new_work_dir
from stationseries.sources import tables
from tests.conftest import data_dir

NOW = "2025-02-16T00:00:00Z"
TIMES = ["2024-11-01T10:00:00Z", "2024-11-01T10:10:00Z"]


def body(x=5.0, **changes):
    """A made-up response of one station; ``changes`` replace the cells of measures or the identifier."""
    ranges = {p: {"values": changes.get(p, [1.0, 2.0])} for p in S.PARAMS}
    document = {"domain": {"axes": {"t": {"values": changes.get("t", TIMES)}, "x": {"values": [x]}, "y": {"values": [52.0]}}}, "ranges": ranges}
    if changes.get("identifier", "06260") != "absent":
        document["inspiregloss:Identifier"] = changes.get("identifier", "06260")
    return json.dumps(document)


@pytest.fixture
def store(spark):
    stations = spark.createDataFrame([(7, "06260", None, 5.0, 52.0)], S.STATION_LOCATIONS)
    return Store.create(spark, new_work_dir(spark, "run"), stations)


def plan(spark, *rows):
    return spark.createDataFrame([(i, *row, "https://api.example/" + row[0]) for i, row in enumerate(rows)], "target_id long, knmi_id string, datetime string, url string")


def test_scrape_to_hourly_leaves_a_current_rollup(spark):
    out = store_jobs.scrape_to_hourly(spark, data_dir("odd"))
    assert out.groupBy("hour_bucket", "location_id").count().where("count > 1").isEmpty()
    stored = rollup.hourly_counts(tables.ten_minute_readings(spark, data_dir("odd")))
    both = stored.join(out, ["hour_bucket", "location_id"], "left")
    assert both.where("n_readings is null or n_readings < current_n").isEmpty()
    assert out.count() >= stored.count()


def test_rejects_are_stored_once(spark):
    rejects = store_jobs.rejected_documents(spark, data_dir("sf0.001")).collect()
    verdicts = {r["doc_seq"]: r["reason"] for r in store_jobs.checked_documents(spark, data_dir("sf0.001")).where("not accepted").collect()}
    assert {r["doc_seq"]: r["reason"] for r in rejects} == verdicts and len(rejects) == len(verdicts) > 0
    assert {r["rejected_at"].astimezone(dt.timezone.utc) for r in rejects} == {dt.datetime(2025, 2, 16, tzinfo=dt.timezone.utc)}


def test_salvage_adds_to_what_a_load_stores(spark):
    out = store_jobs.salvage_rejected_documents(spark, data_dir("odd"))
    assert out.groupBy("timestamp", "location_id").count().where("count > 1").isEmpty()
    accepted = store_jobs.checked_documents(spark, data_dir("odd")).where("accepted").select("doc_seq")
    assert not out.isEmpty() and out.join(accepted, "doc_seq").isEmpty() and out.where(F.col("x_coordinate").isNull()).isEmpty()
