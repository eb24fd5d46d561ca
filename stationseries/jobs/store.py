"""Queries that load, scan and refresh the day-partitioned store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseries.operators import rollup
from stationseries.plans import ingest, refresh, scrape
from stationseries.plans.imports import checked_documents, fresh_store, open_imported
from stationseries.plans.daytable import write_days
from stationseries.plans.store import as_instant
from stationseries.schema import HOURLY_COLUMNS, PARAMS, READING_COLUMNS
from stationseries.session import new_work_dir
from stationseries.sources import requests, tables

DEFAULT_NOW = "2025-02-16T00:00:00Z"


def ingest_documents(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Load every landed document; return the readings table after the load."""
    store = fresh_store(spark, tables_dir, "ingest", hourly=False)
    ingest.load(store, None, now=now, checked=checked_documents(spark, tables_dir))
    return ingest.readings_with_coordinates(store)


def ingest_documents_all_or_nothing(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Load only when no document is rejected; otherwise raise and write nothing."""
    store = fresh_store(spark, tables_dir, "ingest-strict", hourly=False)
    ingest.load(store, None, now=now, on_reject="fail", checked=checked_documents(spark, tables_dir))
    return ingest.readings_with_coordinates(store)


def upsert_locations(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """The station table after adding the stations of accepted documents."""
    store = fresh_store(spark, tables_dir, "upsert", hourly=False)
    ingest.load(store, None, now=now, checked=checked_documents(spark, tables_dir))
    return store.locations()


def insert_new_readings(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Readings of accepted documents not yet stored, with the winning doc_seq and pos."""
    store = open_imported(spark, tables_dir, distinct=True)
    _, fresh = ingest.plan_load(store, checked_documents(spark, tables_dir), now=now)
    return fresh.select(*READING_COLUMNS, "doc_seq", "pos")


def hourly_averages_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means of all stored readings, written partitioned by UTC day."""
    hourly = rollup.hourly_averages(tables.ten_minute_readings(spark, tables_dir))
    path = new_work_dir(spark, "hourly")
    write_days(hourly, path, "hour_bucket")
    return spark.read.parquet(path).select(*HOURLY_COLUMNS)


def refresh_hourly_range(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2024-10-01T00:00:00Z",
    end: str = "2024-10-19T00:00:00Z",
) -> DataFrame:
    """The rollup after recomputing the whole hours inside ``[start, end)``; other buckets unchanged."""
    store = fresh_store(spark, tables_dir, "refresh-range")
    refresh.refresh_range(store, start, end)
    return store.hourly()


def refresh_hourly_policy(spark: SparkSession, tables_dir: str, now: str = "2024-11-10T06:20:00Z") -> DataFrame:
    """The rollup after the scheduled refresh of the window from one month to twelve hours before ``now``."""
    store = fresh_store(spark, tables_dir, "refresh-policy")
    refresh.refresh_policy(store, now)
    return store.hourly()


def refresh_hourly_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup after recomputing only the buckets whose reading count changed."""
    store = fresh_store(spark, tables_dir, "refresh-changed")
    refresh.refresh_changed(store)
    return store.hourly()


def scan_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rollup as last refreshed, without ``n_readings``."""
    return tables.hourly_rollup(spark, tables_dir).select("hour_bucket", "location_id", *PARAMS)


def preview_readings(spark: SparkSession, tables_dir: str, n: int = 25) -> DataFrame:
    """Any ``n`` stored readings (a limit is the feature here)."""
    return tables.ten_minute_readings(spark, tables_dir).limit(n)


def scan_readings_range(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2024-10-10T00:00:00Z",
    end: str = "2024-10-12T00:00:00Z",
) -> DataFrame:
    """Stored readings in ``[start, end)``, reading only the days in range."""
    return open_imported(spark, tables_dir).readings(start, end)


def lookup_station_hours(
    spark: SparkSession,
    tables_dir: str,
    location_id: int = 1,
    start: str = "2024-10-05T00:00:00Z",
    end: str = "2024-10-08T00:00:00Z",
) -> DataFrame:
    """One station's stored hourly rows in ``[start, end)``."""
    return open_imported(spark, tables_dir, readings=False).hourly(location_id, start, end)


def compact_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite readings as sorted day partitions without exact copies."""
    store = fresh_store(spark, tables_dir, "compact", hourly=False)
    store.replace_readings(store.readings().dropDuplicates())
    return store.readings()


def readings_as_of(spark: SparkSession, tables_dir: str, cutoff: str = "2024-10-20T00:00:00Z") -> DataFrame:
    """Distinct readings loaded at or before ``cutoff``."""
    r = tables.ten_minute_readings(spark, tables_dir)
    return r.where(F.col("inserted_at") <= F.lit(as_instant(cutoff))).dropDuplicates(["location_id", "timestamp"])


def refresh_policy_schedule(
    spark: SparkSession,
    tables_dir: str,
    first_run: str = "2024-11-05T00:00:00Z",
    last_run: str = "2024-11-25T00:00:00Z",
) -> DataFrame:
    """The rollup after the scheduled refresh has run every 10 minutes over a span of load times."""
    store = fresh_store(spark, tables_dir, "refresh-schedule")
    refresh.refresh_schedule(store, first_run, last_run)
    return store.hourly()


def scrape_to_hourly(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """The rollup after a whole scheduled run; landed responses stand in for the API."""
    store = fresh_store(spark, tables_dir, "scrape")
    plan = requests.request_plan(tables.scrape_targets(spark, tables_dir))
    asked = requests.with_landed_answers(plan, tables.api_responses(spark, tables_dir))
    scrape.run(store, asked, requests.landed_transport, now=now)
    return ingest.with_coordinates(store, store.hourly()).select("hour_bucket", "location_id", "x_coordinate", "y_coordinate", *PARAMS, "n_readings")


def rejected_documents(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """The rejects that are stored after loading all documents twice."""
    store, checked = fresh_store(spark, tables_dir, "rejects", hourly=False), checked_documents(spark, tables_dir)
    for load_time in (as_instant(now), as_instant(now) + dt.timedelta(hours=1)):
        ingest.load(store, None, now=load_time, checked=checked)
    return store.rejects()


def salvage_rejected_documents(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Readings recovered from documents that failed only for bad cells or want of an identifier."""
    store, checked = fresh_store(spark, tables_dir, "salvage", hourly=False), checked_documents(spark, tables_dir)
    ingest.load(store, None, now=now, checked=checked)
    added = ingest.salvage(store, checked, now=now).new_readings
    return ingest.with_coordinates(store, added).select("timestamp", "location_id", "x_coordinate", "y_coordinate", *PARAMS, "doc_seq", "pos")
