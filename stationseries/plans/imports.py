"""Start stores from a folder of exported tables.

``open_imported`` keeps one import per tables folder below the work root and
brings it up to date from changed files; ``fresh_store`` starts a private
store from it for a job that writes.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseries.functions.time import utc_day
from stationseries.plans.daytable import DayTable, day_list
from stationseries.plans.store import Store
from stationseries.schema import READING_KEY
from stationseries.session import new_work_dir, read_or_empty, work_root
from stationseries.sources import tables

# Bumped whenever the import layout changes, so older imports are not reused.
IMPORT_LAYOUT = "6"


def _code_digest(*modules) -> str:
    """Digest of the source files that decide a cached table's contents.

    A snapshot made by other code is never reused: changing the decoding
    rules or the store layout changes the cache key.
    """
    h = hashlib.sha1()
    for m in modules:
        h.update(Path(m.__file__).read_bytes())
    return h.hexdigest()[:12]


def _store_code() -> str:
    import sys

    from stationseries.plans import daytable
    from stationseries.plans import store as store_module

    return _code_digest(store_module, daytable, sys.modules[__name__])


def _checks_code() -> str:
    from stationseries.functions import time as time_module
    from stationseries.functions import values as values_module
    import sys

    from stationseries.operators import coverage

    return _code_digest(coverage, values_module, time_module, sys.modules[__name__])


def source_files(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """``path, length, modified`` of every file of the named tables.

    Lists files only; their contents are not read.
    """
    found = spark.read.format("binaryFile").load([tables.table_path(tables_dir, n) for n in names])
    return found.select("path", "length", F.unix_micros("modificationTime").alias("modified"))


def _completed(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest finished build below ``base``, if any.

    Builds go to ``base/attempt-<id>/`` and write ``done/`` (holding their
    finish time) last, so an attempt cut short by a failure is never picked.
    """
    try:
        marks = spark.read.text(f"{base}/attempt-*/done").select(F.input_file_name().alias("file"), "value")
        newest = marks.orderBy(F.col("value").desc(), F.col("file").desc()).first()
    except AnalysisException:
        return None
    if newest is None:
        return None
    return newest["file"].split("/done/")[0]


def _mark_done(spark: SparkSession, attempt: str) -> None:
    finished = dt.datetime.now(dt.timezone.utc).isoformat()
    spark.createDataFrame([(finished,)], "value string").coalesce(1).write.text(f"{attempt}/done")


def _same_form(path) -> Column:
    """File names as both listings and scans give them, with one slash after the scheme."""
    return F.regexp_replace(path, r"^(\w+:)/+", "$1/")


def source_days(files: DataFrame, table: DayTable) -> DataFrame:
    """The ``files`` with each UTC ``day`` that they hold rows of; a file without rows has a null day."""
    names = [r["path"] for r in files.select("path").collect()]
    if not names:
        return files.withColumn("day", F.lit(None).cast("date"))
    rows = files.sparkSession.read.schema(table.schema).parquet(*names)
    held = rows.select(_same_form("_metadata.file_path").alias("file"), utc_day(table.time_col).alias("day")).distinct()
    return files.join(held, _same_form("path") == F.col("file"), "left").select(*files.columns, "day")


def follow_source(spark: SparkSession, tables_dir: str, name: str, table: DayTable, distinct_key: Iterable[str] = ()) -> list[dt.date]:
    """Bring ``table`` in line with the files of a source table; returns the days written.

    Beside the table lies a map from source files to the days made from them.
    If files were added, changed or removed, the days that they hold or held
    are read again, from the files that hold them, and written; all other
    days are inherited.
    """
    record, current = f"{table.root}/sources", source_files(spark, tables_dir, name)
    imports = read_or_empty(spark, record, "path string, length long, modified long, day date, number int")
    number = imports.agg(F.max("number")).first()[0] or 0
    known = imports.where(F.col("number") == number).drop("number")
    # Checkpointed, as they are used several times and tell what the files held when they were read.
    added = source_days(current.join(known, current.columns, "left_anti"), table).checkpoint()
    gone = known.join(current, current.columns, "left_anti").checkpoint()
    if number and added.isEmpty() and gone.isEmpty():
        return []
    made_from = known.join(current, current.columns, "left_semi").unionByName(added).distinct().checkpoint()
    days = day_list(added.unionByName(gone))
    names = [r["path"] for r in made_from.where(F.col("day").isin(days)).select("path").distinct().collect()]
    rows = spark.read.schema(table.schema).parquet(*names) if names else spark.createDataFrame([], table.schema)
    table.replace(rows.where(utc_day(table.time_col).isin(days)), days, distinct_key)
    made_from.withColumn("number", F.lit(number + 1)).write.mode("append").parquet(record)
    return days


def fresh_store(spark: SparkSession, tables_dir: str, label: str, hourly: bool = True) -> Store:
    """A new, writable store holding the tables of ``tables_dir``.

    It starts from a shared import in which each reading key is stored once:
    readings and rollup are inherited, not copied.
    """
    base = open_imported(spark, tables_dir, distinct=True)
    return Store.clone(spark, new_work_dir(spark, label), base, hourly=hourly)


def open_imported(spark: SparkSession, tables_dir: str, distinct: bool = False, readings: bool = True) -> Store:
    """A shared, day-partitioned import of ``tables_dir`` for read-only use.

    The tables are copied exactly as stored, copies included, or with each
    reading key once when ``distinct``; stations are read where they are.
    The import is kept below the work root and follows its source files: a
    changed file costs its own days.  ``readings=False`` brings only the
    rollup up to date.
    """
    kind = "distinct" if distinct else "exact"
    key = f"{IMPORT_LAYOUT}:{_store_code()}:{kind}:{tables_dir.rstrip('/')}"
    root = f"{work_root(spark)}/imported-{hashlib.sha1(key.encode()).hexdigest()[:16]}"
    store = Store(spark, root, locations_path=tables.table_path(tables_dir, "station_locations"))
    if readings:
        follow_source(spark, tables_dir, "ten_minute_readings", store.reading_days, READING_KEY if distinct else ())
    follow_source(spark, tables_dir, "hourly_rollup", store.hourly_days)
    return store


def checked_documents(spark: SparkSession, tables_dir: str, refresh: bool = False, keep: bool = True):
    """The landed responses of ``tables_dir`` decoded and checked once, then reused.

    One row per ``doc_seq``: request metadata, every check column, the
    verdict and the typed arrays.  Decoding JSON is the costly step of every
    document query, so it is done once and persisted below the work root.
    The build records the response files it read, with their sizes and
    times.  Files that land later are decoded on their own and their new
    ``doc_seq`` values appended; a file that changed or disappeared triggers
    a rebuild, as does ``refresh=True``.  One writer at a time.

    Writing and reading the arrays costs about as much as decoding them.
    ``keep=False`` suits a query that needs the documents once: without a
    build to follow, it decodes them as it goes and stores nothing.
    """
    from stationseries.operators import coverage

    key = f"{IMPORT_LAYOUT}:{_checks_code()}:checked:{tables_dir.rstrip('/')}"
    base = f"{work_root(spark)}/checked-{hashlib.sha1(key.encode()).hexdigest()[:16]}"
    responses = tables.api_responses(spark, tables_dir)
    current = source_files(spark, tables_dir, "api_responses")
    done = None if refresh else _completed(spark, base)
    if done is not None:
        recorded = spark.read.parquet(f"{done}/files")
        if not recorded.join(current, current.columns, "left_anti").isEmpty():
            done = None
        else:
            # Checkpointed, as the rows are recorded after their files were read.
            added = current.join(recorded, current.columns, "left_anti").checkpoint()
            # The reader takes names, so the newly landed ones come to the driver.
            names = [r["path"] for r in added.select("path").collect()]
            if names:
                landed = spark.read.schema(responses.schema).parquet(*names)
                known = spark.read.parquet(f"{done}/data").select("doc_seq")
                fresh = coverage.validated_documents(landed).join(known, "doc_seq", "left_anti")
                fresh.write.mode("append").parquet(f"{done}/data")
                added.write.mode("append").parquet(f"{done}/files")
    if done is None and not keep:
        return coverage.validated_documents(responses)
    if done is None:
        attempt = f"{base}/attempt-{uuid.uuid4().hex}"
        # Listed before the documents are read: a file that changes meanwhile is then seen as changed.
        current.write.parquet(f"{attempt}/files")
        docs = coverage.validated_documents(responses)
        docs.write.parquet(f"{attempt}/data")
        _mark_done(spark, attempt)
        done = attempt
    return spark.read.parquet(f"{done}/data")
