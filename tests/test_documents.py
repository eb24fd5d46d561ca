"""Document checks, unnesting and first-wins choice against the brute-force rules."""

import datetime as dt
import json
from pathlib import Path

import pytest
from stationseries.schema import API_RESPONSES
from stationseries.session import work_root
from stationseries.sources import tables
from tests.conftest import data_dir
from tests.rules import PARAMS, path


def _responses(spark, name):
    rows = tables.api_responses(spark, data_dir(name)).collect()
    seen = {}
    for r in rows:
        seen.setdefault(r["doc_seq"], r)
    return seen


def test_checked_documents_pick_up_files_landed_later(spark, tmp_path):
    from pyspark.sql import functions as F

    from stationseries.plans.imports import checked_documents

    responses = tables.api_responses(spark, data_dir("sf0.01"))
    middle = responses.approxQuantile("doc_seq", [0.5], 0.0)[0]
    folder = tmp_path / "tables"
    target = str(folder / "api_responses.parquet")
    responses.where(F.col("doc_seq") <= middle).coalesce(1).write.parquet(target)
    first = checked_documents(spark, str(folder)).count()
    # A second file lands, repeating one earlier document as a copy.
    later = responses.where((F.col("doc_seq") > middle) | (F.col("doc_seq") == F.lit(middle)))
    later.coalesce(1).write.mode("append").parquet(target)
    again = checked_documents(spark, str(folder))
    assert again.count() == responses.select("doc_seq").distinct().count()
    assert again.select("doc_seq").distinct().count() == again.count()
    assert first < again.count()


def _builds(spark):
    root = work_root(spark).removeprefix("file:")
    return set(Path(root).glob("checked-*/attempt-*"))


def test_rows_added_to_the_same_files_are_seen(spark, tmp_path):
    """Rewriting a table's only file with more rows reaches both kinds of reused builds."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from stationseries.plans.imports import checked_documents, open_imported

    for t in ("api_responses", "ten_minute_readings", "station_locations", "hourly_rollup"):
        pq.write_table(pq.read_table(f"{data_dir('sf0.001')}/{t}.parquet"), tmp_path / f"{t}.parquet")
    documents_before = checked_documents(spark, str(tmp_path)).count()
    readings_before = open_imported(spark, str(tmp_path)).readings().count()
    for t, key in (("api_responses", "doc_seq"), ("ten_minute_readings", "location_id")):
        rows = pq.read_table(tmp_path / f"{t}.parquet")
        one = rows.slice(0, 1)
        one = one.set_column(one.column_names.index(key), key, pa.array([10**9], pa.int64()))
        pq.write_table(pa.concat_tables([rows, one]), tmp_path / f"{t}.parquet")
    assert checked_documents(spark, str(tmp_path)).count() == documents_before + 1
    assert open_imported(spark, str(tmp_path)).readings().count() == readings_before + 1
