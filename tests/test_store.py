"""Days that are inherited, changes that are followed, and imports by changed file."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationseries.jobs import store as store_jobs
from stationseries.operators import rollup
from stationseries.plans import refresh
from stationseries.plans.imports import follow_source, fresh_store
from stationseries.plans.store import Store
from stationseries.schema import PARAMS, READING_COLUMNS, TEN_MINUTE_READINGS
from stationseries.session import new_work_dir
from stationseries.sources import tables
from tests.conftest import data_dir


def made_up(spark, *rows):
    """Readings with all measures alike."""
    at = lambda text: dt.datetime.fromisoformat(f"{text}+00:00")
    return spark.createDataFrame([(at(t), station, *[value] * len(PARAMS), at("2025-01-01T00:00")) for t, station, value in rows], TEN_MINUTE_READINGS)


def files_read(df):
    """Days of the partitions that a plan reads."""
    return sorted({path.split("/day=")[1].split("/")[0] for path in df.inputFiles() if "/day=" in path})


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def store(spark):
    readings = made_up(spark, ("2024-10-01T10:00", 1, 1.0), ("2024-10-02T10:00", 1, 2.0), ("2024-10-03T10:00", 2, 3.0))
    return Store.create(spark, new_work_dir(spark, "days"), tables.station_locations(spark, data_dir("odd")), readings)


def test_refresh_reads_and_writes_only_days_written_since(spark, store, monkeypatch):
    assert refresh.refresh_changed(store) == 3
    before = store.hourly_days.folders()
    store.append_readings(made_up(spark, ("2024-10-02T10:10", 1, 4.0), ("2024-10-05T00:00", 1, 5.0)))
    looked_at = []
    monkeypatch.setattr(refresh.rollup, "changed_buckets", lambda stored, readings, real=rollup.changed_buckets: looked_at.append(files_read(readings)) or real(stored, readings))
    assert refresh.refresh_changed(store) == 2
    assert looked_at == [["2024-10-02", "2024-10-05"]]
    after = store.hourly_days.folders()
    assert {day for day in after if after[day] != before.get(day)} == {dt.date(2024, 10, 2), dt.date(2024, 10, 5)}
    assert refresh.refresh_changed(store) == 0 and store.hourly_days.folders() == after
    assert same_rows(store.hourly(), rollup.hourly_averages(store.readings()))


def test_range_refresh_inherits_other_days(spark, store):
    refresh.refresh_changed(store)
    before = store.hourly_days.folders()
    refresh.refresh_range(store, "2024-10-02T00:00:00Z", "2024-10-02T20:00:00Z")
    after = store.hourly_days.folders()
    assert {day for day in after if after[day] != before[day]} == {dt.date(2024, 10, 2)}


def test_days_without_rows_disappear(store):
    refresh.refresh_changed(store)
    store.replace_readings(store.readings().where("location_id = 2"))
    assert refresh.refresh_changed(store) == 2
    assert list(store.hourly_days.folders()) == [dt.date(2024, 10, 3)] and store.hourly().count() == 1


def test_clones_go_their_own_ways(spark, store):
    copy = Store.clone(spark, new_work_dir(spark, "days"), store)
    copy.append_readings(made_up(spark, ("2024-10-01T10:10", 1, 9.0)))
    store.append_readings(made_up(spark, ("2024-10-01T10:20", 1, 8.0)))
    assert copy.readings().count() == store.readings().count() == 4
    assert copy.readings().where("dd_10 = 8").isEmpty() and store.readings().where("dd_10 = 9").isEmpty()


def test_a_write_cut_short_is_not_seen(spark, store, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    more = made_up(spark, ("2024-10-01T12:00", 1, 1.0))
    with monkeypatch.context() as m:
        m.setattr(type(store.reading_days), "_record", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.append_readings(more)
    assert store.readings().count() == 3
    store.append_readings(more)
    assert store.readings().count() == 4


def test_a_changed_file_costs_its_own_days(spark, tmp_path):
    source = tmp_path / "ten_minute_readings.parquet"
    write = lambda name, *rows: made_up(spark, *rows).toPandas().to_parquet(source / name, coerce_timestamps="us")
    source.mkdir()
    write("a.parquet", ("2024-10-01T10:00", 1, 1.0), ("2024-10-02T10:00", 1, 2.0))
    write("b.parquet", ("2024-10-02T10:00", 1, 2.0), ("2024-10-02T11:00", 1, 2.5), ("2024-10-03T10:00", 2, 3.0))
    table = Store(spark, str(tmp_path / "store")).reading_days
    follow = lambda: [d.day for d in follow_source(spark, str(tmp_path), "ten_minute_readings", table, ("location_id", "timestamp"))]
    held = lambda: sorted((r["timestamp"].day, r["dd_10"]) for r in table.read().collect())
    assert follow() == [1, 2, 3] and held() == [(1, 1.0), (2, 2.0), (2, 2.5), (3, 3.0)]
    assert follow() == []
    write("b.parquet", ("2024-10-02T11:00", 1, 7.0), ("2024-10-04T10:00", 2, 4.0))
    assert follow() == [2, 3, 4] and held() == [(1, 1.0), (2, 2.0), (2, 7.0), (4, 4.0)]
    write("c.parquet", ("2024-10-04T10:10", 2, 5.0))
    assert follow() == [4] and held()[-2:] == [(4, 4.0), (4, 5.0)]


def test_range_scan_reads_only_its_days(spark):
    scan = store_jobs.scan_readings_range(spark, data_dir("sf0.001"))
    assert files_read(scan) == ["2024-10-10", "2024-10-11"]


def test_preview_holds_stored_readings(spark):
    stored = tables.ten_minute_readings(spark, data_dir("sf0.001"))
    preview = store_jobs.preview_readings(spark, data_dir("sf0.001"))
    assert preview.columns == READING_COLUMNS and preview.count() == 25
    assert preview.exceptAll(stored).isEmpty()
    assert fresh_store(spark, data_dir("sf0.001"), "preview").readings().count() == stored.select("timestamp", F.col("location_id")).distinct().count()
