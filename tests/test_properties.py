"""Properties that must hold whatever the batching or the partitioning."""

import pytest

from stationseries.jobs import readings
from stationseries.plans import refresh
from stationseries.plans.imports import fresh_store
from tests.conftest import data_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_refresh_is_idempotent_and_matches_a_full_one(spark):
    name = "sf0.01"
    st = fresh_store(spark, data_dir(name), "prop-refresh")
    first = refresh.refresh_changed(st)
    assert first > 0
    assert refresh.refresh_changed(st) == 0
    full = fresh_store(spark, data_dir(name), "prop-full")
    refresh.refresh_range(full, "2000-01-01T00:00:00Z", "2100-01-01T00:00:00Z")
    # After a full recompute nothing is stale, so the incremental refresh finds nothing.
    assert refresh.refresh_changed(full) == 0
    current = full.hourly()
    changed_only = st.hourly()
    with_readings = current.select("hour_bucket", "location_id")
    assert _same(changed_only.join(with_readings, ["hour_bucket", "location_id"], "left_semi").select("hour_bucket", "location_id"), with_readings)


@pytest.mark.parametrize(
    "job",
    [readings.reading_gaps, readings.gust_episodes, readings.rolling_wind_mean, readings.top_gusts],
)
def test_partition_count_changes_nothing(spark, job):
    name = "sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = job(spark, data_dir(name)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = job(spark, data_dir(name)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(tuple(str(v) for v in r) for r in a) == sorted(tuple(str(v) for v in r) for r in b)
