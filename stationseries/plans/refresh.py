"""Refresh the stored hourly rollup of a :class:`Store`.

A refresh writes the UTC days that it touches and nothing else; the rollup
inherits all other days.  A partly covered day keeps its other hours: their
stored rows are carried into its new version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationseries.operators import rollup, schedule
from stationseries.plans.daytable import day_list
from stationseries.plans.store import Store, as_instant
from stationseries.session import new_work_dir

#: The name under which :func:`refresh_changed` follows the log of readings.
READER = "hourly"


def refresh_range(store: Store, start, end) -> tuple[dt.datetime, dt.datetime]:
    """Recompute the buckets inside ``[start, end)``; keep every other bucket.

    ``start`` is rounded up and ``end`` down to whole hours; a window with
    no whole hour raises before anything is written.
    """
    s, e = rollup.align_window(start, end)
    first, last = s.date(), (e - dt.timedelta(microseconds=1)).date()
    # Only the first and the last day can hold hours outside the window.
    edges = store.hourly(days={first, last})
    content = rollup.refreshed_range(edges, store.readings(s, e), s, e)
    store.replace_hourly_days(content, [day for day in store.hourly_days.folders() if first <= day <= last])
    return s, e


def refresh_policy(store: Store, now, start_offset_months: int = 1, end_offset=dt.timedelta(hours=12)):
    """Refresh the moving window ``[now - 1 month, now - 12 hours)``.

    Meant to run on a timer (every 10 minutes).  Buckets that left the
    window keep their values; late readings older than the window wait for
    a manual :func:`refresh_range`.
    """
    start, end = rollup.policy_window(now, start_offset_months, end_offset)
    return refresh_range(store, start, end)


def refresh_schedule(store: Store, first_run, last_run) -> None:
    """Leave the rollup as :func:`refresh_policy` would, run every 10 minutes from ``first_run`` to ``last_run``.

    Each run would see only the readings loaded by then.  Every bucket is
    computed once, as its last run would have; buckets that no run reached
    keep their values.
    """
    hours = schedule.last_refresh_of_hours(store.spark, as_instant(first_run), as_instant(last_run)).checkpoint()
    days = day_list(rollup.with_day(hours))
    kept = store.hourly(days=days).join(hours, "hour_bucket", "left_anti")
    fresh = schedule.known_at_last_refresh(store.readings(days=days), hours)
    store.replace_hourly_days(kept.unionByName(fresh), days)


def refresh_changed(store: Store) -> int:
    """Recompute only buckets whose reading count changed; returns their number.

    Readings are insert-only, so a bucket whose count matches its stored
    ``n_readings`` is up to date.  Only days whose readings were written
    since the last call are looked at (at first all days of both tables), and
    of these only the ones with changed buckets are written.
    """
    seen, position = store.position(READER), store.reading_days.last_write()
    days = store.reading_days.changed_days(seen or 0)
    if seen is None:
        days = {*days, *store.hourly_days.folders()}
    changed_path = new_work_dir(store.spark, "changed-buckets")
    rollup.changed_buckets(store.hourly(days=days), store.readings(days=days)).write.parquet(changed_path)
    changed = store.spark.read.parquet(changed_path)
    n_changed = changed.count()
    if n_changed:
        touched = day_list(rollup.with_day(changed))
        keys = changed.select("hour_bucket", "location_id")
        keep = store.hourly(days=touched).join(keys, ["hour_bucket", "location_id"], "left_anti")
        affected = store.readings(days=touched).withColumn("hour_bucket", rollup.hour_bucket("timestamp"))
        fresh = rollup.hourly_averages(affected.join(keys, ["hour_bucket", "location_id"], "left_semi").drop("hour_bucket"))
        store.replace_hourly_days(keep.unionByName(fresh), touched)
    store.remember(READER, position)
    return n_changed
