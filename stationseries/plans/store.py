"""A folder of Parquet tables that plays the role of the readings database.

Layout below ``root``::

    locations/   station table (small, append-only)
    readings/    ten-minute readings by UTC day
    hourly/      stored hourly rollup by UTC day
    rejects/     rejected documents with their reason
    landed/      responses as they were fetched, numbered
    positions/   how far the log of readings was followed, by reader

Readings and rollup are :class:`~stationseries.plans.daytable.DayTable`
tables: a write adds folders for the days that it touches and inherits the
rest, and their logs tell which days changed.  Rows inside a day are sorted by
(location_id, timestamp), so Parquet min/max statistics skip row groups for
station and time filters.

There is no transaction manager: one writer at a time.  A failed append is
recovered by replaying it, which the insert-ignore load makes harmless.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseries import schema as S
from stationseries.plans.daytable import DayTable
from stationseries.session import read_or_empty

_POSITIONS = "reader string, write long"


def as_instant(value) -> dt.datetime | None:
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


class Store:
    def __init__(self, spark: SparkSession, root: str, locations_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.locations_path, self.rejects_path = locations_path or f"{self.root}/locations", f"{self.root}/rejects"
        self.landed_path, self.positions_path = f"{self.root}/landed", f"{self.root}/positions"
        self.reading_days = DayTable(spark, f"{self.root}/readings", S.TEN_MINUTE_READINGS, "timestamp")
        self.hourly_days = DayTable(spark, f"{self.root}/hourly", S.HOURLY_ROLLUP, "hour_bucket")

    # -- creation ------------------------------------------------------
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        locations: DataFrame,
        readings: DataFrame | None = None,
        hourly: DataFrame | None = None,
        distinct_readings: bool = True,
    ) -> "Store":
        """Start a store from existing tables.

        By default exact repeated readings are stored once, as the readings
        key is unique in a store that is loaded; ``distinct_readings=False``
        copies the table exactly as it is, copies included.
        """
        store = cls(spark, root)
        store.append_locations(locations)
        if readings is not None:
            store.reading_days.append(readings, S.READING_KEY if distinct_readings else ())
        if hourly is not None:
            store.hourly_days.append(hourly)
        return store

    @classmethod
    def clone(cls, spark: SparkSession, root: str, source: "Store", hourly: bool = True) -> "Store":
        """A new store that starts with the tables of ``source``.

        Only the station table is copied; readings and rollup are inherited.
        """
        store = cls(spark, root)
        store.append_locations(source.locations())
        store.reading_days.inherit(source.reading_days)
        if hourly:
            store.hourly_days.inherit(source.hourly_days)
        return store

    # -- reads ---------------------------------------------------------
    def locations(self) -> DataFrame:
        return self.spark.read.schema(S.STATION_LOCATIONS).parquet(self.locations_path)

    def readings(self, start=None, end=None, with_day: bool = False, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Stored readings with ``start <= timestamp < end``, or those of ``days``."""
        rows = _time_range(self.reading_days, start, end, days)
        return rows if with_day else rows.drop("day")

    def hourly(self, location_id=None, start=None, end=None, with_day: bool = False, days: Iterable[dt.date] | None = None) -> DataFrame:
        rows = _time_range(self.hourly_days, start, end, days)
        if location_id is not None:
            rows = rows.where(F.col("location_id") == F.lit(location_id))
        return rows if with_day else rows.drop("day")

    def rejects(self) -> DataFrame:
        return read_or_empty(self.spark, self.rejects_path, S.REJECTS)

    def landed(self) -> DataFrame:
        return read_or_empty(self.spark, self.landed_path, S.API_RESPONSES)

    # -- writes --------------------------------------------------------
    def append_locations(self, rows: DataFrame) -> None:
        rows.select(*S.STATION_LOCATIONS.fieldNames()).write.mode("append").parquet(self.locations_path)

    def append_rejects(self, rows: DataFrame) -> None:
        rows.select(*S.REJECTS.fieldNames()).write.mode("append").parquet(self.rejects_path)

    def append_landed(self, rows: DataFrame) -> None:
        rows.select(*S.API_RESPONSES.fieldNames()).write.mode("append").parquet(self.landed_path)

    def append_readings(self, rows: DataFrame) -> None:
        self.reading_days.append(rows)

    def replace_readings(self, rows: DataFrame) -> None:
        """Make ``rows`` the stored readings; they may come from this store."""
        self.reading_days.replace(rows, self.reading_days.folders())

    def replace_hourly_days(self, rows: DataFrame, days: Iterable[dt.date]) -> None:
        """Make ``rows`` the rollup of ``days``; they may come from this store."""
        self.hourly_days.replace(rows, days)

    # -- followed changes ----------------------------------------------
    def position(self, reader: str) -> int | None:
        """The last write of readings that ``reader`` has dealt with."""
        known = read_or_empty(self.spark, self.positions_path, _POSITIONS)
        return known.where(F.col("reader") == reader).agg(F.max("write")).first()[0]

    def remember(self, reader: str, write: int) -> None:
        self.spark.createDataFrame([(reader, write)], _POSITIONS).coalesce(1).write.mode("append").parquet(self.positions_path)


def _time_range(table: DayTable, start, end, days) -> DataFrame:
    start, end = as_instant(start), as_instant(end)
    first = last = None
    if start is not None:
        first = start.astimezone(dt.timezone.utc).date()
    if end is not None:
        last = (end - dt.timedelta(microseconds=1)).astimezone(dt.timezone.utc).date()
    rows = table.read(first, last, days)
    if start is not None:
        rows = rows.where(F.col(table.time_col) >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col(table.time_col) < F.lit(end))
    return rows
