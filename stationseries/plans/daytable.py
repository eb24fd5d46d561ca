"""A table partitioned by UTC day, with a log that names the folders of each day.

Every write goes to a folder of its own and becomes visible when its entries
reach the log: one for each day that it touched, listing all folders that hold
the day from then on.  So a new version of some days inherits all others, a
write cut short is never seen, and the log is at the same time the list of
changes: a reader that remembers the last entry it has seen finds the days
touched since then.

Layout below ``root``::

    v=<write>/day=YYYY-MM-DD/   rows, sorted by station and time
    log/                        write number, day, folders that hold it

There is one writer at a time.  The number of days is that of the calendar, so
lists of days and their folders are kept by the driver.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationseries.functions.time import utc_day
from stationseries.session import read_or_empty, task_count

_DAY = re.compile(r"/day=(\d{4}-\d\d-\d\d)/")
_LOG = "write long, day date, folders array<string>"


def day_list(rows: DataFrame, day: str = "day") -> list[dt.date]:
    """The distinct days of a column, in order."""
    return sorted(r[0] for r in rows.select(day).where(F.col(day).isNotNull()).distinct().collect())


def write_days(rows: DataFrame, path: str, time_col: str, distinct_key: Iterable[str] = ()) -> None:
    """Write rows below ``path`` by UTC day, a large day as several sorted files.

    ``distinct_key`` keeps one row per key; the range partitioning already
    puts equal keys together, so this adds no shuffle.
    """
    rows.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    order = ["day", "location_id", time_col]
    # Dropping copies takes memory for every row, so their number decides on the tasks.
    tasks = task_count(rows) if distinct_key else None
    rows = rows.withColumn("day", utc_day(time_col))
    rows = rows.repartitionByRange(tasks, *order) if tasks else rows.repartitionByRange(*order)
    if distinct_key:
        rows = rows.dropDuplicates([*distinct_key, "day"])
    rows.sortWithinPartitions(*order).write.partitionBy("day").parquet(path)


class DayTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, time_col: str):
        self.spark, self.root, self.schema, self.time_col = spark, root, schema, time_col

    def _read(self, base: str, paths: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("day", T.DateType())])
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
        return rows.select(*self.schema.fieldNames(), "day")

    # -- the log ---------------------------------------------------------
    def log(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/log", _LOG)

    def _record(self, entries: dict[dt.date, list[str]], write: int) -> None:
        rows = [(write, day, folders) for day, folders in entries.items()]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def _state(self) -> tuple[dict[dt.date, list[str]], int]:
        newest = self.log().groupBy("day").agg(F.max_by("folders", "write").alias("folders"), F.max("write").alias("write")).collect()
        return {r["day"]: list(r["folders"]) for r in newest if r["folders"]}, max((r["write"] for r in newest), default=0)

    def folders(self) -> dict[dt.date, list[str]]:
        """The folders that hold each stored day."""
        return self._state()[0]

    def last_write(self) -> int:
        return self._state()[1]

    def changed_days(self, after: int) -> list[dt.date]:
        """Days that writes later than number ``after`` have touched."""
        return day_list(self.log().where(F.col("write") > after))

    # -- rows ------------------------------------------------------------
    def read(self, first: dt.date | None = None, last: dt.date | None = None, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Stored rows with their ``day``; only folders of the days asked for are listed and read."""
        asked = None if days is None else set(days)
        paths = defaultdict(list)
        for day, folders in sorted(self.folders().items()):
            if (first is None or day >= first) and (last is None or day <= last) and (asked is None or day in asked):
                for folder in folders:
                    paths[folder.rsplit("/", 1)[0]].append(f"{folder}/day={day}")
        if not paths:
            return self.spark.createDataFrame([], self.schema).withColumn("day", F.lit(None).cast("date"))
        return reduce(DataFrame.unionByName, (self._read(base, found) for base, found in paths.items()))

    def inherit(self, source: "DayTable") -> None:
        """Start as a copy of another table without copying its rows.

        Folders are never written twice, so both tables can go on by themselves.
        """
        self._record(source.folders(), 1)

    def _write(self, rows: DataFrame, distinct_key: Iterable[str] = ()) -> tuple[str, list[dt.date]]:
        folder = f"{self.root}/v=w{uuid.uuid4().hex}"
        write_days(rows.select(*self.schema.fieldNames()), folder, self.time_col, distinct_key)
        # The names of the files tell their days without a scan.
        names = self._read(self.root, [folder]).inputFiles()
        return folder, sorted({dt.date.fromisoformat(found[1]) for found in map(_DAY.search, names) if found})

    def append(self, rows: DataFrame, distinct_key: Iterable[str] = ()) -> None:
        """Add rows to their days."""
        folder, days = self._write(rows, distinct_key)
        held, last = self._state()
        self._record({day: [*held.get(day, []), folder] for day in days}, last + 1)

    def replace(self, rows: DataFrame, days: Iterable[dt.date], distinct_key: Iterable[str] = ()) -> None:
        """Make ``rows`` the whole content of ``days`` and of the days they lie on.

        The rows may come from this table.  All other days stay as they are.
        """
        folder, written = self._write(rows, distinct_key)
        gone = {day: [] for day in set(days).difference(written)}
        self._record(gone | {day: [folder] for day in written}, self.last_write() + 1)
