"""Session helpers: the shared work folder and size checks."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

# Row bound under which a dimension-sized side is broadcast.  Anything
# larger is joined by shuffling both sides.
BROADCAST_MAX_ROWS = 2_000_000

# Readings that one task groups or sorts at a time.  Their copies are dropped in
# memory, and well compressed rows take far more there than in a shuffle.
TASK_ROWS = 500_000


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs stage intermediate tables and new stores below it, so every
    executor can read them after another one is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the work root for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``; an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Counts at most ``max_rows + 1`` rows, so the check itself stays cheap."""
    return df.limit(max_rows + 1).count() <= max_rows


def task_count(rows: DataFrame, most: int | None = None) -> int | None:
    """Tasks among which to deal out ``rows``, so that none has many more than ``most`` (``TASK_ROWS``).

    None if they fit one task; Spark's own settings then do.  Counting reads no
    columns of a stored table.
    """
    needed = -(-rows.count() // (most or TASK_ROWS))
    return max(needed, rows.sparkSession.sparkContext.defaultParallelism) if needed > 1 else None


def dealt_by(rows: DataFrame, *keys: str | Column, most: int | None = None) -> DataFrame:
    """``rows`` hash-partitioned by ``keys`` among as many tasks as their number needs."""
    tasks = task_count(rows, most)
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)
