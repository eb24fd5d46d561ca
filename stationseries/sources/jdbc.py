"""Load stations and readings into a relational database over JDBC.

The database enforces its own keys, so inserts must ignore conflicts.  Rows
whose key the target already holds are removed with an anti-join against
the keys read back over JDBC (restricted to the batch's range), and the rest
are appended in batches.  Stations go first so that readings never refer to
an unknown station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _read_keys(spark, url: str, table: str, keys: list[str], where: str | None, props: dict) -> DataFrame:
    cols = ", ".join(keys)
    query = f"(SELECT {cols} FROM {table}{' WHERE ' + where if where else ''}) k"
    return spark.read.jdbc(url, query, properties=props)


def write_new_rows(
    rows: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    properties: dict,
    where: str | None = None,
    batch_size: int = 10_000,
    partitions: int = 8,
) -> None:
    """Append ``rows`` whose ``keys`` are not yet in ``table`` (insert-ignore).

    ``where`` narrows the key read-back (for example to the batch's days).
    ``partitions`` bounds concurrent connections.
    """
    existing = _read_keys(rows.sparkSession, url, table, keys, where, properties)
    fresh = rows.join(existing, keys, "left_anti")
    (
        fresh.coalesce(partitions)
        .write.mode("append")
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties)
    )


def load_into_database(stations: DataFrame, readings: DataFrame, url: str, properties: dict, prefix: str = "") -> None:
    """New stations first, then new readings, each insert-if-absent."""
    write_new_rows(stations, url, f"{prefix}locations", ["x_coordinate", "y_coordinate"], properties)
    write_new_rows(readings, url, f"{prefix}ten_minutes", ["timestamp", "location_id"], properties)
