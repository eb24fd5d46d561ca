"""Keyed merges that give database guarantees on plain Parquet tables.

- first wins: among candidates for one key, the lowest ``doc_seq`` and then
  the lowest array position supply the values;
- get-or-create stations by exact coordinates, with new integer ids;
- insert-ignore: only keys not yet stored are appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationseries.schema import PARAMS

# A sort-based numbering packs the partition index into the upper bits of
# monotonically_increasing_id and the row index into the lower 33 bits.
_ROW_BITS = 33


def first_wins(candidates: DataFrame, key: list[str], order=("doc_seq", "pos"), values=PARAMS) -> DataFrame:
    """One row per ``key``: the candidate that is smallest in ``order``.

    Implemented as an aggregate of ``min(struct(order..., values...))`` so
    the choice is combined map-side before the shuffle; it never depends on
    the arrival order of rows.
    """
    carried = list(order) + [v for v in values if v not in order]
    best = F.min(F.struct(*[F.col(c) for c in carried])).alias("_best")
    return candidates.groupBy(*key).agg(best).select(*key, *[F.col("_best")[c].alias(c) for c in carried])


def losers(candidates: DataFrame, key: list[str], order=("doc_seq", "pos"), values=PARAMS) -> DataFrame:
    """Candidates that lost to the first-wins choice, next to the winner.

    Returns the loser's columns plus ``kept_<value>`` and ``kept_<order>``
    columns from the winner.
    """
    winners = first_wins(candidates, key, order, values)
    kept = winners.select(*key, *[F.col(c).alias(f"kept_{c}") for c in list(order) + list(values)])
    joined = candidates.join(kept, key)
    different = F.lit(False)
    for c in order:
        different = different | (F.col(c) != F.col(f"kept_{c}"))
    return joined.where(different)


def number_rows(df: DataFrame, order: list[str], start, name: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order``, without one task.

    The rows are range-partitioned and sorted, tagged with
    ``monotonically_increasing_id`` and checkpointed so the tags survive a
    recomputation; per-partition counts (one row per partition) then give
    each partition its offset.  ``start`` is a literal or a column of the
    rows (e.g. the current maximum id joined on).
    """
    staged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_mid", _ROW_BITS)
    staged = staged.withColumn("_part", part).withColumn("_local", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1))
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = staged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return numbered.withColumn(name, (start_col + F.col("_offset") + F.col("_local") + 1).cast("long")).drop(
        "_mid", "_part", "_local", "_offset"
    )


def station_positions(accepted_docs: DataFrame) -> DataFrame:
    """One row per exact (x, y) of accepted documents.

    ``first_doc_seq`` and ``knmi_id`` come from the lowest ``doc_seq`` with
    the position; ``first_fetched_at`` is its earliest fetch; ``n_documents``
    counts distinct documents.  Input must be one row per document.
    """
    first = F.min(F.struct("doc_seq", "identifier")).alias("_first")
    return (
        accepted_docs.groupBy(F.col("x").alias("x_coordinate"), F.col("y").alias("y_coordinate"))
        .agg(first, F.min("fetched_at").alias("first_fetched_at"), F.count(F.lit(1)).alias("n_documents"))
        .select(
            "x_coordinate",
            "y_coordinate",
            F.col("_first")["doc_seq"].alias("first_doc_seq"),
            F.col("_first")["identifier"].alias("knmi_id"),
            "first_fetched_at",
            "n_documents",
        )
    )


def new_stations(existing: DataFrame, positions: DataFrame) -> DataFrame:
    """Positions that no stored station has exactly (no rounding)."""
    keys = existing.select("x_coordinate", "y_coordinate")
    return positions.join(keys, ["x_coordinate", "y_coordinate"], "left_anti")


def max_station_id(existing: DataFrame) -> int:
    """Largest stored id (0 for an empty table); one number reaches the driver."""
    top = existing.agg(F.max("id")).first()[0]
    return int(top) if top is not None else 0


def assign_station_ids(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Give new stations ids ``max(id) + 1, + 2, ...`` in order of first doc_seq.

    Returns rows in the station table's layout (``name`` null).
    """
    numbered = number_rows(fresh, ["first_doc_seq", "x_coordinate", "y_coordinate"], max_station_id(existing))
    return numbered.select(
        "id",
        "knmi_id",
        F.lit(None).cast("string").alias("name"),
        "x_coordinate",
        "y_coordinate",
    )


def attach_location_id(rows: DataFrame, locations: DataFrame, small: bool) -> DataFrame:
    """Put each station's id on rows keyed by exact (x, y).

    ``small`` says the station table passed a size check and may be
    broadcast; otherwise the join shuffles both sides.
    """
    stations = locations.select(
        F.col("id").alias("location_id"), "x_coordinate", "y_coordinate"
    )
    stations = F.broadcast(stations) if small else stations
    return rows.join(stations, ["x_coordinate", "y_coordinate"])


def not_stored(candidates: DataFrame, stored: DataFrame, key=("timestamp", "location_id")) -> DataFrame:
    """Candidates whose key is not in ``stored`` (insert-ignore).

    Both sides are sorted: well compressed keys look small enough to be sent to
    every worker, and are not.
    """
    return candidates.join(stored.select(*key).hint("merge"), list(key), "left_anti")
