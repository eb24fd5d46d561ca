"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free hash sum, equal for equal sets of links."""
    h = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(h)).first())


def _hook(links: DataFrame, far: Column) -> DataFrame:
    """Link every ``b`` of a node ``a``, and ``a`` itself, to the smallest of them.

    Only nodes for which ``far`` holds are moved.  The minimum is a
    pre-aggregated ``groupBy``, so a node with very many links costs each
    task one row, and the join back can be split when one node is hot.
    """
    lowest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.join(lowest, "a").where(far).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one ordered type; a link holds both ways.
    Returns ``id, component`` for every node that some link names (a node
    linked only to itself is its own component; links with a null end are
    ignored).

    Alternates two contractions, hooking larger neighbours and then smaller
    ones to a node's smallest neighbour, until nothing changes: a logarithmic
    number of passes also for long chains.  The links never leave the
    cluster; each pass is checkpointed, so a lost executor costs one pass.
    """
    a, b = links.columns[:2]
    given = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null").distinct().checkpoint()
    state = given.where("a <> b")
    seen = None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hook(both, F.col("b") > F.col("a"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        state = _hook(down, F.lit(True)).checkpoint()
        now = _fingerprint(state)
        if now == seen:
            break
        seen = now
    nodes = given.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    parent = state.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return nodes.join(parent, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
