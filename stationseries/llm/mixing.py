"""Mixing sources to target weights.

A token budget runs down a tree of domains, languages and sources.  At each
node the children share it by weight, but none gets more than it can fill;
what one lacks goes to its siblings, and only what all siblings together
lack goes back to their parent's siblings.  Every leaf then gives full
passes over its documents and a prefix of one more, in an order that a seed
fixes anew for each pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stationseries.llm.text import one_spaced

#: Leaves up to which their plan is broadcast; a longer plan is joined by a shuffle.
BROADCAST_LEAVES = 20_000
#: Bits of the order key that sort a leaf's documents coarsely, so that only one slice of them is sorted finely.
SLICE_BITS = 12


def n_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(one_spaced(text), " "), "")).cast("long")


def _path(levels: list[str]) -> Column:
    return F.concat_ws("/", *levels)


def _weights(nodes: DataFrame, levels: list[str], targets: Mapping[str, float]) -> DataFrame:
    """A weight for each node: its target, or its part by size of what targets leave its siblings."""
    siblings = W.partitionBy(*levels[:-1])
    given = F.create_map(*(F.lit(x) for item in targets.items() for x in item))[_path(levels)] if targets else F.lit(None)
    named = nodes.withColumn("target", given.cast("double"))
    rest = F.greatest(F.lit(0.0), 1 - F.coalesce(F.sum("target").over(siblings), F.lit(0.0)))
    free = F.sum(F.when(F.col("target").isNull(), F.col("tokens"))).over(siblings)
    return named.withColumn("weight", F.coalesce("target", rest * F.col("tokens") / free, F.lit(0.0))).drop("target")


def _share(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` by ``weight`` without exceeding a child's ``room``.

    Children that fill up first, those with the least room for their weight,
    take all they can; the others share the rest by weight.
    """
    order = W.partitionBy(*parents).orderBy("ratio", "node").rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy(*parents)
    ranked = nodes.withColumn("ratio", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf"))))
    left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    level = (F.col("budget") - F.coalesce(F.sum("room").over(order), F.lit(0.0))) / F.when(left > 1e-12, left)
    full = ranked.withColumn("full", F.coalesce(F.col("ratio") <= level, F.lit(False)))
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(whole), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    share = F.col("weight") * (F.col("budget") - taken) / F.when(open_weight > 0, open_weight)
    return full.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(F.least("room", F.coalesce(share, F.lit(0.0))))).drop("ratio", "full")


def plan_budgets(sizes: DataFrame, levels: list[str], targets: Mapping[str, float], budget: float, max_epochs: int) -> DataFrame:
    """``budget`` tokens of every leaf, given ``tokens`` by ``levels``.

    ``targets`` maps paths such as ``"web"`` or ``"web/en"`` to a share of
    the parent's budget.  Siblings without a target divide what is left by
    their size; if the targets leave nothing, they get nothing.  A leaf can
    give ``max_epochs`` times its tokens at most, and a parent what its
    children with a weight can give.
    """
    nodes = sizes.groupBy(*levels).agg(F.sum("tokens").cast("double").alias("tokens")).withColumn("room", F.col("tokens") * max_epochs)
    layers = []
    for depth in range(len(levels), 0, -1):
        own = levels[:depth]
        weighted = _weights(nodes, own, targets).withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(F.lit(0.0)))
        layers.append((own, weighted.withColumn("node", F.col(own[-1]))))
        nodes = weighted.groupBy(*own[:-1]).agg(F.sum("tokens").alias("tokens"), F.sum("room").alias("room"))
    above = None
    for own, nodes in reversed(layers):
        nodes = nodes.withColumn("budget", F.lit(float(budget))) if above is None else nodes.join(above, own[:-1])
        above = _share(nodes, own[:-1]).select(*own, "budget", *(["tokens"] if own == levels else []))
    return above


def mix(docs: DataFrame, levels: Mapping[str, Column], targets: Mapping[str, float], budget_share: float = 1.0, max_epochs: int = 4, seed: int = 1) -> DataFrame:
    """How often each document enters the mix: all columns of ``docs`` and ``copies``.

    ``levels`` gives the tree's levels from the top, each a name and an
    expression over ``docs``; nulls form a branch ``unknown``.  The budget is
    ``budget_share`` of all words.  Documents that don't enter are left out.

    No leaf exceeds its budget, so a document that would cross it stays out.
    Rows that repeat a ``doc_id``, or that have none, enter or stay out
    together.  A leaf without any words gives nothing.  A column of ``docs``
    named ``copies`` is replaced.
    """
    names = [f"_level_{name}" for name in levels]
    key = F.xxhash64("doc_id")
    branch = {n: F.coalesce(c.cast("string"), F.lit("unknown")) for n, c in zip(names, levels.values())}
    sized = docs.select(*(c.alias(n) for n, c in branch.items()), key.alias("_key"), n_words(F.col("text")).alias("tokens")).checkpoint()
    sizes = sized.groupBy(*names).agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    leaves = plan_budgets(sizes, names, targets, budget_share * total, max_epochs)
    tokens = F.greatest("tokens", F.lit(1.0))
    leaves = leaves.withColumn("epochs", F.floor(F.col("budget") / tokens + 1e-9)).withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * tokens)).drop("budget", "tokens").checkpoint()
    small = leaves.count() <= BROADCAST_LEAVES
    beside = (lambda df: F.broadcast(df)) if small else (lambda df: df)

    # Each pass has an order of its own; the prefix belongs to the pass after the full ones.
    order = F.xxhash64("_key", F.lit(seed), "epochs")
    ordered = sized.join(beside(leaves), names).select(*names, "rest", "tokens", order.alias("order"), F.shiftrightunsigned(order, 64 - SLICE_BITS).alias("slice"))
    # At most 2 ** SLICE_BITS sums a leaf; then only the slice in which the budget ends is sorted row by row.
    slices = ordered.groupBy(*names, "slice").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    before = F.sum("n").over(W.partitionBy(*names).orderBy("slice")) - F.col("n")
    last = slices.withColumn("before", before).where("before <= rest and before + n > rest").select(*names, "slice", "before").checkpoint()
    inside = ordered.join(beside(last), [*names, "slice"])
    reached = F.col("before") + F.sum("tokens").over(W.partitionBy(*names).orderBy("order"))
    cut = inside.withColumn("reached", reached).where("reached <= rest").groupBy(*names).agg(F.max("order").alias("_cut"))
    ends = last.withColumnRenamed("slice", "_slice").drop("before").join(cut, names, "left")
    plan = leaves.join(ends, names, "left").select(*names, F.col("epochs").alias("_epochs"), "_slice", "_cut").checkpoint()

    own = F.shiftrightunsigned("_order", 64 - SLICE_BITS)
    # In the last slice the order keys have one sign, so they compare as they are.
    within = (own < F.col("_slice")) | ((own == F.col("_slice")) & (F.col("_order") <= F.col("_cut")))
    columns = [c for c in docs.columns if c != "copies"]
    marked = docs.select(*columns, *(c.alias(n) for n, c in branch.items())).join(beside(plan), names).withColumn("_order", F.xxhash64(key, F.lit(seed), "_epochs"))
    copies = F.col("_epochs") + F.coalesce(within, F.lit(False)).cast("long")
    return marked.select(*columns, copies.cast("int").alias("copies")).where("copies > 0")
