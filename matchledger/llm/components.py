"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.llm.storage import stored


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node near them: the larger neighbours, or all smaller ones."""
    both = links.union(links.select("b", "a")) if larger else links
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = both.join(smallest, "a").where("b > a" if larger else "b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.union(smallest.where("a != m").select("a", "m"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``: the smallest node reachable from it.

    ``links`` has two columns of whole numbers. Each round alternately points larger and
    smaller neighbours at the smallest node near them, until every node points at its
    component's smallest; the rounds grow with the logarithm of the longest path.
    """
    pairs = links.toDF("a", "b").where("a != b")
    state = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == mark:
            break
        mark = now
        state = stored(_to_smallest(_to_smallest(state, larger=True), larger=False))
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        state.select("b", "b").distinct()
    )
