"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.sources.tables import stored


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and links of a node to
    itself don't matter, and links with a null end are left out. Returns ``node`` and ``root``
    for every node that is linked and isn't the smallest of its component itself; an empty table
    of links gives an empty result.

    Alternates two steps until nothing changes: every node's larger neighbours move to its
    smallest neighbour, then its smaller ones do. Each step is a grouped minimum and a join, so
    a node with very many links is summed up before the shuffle. The joins merge sorted rows: a
    broadcast in every round would pile up the links in the driver's memory."""
    edges = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = _summary(edges)
    for _ in range(max_rounds):
        if not before[0]:
            return edges
        both = edges.select("node", "root").union(edges.select(F.col("root"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        up = (both.join(least.hint("merge"), "node").where(F.col("root") > F.col("node"))
              .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        edges = stored(up.join(least.hint("merge"), "node").where("root != least")
                       .select(F.col("root").alias("node"), F.col("least").alias("root"))
                       .union(least.select("node", F.col("least").alias("root"))).distinct())
        after = _summary(edges)
        if after == before:
            return edges
        before = after
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
