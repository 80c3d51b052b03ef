"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.session import stored


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relinks the neighbours of every node to the smallest node among them and the node itself.

    `larger_only` relinks neighbours larger than the node; otherwise the smaller ones and the node.
    The smallest neighbours are stored before the neighbours join them, so that the join can split a
    node with very many of them.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both if larger_only else both.filter("b < a")
    least = stored(seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "least-neighbours")
    moved = seen.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"), F.col("a").alias("old"))
    if larger_only:
        moved = moved.filter("a > old").select("a", "b")
    else:
        moved = moved.select("a", "b").union(least.select("a", F.col("low").alias("b")))
    return stored(moved.filter("a <> b").distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: `node`, and `root`, the smallest node it can reach.

    `links` has two columns `a` and `b` of one type that can be ordered. Alternates the large-star and
    small-star steps, which bring every component into a star around its smallest node after a number
    of passes that grows with the logarithm of its size. Each pass is stored, so a lost executor costs
    one pass. Nodes that can reach no smaller one have no row.
    """
    checksum = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    now = stored(links.filter("a <> b").select("a", "b").distinct(), "links")
    before = now.select(checksum).first()[0]
    while True:
        now = _toward_minimum(_toward_minimum(now, True), False)
        after = now.select(checksum).first()[0]
        if after == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
