"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from depsight.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .filter("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them (every link has a > b)."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the least node of its component.

    Each round is two aggregations and two joins over the links, with the
    result stored, so no component is ever gathered in one task. It ends when
    every node hangs directly on its root, which takes a number of rounds
    that grows with the logarithm of the longest chain. Self-links and nulls
    are left out; an empty table gives an empty result.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    while True:
        after = stored(_small_star(_large_star(links)), "links")
        # settled: each node has one link, and no root has a link of its own
        loose = (after.groupBy("a").count().filter("count > 1").limit(1).count()
                 or after.select("b").distinct().join(after.select(F.col("a").alias("b")), "b", "left_semi")
                 .limit(1).count())
        links = after
        if not loose:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
