"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``, both long).

    Stars grow towards the smallest neighbour in turns, until nothing changes; the number of turns grows
    with the logarithm of the longest path. Each turn is checkpointed. Links from a node to itself are allowed.
    """
    # Stored before it is split, so that finding the links runs once.
    found = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    alone = found.where("a = b").select(F.col("a").alias("node"))
    stars, before = found.where("a != b"), None
    while True:
        state = stars.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before or not state.n:
            break
        before = state
        # Link every larger neighbour to the smallest node next to it, then every node to its smallest link.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = cut_lineage(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node")).unionByName(alone)
    return found.unionByName(roots.select("node", F.col("node").alias("component"))).groupBy("node").agg(
        F.min("component").alias("component"))
