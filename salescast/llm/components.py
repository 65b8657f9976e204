"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links (a, b)``; the component is
    its smallest node.

    Alternates two star steps until the links stop changing: first every larger
    neighbour of a node is linked to the node's smallest neighbour, then every
    smaller one. The number of rounds grows with the logarithm of the longest
    chain. Neighbour lists are never gathered: each step is a minimum per node
    and a join.
    """
    now = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        now = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = _lowest(now)
        stars = now.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        now = stars.unionByName(low.select("u", F.col("low").alias("v"))).where("u != v").distinct().checkpoint()
    roots = now.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
    return roots.unionByName(now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
