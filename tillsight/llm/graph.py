"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import store


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Each link (u, v) with m, the smallest node among u and all its neighbours.

    The minimum is summed up before the shuffle and joined back. It is written first, since
    Spark only splits the links of a very common node among tasks where both sides of a
    join are shuffled for it alone.
    """
    low = store(links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return links.join(low, "u")


def components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two columns ``u`` and ``v`` of one orderable type; direction,
    repeats and self-links don't matter, rows with a null are left out. Returns one
    row per node: ``node`` and ``component``, the smallest node it can reach. No
    links give no rows.

    Alternates two steps until nothing changes: hang every larger neighbour under
    the smallest one, then hang a node and its smaller neighbours under the smallest
    of them. Both keep components whole and shorten paths to stars in a number of
    rounds that grows with the logarithm of the longest path.
    """
    at = store(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = at.unionByName(at.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _lowest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = _lowest_neighbour(large)
        at = store(low.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(low.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        now = at.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return (at.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(at.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
