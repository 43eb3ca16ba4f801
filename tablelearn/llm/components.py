"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.tables import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Each ``high`` node with the lowest of its partners."""
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` holds integer pairs (a, b), in any order, with repeats allowed; pairs of a node with
    itself and pairs with a null are ignored.  Returns (id, component) for each node with a link.

    Each turn hangs a node's higher partners, then its lower ones, on the lowest partner, until the
    links form stars.  The number of turns grows with the logarithm of the longest chain.  A turn
    moves one row per link and collects no neighbourhood, so a node may have any number of links.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = stored(links, "links"), None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == before:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
        before = mark
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        hung = (both.join(_lowest(both), "high").where("low > high")
                .select(F.col("low").alias("__node"), F.least("lowest", "high").alias("low")).withColumnRenamed("__node", "high").distinct())
        joined = hung.join(_lowest(hung), "high")
        turned = joined.select("high", F.col("lowest").alias("low")).unionByName(
            joined.where("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low")))
        links = stored(turned.distinct(), "links")
