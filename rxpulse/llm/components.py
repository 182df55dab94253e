"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.llm.storage import stored


def _toward_least(links: DataFrame) -> DataFrame:
    """Each node's neighbours, and the least node among them and itself (``least``)."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it reaches) for every node of the links ``a``-``b``.

    Each step hangs the greater neighbours of every node, then its lesser ones, on the least node around
    it, until all hang on their component's root.  A hub's links are spread over tasks by the joins.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        hung = _toward_least(large)
        small = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(hung.select("a", F.col("least").alias("b")))
        edges = stored(small.where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return found.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
