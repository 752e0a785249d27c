"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.tables import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node with its smallest neighbour, or itself if that is smaller."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of the edges (``a``, ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``component``. Each round points the larger neighbours
    of every node to its smallest one, then the smaller ones likewise; the
    number of rounds grows with the logarithm of a component's size. A node
    with very many neighbours is reduced by an aggregate before any join. Rounds
    are written to the shared folder, and only two numbers reach the driver.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _lowest(large)
        small = large.join(low, "a").select("b", "low").where("b <> low").union(low).toDF("a", "b").distinct()
        edges = stored(small, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
