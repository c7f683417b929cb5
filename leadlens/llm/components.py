"""Connected components of a graph whose edges don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.corpus import settle


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = _both_ways(edges)
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("m").alias("a"), "b").distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("m"))
    among = edges.join(smallest, "b").where("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return among.unionByName(smallest.select(F.col("m").alias("a"), "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b): root is the smallest node that can be reached.

    Two steps alternate until the edges stay the same: each links nodes to the
    smallest one near by, so paths shorten by a factor and every component ends
    as a star.  Only a count and a checksum reach the driver.
    """
    least, most = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges = settle(edges.where("a <> b").select(least, most).distinct())
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen, edges = now, settle(_smaller_to_smallest(_to_smallest(edges)))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
