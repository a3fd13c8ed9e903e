"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the edges (a, b).

    Each step hangs every neighbour of a node under the smallest one it knows, first the larger
    neighbours and then the smaller, until only stars are left: a few steps, also for long chains.
    """
    edges = cut_lineage(_down(edges))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _down(larger)
        under = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(under, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(under.select("a", F.col("m").alias("b")))
        after = cut_lineage(_down(smaller))
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            break
        edges = after
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node to its smaller; no loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
