"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.scratch import written


def _largest_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one, then each node's
    smaller neighbours too. Components stay the same and get flatter."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` has two integer columns, the ends of each edge; order, repeats
    and edges from a node to itself don't matter. Returns ``node`` and
    ``component``, the smallest node reachable from it. The work takes a few
    rounds, about the logarithm of the longest path. Only a count and a
    checksum of the edges reach Spark's driver, and each round is written to
    shared storage.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = written(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            break
        state, edges = now, written(_largest_to_smallest(edges))
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
