"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scalelab.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Each round ties every node's neighbours to the smallest of them, first for
    the larger neighbours, then for the smaller ones.  That keeps components
    whole while edges turn towards their smallest node, and ends when all point
    there, after a number of rounds that grows with the logarithm of the longest
    chain.  Rounds are checkpointed to the shared folder: lineage stays short
    and a lost executor repeats one round at most.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = larger.where("a <> b").distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        smaller = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
