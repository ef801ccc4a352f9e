"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (columns ``a`` and ``b``, whole numbers).

    ``component`` is some node of the component, the same for all its nodes.
    Each round gives the nodes a new random order, points every node at the first
    one within two steps, and merges the two.  That takes in a star in one round
    and most of a chain's nodes.  A node with very many neighbours only adds
    partial minima.  Rounds are checkpointed, so lost executors cost one at most.
    """
    checkpoint_root(edges.sparkSession)
    left = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    labels, turn = None, 0
    while not left.isEmpty():
        placed = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("place"), F.col(c).alias("node"))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min(placed("b")).alias("first")).select(F.col("a").alias("b"), F.least("first", placed("a")).alias("first"))
        points = both.join(near, "b").groupBy("a").agg(F.min("first").alias("first"))
        points = points.select(F.col("a").alias("id"), F.col("first.node").alias("to")).checkpoint()
        if labels is None:
            labels = points.withColumnRenamed("to", "component")
        else:
            step = points.select(F.col("id").alias("component"), "to")
            labels = labels.join(step, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        to_a, to_b = points.select(F.col("id").alias("a"), F.col("to").alias("x")), points.select(F.col("id").alias("b"), F.col("to").alias("y"))
        merged = left.join(to_a, "a").join(to_b, "b").where("x <> y")
        left = merged.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
        turn += 1
    if labels is None:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels.checkpoint()
