"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.operators import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, of every node on an edge.

    Every round each node joins its first neighbour, all edges move to the nodes
    joined, and edges within one node vanish.  What comes first changes from
    round to round: the smallest node, which ends a star at once, then the one
    with the smallest hash, which shortens chains.  Each round is written to the
    shared folder, so the loss of an executor costs one round at most.
    """
    edges = materialize(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct(), "edges")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        salt = len(rounds)

        def rank(c: str):
            return F.struct((F.xxhash64(F.lit(salt), c) if salt % 2 else F.col(c)).alias("rank"), F.col(c).alias("node"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
        joined = materialize(
            first.select(F.col("a").alias("node"), F.least("first", rank("a"))["node"].alias("into")), "joined"
        )
        rounds.append(joined)
        left = joined.select(F.col("node").alias("a"), F.col("into").alias("into_a"))
        right = joined.select(F.col("node").alias("b"), F.col("into").alias("into_b"))
        moved = edges.join(left, "a").join(right, "b").filter("into_a <> into_b")
        edges = materialize(
            moved.select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct(),
            "edges",
        )
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("node").alias("into"), F.col("into").alias("last"))
        labels = rounds.pop().join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    labels = materialize(labels, "labels")
    smallest = labels.groupBy("into").agg(F.min("node").alias("component"))
    return labels.join(smallest, "into").select("node", "component")
