"""Connected components of a graph given by its edges, as Spark joins.

Every round links each node to the smallest node it can see, first among its
larger neighbours and then among its smaller ones, until all nodes of a
component point straight at its smallest. Nodes stay distributed, and every
round's edges are written to the checkpoint folder, so a lost executor costs
one round and not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For edges (node, neighbour): each with the smallest neighbour, itself included."""
    least = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    return edges.join(least.withColumn("least", F.least("node", "least")), "node")


def _round(edges: DataFrame) -> DataFrame:
    """Edges (node, neighbour) with node > neighbour, one step closer to stars."""
    both = edges.unionAll(edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
    large = (_to_smallest(both).where(F.col("neighbour") > F.col("node"))
             .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour")).distinct())
    small = _to_smallest(large)
    return (small.select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
            .unionAll(small.select("node", F.col("least").alias("neighbour")))
            .where(F.col("node") > F.col("neighbour")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "neighbour"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) of any orderable type to (node, root), the root being the smallest node.

    Self-loops and repeated edges change nothing; nodes without an edge to
    another are not returned.
    """
    edges = materialize(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour")).distinct())
    state, before = _state(edges), None
    while state != before:
        edges, before = materialize(_round(edges)), state
        state = _state(edges)
    roots = edges.select(F.col("neighbour").alias("node")).distinct()
    return (edges.select("node", F.col("neighbour").alias("root"))
            .unionAll(roots.select("node", F.col("node").alias("root"))))
