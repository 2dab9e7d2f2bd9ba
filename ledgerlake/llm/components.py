"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b): root is the smallest node reachable.

    Each round first points a node's larger neighbours at the smallest node
    that it knows, then does the same for its smaller ones, until the links are
    stars around the roots.  A chain of n links takes rounds in proportion to
    log n.  Every round's links are written to the checkpoint folder, so a lost
    executor costs one round at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges, before = edges.distinct().checkpoint(), None
    while (state := _state(edges)) != before:
        before = state
        edges = _point_smaller(_point_larger(edges)).checkpoint()
    return edges


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of links; a round that changes none ends the loop."""
    folded = F.xxhash64("node", "root")
    return tuple(edges.agg(F.count("*"), F.bit_xor(folded), F.sum(F.shiftrightunsigned(folded, 32))).first())


def _point_larger(edges: DataFrame) -> DataFrame:
    both = edges.select("node", F.col("root").alias("other")).union(
        edges.select(F.col("root").alias("node"), F.col("node").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), "root").distinct()


def _point_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(smallest, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(smallest.select("node", F.col("least").alias("root"))).distinct()
