"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two bigint columns, ``a`` and ``b``; direction, repeats,
    loops and nulls in it don't matter.  Returns ``node`` and ``root``, one
    row per node other than the roots themselves.  Both steps keep one edge
    per node and neighbour, reduce a node's neighbours to their minimum before
    the shuffle, and leave nodes with many neighbours to skew-join splitting.
    The steps end when every edge leads to a root, that is when no edge ends
    in a node that has an edge to a smaller one.
    """
    edges = scratch.save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _is_star_forest(edges):
        step = scratch.save(_small_star(_large_star(edges).distinct()).distinct())
        scratch.drop(edges)
        edges = step
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether each node has one edge to a smaller node, and that one is a root."""
    count = F.count(F.lit(1))
    uneven = edges.groupBy("a").agg(count.alias("n")).where("n > 1").select("a")
    inner = edges.select(F.col("b").alias("a")).join(edges, "a", "left_semi")
    return uneven.unionByName(inner).isEmpty()
