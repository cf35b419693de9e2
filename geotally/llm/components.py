"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component's name is its smallest node.

    Alternates "large star" and "small star" steps: each connects a node's
    neighbours to the smallest of them, until every component is a star
    around its smallest node. Edges that are such stars from the start are
    returned at once. Every step is a count-like aggregate and a join,
    so neither a huge component nor a node with many edges ends in one task,
    and each round is written to the shared folder. Self-loops, repeated edges
    and nulls are ignored.
    """
    stars = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "edges",
    )
    while not _are_stars(stars):
        both = stars.select(F.col("a").alias("u"), F.col("b").alias("v")).union(stars.select("b", "a"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(small.union(lowest).distinct(), "stars")
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every larger end ``a`` of the distinct edges ``(a, b)`` has no other edge."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("larger")).union(edges.select("b", F.lit(0)))
    joined = ends.groupBy("node").agg(F.sum("larger").alias("larger"), F.count(F.lit(1)).alias("edges"))
    return joined.where("larger > 0 AND edges > 1").agg(F.count(F.lit(1))).first()[0] == 0
