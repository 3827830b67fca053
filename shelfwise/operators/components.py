"""Connected components of a graph that is far larger than any one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfwise.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))


def _star(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The neighbours of each node, with the smallest id among it and them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u"), least


def _fingerprint(edges: DataFrame) -> Row:
    """Equal for equal sets of edges, whatever their order."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest id it is joined to.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours to the smallest one it knows, then ties itself and its smaller
    neighbours to the smallest of those.  Components shrink to stars in few
    rounds whatever their shape.  Each round is one aggregation and one join
    with a written table behind it, so a node with very many edges is split
    like any skewed join key, and a lost executor repeats one round at most.
    Edges of a node to itself and edges with a null end are left out.
    """
    edges = materialize(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = _fingerprint(edges)
    while True:
        neighbours, _ = _star(_both_ways(edges))
        large = neighbours.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        smaller, least = _star(down)
        small = smaller.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
        edges = materialize(small.filter("a <> b").distinct(), "edges")
        now = _fingerprint(edges)
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = now
