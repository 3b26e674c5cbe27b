"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; a component is its smallest node.

    Rounds of large-star and small-star steps: each links the neighbours of a
    node to the smallest of them, which shortens all paths until every
    component is a star. Counts and minima are taken before rows are dealt out,
    and each round is written to the shared folder. A link of a node to itself
    makes it a node.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    edges, before = edges.filter("a > b"), None
    while True:
        # Large star: every larger neighbour of a node goes to the node's smallest neighbour or itself.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Small star: a node and its smaller neighbours go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        edges = written(small.filter("a > b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("n"), F.col("b").alias("component"))
    return nodes.join(stars, F.col("node") == F.col("n"), "left").select("node", F.coalesce("component", "node").alias("component"))
