"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (``a``, ``b``: long) the smallest node that it is connected to.

    Alternates large-star and small-star steps: each node's neighbours are linked to the
    smallest of them, until every component is one star around its smallest node. The number
    of steps grows with the logarithm of the graph, long chains included. Returns ``node`` and
    ``root``; nodes without a link to another one are missing. Null nodes are ignored.
    """
    edges = _distinct(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _link_to_smallest(both).where("a > b")
        stars = _distinct(_link_to_smallest(large).where("a > b"))
        if not _changed(edges, stars):
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = stars


def _link_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, and the node, to the smallest node among them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b")))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.distinct().checkpoint()


def _changed(old: DataFrame, new: DataFrame) -> bool:
    """Whether two tables of distinct links differ."""
    digest = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return old.agg(*digest).first() != new.agg(*digest).first()
