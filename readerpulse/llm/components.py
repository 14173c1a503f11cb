"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.session import shared_dir

ONE_PARTITION = 500_000  # links of 16 bytes


def kept(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared checkpoint folder and read from there from now on."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Each step links all neighbours of a node to the smallest of them: first those larger
    than the node, then those smaller, until nothing changes. Rows only ever point to a
    smallest neighbour, so a node with any number of links is reduced before it is joined.
    Up to ``ONE_PARTITION`` links need no shuffle.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges, before = kept(edges), None
    small = edges.count() <= ONE_PARTITION
    together = (lambda frame: frame.coalesce(1)) if small else (lambda frame: frame)
    edges = together(edges).distinct()
    while True:
        both = together(edges.union(edges.select("b", "a")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = kept(together(large.union(least.where("m < a").select("a", "m"))).distinct())
        large = together(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        lower = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        edges = together(kept(together(lower.union(least.select("a", "m"))).distinct()))
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
