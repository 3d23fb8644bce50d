"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.tables import stored


def _large_stars(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node next to it."""
    both = edges.select("node", "root").union(edges.select(F.col("root"), F.col("node")))
    least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
    return (both.join(least, "node").where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())


def _small_stars(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(least, "node")
    return (moved.select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(least.select("node", F.col("low").alias("root")))
            .where(F.col("node") != F.col("root")).distinct())


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with.

    ``links`` holds pairs of ids in columns ``a`` and ``b``.  Nodes that are a
    root themselves have no row.  No step gathers a node's neighbours in one
    place: each keeps a minimum per node and joins it back, so a node with any
    number of links is split like any skewed join.  Every round is written to
    the shared folder, which keeps the plan short.
    """
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where(F.col("node") != F.col("root")).distinct())
    edges = stored(edges, "links")
    state = None
    while True:
        edges = stored(_small_stars(_large_stars(edges)), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return edges
        state = now
