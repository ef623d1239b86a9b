"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected links ``(a, b)``; the root is the smallest
    node that can be reached.

    Each round hangs a node's neighbours below the smallest of them, first the
    larger neighbours and then the smaller ones. Both steps keep the components
    and flatten them, so that a logarithmic number of rounds leaves only stars.
    """
    edges = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    state = fingerprint(edges)
    while True:
        edges = stored(hang_smaller(hang_larger(edges)), "links")
        before, state = state, fingerprint(edges)
        if state == before:
            return edges


def fingerprint(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "root")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.pmod(mixed, F.lit(1 << 31)))).first())


def hang_larger(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return both.where("root > node").join(least, "node").select(
        F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def hang_smaller(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where("root != least").select(
        F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionByName(least.select("node", F.col("least").alias("root"))).distinct()
