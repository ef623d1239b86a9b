"""The tree of shared beginnings of many conversations, by hashes of blocks of turns.

A node is a distinct sequence of first turns; every conversation that starts with it
is a member. Conversations are first grouped by the sequences that end at multiples of
``BLOCK`` turns. Where all members of one such sequence also share the next, the
nodes between them have these members too, so one conversation stands for all. Only
inside blocks in which conversations part ways are members grouped turn by turn.

Sums over subtrees need no walk through the tree: a node's values are put on its
smallest member, summed from the end of each conversation to its beginning, and
added up over the members of each node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import broadcast_if_few, stored

BLOCK = 4          # turns that are first compared as one
ID_RANGE = 4096    # width of the ranges in which conversation ids are listed


def root() -> Column:
    """The path of a conversation before its first turn."""
    zero = F.lit(0).cast("long")
    return F.struct(zero.alias("a"), zero.alias("b"))


def turn_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, path, before, n_bytes`` for every turn, and depth 0 for every conversation.

    ``path`` is a 128-bit hash of all turns so far, ``before`` that without the last turn.
    Each turn is hashed with its place, so a running XOR tells sequences apart.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, role, F.lit(1)).alias("y"),
                          F.octet_length(text).cast("long").alias("n_bytes"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    placed = hashed.withColumn("depth", F.row_number().over(in_order))
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    marks = {"a": F.xxhash64("depth", "x", "y"), "b": F.xxhash64("y", "depth", "x")}
    so_far = by_depth.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paths = placed.select("conv_id", "depth", "n_bytes", F.struct(
        *[F.bit_xor(mark).over(so_far).alias(name) for name, mark in marks.items()]).alias("path"))
    before = F.coalesce(F.lag("path").over(by_depth), root())
    begun = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("n_bytes"), root().alias("path"),
        F.lit(None).cast("struct<a:bigint,b:bigint>").alias("before"))
    return paths.withColumn("before", before).unionByName(begun)


def united_blocks(ends: DataFrame) -> DataFrame:
    """``block_end, united, first``: blocks that all members of their beginning share, with the number
    of members and the smallest. ``ends`` has each conversation's path at every multiple of ``BLOCK``."""
    in_order = Window.partitionBy("conv_id").orderBy("depth")
    blocks = stored(ends.withColumn("start", F.lag("path").over(in_order)).groupBy("path", "start").agg(
        F.count("*").alias("united"), F.min("conv_id").alias("first")), "tree-blocks")
    members = blocks.select(F.col("path").alias("start"), F.col("united").alias("started"))
    return blocks.where("start IS NOT NULL").join(members, "start").where("united = started").select(
        F.col("path").alias("block_end"), "united", "first")


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """``path, before, depth, n_bytes, conv_id, n_convs`` for every node; ``conv_id`` is the smallest member."""
    in_block = Window.partitionBy("conv_id", F.ceil(F.col("depth") / BLOCK))
    at_end = F.when(F.col("depth") % BLOCK == 0, F.col("path"))
    united = stored(united_blocks(paths.where(F.col("depth") % BLOCK == 0)), "tree-united")
    placed = paths.withColumn("block_end", F.max(at_end).over(in_block))
    told_apart = placed.join(broadcast_if_few(united), "block_end", "left").where(
        F.col("first").isNull() | (F.col("first") == F.col("conv_id")))
    return told_apart.groupBy("path").agg(
        F.first("before").alias("before"), F.first("depth").alias("depth"), F.first("n_bytes").alias("n_bytes"),
        F.min("conv_id").alias("conv_id"), F.coalesce(F.max("united"), F.count("*")).alias("n_convs"))


def subtree_sums(paths: DataFrame, nodes: DataFrame, columns: list[str]) -> DataFrame:
    """``path`` and the sums of ``columns`` over each node and all nodes below it."""
    to_end = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    own = paths.select("conv_id", "depth", "path").join(nodes.select("conv_id", "depth", *columns), ["conv_id", "depth"], "left")
    summed = own.select("path", *[F.coalesce(F.sum(c).over(to_end), F.lit(0)).alias(c) for c in columns])
    return summed.where(" OR ".join(f"{c} != 0" for c in columns)).groupBy("path").agg(*[F.sum(c).alias(c) for c in columns])


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    Reads ``conv_id, turn, role, text``, and the ``conv_id`` of all conversations, those
    without turns included. Returns the nodes: ``path`` (their key), ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes below, or the node itself) and ``saved_bytes`` (text bytes
    that the subtree stores once instead of per member); and ``conv_id, path`` per conversation.

    Turns go by number, null first; turns that repeat a number by their hash. Null roles and
    texts are empty. Without conversations there are no nodes.
    """
    paths = stored(turn_paths(turns, conversations), "tree-paths")
    found = stored(prefix_nodes(paths), "tree-nodes")
    children = found.where("before IS NOT NULL").groupBy(F.col("before").alias("path")).agg(F.count("*").alias("n_children"))
    nodes = stored(found.join(children, "path", "left").na.fill(0, ["n_children"])
                   .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                   .withColumn("saved_bytes", (F.col("n_convs") - 1) * F.col("n_bytes")), "tree-counted")
    parents = nodes.where("n_children > 0").select(F.col("path").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    sums = subtree_sums(paths, nodes, ["n_leaves", "saved_bytes"])
    told = nodes.drop("n_leaves", "saved_bytes").join(broadcast_if_few(parents), "before", "left").join(sums, "path")
    last = paths.groupBy("conv_id").agg(F.max_by("path", "depth").alias("path"))
    return told.select("path", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), last


def listed_digests(members: DataFrame) -> DataFrame:
    """``path, digest``: SHA-256 of the ids of each path's conversations, ascending and joined by commas.

    Ids are listed per range of ids; a path's lists then stream through one hash, so no
    list is ever whole in memory.
    """
    lists = members.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("at")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    in_order = lists.select(F.col("path.a").alias("a"), F.col("path.b").alias("b"), "at", "ids").repartition(
        "a", "b").sortWithinPartitions("a", "b", "at")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if path == (a, b):
                    state.update(b"," + ids.encode())
                else:
                    if path:
                        done.append((*path, state.hexdigest()))
                    path, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "digest"])
        if path:
            yield pd.DataFrame([(*path, state.hexdigest())], columns=["a", "b", "digest"])

    return in_order.select("a", "b", "ids").mapInPandas(digest, "a long, b long, digest string").select(
        F.struct("a", "b").alias("path"), "digest")


def tree_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the tree with a digest of the conversations that end at each, to compare two trees."""
    nodes, ends = prefix_tree(turns, conversations)
    return nodes.join(listed_digests(ends), "path", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
