"""The trie of shared beginnings of conversations.

Conversations that open with the same turns share the nodes of those turns, so a
trainer can compute a shared beginning once. Every node stands for one sequence
of first turns; the root stands for none.

A running digest of the turns names each node. Most sequences belong to a single
conversation, and those need no grouping: a count-min sketch of all digests
counts at least as many conversations as a node has, so where it counts one, the
node is emitted as it stands. Only nodes that may be shared are shuffled and
grouped exactly. The sketch is a bitmap of at most ``MOST_CELLS`` cells a row;
when more digests than that fill it, more nodes are grouped exactly and the
result stays the same.

Texts are digested where they are read and never shuffled. Running values over a
long conversation are computed in blocks of ``BLOCK`` turns and then carried from
block to block, so no conversation has to fit one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.staging import staged

#: Turns of a conversation whose running values are computed together.
BLOCK = 1000
#: Rows of the count-min sketch.
SKETCH_ROWS = 2
#: Cells of a sketch row for each digest, and the most there can be (16 MB of bits a row).
CELLS_PER_DIGEST = 8
MOST_CELLS = 2 ** 27
#: Size of the pieces in which Spark builds bitmaps.
BUCKET_BYTES = 4096
#: The node of no turns.
ROOT = (0, 0)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes, ends_sha256).

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further
    ids that have no turns. A node is named by its smallest conversation and its
    depth, so its last turn is that conversation's turn number ``depth``.

    * ``n_convs`` counts the conversations that begin with the node's turns,
      ``n_children`` its next turns, ``n_leaves`` the nodes without a next turn in
      its subtree, itself included.
    * ``saved_bytes`` is what the subtree saves: for each node its last text's
      UTF-8 bytes for every conversation but one.
    * ``ends_sha256`` digests the ids of the conversations that end at the node,
      ascending and joined by commas. They are hashed in one pass as they stream
      in order, so their number does not matter for memory.

    Turns go by number, NULL first; turns of one number keep an order that depends
    on their content alone. A NULL role or text counts as empty. Rows without a
    conv_id are left out. Without conversations there are no nodes.
    """
    paths = staged(_paths(staged(_placed(turns), "turn-places"), conversations), "turn-paths")
    proven = _singleton_test(paths)
    alone = F.col("alone")
    paths = staged(paths.select("*", proven("node", F.col("depth") > 0).alias("alone"),
                                proven("parent", F.col("depth") > 1).alias("parent_alone")), "screened-paths")
    shared, single = paths.where(~alone), paths.where(alone)

    nodes = staged(shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_convs")), "shared-nodes")
    heads = single.where("NOT parent_alone")
    children = (nodes.where("depth > 0").select("parent").unionAll(heads.select("parent"))
                .groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")))
    nodes = staged(nodes.join(children, "node", "left").fillna(0, "n_children"), "nodes-with-children")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    known_parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    empty = F.sha2(F.lit("").cast("binary"), 256)
    grouped = (nodes.join(_subtree_sums(shared, single, nodes), "node").join(_ends(shared), "node", "left")
               .join(parents, "parent", "left")
               .select("conv_id", "depth", known_parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                       "saved_bytes", F.coalesce("ends_sha256", empty).alias("ends_sha256")))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    local = [F.lit(1).cast("long").alias("n_convs"), F.when(F.col("last"), none).otherwise(one).alias("n_children"),
             one.alias("n_leaves"), none.alias("saved_bytes"),
             F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(empty)
             .alias("ends_sha256")]
    tails = single.where("parent_alone").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *local)
    tops = (heads.join(parents, "parent", "left")
            .select("conv_id", "depth", known_parent.alias("parent_conv_id"), *local))
    return grouped.unionAll(tops).unionAll(tails)


def _placed(turns: DataFrame) -> DataFrame:
    """(conv_id, block, depth, last, n_bytes, own): each turn's place in its conversation and its digest there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-2 ** 62)).alias("block"),
        F.octet_length(text).cast("long").alias("n_bytes"), _digest(role, text).alias("content"))
    inside = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "content")
    blocks = rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("turns"))
    by_block = Window.partitionBy("conv_id").orderBy("block")
    before = F.coalesce(F.sum("turns").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("conv_id", "block", "turns", before.alias("before"),
                           F.lead("block").over(by_block).isNull().alias("last_block"))
    return (rows.withColumn("place", F.row_number().over(inside)).join(blocks, ["conv_id", "block"])
            .withColumn("depth", F.col("before") + F.col("place"))
            .select("conv_id", "block", "depth", (F.col("last_block") & (F.col("place") == F.col("turns"))).alias("last"),
                    "n_bytes", _digest("depth", "content").alias("own")))


def _paths(placed: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, last, n_bytes, node, parent) for each turn and each conversation's root.

    A node's digest combines those of the turns up to it, so a parent's digest is
    the node's without its last turn.
    """
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    blocks = placed.groupBy("conv_id", "block").agg(_both(F.bit_xor, "own").alias("whole"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", _both(lambda half: F.coalesce(F.bit_xor(half).over(before), F.lit(0)),
                                                     "whole").alias("before"))
    turns = (placed.withColumn("running", _both(lambda half: F.bit_xor(half).over(inside), "own"))
             .join(blocks, ["conv_id", "block"]).withColumn("node", _without("running", "before"))
             .select("conv_id", "depth", "last", "n_bytes", "node", _without("node", "own").alias("parent")))
    known = placed.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        without_turns = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(
            known, "conv_id", "left_anti")
        known = known.unionAll(without_turns.select("conv_id", F.lit(True)))
    root = F.struct(*[F.lit(half).cast("long").alias(name) for half, name in zip(ROOT, "ab")])
    zero = F.lit(0).cast("long")
    return turns.unionAll(known.select("conv_id", zero, "last", zero, root, root))


def _digest(*parts: Column | str) -> Column:
    """128 bits of the parts as two numbers."""
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def _both(change: Callable[[Column], Column], digest: str) -> Column:
    return F.struct(*[change(F.col(f"{digest}.{half}")).alias(half) for half in "ab"])


def _without(digest: str, other: str) -> Column:
    return F.struct(*[F.col(f"{digest}.{half}").bitwiseXOR(F.col(f"{other}.{half}")).alias(half) for half in "ab"])


def _singleton_test(paths: DataFrame) -> Callable[[str, Column], Column]:
    """A test whether a digest provably belongs to one conversation, from a count-min sketch of all.

    Only which cells count two or more matters, so the driver gets one bit a cell.
    """
    digests = paths.count()
    width = min(MOST_CELLS, 2 ** max(15, int(digests * CELLS_PER_DIGEST).bit_length()))

    def cells(node: str) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(row), node), F.lit(width)) + row * width for row in range(SKETCH_ROWS)]

    counted = (paths.where("depth > 0").select(F.explode(F.array(*cells("node"))).alias("cell"))
               .groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    number = F.col("cell") + 1  # Spark's bitmaps count from 1
    words = (counted.groupBy(F.bitmap_bucket_number(number).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect())
    bitmap = np.zeros((-(-SKETCH_ROWS * width // (8 * BUCKET_BYTES)), BUCKET_BYTES), np.uint8)
    for bucket, bits in words:
        bitmap[bucket - 1] = np.frombuffer(bits, np.uint8)
    shared = paths.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @F.pandas_udf("boolean")
    def single(*found: pd.Series) -> pd.Series:
        often = np.ones(len(found[0]), bool)
        for cell in found:
            cell = cell.to_numpy()
            often &= (shared.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
        return pd.Series(~often)

    return lambda node, applies: applies & single(*cells(node))


def _subtree_sums(shared: DataFrame, single: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, n_leaves, saved_bytes) of shared nodes.

    Each node's own share is booked on its smallest conversation only, so adding up
    what the conversations of a node hold from its depth on counts each node of the
    subtree once.
    """
    saved = (F.col("n_convs") - 1) * F.col("n_bytes")
    nowhere = F.lit(None).cast(nodes.schema["node"].dataType)
    zero = F.lit(0).cast("long")
    booked = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                          saved.alias("saved")).where("leaves > 0 OR saved > 0")
    booked = booked.unionAll(single.where("last").select("conv_id", "depth", F.lit(1).cast("long"), zero))
    rows = (shared.select("conv_id", "depth", "node", zero.alias("leaves"), zero.alias("saved"))
            .unionAll(booked.select("conv_id", "depth", nowhere, "leaves", "saved"))
            .withColumn("block", F.floor(F.col("depth") / BLOCK)))
    below = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (booked.groupBy("conv_id", F.floor(F.col("depth") / BLOCK).alias("block"))
              .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
    every_block = rows.select("conv_id", "block").distinct().join(blocks, ["conv_id", "block"], "left")
    after = every_block.select("conv_id", "block", *[F.coalesce(F.sum(name).over(later), F.lit(0)).alias(f"{name}_after")
                                                     for name in ("leaves", "saved")])
    sums = rows.select("conv_id", "block", "node", *[F.sum(name).over(below).alias(name) for name in ("leaves", "saved")])
    return (sums.where("node IS NOT NULL").join(after, ["conv_id", "block"]).groupBy("node")
            .agg(F.sum(F.col("leaves") + F.col("leaves_after")).alias("n_leaves"),
                 F.sum(F.col("saved") + F.col("saved_after")).alias("saved_bytes")))


def _ends(shared: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the nodes where conversations end."""
    ending = (shared.where("last").select("node.a", "node.b", "conv_id").repartition("a", "b")
              .sortWithinPartitions("a", "b", "conv_id"))
    found = ending.mapInPandas(_hash_sorted_ids, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")


def _hash_sorted_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash each node's ids, which follow each other in order but may span many batches."""
    current, state = None, None
    for batch in batches:
        a, b, ids = (batch[name].to_numpy() for name in ("a", "b", "conv_id"))
        changes = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        rows = []
        for start, end in zip([0, *changes], [*changes, len(ids)]):
            if start == end:
                continue
            joined = ",".join(map(str, ids[start:end].tolist())).encode()
            if current == (a[start], b[start]):
                state.update(b"," + joined)
                continue
            if current is not None:
                rows.append((*current, state.hexdigest()))
            current, state = (a[start], b[start]), hashlib.sha256(joined)
        yield pd.DataFrame(rows, columns=["a", "b", "ends_sha256"])
    if current is not None:
        yield pd.DataFrame([(*current, state.hexdigest())], columns=["a", "b", "ends_sha256"])
