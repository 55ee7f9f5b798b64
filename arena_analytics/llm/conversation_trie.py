"""The prefix trie of a set of conversations, with totals of every subtree.

Conversations that start with the same turns share a path from the root, so the
trie shows what a store or a model's cache saves by keeping shared turns once.

Totals of subtrees are found by time-forward processing: nodes are sorted by
level, deepest first, and each passes its totals to its parent through a
priority queue, from which the parent takes them when its turn comes.  Spark
sorts, and the queue spills to disk, so neither needs to fit in memory.  This
is done twice: within shards, which are the largest subtrees of at most
``shard_members`` conversations, and then over the nodes above the shards'
roots, which get the roots' totals already added up.  A turn that a third of all
conversations start with therefore has its subtree spread over many tasks.

NULL roles and texts count as ''.  Turns are ordered by number, NULL first, then
by role, then by a hash of the text; repeated turns each count.  Rows without a
conversation id are left out, as are further columns.  Without conversations
there is no trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arena_analytics.llm.spilling_queue import SpillingQueue
from arena_analytics.operators.sequence import positions
from arena_analytics.session import materialize

TURNS_PER_BLOCK = 1000
IDS_PER_LIST = 4096
HALF = (1 << 32) - 1


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns by their place in the conversation: ``conv_id``, ``position`` from
    1, two hashes ``a`` and ``b`` of role and text, and ``n_chars`` of the text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.char_length(text).cast("long").alias("n_chars"))
    block = F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(0))
    return positions(turns, ["conv_id"], ["turn", "role", "a"],
                     [F.col("turn").isNotNull(), block]).drop("turn", "role")


def _path_key(depth: F.Column, sums: list[F.Column]) -> F.Column:
    return F.unhex(F.md5(F.concat_ws(",", depth, *sums).cast("binary")))


def path_nodes(turns: DataFrame) -> DataFrame:
    """Each turn with the trie node it leads to (``node``) and its ``parent``.

    A node's key is made of sums of hashes of (position, turn) over the path, so
    long conversations are summed in blocks."""
    parts = [F.xxhash64("position", "a", "b", F.lit(k)) for k in (1, 2)]
    halves = {f"s{k}{side}": value for k, part in enumerate(parts) for side, value in
              (("l", part.bitwiseAND(F.lit(HALF))), ("h", F.shiftrightunsigned(part, 32)))}
    summed = positions(turns, ["conv_id"], ["position"],
                       [F.floor(F.col("position") / TURNS_PER_BLOCK)], sums=halves, position="depth")
    return summed.select(
        "conv_id", "depth", "n_chars", _path_key(F.col("depth"), [F.col(s) for s in halves])
        .alias("node"), _path_key(F.col("depth") - 1, [F.col(s) - v for s, v in halves.items()])
        .alias("parent"))


ROOT = hashlib.md5(b"0,0,0,0,0").digest()  # as _path_key gives for depth 0

NODE = "node binary, depth long, conv_id long, n_convs long"
TOTALS = "n_children long, n_leaves long, saved_tokens long"


def pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the nodes of whole subtrees, sorted by level, deepest first, then
    by key.  Nodes come with the totals they have from elsewhere; those marked
    ``top`` have no parent here and get no ``parent_conv_id``."""
    queue = SpillingQueue()
    names = ["node", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
             "parent", "parent_conv_id"]
    for batch in batches:
        done: list[tuple] = []
        for node, depth, conv, n_convs, children, leaves, saved, parent, top in zip(
                *(batch.column(c).to_pylist() for c in (*names[:8], "top"))):
            while (first := queue.peek()) and first[:2] == (-depth, node):
                child = queue.pop()[2:]
                done.append((*child, node, conv))
                children, leaves, saved = children + 1, leaves + child[5], saved + child[6]
            total = (node, depth, conv, n_convs, children, leaves or 1, saved)
            if top:
                done.append((*total, parent, None))
            else:
                queue.push((1 - depth, parent, *total))
        kinds = [pa.binary(), *[pa.int64()] * 6, pa.binary(), pa.int64()]
        columns = zip(*done) if done else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _completed(nodes: DataFrame) -> DataFrame:
    return nodes.mapInArrow(pass_up, f"{NODE}, {TOTALS}, parent binary, parent_conv_id long")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of ids, which come one after the other."""
    at, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node != at:
                if digest:
                    done.append((at, digest.hexdigest()))
                at, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                          pa.array([d[1] for d in done], pa.string())],
                                         ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.binary()),
                                          pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_hashes(ends: DataFrame) -> DataFrame:
    """For each node, the hash of the ids of the conversations that end there:
    decimal, ascending, with commas.  The ids are joined to lists in parallel,
    so the pass in order, which a hash needs, is over few long strings."""
    lists = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_LIST).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
        .alias("ids"))
    return (lists.repartition("node").sortWithinPartitions("node", "part")
            .select("node", "ids").mapInArrow(_hash_lists, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_members: int = 1 << 16) -> DataFrame:
    """One row per node of the trie of numbered turns, the root included.

    ``turns`` is as ``numbered_turns`` returns it.  ``conversations`` may name all
    ``conv_id``, each once, to include those without turns.  A node is named by
    the least conversation through it and its ``depth``; ``n_convs`` is the number
    of conversations through it, ``n_leaves`` that of childless nodes in its
    subtree, ``saved_tokens`` the letters that its subtree saves by keeping shared
    turns once, ``ends_sha256`` a hash of the conversations that end there.
    """
    paths = materialize(path_nodes(turns))
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        last = conversations.select("conv_id").join(last, "conv_id", "left")
    ends = materialize(last.select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node")))

    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where(
        "n_convs > 0").select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
                              F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs",
                              F.lit(0).cast("long").alias("n_chars"))
    nodes = materialize(paths.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.max("n_chars").alias("n_chars"))
        .select(*root.columns).union(root).select(
            "node", "parent", "depth", "conv_id", "n_convs",
            ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens")))

    # A node above the shards has over shard_members conversations, so there are
    # few: at most the number of turns / shard_members, and the root.
    above = nodes.where((F.col("n_convs") > shard_members) | (F.col("depth") == 0))
    shards = (paths.join(above.select("node"), "node", "left_anti").groupBy("conv_id")
              .agg(F.min_by("node", "depth").alias("shard")))
    zero = F.lit(0).cast("long")
    below = (nodes.where((F.col("n_convs") <= shard_members) & (F.col("depth") > 0))
             .join(shards, "conv_id")
             .select("*", zero.alias("n_children"), zero.alias("n_leaves"),
                     (F.col("node") == F.col("shard")).alias("top"))
             .repartition("shard").sortWithinPartitions(F.col("depth").desc(), "node"))
    below = materialize(_completed(below))
    roots = below.where(F.col("parent_conv_id").isNull())
    from_shards = roots.groupBy("parent").agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below_saved")).withColumnRenamed("parent", "node")
    top = (above.join(from_shards, "node", "left").fillna(0)
           .select("node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves",
                   (F.col("saved_tokens") + F.col("below_saved")).alias("saved_tokens"),
                   (F.col("depth") == 0).alias("top"))
           .repartition(1).sortWithinPartitions(F.col("depth").desc(), "node"))
    heads = above.select(F.col("node").alias("parent"), F.col("conv_id").alias("head"))
    placed = roots.drop("parent_conv_id").join(heads, "parent").withColumnRenamed(
        "head", "parent_conv_id")
    complete = (below.where(F.col("parent_conv_id").isNotNull()).unionByName(placed)
                .unionByName(_completed(top)))
    no_ends = F.lit(hashlib.sha256().hexdigest())
    return complete.join(end_hashes(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", no_ends).alias("ends_sha256"))
