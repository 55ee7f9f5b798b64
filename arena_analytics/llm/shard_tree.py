"""Shards chosen by weighted hash draws down a tree of regions and racks.

A row descends the tree.  At each level every child draws a number from the
row's key and the child's name, exponentially distributed with the child's
weight as its rate, and the smallest draw wins, so a child gets rows in
proportion to its weight.  A change of weights below one child changes only
that child's draws: rows move only into or out of subtrees whose weight
changed.  A shard added later stands in a region of its own, so it takes rows
from all others and moves none between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arena_analytics.llm.tables import read_table
from arena_analytics.session import fresh_dir

#: A tree is a dict of named children; a leaf is (shard number, weight).
Tree = dict


def plan(shards: int, racks: int = 3, per_rack: int = 4,
         weights: dict[int, float] | None = None) -> Tree:
    """Fill racks of ``per_rack`` shards and regions of ``racks`` racks in turn.
    Weights are 1 unless given."""
    tree: Tree = {}
    for shard in range(shards):
        rack, place = divmod(shard, per_rack)
        region = tree.setdefault(f"region{rack // racks}", {})
        region.setdefault(f"rack{rack % racks}", {})[f"shard{place}"] = (
            shard, (weights or {}).get(shard, 1.0))
    return tree


def grow(tree: Tree, shard: int, rate: float = 1.0) -> Tree:
    """The tree with one more shard, as a region of its own."""
    return tree | {f"added{shard}": (shard, rate)}


def weight(node: Tree | tuple[int, float]) -> float:
    """The sum of a subtree's shard weights."""
    return node[1] if isinstance(node, tuple) else sum(map(weight, node.values()))


def draw(key: Column, name: str, rate: float) -> Column:
    """An exponential draw from (key, name); infinite for a weight of zero."""
    if rate <= 0:
        return F.lit(float("inf"))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11).cast("double")
    return -F.log((bits + 0.5) / F.lit(2.0 ** 53)) / F.lit(rate)


def choose(key: Column, node: Tree | tuple[int, float], path: str = "") -> Column:
    """The shard number a key descends to."""
    if isinstance(node, tuple):
        return F.lit(node[0])
    names = sorted(node)
    if len(names) == 1:
        return choose(key, node[names[0]], f"{path}/{names[0]}")
    draws = [draw(key, f"{path}/{name}", weight(node[name])) for name in names]
    least = F.least(*draws)
    chosen = F.lit(None).cast("int")
    for name, drawn in reversed([*zip(names, draws)]):
        chosen = F.when(drawn == least, choose(key, node[name], f"{path}/{name}")
                        ).otherwise(chosen)
    return chosen


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree, block_rows: int = 100_000,
                  ) -> DataFrame:
    """Place every row by its document id and number the rows of each shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``law`` ("key"), ``shard``, ``slot`` (0, 1, ... within the
    shard) and ``grown_shard``, the place in the tree ``grown``.  A NULL text
    counts as empty; a NULL id is a key like any other, and rows that share an
    id share a shard.

    Slots are numbered in blocks of neighbouring stored rows: the rows before a
    block come from a sum over one row per block, so no task holds a shard.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.col("doc_id")
    path = fresh_dir(docs.sparkSession, "shards")
    (docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                 F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                 F.monotonically_increasing_id().alias("row"))
     .withColumn("shard", choose(key, tree)).withColumn("grown_shard", choose(key, grown))
     .write.parquet(path))
    stored = docs.sparkSession.read.parquet(path).withColumn(
        "block", F.floor(F.col("row") / block_rows))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = stored.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    in_block = Window.partitionBy("shard", "block").orderBy("row")
    numbered = stored.withColumn("place", F.row_number().over(in_block) - 1)
    return numbered.join(blocks, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("before") + F.col("place")).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """All documents over ``shards`` shards, and where one more would put them."""
    return assign_shards(read_table(spark, source_dir, "documents"),
                         plan(shards), grow(plan(shards), shards))
