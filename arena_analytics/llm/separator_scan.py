"""Token counts of the documents in flat token files.

A flat token file is one long run of ids with an end identifier after each
document and no index.  It is read in blocks that take no notice of documents.
Each block is searched for the identifier with one array comparison; a prefix
scan over one small row per block then carries the ids since the last end
across block borders, so documents of any length are counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 18


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    scheme, colon, rest = path.partition(":/")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if colon else path).lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def read_flat_files(spark: SparkSession, path: str, id_bytes: int = 4) -> DataFrame:
    """Blocks of raw little-endian token files of any size.  Only the files'
    lengths are listed; each task reads its own blocks from shared storage."""
    size = BLOCK_IDS * id_bytes

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, place = storage(file)
                with system.open_input_file(place) as source:
                    source.seek(block * size)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file]), pa.array([block]), pa.array([source.read(size)])],
                        ["file", "block", "ids"])

    n_blocks = F.greatest(F.ceil(F.col("length") / size), F.lit(1))
    return (spark.read.format("binaryFile").load(path)
            .select(F.col("path").alias("file"),
                    F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("block"))
            .repartition("file", "block")
            .mapInArrow(read, "file string, block long, ids binary"))


def count_separated(blocks: DataFrame, end_id: int, id_bytes: int = 4) -> DataFrame:
    """Documents of flat files given as blocks (``file``, ``block``, ``ids``).

    Returns ``file``, ``document`` (its number in the file, from 0), ``start``
    (ids before it), ``n_tokens`` (without the end identifier) and ``ended``,
    which is false for ids after a file's last end identifier.  Blocks may have
    any size; empty and NULL blocks hold no ids.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for content in batch.column("ids"):
                ids = np.frombuffer(content.as_py() or b"", f"<u{id_bytes}")
                found.append(np.flatnonzero(ids == end_id))
                sizes.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()),
                 pa.array(found, pa.list_(pa.int64()))], ["file", "block", "n_ids", "ends"])

    kind = blocks.schema["file"].dataType.simpleString()
    found = blocks.select("file", F.col("block").cast("long"), "ids").mapInArrow(
        search, f"file {kind}, block long, n_ids long, ends array<long>")
    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    placed = found.select(
        "*", F.coalesce(F.sum("n_ids").over(before), zero).alias("offset"),
        F.coalesce(F.sum(F.size("ends")).over(before), zero).alias("document"),
        F.lead("block").over(in_file).isNull().alias("is_last"))
    # Where the document that is open at the block's start began.
    placed = placed.withColumn("open", F.coalesce(F.max(
        F.col("offset") + F.try_element_at("ends", F.lit(-1)) + 1).over(before), zero))
    ends = F.transform("ends", lambda end: end + F.col("offset"))
    stop = F.col("offset") + F.col("n_ids")
    placed = placed.select("file", "document", "open", "is_last", stop.alias("stop"),
                           ends.alias("ends"))
    tail = F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, "open")
    placed = placed.withColumn("starts", F.concat(
        F.array("open"), F.transform("ends", lambda end: end + 1)))
    placed = placed.withColumn("ends", F.when(
        F.col("is_last") & (tail < F.col("stop")),
        F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))).withColumn(
        "n_ended", F.size("starts") - 1)
    return placed.select("file", "document", "starts", "n_ended",
                         F.posexplode("ends").alias("k", "end")).select(
        "file", (F.col("document") + F.col("k")).alias("document"),
        F.get("starts", F.col("k")).alias("start"),
        (F.col("end") - F.get("starts", F.col("k"))).alias("n_tokens"),
        (F.col("k") < F.col("n_ended")).alias("ended"))
