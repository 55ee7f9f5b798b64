"""Token ids in fixed-width bit packing.

Every id takes the fewest bits that can hold the vocabulary's largest id.  A
packed folder is a Parquet table with one row per block: the packed ids, their
width and number, and the ids and end offsets of the block's documents.  Blocks
stand in ascending order of document id, and within a file each block knows how
many ids stand before it.  As the width is fixed, any range of ids is found by
arithmetic and unpacked with whole-array operations; block bounds are plain
columns, so a lookup of one document reads only the row groups that can hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arena_analytics.llm.bpe import Encoder, read_definition
from arena_analytics.llm.library_words import LibraryWords, special_tokens
from arena_analytics.llm.tables import default_tokenizer, read_table
from arena_analytics.llm.text_arrays import slices
from arena_analytics.session import fresh_dir

BLOCK = ("file int, first_doc long, last_doc long, before_in_file long, width int, n_ids long, "
         "doc_ids array<long>, ends array<long>, ids binary")
RESULT = "doc_id long, start_in_file long, file int, n_tokens long, ids_crc32 long"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids in ``width`` bits each, lowest bit first; 64 ids fill ``width`` words."""
    rows = -(-len(ids) // 64)
    table = np.zeros((rows, 64), np.uint64)
    table.reshape(-1)[:len(ids)] = ids
    words = np.zeros((rows, width), np.uint64)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        words[:, word] |= table[:, k] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= table[:, k] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()[:-(-len(ids) * width // 8)]


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, without reading the others."""
    first, last = start // 64, -(-stop // 64)
    part = packed[first * width * 8:last * width * 8]
    words = np.frombuffer(part.ljust((last - first) * width * 8, b"\0"), "<u8")
    words = words.reshape(-1, width)
    table = np.empty((len(words), 64), np.uint64)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        table[:, k] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            table[:, k] |= words[:, word + 1] << np.uint64(64 - shift)
    table &= np.uint64((1 << width) - 1)
    return table.reshape(-1)[start - first * 64:stop - first * 64].astype(np.uint32)


def write_packed(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Encode every text, append ``end_id``, and write packed blocks to ``path``.

    A NULL text has only its end id.  NULL document ids stand first; rows with
    the same document id are all written, in the order of their texts' hashes.
    """
    definition = read_definition(tokenizer_file)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        special, largest = special_tokens(definition)
        encoder = Encoder(LibraryWords(definition), special)
        width = max(largest, end_id).bit_length()
        before = 0
        for batch in slices(batches):
            ids, offsets = encoder(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            ends = offsets[1:] + np.arange(1, len(offsets))
            doc_ids = batch.column("doc_id")
            row = [TaskContext.get().partitionId(), doc_ids[0].as_py(), doc_ids[-1].as_py(),
                   before, width, len(ids), doc_ids.to_pylist(), ends, pack(ids, width)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, (
                    pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(),
                    pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))],
                ["file", "first_doc", "last_doc", "before_in_file", "width", "n_ids",
                 "doc_ids", "ends", "ids"])
            before += len(ids)

    order = ["doc_id", "text_hash"]
    (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .select("doc_id", "text").mapInArrow(blocks, BLOCK).write.parquet(path))


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a packed folder: the number of ids before it,
    its own number and the CRC-32 of its ids as 32-bit little-endian words."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["ids"], row["width"], 0, row["n_ids"]).astype("<u4")
                bounds = np.array([0, *row["ends"]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["before_in_file"] + bounds[:-1]),
                    pa.array([row["file"]] * len(row["ends"]), pa.int32()),
                    pa.array(np.diff(bounds)),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])],
                             pa.int64())],
                    ["doc_id", "start_in_file", "file", "n_tokens", "ids_crc32"])

    stored = spark.read.schema(BLOCK).parquet(path)
    # One row per file, so this window stays small whatever the data.
    files = stored.groupBy("file").agg(F.sum("n_ids").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(
            Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("before_file"))
    return (stored.select("file", "before_in_file", "width", "n_ids", "doc_ids", "ends", "ids")
            .mapInArrow(documents, RESULT).join(files, "file")
            .select("doc_id", (F.col("before_file") + F.col("start_in_file")).alias("start"),
                    "n_tokens", "ids_crc32"))


def document_ids(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of one document (a list for each row that has this id)."""
    blocks = spark.read.schema(BLOCK).parquet(path).where(
        (F.col("first_doc").isNull() | (F.col("first_doc") <= doc_id))
        & (F.col("last_doc") >= doc_id))
    place = F.explode(F.arrays_zip(
        "doc_ids", "ends", F.concat(F.array(F.lit(0).cast("long")), "ends").alias("starts")))
    found = blocks.select("width", "ids", place.alias("d")).where(F.col("d.doc_ids") == doc_id)
    return [unpack(r["ids"], r["width"], r["d"]["starts"], r["d"]["ends"]).tolist()
            for r in found.toLocalIterator()]


def packed_documents(spark: SparkSession, source_dir: str,
                     tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as packed ids to a new folder and read them back."""
    path = fresh_dir(spark, "packed-ids")
    write_packed(read_table(spark, source_dir, "documents"),
                 tokenizer_file or default_tokenizer("byte_bpe_50k.json"), path)
    return read_packed(spark, path)
