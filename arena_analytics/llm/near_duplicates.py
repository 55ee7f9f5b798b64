"""Near-duplicate documents by BagMinHash signatures.

A document is the bag of its five-word shingles, and two documents are near
duplicates if the weighted Jaccard similarity of their bags is 0.8 or more.

BagMinHash gives each shingle Poisson processes over its weight, cut at the
powers of two.  A process throws points in order of time at random slots of the
signature; a point counts if its place in the weight lies below the shingle's
count, so documents with different counts share the processes up to the smaller
one, and slots agree with a probability equal to the weighted similarity.  A
process ends once it is later than every slot's first point.

Signatures are banded.  In each bucket all texts are compared with the one that
shares most buckets with others, usually the text the others were copied from;
linked texts form classes.  Buckets that still hold several classes may hide more
links.  Similar bags must share one of their rarest shingles, so those texts are
joined on the rarest tenth or fifth of their shingles, which finds every link that
is left without pairing up a bucket.  Comparisons count the shingles of the whole
texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arena_analytics.llm.components import components
from arena_analytics.llm.tables import read_table
from arena_analytics.llm.text_arrays import (LETTER, NUMBER, byte_classes, character_classes,
                                             encode, flatten, pieces, runs_of, slices)
from arena_analytics.session import materialize, store

SHINGLE = 5
BANDS, ROWS = 25, 5  # a pair of similarity 0.8 shares a band with probability 0.99995
COUNTERS = 1 << 20  # shingle frequencies are counted in a table of this fixed size
SIZE_STEP = 1.05
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of lower-case words, and the text of each.  A text
    of one to four words has one shingle."""
    texts = flatten(pc.utf8_lower(column))
    classes = byte_classes(texts.data, table)
    starts, ends = runs_of((classes == LETTER) | (classes == NUMBER), texts.offsets)
    codes, distinct = encode(pieces(texts.data, starts, ends))
    words = distinct.to_pylist()
    hashed = mix(np.array([zlib.crc32(w) << 32 | zlib.adler32(w[::-1]) for w in words],
                          np.uint64))[codes]
    bounds = np.searchsorted(starts, texts.offsets)
    size = np.diff(bounds)
    text = np.repeat(np.arange(len(size)), size)
    left = np.repeat(bounds[1:], size) - np.arange(len(codes))  # words from here to the end
    first = np.zeros(len(codes), bool)
    first[bounds[:-1][size > 0]] = True
    total = np.zeros(len(codes), np.uint64)
    for k in range(SHINGLE):
        there = left > k
        total[there] = mix(total[there] * GOLDEN + hashed[np.flatnonzero(there) + k])
    whole = (left >= SHINGLE) | first
    return total[whole], text[whole]


def signatures(hashes: np.ndarray, text: np.ndarray, n_texts: int,
               slots: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures, one row per text; all zero for empty bags."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    weight = np.diff(np.append(begin, len(hashes)))
    hashes, text = hashes[begin], text[begin]

    # One process for each weight interval [0, 1), [1, 2), [2, 4), ... that a count reaches.
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    seed = mix(np.repeat(hashes, levels) + level.astype(np.uint64) * GOLDEN)
    text, weight = np.repeat(text, levels), np.repeat(weight, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)

    first = np.full(n_texts * slots, np.inf)
    time = np.zeros(len(seed))
    while len(seed):
        seed = mix(seed + GOLDEN)
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53) / width
        draw = mix(seed ^ GOLDEN)
        place = low + width * (draw >> np.uint64(32)).astype(float) / 2.0 ** 32
        slot = text * slots + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(slots)).astype(np.int64)
        counts = place < weight
        np.minimum.at(first, slot[counts], time[counts])
        latest = first.reshape(n_texts, slots).max(axis=1)
        going = time < latest[text]
        seed, time, text, weight, low, width = (
            x[going] for x in (seed, time, text, weight, low, width))
    first[np.isinf(first)] = 0
    # Equal points may differ in the last bits between machines' logarithms.
    return (first.view(np.uint64) >> np.uint64(12)).reshape(n_texts, slots)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    keys = np.zeros((len(signature), BANDS), np.uint64)
    keys += np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * GOLDEN + signature[:, row::ROWS])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = character_classes()
    for batch in slices(batches):
        hashes, text = shingles(batch.column("text"), table)
        size = np.bincount(text, minlength=batch.num_rows)
        keys = band_keys(signatures(hashes, text, batch.num_rows))
        bands = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum((size > 0) * BANDS)]), pa.int32()),
            pa.array(keys[size > 0].ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("node"), pa.array(size), bands],
            ["doc_id", "node", "size", "bands"])


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = character_classes()
        known: dict[bytes, Counter] = {}  # a bucket's common partner comes many times

        def bags(nodes: pa.Array, texts: pa.Array) -> list[Counter]:
            nodes = nodes.to_pylist()
            new = [*{node: i for i, node in enumerate(nodes) if node not in known}.values()]
            hashes, text = shingles(texts.take(pa.array(new, pa.int64())), table)
            ends = np.searchsorted(text, np.arange(len(new) + 1))
            found = {nodes[i]: Counter(hashes[a:b].tolist())
                     for i, a, b in zip(new, ends, ends[1:])}
            result = [found.get(node) or known.get(node) or Counter() for node in nodes]
            if len(known) > 500:
                known.clear()
            known.update([*found.items()][:100])
            return result

        for batch in slices(batches, "text_a"):
            similar = []
            for a, b in zip(bags(batch.column("a"), batch.column("text_a")),
                            bags(batch.column("b"), batch.column("text_b"))):
                shared = (a & b).total()
                similar.append(shared >= threshold * (a.total() + b.total() - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))
    return compare


def _with_text(nodes: DataFrame, docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``nodes`` with their ``text``.  One document stands for each text, so
    copies are not moved to one task."""
    chosen = nodes.join(texts.select("node", "doc_id"), "node").withColumnsRenamed(
        {"node": "chosen", "doc_id": "chosen_id"})
    return docs.join(chosen, (docs["node"] == chosen["chosen"]) & docs["doc_id"].eqNullSafe(
        F.col("chosen_id"))).drop("doc_id", "chosen", "chosen_id").dropDuplicates(["node"])


def _verify(pairs: DataFrame, of_node: DataFrame, threshold: float) -> DataFrame:
    """The pairs of texts (``a``, ``b``) that are similar enough."""
    joined = pairs.join(of_node.toDF("a", "text_a"), "a").join(of_node.toDF("b", "text_b"), "b")
    return materialize(joined.select("a", "b", "text_a", "text_b").mapInArrow(
        _compare(threshold), "a binary, b binary"))


def _numbered(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles as in ``shingles``, but the repeats of one in a text are told apart."""
    hashes, text = shingles(texts, table)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    place = np.arange(len(hashes))
    repeat = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(hashes + repeat.astype(np.uint64) * GOLDEN), text


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = character_classes()
    counts = np.zeros(COUNTERS, np.int64)
    for batch in slices(batches):
        tokens, _ = _numbered(batch.column("text"), table)
        counts += np.bincount((tokens % np.uint64(COUNTERS)).astype(np.int64),
                              minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _rarest(counts: np.ndarray, threshold: float):
    """The shingles of each text, rarest first, of which similar texts share one.

    A text of n shingles has at least ``threshold`` * n in common with a similar
    one, so they meet before the last of those.  Any order common to all texts
    will do; the counters only make meetings of unlike texts rare.
    """
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = character_classes()
        for batch in slices(batches):
            tokens, text = _numbered(batch.column("text"), table)
            often = counts[(tokens % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((tokens, often, text))
            tokens, often, text = tokens[order], often[order], text[order]
            size = np.bincount(text, minlength=batch.num_rows)
            place = np.arange(len(text)) - (np.cumsum(size) - size)[text] + 1
            needed = np.ceil(threshold * size - 1e-6)[text]
            kept = (place <= size[text] - needed + 1) & (often > 1)  # others are in one text only
            rows = pa.array(text[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[kept].view(np.int64)), batch.column("node").take(rows),
                 batch.column("least").take(rows), pa.array(size[text[kept]]),
                 pa.array(place[kept])], ["token", "node", "least", "size", "place"])
    return rarest


def _pairs_between_classes(members: DataFrame, classes: DataFrame, of_node: DataFrame,
                           threshold: float) -> DataFrame:
    """Pairs of texts of different classes that may be similar, among the texts
    of buckets that hold several classes."""
    placed = members.join(classes, "node", "left").select(
        "bucket", "node", F.coalesce("least", "node").alias("least"))
    mixed = placed.groupBy("bucket").agg(
        F.min("least").alias("low"), F.max("least").alias("high")).where("low < high")
    nodes = placed.join(mixed.select("bucket"), "bucket").select("node", "least").distinct()
    left = store(nodes.join(of_node, "node"), "mixed-texts")

    counts = np.zeros(COUNTERS, np.int64)
    table = left.select("text").mapInArrow(_count_shingles, "slot long, n long").groupBy(
        "slot").agg(F.sum("n").alias("n")).toArrow()
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    rare = materialize(left.mapInArrow(
        _rarest(counts, threshold),
        "token long, node binary, least binary, size long, place long"))

    # Only texts outside the most frequent class of a shingle look for partners.
    main = rare.groupBy("token", "least").agg(F.count("*").alias("n")).groupBy("token").agg(
        F.max(F.struct("n", "least"))["least"].alias("main"), F.count("*").alias("classes")
    ).where("classes > 1").select("token", "main")
    # Similar texts of a and b shingles share at least (a + b) * share of them, which
    # bounds the partner's size by the place at which the shared ones begin.
    share = threshold / (1 + threshold)
    step = lambda size: F.floor(F.log(size) / float(np.log(SIZE_STEP)))
    largest = lambda size, place: (size - place + 1) / share - size + 1e-6
    held = rare.join(main, "token").withColumn("most", largest(F.col("size"), F.col("place")))
    seeking = held.where("least <> main").withColumn(
        "to", F.least("most", F.col("size") / threshold + 1e-6)).withColumn(
        "from", F.greatest(F.lit(1.0), F.col("size") * threshold - 1e-6)).where(
        F.col("to") >= F.col("from")).select(
        "token", F.explode(F.sequence(step(F.col("from")), step(F.col("to")))).alias("step"),
        F.col("node").alias("a"), F.col("least").alias("least_a"),
        F.col("size").alias("size_a"), F.col("to").alias("most_a"))
    partners = held.select("token", step(F.col("size")).alias("step"), F.col("node").alias("b"),
                           F.col("least").alias("least_b"), F.col("size").alias("size_b"),
                           F.col("most").alias("most_b"))
    return seeking.join(partners, ["token", "step"]).where(
        "least_a <> least_b and size_b <= most_a and size_a <= most_b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of every document; classes are joined by near duplicates.

    Returns ``doc_id``, ``class_id`` (the least document id of the class),
    ``class_key`` (unique to the class) and ``node`` (a hash of the text).
    NULL counts as empty text.  Equal texts share a class, also those without
    words, which are near duplicates of nothing else.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("node"))
    signed = docs.mapInArrow(_sign, "doc_id long, node binary, size long, bands array<long>")
    texts = store(signed.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"),
        F.first("bands").alias("bands")), "signatures")

    members = texts.select("node", "size", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    met = materialize(members.join(shared, "bucket").groupBy("node", "size").agg(
        F.sum("crowd").alias("met"), F.collect_list("bucket").alias("buckets")))
    # All comparisons are between these texts, so the documents are searched for them once.
    of_node = store(_with_text(met.select("node"), docs, texts).select("node", "text"),
                    "shared-texts")
    members = met.select("node", "size", "met", F.explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.max(F.struct("met", "node", "size")).alias("hub"))
    similar_size = (F.least("size", "hub.size") >= threshold * F.greatest("size", "hub.size"))
    stars = members.join(hubs, "bucket").where("node <> hub.node").where(similar_size).select(
        F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct()
    links = _verify(materialize(stars), of_node, threshold)
    pairs = _pairs_between_classes(members, components(links), of_node, threshold)
    classes = components(links.union(_verify(materialize(pairs), of_node, threshold)))

    named = texts.select("node", "doc_id").join(classes, "node", "left").withColumn(
        "class_key", F.coalesce("least", "node"))
    names = named.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    named = named.join(names, "class_key").select("node", "class_id", "class_key")
    return docs.select("doc_id", "node").join(named, "node").select(
        "doc_id", "class_id", F.hex("class_key").alias("class_key"), F.hex("node").alias("node"))


def one_of_each_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: that with the least
    document id, and of several such texts the one with the least hash."""
    classes = near_duplicates(docs, threshold)
    key = F.coalesce("doc_id", F.lit(-1 << 63))
    chosen = classes.groupBy("class_key").agg(F.min(F.struct(
        key.alias("id"), "node")).alias("first")).select("first.id", "first.node")
    row = docs.select(F.struct("*").alias("row"), key.alias("id"), F.upper(
        F.md5(F.coalesce("text", F.lit("")))).alias("node"))
    return row.join(chosen, ["id", "node"]).dropDuplicates(["id", "node"]).select("row.*")


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
