"""Removal of passages that repeat, byte for byte, anywhere in the corpus.

Every byte covered by a 100-byte string that also starts earlier is removed.
Sorting all suffixes would move each byte a hundred times, so the work follows
induced sorting: only sampled suffixes are sorted, and the order of the others
is induced from them by prepending bytes, with common-prefix lengths carried
along.

1. Sample.  Of the 24-byte strings in a 100-byte window, the one with the least
   hash is the window's anchor.  Equal windows have equal anchors at the same
   place, and neighbouring windows share theirs.
2. Anchors that occur once are dropped, and with them all windows that cannot
   repeat.  What is left goes, with its surrounding bytes, to Spark's external
   sort, which queues the tuples on disk and merges them by anchor.
3. Induce.  The suffixes at equal anchors are sorted once, with the common
   prefix of neighbours.  Windows that start ``o`` bytes before the anchor are
   equal if their ``o`` leading bytes have the same rank, induced from the rank
   for ``o - 1``, and their suffixes share ``100 - o`` bytes.  Of equal windows
   the first stays.
4. Each text then loses all its repeatable windows but those first ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arena_analytics.llm.near_duplicates import GOLDEN, mix
from arena_analytics.llm.tables import read_table
from arena_analytics.llm.text_arrays import Flat, encode, flatten, pieces, slices
from arena_analytics.session import materialize

WINDOW = 100
ANCHOR = 24
SPAN = WINDOW - ANCHOR + 1  # places an anchor can have in a window
SLICE = 2 << 20
BUCKET_BYTES = 16 << 20
NO_ID = -(1 << 63)  # stands for a NULL document id, and sorts before all others


def anchor_runs(texts: Flat) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first and last window start, the
    anchor's position and its hash."""
    data, offsets = texts
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none, none, none, none.astype(np.uint64)
    key = (data.astype(np.uint64) + np.uint64(1)) * GOLDEN
    size = 1
    while size < 8:  # strings of 2, 4 and 8 bytes from their halves
        key = key[:-size] * np.uint64(0xD6E8FEB86659FD93) + (key[size:] ^ (key[size:] >> np.uint64(32)))
        size *= 2
    whole = np.zeros(len(data) - ANCHOR + 1, np.uint64)
    for part in range(0, ANCHOR, 8):
        whole = mix(whole + key[part:part + len(whole)]) if part else key[:len(whole)]
    key = whole
    least, at = key, np.arange(len(key), dtype=np.int32)
    size = 1

    def nearer(shift: int) -> None:
        nonlocal least, at
        right = least[shift:] < least[:-shift]  # of equal hashes the leftmost
        at = np.where(right, at[shift:], at[:-shift])
        least = np.where(right, least[shift:], least[:-shift])

    while 2 * size <= SPAN:
        nearer(size)
        size *= 2
    if size < SPAN:
        nearer(SPAN - size)
    inside = np.ones(len(at), bool)
    for end in offsets[1:-1]:
        inside[max(end - WINDOW + 1, 0):end] = False
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])
    # Texts shorter than a window leave no window between two ends.
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    kept = inside[first]
    first, last = first[kept], last[kept]
    return first, last, at[first].astype(np.int64), least[first]


def _ids(column: pa.Array) -> np.ndarray:
    return pc.fill_null(column, NO_ID).to_numpy(zero_copy_only=False)


def _group_rows(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Distinct keys, and the values of each as one binary string."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], np.ascontiguousarray(values[order])
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], pieces(values.view(np.uint8).ravel(), first * values.itemsize
                               * (values.shape[1] if values.ndim > 1 else 1)).cast(pa.binary())


def _deal_anchors(buckets: int):
    """Send each anchor of a slice to its bucket.  One that repeats within the
    slice is known to repeat: its documents are echoed from a bucket of any
    number, and a single mark tells the anchor's own bucket."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            texts = flatten(batch.column("text"))
            _, _, at, anchor = anchor_runs(texts)
            owner = _ids(batch.column("id"))[np.searchsorted(texts.offsets, at, "right") - 1]
            distinct, where, count = np.unique(anchor, return_inverse=True, return_counts=True)
            often = count[where] > 1
            pairs = np.stack([anchor.view(np.int64), owner], axis=1)
            bucket = (anchor % np.uint64(buckets)).astype(np.int64)
            marks = distinct[count > 1]
            for kind, keys, values in (
                    ("once", bucket[~often], pairs[~often]),
                    ("mark", (marks % np.uint64(buckets)).astype(np.int64), marks),
                    ("echo", np.full(often.sum(), int(distinct[0] % np.uint64(buckets))
                                     if len(distinct) else 0), pairs[often])):
                numbers, rows = _group_rows(keys, values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers), pa.array([kind] * len(numbers), pa.string()), rows],
                    ["bucket", "kind", "rows"])
    return deal


def _repeated(table: pa.Table) -> pa.Table:
    """Of one bucket: each document's anchors that occur more than once."""
    def rows(kind: str) -> np.ndarray:
        chosen = table.column("rows").filter(pc.equal(table.column("kind"), kind))
        return np.frombuffer(b"".join(chosen.to_pylist()), np.int64)

    pairs, marks = rows("once").reshape(-1, 2), rows("mark")
    _, where, count = np.unique(np.concatenate([pairs[:, 0], marks]), return_inverse=True,
                                return_counts=True)
    pairs = np.concatenate([pairs[count[where[:len(pairs)]] > 1], rows("echo").reshape(-1, 2)])
    owner, anchors = _group_rows(pairs[:, 1], pairs[:, 0])
    return pa.table({"id": owner, "anchors": anchors})


def _listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in lists of packed numbers, and the row of each."""
    packed = flatten(column.flatten())
    bounds = packed.offsets[column.offsets.to_numpy() - column.offsets[0].as_py()] // 8
    return (np.frombuffer(packed.data.tobytes(), np.int64),
            np.repeat(np.arange(len(column)), np.diff(bounds)))


def _repeatable(texts: Flat, anchors: pa.Array):
    """The anchor runs of texts whose anchor is among the text's repeated ones,
    and the text of each."""
    first, last, at, anchor = anchor_runs(texts)
    text = np.searchsorted(texts.offsets, first, "right") - 1
    listed, owner = _listed(anchors)
    listed, owner = listed.view(np.uint64), owner.astype(np.uint64)
    kept = np.isin(mix(anchor) + text.astype(np.uint64) * GOLDEN, mix(listed) + owner * GOLDEN)
    return first[kept], last[kept], at[kept], anchor[kept], text[kept]


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around repeated anchors; of equal ones in a slice the first."""
    for batch in slices(batches, limit=SLICE):
        texts = flatten(batch.column("text"))
        first, last, at, anchor, text = _repeatable(texts, batch.column("anchors"))
        owner, start = _ids(batch.column("id"))[text], first - texts.offsets[text]
        order = np.lexsort((start, owner))
        first, last, at, anchor, owner, start = (
            x[order] for x in (first, last, at, anchor, owner, start))
        around = pa.array([texts.data[a:b].tobytes() for a, b in zip(first, last + WINDOW)],
                          pa.binary())
        codes, _ = encode(around)
        _, once = np.unique(np.stack([codes, at - first]), axis=1, return_index=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)[once]), pa.array((at - first)[once]),
             around.take(pa.array(once)), pa.array(owner[once]), pa.array(start[once])],
            ["anchor", "place", "around", "id", "start"])


def first_windows(anchor: np.ndarray, place: np.ndarray, around: list[bytes], owner: np.ndarray,
                  start: np.ndarray) -> np.ndarray:
    """For each tuple and distance ``o`` from window start to anchor: whether
    the tuple has that window and no equal window starts earlier."""
    n = len(anchor)
    windows = np.array([len(a) - WINDOW + 1 for a in around])
    texts = flatten(pa.array(around, pa.binary()))
    padded = np.concatenate([np.zeros(WINDOW, np.uint8), texts.data, np.zeros(WINDOW, np.uint8)])
    middle = texts.offsets[:-1] + place + WINDOW

    # Sort the suffixes at the anchors; find the prefix each shares with the one before.
    suffix = padded[middle[:, None] + np.arange(WINDOW + 4)]
    suffix[:, WINDOW:] = 0
    beyond = np.arange(WINDOW) >= (np.diff(texts.offsets) - place)[:, None]
    suffix[:, :WINDOW][beyond] = 0
    columns = np.ascontiguousarray(suffix).view(">u8")
    order = np.lexsort((*columns.T[::-1], anchor))
    differs = suffix[order[1:], :WINDOW] != suffix[order[:-1], :WINDOW]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), WINDOW)
    shared[anchor[order[1:]] != anchor[order[:-1]]] = -1

    location = np.empty(n, np.int64)  # rank of (document, start of the anchor)
    by_place = np.lexsort((start + place, owner))
    same = (np.diff(owner[by_place]) == 0) & (np.diff((start + place)[by_place]) == 0)
    location[by_place] = np.append(0, np.cumsum(~same))[:n]
    leading = np.zeros(n, np.int64)
    found = np.zeros((n, SPAN), bool)
    for o in range(SPAN):
        if o:  # rank of the o bytes before the anchor, from that of o - 1 bytes
            _, leading = np.unique(leading * 256 + padded[middle - o], return_inverse=True)
        suffix_rank = np.empty(n, np.int64)
        suffix_rank[order] = np.append(0, np.cumsum(shared < WINDOW - o))[:n]
        has = np.flatnonzero((o <= place) & (o > place - windows))
        if len(has):
            _, equal = np.unique(leading[has] * n + suffix_rank[has], return_inverse=True)
            earliest = np.full(equal.max() + 1, n)
            np.minimum.at(earliest, equal, location[has])
            found[has, o] = location[has] == earliest[equal]
    return found


def _keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows to keep, from tuples in order of their anchor."""

    def resolve(table: pa.Table) -> pa.RecordBatch:
        anchor, place, owner, start = (table.column(c).to_numpy()
                                       for c in ("anchor", "place", "id", "start"))
        found = first_windows(anchor, place, table.column("around").to_pylist(), owner, start)
        # Runs of neighbouring windows, as first start and the one after the last.
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edge == 1)
        _, high = np.nonzero(edge == -1)
        anchor_at = start[row] + place[row]
        ids, kept = _group_rows(owner[row], np.stack([anchor_at - high + 1, anchor_at - low + 1],
                                                     axis=1))
        return pa.RecordBatch.from_arrays([pa.array(ids), kept], ["id", "kept"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
        if waiting and waiting[0].column("anchor")[0].as_py() == anchors[-1]:
            cut = 0
        if cut:
            yield resolve(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield resolve(pa.Table.from_batches(waiting))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The byte ranges to remove from each text."""
    for batch in slices(batches, limit=SLICE):
        texts = flatten(batch.column("text"))
        first, last, _, _, text = _repeatable(texts, batch.column("anchors"))
        gone = np.zeros(len(texts.data) + 1, np.int32)
        np.add.at(gone, first, 1)
        np.add.at(gone, last + 1, -1)
        window = np.cumsum(gone)[:-1] > 0
        stay, owner = _listed(batch.column("kept"))
        stay, owner = stay.reshape(-1, 2), owner[::2]
        # Rows that share a document id also share these runs; texts may differ in length.
        runs = np.minimum(stay + texts.offsets[owner][:, None], texts.offsets[owner + 1][:, None])
        first_only = np.zeros(len(texts.data) + 1, np.int32)
        np.add.at(first_only, runs[:, 0], 1)
        np.add.at(first_only, runs[:, 1], -1)
        window &= np.cumsum(first_only)[:-1] == 0
        cover = np.zeros(len(texts.data) + WINDOW + 1, np.int32)
        begins = np.flatnonzero(window)
        cover[begins] += 1
        cover[begins + WINDOW] -= 1
        removed = np.cumsum(cover)[:len(texts.data)] > 0
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for a, b in zip(texts.offsets, texts.offsets[1:]):
            mask = removed[a:b]
            out["n_bytes"].append(int(b - a))
            out["n_removed"].append(int(mask.sum()))
            out["n_spans"].append(int(mask[:1].sum() + (mask[1:] & ~mask[:-1]).sum()))
            out["kept"].append(texts.data[a:b][~mask].tobytes())
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["text", "anchors", "kept"]).columns,
             pa.array(out["n_bytes"], pa.int64()), pa.array(out["n_removed"], pa.int64()),
             pa.array(out["n_spans"], pa.int64()), pa.array(out["kept"], pa.binary())],
            ["row", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` and with ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the bytes that are left.

    "Earlier" means a smaller document id, or an earlier start in the same
    document; NULL ids come first.  Rows that share an id count as the same
    document.  A NULL text is empty.  Strings are judged on the given texts, not
    on what is left of them, and removal may cut a character of several bytes.
    """
    new = ("n_bytes", "n_removed", "n_spans", "kept")
    own = [c for c in docs.columns if c != "text" and c not in new]
    texts = docs.select(F.struct(*own).alias("row"),
                        F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = texts.select("id", "text").mapInArrow(
        _deal_anchors(size // BUCKET_BYTES + 16), "bucket long, kind string, rows binary")
    anchors = materialize(
        dealt.groupBy("bucket").applyInArrow(_repeated, "id long, anchors binary")
        .groupBy("id").agg(F.collect_list("anchors").alias("anchors")))
    # Both uses of this join take the same columns, so the texts are shuffled once.
    marked = texts.join(anchors, "id", "left").select(
        "row", "id", "text", F.coalesce("anchors", F.array().cast("array<binary>"))
        .alias("anchors"))
    around = marked.mapInArrow(
        _surroundings, "anchor long, place long, around binary, id long, start long")
    # Equal surroundings meet here, at most one from each slice.
    distinct = around.repartition("anchor").groupBy("anchor", "place", "around").agg(
        F.min(F.struct("id", "start")).alias("at")).select(
        "anchor", "place", "around", "at.id", "at.start").sortWithinPartitions("anchor")
    firsts = distinct.mapInArrow(_keep_first, "id long, kept binary").groupBy("id").agg(
        F.collect_list("kept").alias("kept"))
    joined = marked.join(firsts, "id", "left").select(
        "row", "text", "anchors", F.coalesce("kept", F.array().cast("array<binary>"))
        .alias("kept"))
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(
        _cut, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary").select(
        "row.*", *new)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; no row is dropped.
    Where a cut splits a character, a replacement character stands for its rest."""
    cut = remove_repeats(docs.withColumn("had_text", F.col("text").isNotNull()))
    text = F.when(F.col("had_text"), F.make_valid_utf8(F.col("kept").cast("string")))
    return cut.withColumn("text", text).select(*docs.columns)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
