"""How far the sources of a language differ in their words.

For each language, the terms in enough of its documents form a vocabulary, and
every source has a column of smoothed term shares over it.  Most terms are rare
and have the same few counts, so the vocabulary is reordered to put terms with
equal counts side by side.  A source's column then consists of long runs of one
value.  Two sources are compared run by run: their run borders are merged, the
difference is worked out once per merged run and multiplied by its length.

The vocabulary is cut into slices that fit in a task; the sums over slices are
added up by Spark.  All arithmetic is on integers, so results are exact.

NULL text, language and source count as ''.  Repeated documents count each time.
Other columns of the documents are not read.  Without documents there are no
rows; a source without terms is compared as a source that has none of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arena_analytics.llm.tables import read_table
from arena_analytics.operators.sequence import top_n
from arena_analytics.session import materialize

# Runs of ASCII letters and characters beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
TERM_END = re.compile(rb"[^a-z\x80-\xff]")
PIECE_BYTES = 1 << 20
HELD_TERMS = 500_000  # counters a task holds before it sends them on
SLICE_ROWS = 1 << 20  # vocabulary entries a task compares at once
SCALE = 1_000_000_000


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists from pieces that end between terms."""
    start = 0
    while start < len(text):
        end = TERM_END.search(text, start + PIECE_BYTES)
        stop = end.start() if end else len(text)
        # bytes.lower() changes A-Z only.
        yield TERM.findall(text[start:stop].lower())
        start = stop


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up
    within the task as far as memory allows."""
    groups: dict[tuple, tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in groups.items():
            terms = pa.array(uses.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms,
                 pa.array(uses.values(), pa.int64()),
                 pa.array([docs[term] for term in uses], pa.int64())],
                ["lang", "source", "term", "uses", "docs"])

    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for lang, source, text in zip(batch.column("lang"), batch.column("source"), texts):
            uses, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            seen: set[bytes] = set()
            for terms in text_terms(text.as_py()):
                uses.update(terms)
                seen.update(terms)
            docs.update(seen)
        if sum(len(uses) for uses, _ in groups.values()) > HELD_TERMS:
            yield from counted()
            groups.clear()
    yield from counted()


def vocabulary(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """One row per source and term it uses, for the terms in at least
    ``min_docs`` documents of the language: ``lang``, ``source``, ``term``,
    ``uses``, ``lang_uses`` (in all sources), ``pattern`` (equal for terms with
    equal counts in all sources) and ``leads`` (true for one row per term)."""
    counts = docs.mapInArrow(
        count_terms, "lang string, source string, term string, uses long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    return counts.select(
        "lang", "source", "term", "uses", F.sum("docs").over(term).alias("_docs"),
        F.sum("uses").over(term).alias("lang_uses"),
        F.sum(F.hash("source", "uses").cast("long")).over(term).alias("pattern"),
        (F.col("source") == F.min("source").over(term)).alias("leads"),
    ).where(F.col("_docs") >= min_docs).drop("_docs")


def share(uses: str, total: str, size: str) -> F.Column:
    """Smoothed share of a term in billionths, from 1: exact whole numbers."""
    return F.expr(f"1 + (CAST({SCALE} AS DECIMAL(10,0)) * CAST({uses} + 2 AS DECIMAL(19,0)))"
                  f" div CAST({total} + 2 * {size} AS DECIMAL(19,0))")


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length code of a column: where each run ends, and its value."""
    ends = np.append(np.flatnonzero(np.diff(column)) + 1, len(column))
    return ends, column[ends - 1]


def run_difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum of (p - q)^2 / (p + q), rounded down term by term, of two columns
    given as runs."""
    ends = np.union1d(a[0], b[0])
    p, q = (values[np.searchsorted(stops, ends)] for stops, values in (a, b))
    return int(((p - q) ** 2 // (p + q)) @ np.diff(ends, prepend=0))


def compare_columns(unused: dict[str, tuple[list[str], list[int]]]):
    """A task's part of all source pairs.  Its rows (``lang``, ``term``,
    ``source``, ``share``) come in vocabulary order; ``unused`` has each
    language's sources and their share of an unused term."""

    def compared(lang: str, begins, sources, shares) -> Iterator[pa.RecordBatch]:
        names, rest = unused[lang]
        place = np.cumsum(begins) - 1
        columns = []
        for k in range(len(names)):
            column = np.full(place[-1] + 1, rest[k], np.int64)
            column[place[sources == k]] = shares[sources == k]
            columns.append(runs(column))
        for k in range(len(names) - 1):
            others = names[k + 1:]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(others)), pa.array([names[k]] * len(others)),
                 pa.array(others),
                 pa.array([run_difference(columns[k], b) for b in columns[k + 1:]], pa.int64())],
                ["lang", "source", "item", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # rows of one language, from the start of a term
        lang = term = None

        def finish() -> Iterator[pa.RecordBatch]:
            if held:
                yield from compared(lang, *(np.concatenate(x) for x in zip(*held)))
                held.clear()

        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1), len(codes)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                if (here := langs.dictionary[codes[start]].as_py()) != lang:
                    yield from finish()
                    lang, term = here, None
                terms = part.column("term")
                begins = np.append(terms[0].as_py() != term, pc.not_equal(
                    terms[1:], terms[:-1]).to_numpy(zero_copy_only=False)).astype(bool)
                term = terms[-1].as_py()
                rows = (begins, pc.index_in(part.column("source"), pa.array(
                    unused[lang][0], pa.string())).to_numpy(), part.column("share").to_numpy())
                if sum(len(x[0]) for x in held) >= SLICE_ROWS and begins.any():
                    cut = int(np.argmax(begins))  # a slice ends where a term begins
                    held.append(tuple(x[:cut] for x in rows))
                    yield from finish()
                    rows = tuple(x[cut:] for x in rows)
                held.append(rows)
        yield from finish()

    return compare


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """What sets each source of each language apart.

    ``part`` is ``pair`` for the difference to every other source of the
    language (``item``), or ``term`` for the ``top`` terms that the source uses
    more than the language as a whole.  ``rank`` counts from the largest value
    of the source and part; equal values go by ``item`` in UTF-8 order.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c)
                         for c in ("lang", "source", "text")])
    kept = materialize(vocabulary(docs, min_docs))
    langs = kept.where("leads").groupBy("lang").agg(
        F.count(F.lit(1)).alias("size"), F.sum("lang_uses").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sources = materialize(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["total", "size", "lang_total"]))

    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "lang_uses", "pattern", share("uses", "total", "size")
        .alias("share"), share("lang_uses", "lang_total", "size").alias("lang_share"))
    above = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"),
        F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)")
        .alias("value"))
    order = [F.col("value").desc(), F.col("item")]
    terms = top_n(above, ["lang", "source"], order, top, rank="rank")

    # One small row per source comes to the driver: the result has a row for
    # every two sources, so their number is at most the root of its size.
    unused: dict[str, tuple[list[str], list[int]]] = {}
    for row in sources.where("size > 0").select(
            "lang", "source", share("0", "total", "size").alias("p")).sort(
            "lang", "source").toLocalIterator():
        names, rest = unused.setdefault(row.lang, ([], []))
        names.append(row.source)
        rest.append(row.p)
    # All rows of a term are equal in these columns, so they share a partition.
    order_of_terms = ["lang", "lang_uses", "pattern", "term"]
    half = (shares.repartitionByRange(*order_of_terms).sortWithinPartitions(*order_of_terms)
            .select("lang", "term", "source", "share")
            .mapInArrow(compare_columns(unused),
                        "lang string, source string, item string, value long"))
    sums = half.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = sums.union(sums.select("lang", "item", "source", "value"))
    other = sources.select("lang", F.col("source").alias("item"))
    pairs = (sources.select("lang", "source").join(other, "lang").where("source != item")
             .join(both, ["lang", "source", "item"], "left").fillna(0, ["value"])
             .withColumn("rank", F.row_number().over(
                 Window.partitionBy("lang", "source").orderBy(*order))))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .union(terms.withColumn("part", F.lit("term")).select(*columns)))


def document_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """What sets the sources of the ``documents`` table apart."""
    return source_divergence(read_table(spark, source_dir, "documents"))
