"""Source comparison against a plain one over a full matrix of counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from arena_analytics.llm import source_divergence as D

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def brute_force(docs, min_docs=10, top=10):
    found = []
    groups = defaultdict(lambda: defaultdict(list))
    for lang, source, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or ""][source or ""].append(Counter(terms))
    for lang, sources in groups.items():
        in_docs = Counter(t for docs in sources.values() for d in docs for t in d)
        kept = [t for t, n in in_docs.items() if n >= min_docs]
        counts = {s: sum(docs, Counter()) for s, docs in sources.items()}
        everything = sum(counts.values(), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in counts.items()}
        q = shares(everything)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, f(p[s][t], q[t])) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, rows in (("pair", pairs), ("term", terms)):
                rows.sort(key=lambda r: (-r[1], r[0].encode()))
                rows = rows[:top] if part == "term" else rows
                found += [(lang, s, part, i, v, k) for k, (i, v) in enumerate(rows, 1)]
    return sorted(found)


def check(spark, rows, **options):
    docs = spark.createDataFrame([(i, *r, "extra") for i, r in enumerate(rows)],
                                 "doc_id long, lang string, source string, text string, "
                                 "value string")
    found = D.source_divergence(docs, **options)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == brute_force(rows, **options)


def test_equals_a_comparison_over_the_full_matrix(spark):
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("The", "é", "und", "ZZ", "中") for b in "abcdefgh"]
    rows = [(lang, f"s{pick.randint(0, 6)}", " ".join(
        pick.choices(words, range(1, 41), k=pick.randint(0, 60))))
        for lang in ("en", "de") for _ in range(200)]
    check(spark, rows)
    check(spark, rows, min_docs=40, top=3)


def test_odd_rows(spark):
    rows = [(None, None, "A b"), ("", "x", "a-B"), ("en", "one", None), ("en", "two", ""),
            ("en", "three", "Éa éA 1 é_é \U0001f600 x"), ("de", "alone", "ein Wort")] * 12
    check(spark, rows)
    check(spark, [("fr", "a", "rare"), ("fr", "b", None)])
    check(spark, [])


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = ("ab Cdé " * 300).encode()
    monkeypatch.setattr(D, "PIECE_BYTES", 10)
    assert [t for part in D.text_terms(text) for t in part] == ["ab".encode(), "cdé".encode()] * 300


def test_slices_end_between_terms(monkeypatch):
    import pyarrow as pa
    rows = [("en", t, s, 10 * t + k) for t in range(50) for k, s in enumerate("abc") if t % (k + 1)]
    batches = [pa.RecordBatch.from_pylist([
        {"lang": r[0], "term": str(r[1]), "source": r[2], "share": r[3]} for r in rows[i:i + 7]])
        for i in range(0, len(rows), 7)]
    compare = D.compare_columns({"en": (["a", "b", "c"], [1, 2, 3])})
    whole = Counter()
    for size in (1, 20, 1 << 20):
        monkeypatch.setattr(D, "SLICE_ROWS", size)
        sums = Counter()
        for b in compare(iter(batches)):
            for r in b.to_pylist():
                sums[r["source"], r["item"]] += r["value"]
        whole = whole or sums
        assert sums == whole and len(sums) == 3


def test_runs():
    column = np.array([5, 5, 5, 2, 2, 9])
    ends, values = D.runs(column)
    assert ends.tolist() == [3, 5, 6] and values.tolist() == [5, 2, 9]
