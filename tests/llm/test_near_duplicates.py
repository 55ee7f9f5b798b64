"""Signatures against exact similarity, classes against all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from arena_analytics.llm.components import components
from arena_analytics.llm.near_duplicates import near_duplicates, shingles, signatures
from arena_analytics.llm.text_arrays import character_classes


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(4)
    for n, top in ((30, 2), (60, 9), (3, 40)):
        a, b = rng.integers(0, top, n), rng.integers(0, top, n)
        b[: n // 2] = a[: n // 2]
        hashes = rng.integers(0, 1 << 62, n).astype(np.uint64)
        bags = np.concatenate([np.repeat(hashes, a), np.repeat(hashes, b)])
        found = signatures(bags, np.repeat([0, 1], [a.sum(), b.sum()]), 2, 20_000)
        exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        assert abs((found[0] == found[1]).mean() - exact) < 0.015


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100 + i, 100) for i in range(1, 20)]
    links += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    least = {n: n for link in links for n in link}
    for _ in range(100):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.least for r in found} == {n: m for n, m in least.items() if n != m}


def test_classes_are_those_of_all_pairs(spark):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(400)]
    bases = [[rng.choice(words) for _ in range(rng.randint(30, 120))] for _ in range(25)]
    texts = [None, "", "!", "one", "One.", "two words", "a b c d e", "spam " * 900, "spam " * 800]
    for k, base in enumerate(bases):
        for _ in range(60 if k == 0 else 6):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, texts[-1], 0), (3, texts[9], 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    found = near_duplicates(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)

    hashes, text = shingles(pa.array([r[1] for r in rows]), character_classes())
    bags = [Counter(hashes[text == i].tolist()) for i in range(len(rows))]
    least = [*range(len(rows))]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if (
        rows[i][1] or "") == (rows[j][1] or "") or (bags[i] & bags[j]).total()
        >= 0.8 * (bags[i] | bags[j]).total() > 0]
    for _ in range(20):
        for i, j in pairs:
            least[i] = least[j] = min(least[i], least[j])
    want = {}
    for i, k in enumerate(least):
        want.setdefault(k, []).append(rows[i][0])
    have = {}
    for r in found:
        have.setdefault(r.class_key, []).append(r.doc_id)
    key = lambda ids: sorted(map(str, ids))
    assert sorted(map(key, want.values())) == sorted(map(key, have.values()))
    for r in found:
        assert r.class_id == min(i for i in have[r.class_key] if i is not None)


def test_empty(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
