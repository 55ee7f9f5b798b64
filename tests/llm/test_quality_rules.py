"""Counts by brute force; verdicts against the quality labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from arena_analytics.llm.quality_rules import document_quality, judge_quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered),
            n < 20 or 100 * len(covered) > 30 * n)


def test_counts_of_odd_texts(spark):
    rng = random.Random(1)
    parts = ["a", "b", "c", " ", " ", " ", "\n", "\t", "\x0b", "é", "#", "|", "\xa0", "🙂", "\x1c"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 200))) for _ in range(200)]
    texts += [None, "", " \n ", "one two three four five six seven eight nine " * 3000, "x" * 10**6]
    docs = spark.createDataFrame([(i, t, 0, True) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int, kept boolean")
    for r in judge_quality(docs).collect():
        assert tuple(r)[1:7] == counts(texts[r.doc_id]), repr(texts[r.doc_id])[:200]
        assert not (r.kept and r.base_failed)


def test_clean_documents_stay_and_junk_goes(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_quality(spark, folder).join(labels, "doc_id").collect()
    clean = [r for r in found if r.quality == 1 and not r.base_failed]
    junk = [r for r in found if r.quality == 0]
    assert sum(r.kept for r in clean) >= 0.995 * len(clean)
    assert sum(r.kept for r in junk) <= 0.1 * len(junk)


def test_empty(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).collect() == []
