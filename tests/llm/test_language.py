"""The forward pass by brute force; accuracy on held-out documents."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from arena_analytics.llm.language import (START, PieceModel, document_languages, fit_languages,
                                          identify, text_sample)

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(word):
    if not word:
        yield []
    for k in range(1, len(word) + 1):
        for rest in segmentations(word[k:]):
            yield [word[:k], *rest]


def test_sums_all_segmentations():
    vocabulary = ["a", "ab", "b", "bc", "abc", START + "a", START]
    model = PieceModel(vocabulary, ["x", "y"])
    rng = np.random.default_rng(0)
    model.probability[:-2] = rng.random((len(vocabulary), 2))
    row = {p: int(np.searchsorted(model.keys, model._keys(
        np.array([[*map(ord, p)]], np.uint64)))[0]) for p in vocabulary}
    words = ["abc", "a", "abab", "zb"]
    for word, found in zip(words, model.score(words)):
        for k in range(2):
            total = sum(math.prod(
                model.probability[row[p], k] if p in row else 1e-7 * (len(p) == 1)
                for p in parts) for parts in segmentations(START + word))
            assert found[k] == pytest.approx(math.log(total))


def test_held_out_accuracy(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(docs, "doc_id").where("held_out").collect()
    assert len(found) > 150
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"),
            (4, "", None), (5, "12 !?", "de"), (6, "x" * 5000, None), (6, "THE DOG", "en"),
            (None, "und die", "de")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows],
                                 "doc_id long, text string, lang string, score double")
    model = fit_languages(docs, FILE)
    found = {(r.doc_id, r.text): r for r in identify(docs, model).collect()}
    assert len(found) == len(rows)
    for doc_id, text, lang in rows:
        r = found[doc_id, text]
        assert 0 <= r.score <= 1
        if not text or text == "12 !?":
            assert (r.lang_pred, r.score) == ("und", 0)
        elif lang:
            assert r.lang_pred == lang
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}


def test_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert fit_languages(docs, FILE) is None
    assert identify(docs, None).collect() == []


def test_a_small_share_of_many_rows_is_a_sample(spark):
    rows = spark.range(20_000_000).selectExpr("concat('text ', id) AS text", "'en' AS lang")
    sample = text_sample(rows, 15).collect()
    assert 5 <= len(sample) <= 30
    assert all(0 <= r.place <= 1 for r in sample)
    assert fit_languages(rows, FILE, max_documents=15).languages == ["en"]
    assert text_sample(rows.limit(50), 100).count() == 50
