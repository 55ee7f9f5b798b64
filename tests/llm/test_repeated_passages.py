"""Removed bytes against a dictionary of all 100-byte strings."""

from __future__ import annotations

import hashlib
import random

from arena_analytics.llm.repeated_passages import document_repeats, remove_repeats


def brute_force(rows):
    """(id, bytes, removed, spans, kept) of each row, by a look at every window."""
    key = lambda doc_id: -1 if doc_id is None else doc_id
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for s in range(len(text) - 99):
            place = first.setdefault(text[s:s + 100], (key(i), s))
            if (key(i), s) < place:
                first[text[s:s + 100]] = (key(i), s)
    found = []
    for i, text in texts:
        gone = bytearray(len(text))
        for s in range(len(text) - 99):
            if first[text[s:s + 100]] < (key(i), s):
                gone[s:s + 100] = b"\1" * 100
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found.append((i, len(text), sum(gone), spans,
                      hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest()))
    return found


def digest(row):
    return (row.doc_id, row.n_bytes, row.n_removed, row.n_spans,
            hashlib.sha256(row.kept).hexdigest())


def test_odd_texts(spark):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abé \n", k=n))
    passages = [letters(rng.randint(60, 400)) for _ in range(12)]
    rows = [(i, letters(rng.randint(0, 150)) + rng.choice(passages)[rng.randint(0, 40):]
             + letters(rng.randint(0, 60)) + rng.choice(passages)) for i in range(150)]
    rows += [(300, None), (301, ""), (302, "x" * 5000), (303, "spam " * 700), (304, "\0" * 150),
             (305, "y" * 99), (None, passages[0] * 2), (None, passages[1]), (7, passages[2]),
             (7, passages[2]), (306, passages[3][:99]), (299, "spam " * 30)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows],
                                 "doc_id long, text string, kept int, id string")
    found = remove_repeats(docs)
    assert found.columns == ["doc_id", "id", "n_bytes", "n_removed", "n_spans", "kept"]
    assert sorted(map(digest, found.collect()), key=str) == sorted(brute_force(rows), key=str)


def test_every_document(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    found = document_repeats(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force([(r.doc_id, r.text) for r in docs]))


def test_empty(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
