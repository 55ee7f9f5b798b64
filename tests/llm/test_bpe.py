"""The trie encoder against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from itertools import product

import pytest
from tokenizers import Tokenizer

from arena_analytics.llm.bpe import (Vocabulary, WordTrie, bpe_round_trip, document_tokens,
                                     encode_documents, read_definition)

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "é", "<|endoftext|>", " the", "ing", "\n", "  ", "🙂", "ß", "'s", "'", "0", "12",
         "qz", "ZZ", "e", "r", "\t", "　", "x" * 40]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(tokenizer, doc_id, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (doc_id, len(ids), sha(",".join(map(str, ids))),
            sha(tokenizer.decode(ids, skip_special_tokens=False)))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def test_matches_the_library_on_odd_texts(spark, tokenizer):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 15))) for _ in range(500)]
    rows = [*enumerate(texts), (500, None), (500, None), (None, "null id"), (501, "long " * 50_000)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows],
                                 "doc_id long, text string, n_tokens int")
    found = bpe_round_trip(docs, FILE).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        (expected(tokenizer, i, t) for i, t in rows), key=str)


def test_ids_are_the_library_s(spark, tokenizer):
    docs = spark.createDataFrame([(1, "The cat's 12 hats"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r.ids for r in encode_documents(docs, FILE).collect()}
    assert found == {1: tokenizer.encode("The cat's 12 hats").ids, 2: []}


def test_encoded_words_take_no_memory():
    trie = WordTrie(Vocabulary(read_definition(FILE)))
    words = [*map(bytes, product(b"ab", repeat=14))]
    tracemalloc.start()
    trie.encode_sorted(words)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 1 << 20


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe_round_trip(docs, FILE).collect() == []


def test_every_document(spark, test_data_dir, tokenizer):
    folder = f"{test_data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    found = document_tokens(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted(expected(tokenizer, r.doc_id, r.text) for r in docs)
