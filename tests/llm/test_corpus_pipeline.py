"""Each stage's decisions, on rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from arena_analytics.llm.bpe import read_definition
from arena_analytics.llm.tables import default_tokenizer
from tokenizers import Tokenizer


def test_stages(spark, tmp_path):
    rng = random.Random(1)
    english = "the and of to with from this that have which about people other after".split()
    text = lambda n: " ".join(rng.choice(english) + rng.choice("abcdefgh") * rng.randint(0, 2)
                              for _ in range(n))
    passage, item = text(60), text(40)
    rows = [(i, text(80)) for i in range(30)]
    rows += [(30, f"{text(90)} {passage}"), (31, f"{text(90)} {passage}"),
             (32, f"{text(50)} {item} {text(50)}"), (33, rows[0][1] + " more"), (34, None),
             (35, "1234 !"), (36, rows[1][1]), (None, text(50)), (2, rows[2][1])]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))

    kept = docs
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, kept, str(tmp_path))
        assert result.columns == docs.columns
        kept = spark.createDataFrame(result.collect(), docs.schema)
        left.append(sorted((r.doc_id for r in kept.collect()), key=str))
    known = sorted([*range(34), 36, None, 2], key=str)
    once = sorted([*range(33), None], key=str)
    assert left == [known, once, once, [i for i in once if i != 32]]
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert passage in texts[30] and passage not in texts[31]

    tokenizer = Tokenizer.from_str(read_definition(default_tokenizer("byte_bpe_50k.json")))
    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {i: tokenizer.encode(t).ids for i, t in texts.items()}


def test_documents_stay_where_no_language_is_given(spark, tmp_path):
    docs = spark.createDataFrame([(1, "the and of", None), (2, None, None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert sorted(kept.collect()) == sorted(docs.collect())
