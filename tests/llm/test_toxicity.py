"""Accuracy on held-out documents, and odd rows."""

from __future__ import annotations

from arena_analytics.llm.toxicity import ToxicityModel, document_toxicity


def test_held_out_accuracy(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic = [r for r in found if r.toxic == 1]
    clean = [r for r in found if r.toxic == 0]
    assert len(toxic) > 100
    assert sum(r.predicted for r in toxic) >= 0.9 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.01 * len(clean)


def test_odd_rows(spark):
    # Invented insults, made up for this test.
    rows = [(i, f"you are a blarghead number {'x' * (i % 50 + 1)}", 1) for i in range(60)]
    rows += [(i, f"a fine day number {'y' * (i % 50 + 1)}", 0) for i in range(60, 120)]
    rows += [(7, None, None), (7, "", 0), (None, "!" * 100_000, None)]
    docs = spark.createDataFrame([(*r, 2.5) for r in rows],
                                 "doc_id long, text string, toxic int, score double")
    model = ToxicityModel(docs)
    found = model.score(docs).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, toxic int")
    assert [r.score for r in ToxicityModel(docs).score(docs).collect()] == [0.0]
    empty = docs.where("false")
    assert ToxicityModel(empty).score(empty).collect() == []


def test_documents_with_columns_named_like_labels(spark, tmp_path):
    docs = spark.createDataFrame([(i, "a text", 9, "x") for i in range(5)],
                                 "doc_id long, text string, toxic int, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    assert [r.score for r in document_toxicity(spark, str(tmp_path)).collect()] == [0.0] * 5
