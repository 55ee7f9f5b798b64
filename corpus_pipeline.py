"""From raw documents to token ids, in five stages.

``run`` applies the stages to the ``documents`` table.  Each stage's result is
written as Parquet in the shared working folder and read again by the next, so
a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arena_analytics.llm import (benchmark_overlap, bpe, language, near_duplicates,
                                 repeated_passages)
from arena_analytics.llm.tables import default_tokenizer, read_table
from arena_analytics.session import store


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages, with ``lang`` as identified.
    Texts without letters, or with no language as likely as not, go.  Where no
    document has a language to learn from, all stay as they are."""
    model = language.fit_languages(docs, default_tokenizer("piece_bpe_32k.model"))
    if model is None:
        return docs
    found = language.identify(docs, model).where(
        (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.5))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.one_of_each_class(docs)


def repeated_passages_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that also stand earlier."""
    return repeated_passages.without_repeats(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def benchmark_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return benchmark_overlap.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates_removed),
    ("repeated_passages", repeated_passages_removed),
    ("decontamination", benchmark_removed),
    ("bpe", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table to token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
