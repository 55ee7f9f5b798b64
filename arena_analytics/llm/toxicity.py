"""Toxicity scores by gradient-boosted trees over a few dense features.

The features are densities: of lexicon words, of lexicon words near a second
person, of capitals, of exclamation and question marks, and of words disguised
with digits or symbols.  The lexicon is learned: word beginnings that are many
times more frequent in toxic documents than in others.  Lexicon, trees and the
isotonic calibration of their output are fitted on separate parts of a bounded
sample of labelled documents, so none of them relies on rows another has seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arena_analytics.llm.language import held_out, text_sample, text_words
from arena_analytics.llm.tables import read_table
from arena_analytics.llm.text_arrays import (LETTER, NUMBER, byte_classes, character_classes,
                                             flatten, slices, sums_between)
from arena_analytics.session import materialize

#: Second-person words of the languages in use.
SECOND_PERSON = ("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes "
                 "vous votre vos usted ustedes tú ti tus vosotros").split()
FEATURES = ["lexicon_density", "lexicon_hits", "lexicon_strength", "near_second_person",
            "capitals", "exclamations", "disguised"]
PREFIXES = range(4, 13)
NEAR = 5


def word_beginnings(words: list[str]) -> set[str]:
    """Whole words (ending in a blank) and their first letters."""
    return {word + " " for word in words}.union(
        word[:k] for word in words for k in PREFIXES if k <= len(word))


def learn_lexicon(labelled: DataFrame, least_documents: int = 3, least_odds: float = 3.0,
                  most_terms: int = 5000) -> dict[str, float]:
    """Word beginnings and their log-odds of standing in a toxic document.

    Each distinct text counts once; a term must stand in ``least_documents``
    toxic ones and have at least ``least_odds``.  Of more than ``most_terms``,
    the strongest make the lexicon.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = character_classes()
        for batch in slices(batches):
            codes, distinct, bounds = text_words(batch.column("text"), table)
            words = distinct.cast(pa.large_string()).to_pylist()
            found = (Counter(), Counter())
            for toxic, a, b in zip(batch.column("toxic").to_pylist(), bounds, bounds[1:]):
                found[toxic].update(word_beginnings([words[c] for c in np.unique(codes[a:b])]))
            for toxic, terms in enumerate(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*terms], pa.string()), pa.array([toxic] * len(terms), pa.int32()),
                     pa.array([*terms.values()], pa.int64())], ["term", "toxic", "n"])

    texts = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    share = lambda toxic: (F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col("n"))),
                                      F.lit(0)) + 0.5) / (sizes.get(toxic, 0) + 1)
    terms = texts.mapInArrow(count, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n"))).alias("n"),
        F.log(share(1) / share(0)).alias("odds"))
    kept = terms.where((F.col("n") >= least_documents) & (F.col("odds") >= least_odds))
    return {r.term: r.odds for r in kept.orderBy(F.desc("odds"), "term").limit(most_terms)
            .collect()}


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with the text replaced by its features; NULL counts as empty."""
    from pyspark.sql.pandas.types import to_arrow_schema
    result = docs.drop("text").schema
    for name in FEATURES:
        result = result.add(name, "double")
    kept, arrow = docs.drop("text").columns, to_arrow_schema(result)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = character_classes()
        strength: dict[str, float] = {}
        for batch in slices(batches):
            codes, distinct, bounds = text_words(batch.column("text"), table)
            words = distinct.cast(pa.large_string()).to_pylist()
            if len(strength) > 300_000:
                strength.clear()
            for word in words:
                if word not in strength:
                    strength[word] = max(lexicon.get(word + " ", 0.0), *(
                        lexicon.get(word[:k], 0.0) for k in PREFIXES))
            odds = np.array([strength[word] for word in words], float)[codes]
            hit = odds > 0
            second = np.isin(np.array(words, object), SECOND_PERSON)[codes]
            around = np.clip(np.arange(len(codes))[:, None] + [-NEAR, NEAR + 1],
                             np.repeat(bounds[:-1], np.diff(bounds))[:, None],
                             np.repeat(bounds[1:], np.diff(bounds))[:, None])
            seconds = np.concatenate([[0], np.cumsum(second)])
            near = hit & (seconds[around[:, 1]] > seconds[around[:, 0]])

            texts = flatten(batch.column("text"))
            classes = byte_classes(texts.data, table)
            capital = (texts.data >= 65) & (texts.data <= 90)
            loud = (texts.data == 33) | (texts.data == 63)
            letter = classes == LETTER
            inside = np.zeros(len(letter), bool)  # a digit or symbol between two letters
            inside[1:-1] = letter[:-2] & letter[2:] & (
                (classes[1:-1] == NUMBER) | np.isin(texts.data[1:-1], [*b"@$!*#_"]))
            n_words = np.maximum(np.diff(bounds), 1)
            n_bytes = np.maximum(np.diff(texts.offsets), 1)
            hits = sums_between(hit, bounds)
            columns = [hits / n_words, np.log1p(hits),
                       sums_between(odds, bounds) / np.maximum(hits, 1),
                       sums_between(near, bounds) / n_words,
                       sums_between(capital, texts.offsets) / n_bytes,
                       sums_between(loud, texts.offsets) / n_bytes,
                       sums_between(inside, texts.offsets) / n_words]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).columns, *(pa.array(c, pa.float64()) for c in columns)],
                schema=arrow)

    return docs.select(*kept, "text").mapInArrow(measure, result)


class ToxicityModel:
    """A lexicon, boosted trees on its features, and their calibration."""

    def __init__(self, labelled: DataFrame, max_documents: int = 16_000, trees: int = 20):
        """Fit on about ``max_documents`` rows with a ``toxic`` label (0 or 1),
        chosen by a hash of the text.  Half of them make the lexicon, a third
        the trees, the rest the calibration."""
        labelled = labelled.where("toxic IN (0, 1)").select(
            F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
        sample = materialize(text_sample(labelled, max_documents))
        self.lexicon = learn_lexicon(sample.where("place < 0.5").drop("place"))
        self.vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        rest = materialize(self.vector.transform(with_features(
            sample.where("place >= 0.5"), self.lexicon)))
        self.trees = self.calibration = None
        fitted, checked = rest.where("place < 0.83"), rest.where("place >= 0.83")
        if fitted.select("toxic").distinct().count() == 2:
            self.trees = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=3, stepSize=0.3,
                                       seed=1, cacheNodeIds=False).fit(fitted)
            checked = self._raw(checked)
            if checked.select("toxic").distinct().count() == 2:
                self.calibration = IsotonicRegression(
                    featuresCol="raw", labelCol="toxic", predictionCol="score").fit(checked)

    def _raw(self, featured: DataFrame) -> DataFrame:
        return self.trees.transform(featured).withColumn(
            "raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """``docs`` with ``score`` (0 to 1) and ``predicted`` in place of the text.

        Without labels of both kinds to learn from, every score is 0.
        """
        kept = [name for name in docs.columns if name not in ("text", "score", "predicted")]
        given = docs.select(F.struct(*kept).alias("row"), "text")
        scored = self.vector.transform(with_features(given, self.lexicon))
        if self.trees is None:
            scored = scored.withColumn("score", F.lit(0.0))
        elif self.calibration is None:
            scored = self._raw(scored).withColumn("score", F.col("raw"))
        else:
            scored = self.calibration.transform(self._raw(scored))
        return scored.select("row.*", "score", (F.col("score") >= threshold).cast("int")
                             .alias("predicted"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document; a third of them is held out of training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    model = ToxicityModel(docs.where(~held_out(3, 1)).join(labels, "doc_id"))
    return model.score(docs.select("doc_id", held_out(3, 1).alias("held_out"), "text"))
