"""Language identification by unigram piece models, over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary.
The probability of a word is the sum, over all ways to cut it into pieces, of
the product of their probabilities; a forward pass over the word's letters
computes it.  Pieces do not cross words, so a text's likelihood is the product
over its words, and each distinct word of a slice is scored once.

Piece probabilities are fitted by expectation maximisation on a bounded sample
of labelled documents: the expected uses of each piece, over all segmentations,
become its next probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arena_analytics.llm.tables import default_tokenizer, read_table
from arena_analytics.llm.text_arrays import (LETTER, byte_classes, character_classes, encode,
                                             flatten, pieces, runs_of, slices, sums_between)

START = "▁"  # begins a word in the vocabulary's pieces
LONGEST_WORD = 32  # longer runs of letters are scored in parts of this length
UNKNOWN = 1e-7  # probability of a single letter that is no piece
UNDETERMINED = "und"


def letter_pieces(model_file: str) -> list[str]:
    """Lower-case pieces of letters in a SentencePiece vocabulary."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    found = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in found if p.removeprefix(START).isalpha() and p == p.lower()})


class PieceModel:
    """Piece probabilities by language, and the forward and backward passes."""

    def __init__(self, vocabulary: list[str], languages: list[str]):
        self.languages = languages
        self.longest = max(map(len, vocabulary))
        keys = np.array([self._keys(np.array([[*map(ord, p)]], np.uint64)) for p in vocabulary])
        order = np.argsort(keys.ravel())
        self.keys = keys.ravel()[order]
        # Two more rows: single letters outside the vocabulary, and no piece.
        self.probability = np.full((len(order) + 2, len(languages)), 1 / len(order))
        self.probability[-2:] = [[UNKNOWN], [0]]

    @staticmethod
    def _keys(letters: np.ndarray) -> np.ndarray:
        key = np.zeros(len(letters), np.uint64)
        for column in letters.T:
            key = PieceModel._extend(key, column)
        return key

    @staticmethod
    def _extend(key: np.ndarray, letter: np.ndarray) -> np.ndarray:
        return (key ^ letter) * np.uint64(0x9E3779B97F4A7C15) + (key >> np.uint64(29))

    def _pieces(self, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(start, end, piece row of each word) for all spans, by start."""
        for start in range(letters.shape[1]):
            key = np.zeros(len(letters), np.uint64)
            for end in range(start + 1, min(start + self.longest, letters.shape[1]) + 1):
                key = self._extend(key, letters[:, end - 1])
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                yield start, end, np.where(self.keys[at] == key, at, len(self.keys)
                                           + (end - start > 1))

    def forward(self, letters: np.ndarray) -> np.ndarray:
        """For words of one length: mass of all segmentations up to each letter."""
        mass = np.zeros((letters.shape[1] + 1, len(letters), len(self.languages)))
        mass[0] = 1
        for start, end, piece in self._pieces(letters):
            mass[end] += mass[start] * self.probability[piece]
        return mass

    def expected_uses(self, letters: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected uses of each piece by words that occur ``weight`` times."""
        spans = [*self._pieces(letters)]
        before, after = self.forward(letters), np.zeros((letters.shape[1] + 1, *weight.shape))
        after[-1] = weight / before[-1]
        uses = np.zeros_like(self.probability)
        for start, end, piece in reversed(spans):
            flow = after[end] * self.probability[piece]
            after[start] += flow
            for k in range(weight.shape[1]):
                uses[:, k] += np.bincount(piece, before[start][:, k] * flow[:, k], len(uses))
        return uses

    def fit(self, words: list[str], weight: np.ndarray, rounds: int = 3) -> None:
        groups = [*by_length(words)]
        for _ in range(rounds):
            uses = sum(self.expected_uses(letters, weight[owner])
                       for owner, letters in groups)[:-2] + 0.01
            self.probability[:-2] = uses / uses.sum(axis=0)

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        total = np.zeros((len(words), len(self.languages)))
        for owner, letters in by_length(words):
            np.add.at(total, owner, np.log(self.forward(letters)[-1]))
        return total


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words grouped by length: their positions, and their letters as rows."""
    groups: dict[int, tuple[list[int], list[str]]] = {}
    for i, word in enumerate(words):
        word = START + word
        for k in range(0, len(word), LONGEST_WORD):
            part = word[k:k + LONGEST_WORD]
            owners, parts = groups.setdefault(len(part), ([], []))
            owners.append(i)
            parts.append(part)
    for size, (owners, parts) in groups.items():
        for k in range(0, len(parts), 20_000):
            some = np.array(parts[k:k + 20_000], f"<U{size}").view(np.uint32)
            yield np.array(owners[k:k + 20_000]), some.reshape(-1, size).astype(np.uint64)


def text_words(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Codes of all lower-case words, the distinct words, and for each text the
    bounds of its codes."""
    texts = flatten(pc.utf8_lower(column))
    starts, ends = runs_of(byte_classes(texts.data, table) == LETTER, texts.offsets)
    codes, distinct = encode(pieces(texts.data, starts, ends))
    return codes, distinct, np.searchsorted(starts, texts.offsets)


def count_words(labelled: DataFrame) -> DataFrame:
    """Occurrences of each word by language, from (``lang``, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = character_classes()
        for batch in slices(batches):
            codes, distinct, bounds = text_words(batch.column("text"), table)
            lang, names = encode(batch.column("lang"))
            both = np.repeat(lang, np.diff(bounds)).astype(np.int64) * len(distinct) + codes
            both, n = np.unique(both, return_counts=True)
            lang, word = np.divmod(both, max(len(distinct), 1))
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(lang)), distinct.take(pa.array(word)).cast(pa.string()),
                 pa.array(n)], ["lang", "word", "n"])

    return labelled.select("lang", "text").mapInArrow(
        count, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n"))


def text_sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of the text, with the
    ``place`` of each in the sample, from 0 to 1."""
    share = min(1, most / max(rows.count(), 1))
    place = (F.xxhash64("text") / F.lit(2.0 ** 64) + 0.5) / share
    return rows.withColumn("place", place).where("place <= 1")


def fit_languages(labelled: DataFrame, model_file: str, max_documents: int = 4000,
                  ) -> PieceModel | None:
    """Fit on a sample of about ``max_documents`` rows with a text and a ``lang``,
    chosen by a hash of the text; None if there is no such row."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = count_words(text_sample(labelled, max_documents)).orderBy("lang", "word").toPandas()
    if counts.empty:
        return None
    languages, words = sorted(set(counts["lang"])), sorted(set(counts["word"]))
    weight = np.zeros((len(words), len(languages)))
    weight[np.searchsorted(words, counts["word"]),
           np.searchsorted(languages, counts["lang"])] = counts["n"]
    model = PieceModel(letter_pieces(model_file), languages)
    model.fit(words, weight)
    return model


def identify(docs: DataFrame, model: PieceModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's share of the
    likelihood.  A NULL text, or one without letters, is ``und`` with score 0."""
    from pyspark.sql.pandas.types import to_arrow_schema
    result = docs.drop("lang_pred", "score").schema.add("lang_pred", "string").add(
        "score", "double")
    kept = [name for name in docs.columns if name not in ("lang_pred", "score")]
    assert "text" in kept
    arrow = to_arrow_schema(result)
    languages = [*(model.languages if model else []), UNDETERMINED]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = character_classes()
        for batch in slices(batches):
            chosen = np.full(batch.num_rows, len(languages) - 1)
            score = np.zeros(batch.num_rows)
            if model:
                codes, distinct, bounds = text_words(batch.column("text"), table)
                by_word = model.score(distinct.cast(pa.large_string()).to_pylist())
                total = sums_between(by_word[codes], bounds)
                some = np.diff(bounds) > 0
                share = np.exp(total - total.max(axis=1, keepdims=True))
                chosen[some] = share.argmax(axis=1)[some]
                score[some] = (1 / share.sum(axis=1))[some]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).columns, pa.array(languages).take(pa.array(chosen)),
                 pa.array(score)], schema=arrow)

    return docs.select(*kept).mapInArrow(predict, result)


def held_out(divisor: int, remainder: int):
    """Whether a document is kept from training, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor
                      == remainder, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str,
                       model_file: str | None = None) -> DataFrame:
    """The language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_languages(docs.where(~held_out(4, 2)),
                          model_file or default_tokenizer("piece_bpe_32k.model"))
    return identify(docs.select("doc_id", held_out(4, 2).alias("held_out"), "text"),
                    model).drop("text")
