"""Quality rules for documents, in DataFrame functions only.

Two histograms of a document are compared with those of ordinary prose: the
shares of character classes, and the share of words that are among the
language's most common ones.  The distance is the Jensen-Shannon divergence in
bits, 0 for equal and 1 for disjoint distributions.  A document is kept if it
is near enough to one language in both; histograms of short texts scatter, so
texts of fewer than ``min_words`` words are not judged by them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arena_analytics.llm.tables import read_table

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

#: Character classes of the histogram; what none of them matches is the last class.
CLASSES = {
    "upper": r"\p{Lu}+",
    "digit": r"\p{Nd}+",
    "white": WHITE,
    "punctuation": r"[.,;:!?'\"()\-]+",
    "symbol": r"[^\p{L}\p{Nd}\s.,;:!?'\"()\-]+",
}

#: Shares of those classes in ordinary prose, and the share of the common words.
LANGUAGES = {
    "en": ([0.025, 0.004, 0.165, 0.025, 0.001], 0.22,
           "the of and to in a is that it for on was with as be by at from"),
    "de": ([0.040, 0.004, 0.150, 0.025, 0.001], 0.20,
           "der die und in den von zu das mit ist des im ein eine nicht auf für sich"),
    "fr": ([0.022, 0.004, 0.165, 0.030, 0.001], 0.22,
           "de la le et les des en un du une que est pour qui dans au sur par"),
    "es": ([0.022, 0.004, 0.170, 0.025, 0.001], 0.22,
           "de la que el en y los se del las un por con no una su para es"),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often used."""
    return F.transform(F.array(value), body)[0]


def among(listed: list[str]) -> Callable[[Column], Column]:
    """Whether a word is listed."""
    return lambda word: word.isin(*listed)


def divergence(found: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon divergence in bits between two distributions."""
    total = F.lit(0.0)
    for p, q in zip(found, reference):
        middle = (p + q) / 2
        total += F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
        total += q * F.log2(F.lit(q) / middle)
    return total / 2


def length_of(text: Column, pattern: str) -> Column:
    """Characters of a text that a pattern of character runs matches."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def repeated_words(words: Column, window: int = 8) -> Column:
    """Words covered by windows of ``window`` words that occur twice or more.

    Windows are compared by 64-bit hashes.  Equal hashes stand side by side
    once sorted; each repeated window then covers the words up to the next one.
    """
    hashes = F.when(F.size(words) < window, F.array().cast("array<long>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - (window - 1), F.lit(1))),
                    lambda i: F.xxhash64(F.slice(words, i, window))))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda start, k: F.least(
                F.lit(window), F.coalesce(F.get(starts, k + 1) - start, F.lit(window)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(rows: Column) -> Column:
        same = F.filter(rows, lambda row, k: (
            F.coalesce(F.get(rows, k - 1)["hash"] == row["hash"], F.lit(False))
            | F.coalesce(F.get(rows, k + 1)["hash"] == row["hash"], F.lit(False))))
        return let(F.sort_array(F.transform(same, lambda row: row["at"])), covered)

    return let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
        let(F.sort_array(F.transform(h, lambda x, k: F.struct(x.alias("hash"), k.alias("at")))),
            repeated)))


def judge_quality(docs: DataFrame, min_words: int = 50, most_by_characters: float = 0.05,
                  most_by_words: float = 0.035) -> DataFrame:
    """Counts and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, ``base_failed`` (fewer than 20 words, or over 30 % of
    them in repeated windows), ``kept`` and the smallest ``divergence``, as a
    multiple of what is allowed.  A NULL or blank text has no words and fails.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WHITE), lambda word: word != "")
    common = {word for _, _, listed in LANGUAGES.values() for word in listed.split()}

    def of_words(found: Column) -> Column:
        return let(F.filter(found, among(sorted(common))), lambda known: F.struct(
            F.size(found).cast("long").alias("n_words"),
            repeated_words(found).alias("n_repeat_words"),
            *(F.size(F.filter(known, among(listed.split())))
              .alias(language) for language, (_, _, listed) in LANGUAGES.items())))

    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, WHITE, "") != "")
    measured = docs.select(
        "doc_id", F.char_length(text).alias("n_chars"), let(words, of_words).alias("w"),
        length_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        *(length_of(text, pattern).alias(name) for name, pattern in CLASSES.items()))

    n_chars, n_words = F.greatest("n_chars", F.lit(1)), F.greatest("w.n_words", F.lit(1))
    shares = [F.col(name) / n_chars for name in CLASSES]
    shares.append(F.greatest(1 - sum(shares), F.lit(0.0)))
    distances = []
    for language, (classes, common_share, _) in LANGUAGES.items():
        by_characters = divergence(shares, [*classes, 1 - sum(classes)])
        share = F.col(f"w.{language}") / n_words
        # More common words than usual is no fault of a text.
        by_words = F.when(share >= common_share, 0.0).otherwise(
            divergence([share, 1 - share], [common_share, 1 - common_share]))
        distances.append(F.greatest(by_characters / most_by_characters,
                                    by_words / most_by_words))
    failed = (F.col("w.n_words") < 20) | (100 * F.col("w.n_repeat_words")
                                          > 30 * F.col("w.n_words"))
    return measured.select(
        "doc_id", "w.n_words", (F.col("n_chars") - F.col("white")).cast("long")
        .alias("word_chars"), "n_symbols", "n_dup_lines", "w.n_repeat_words",
        failed.alias("base_failed"), F.least(*distances).alias("divergence")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ((F.col("n_words") < min_words)
                                                 | (F.col("divergence") <= 1))).alias("kept"),
        "divergence")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality verdict of every document."""
    return judge_quality(read_table(spark, source_dir, "documents"))
