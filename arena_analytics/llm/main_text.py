"""The main text of web pages, found by what the pages of a host agree on.

Pages of one host come from few templates, so the container with the article
has the same path of tags and classes on most of them.  Each page scores its
containers by the text outside links that they hold, and by its title.  Spark
adds the scores up by host and path, and the deepest path that holds most of
the host's text and titles wins.  The pages are then read again, and the text
within the winning path is the main text.  A page that lacks the path, or has
no host, goes by its own scores in the same way.

Only sums by host and path are shuffled; a host with a large share of all pages
has no more of them than others.  NULL or empty markup gives an empty text.
Repeated pages count, and are returned, each time.  Other columns of the pages
are not returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arena_analytics.llm.page_markup import Block, blocks
from arena_analytics.llm.tables import read_table
from arena_analytics.llm.text_arrays import slices
from arena_analytics.session import fresh_dir, materialize

# A path must hold this part of the text, and of the titles, to win.
TEXT_PART = 0.6
TITLE_PART = 0.5


def scores(found: Iterable[Block]) -> dict[str, list[int]]:
    """Letters outside links and titles within each container of a page; the
    path "" stands for the whole page."""
    held: dict[str, list[int]] = {"": [0, 0]}
    for block in found:
        text = max(len(block.text) - block.linked, 0)
        path = block.path
        while True:
            score = held.setdefault(path, [0, 0])
            score[0] += text
            score[1] += block.heading
            if not path:
                break
            path = path.rpartition("/")[0]
    return held


def best_path(held: dict[str, list[int]]) -> str:
    """The winner by one page's own scores."""
    text, titles = held[""]
    return max((path.count("/"), score[0], path) for path, score in held.items()
               if score[0] >= TEXT_PART * text and score[1] >= TITLE_PART * titles)[2]


def main_text(html: str, agreed: str | None = None) -> str:
    """The main text of a page, its blocks joined by line breaks, given the path
    that its host agreed on."""
    found = list(blocks(html))
    inside = lambda path: [b.text for b in found if f"{b.path}/".startswith(f"{path}/")]
    return "\n".join((agreed and inside(agreed)) or inside(best_path(scores(found))))


def _page_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        sums: dict[tuple[str, str], list[int]] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            for path, (text, titles) in scores(blocks(html)).items():
                total = sums.setdefault((host, path), [0, 0])
                total[0] += text
                total[1] += titles
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in sums], pa.string()), pa.array([k[1] for k in sums], pa.string()),
             pa.array([v[0] for v in sums.values()], pa.int64()),
             pa.array([v[1] for v in sums.values()], pa.int64())],
            ["host", "path", "text", "titles"])


def agreed_paths(pages: DataFrame) -> DataFrame:
    """The winning path of each host (``host``, ``agreed``), from pages with
    ``host`` and ``html``."""
    sums = materialize(
        pages.where(F.col("host").isNotNull() & F.col("html").isNotNull())
        .mapInArrow(_page_scores, "host string, path string, text long, titles long")
        .groupBy("host", "path").agg(F.sum("text").alias("text"), F.sum("titles").alias("titles")))
    whole = sums.where("path = ''").select("host", F.col("text").alias("all_text"),
                                           F.col("titles").alias("all_titles"))
    depth = F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))
    return (sums.join(whole, "host")
            .where((F.col("text") >= TEXT_PART * F.col("all_text"))
                   & (F.col("titles") >= TITLE_PART * F.col("all_titles")))
            .groupBy("host").agg(F.max_by("path", F.struct(depth, "text", "path")).alias("agreed")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(html or "", agreed) for html, agreed in zip(
            batch.column("html").to_pylist(), batch.column("agreed").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of each page."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    pages = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"))
    kind = pages.schema["page_id"].dataType.simpleString()
    # From a written table Spark knows the size of the hosts' paths: it broadcasts
    # them where its limit allows, and else joins by host and splits large ones.
    path = fresh_dir(pages.sparkSession, "agreed-paths")
    agreed_paths(pages).write.parquet(path)
    return pages.join(pages.sparkSession.read.parquet(path), "host", "left").select(
        "page_id", "url", "html", "agreed").mapInArrow(
        _extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_main_text(read_table(spark, source_dir, "pages"))
