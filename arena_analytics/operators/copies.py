"""Collapse identical rows to one row with a multiplicity, and expand them
back.

Exact repeats of a stat row carry no order among themselves, yet a group of
copies can be large.  Operators that sort or number rows work on the
collapsed rows (a group-by with map-side partial aggregation, so each task
ships one row per distinct row) and expand the copies afterwards.  Each row is
first split into chunks of at most ``chunk`` copies, and the chunks are spread
across tasks, so no single task generates a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
COPY = "_copy"


def collapse_copies(df: DataFrame, copies: str = COPIES) -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with its count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def expand_copies(df: DataFrame, copies: str = COPIES, index: str = COPY,
                  chunk: int = 100_000) -> DataFrame:
    """Each row ``copies`` times, numbered 0.. in ``index``; drops ``copies``."""
    n = F.col(copies)
    columns = [c for c in df.columns if c != copies]
    chunks = df.select("*", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((n - 1) / chunk))).alias("_chunk")).repartition(
        "_chunk", *columns)
    first = F.col("_chunk") * chunk
    return chunks.select(*columns, F.explode(
        F.sequence(first, F.least(first + chunk, n) - 1)).alias(index))
