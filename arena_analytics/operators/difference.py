"""Difference of two tables in which rows may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row of two tables with the same columns, and how many of its
    copies are in both (``kept``), only in ``new`` (``added``) and only in ``old``
    (``removed``).  NULL equals NULL.

    Copies are counted in one group-by over both tables, which each task starts on
    its own rows, so neither table is sorted and a large group of copies shrinks to
    one row per task before it is sent."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = old.select("*", one.alias("_old"), none.alias("_new")).unionByName(
        new.select("*", none.alias("_old"), one.alias("_new")))
    counts = both.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    kept = F.least("_old", "_new")
    return counts.select(*old.columns, kept.alias("kept"), (F.col("_new") - kept).alias("added"),
                         (F.col("_old") - kept).alias("removed"))
