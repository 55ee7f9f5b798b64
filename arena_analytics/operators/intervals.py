"""Join of intervals that overlap in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def overlaps(intervals: DataFrame, keys: Sequence[str], start: str, end: str,
             tie: Sequence[str], bin_days: int = 30) -> DataFrame:
    """Every two intervals with equal ``keys`` and an instant in common, once, as
    structs ``earlier`` and ``later`` by (``start``, ``tie``).  Both ends belong to
    an interval; rows with a NULL key or end are in no pair.

    Of two intervals that overlap, one holds the start of the other.  So the later
    one is sent only to the time bin of its start, the earlier one to each bin it
    reaches into, and rows meet by (keys, bin).  Intervals of one key that are far
    apart in time never meet, and every pair meets in one bin only.
    """
    rows = intervals.where(F.col(start) <= F.col(end)).select(
        *keys, F.struct(*intervals.columns).alias("_i"),
        *[F.floor(F.unix_micros(c) / (bin_days * MICROS_PER_DAY)).alias(f"_{n}")
          for c, n in ((start, "from"), (end, "to"))])
    later = rows.select(*keys, F.col("_from").alias("_bin"), F.col("_i").alias("later"))
    earlier = rows.select(*keys, F.explode(F.sequence("_from", "_to")).alias("_bin"),
                          F.col("_i").alias("earlier"))
    order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in (start, *tie)])
    return earlier.join(later, [*keys, "_bin"]).where(
        (order("earlier") < order("later"))
        & (F.col(f"later.{start}") <= F.col(f"earlier.{end}"))).select("earlier", "later")
