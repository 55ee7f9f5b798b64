"""As-of lookup: for each row of a left table, the latest row of a right
table with the same keys whose time is at or before the left row's time.

Spark has no as-of join, and a range join (``right.time <= left.time``) would
pair every left row with every earlier right row.  Instead both sides are
unioned into one stream per key and scanned in time order:

1. the union is cut into time blocks per key (one hour by default);
2. the latest right row of each block is found with a partial group-by, and
   carried forward across each key's blocks by a window over blocks only;
3. a window per (key, block) carries the latest right row forward to every
   left row inside the block; the value from earlier blocks fills the rest.

No task holds more than one block of one key, so a key with a large share of
the rows (a placeholder account) is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .sequence import join_null_safe, positions

MICROS_PER_HOUR = 3_600_000_000


def latest_at_or_before(left: DataFrame, right: DataFrame, keys: Sequence[str],
                        left_time: str, right_time: str, tie_break: Sequence[str],
                        values: Sequence[str],
                        block_micros: int | None = MICROS_PER_HOUR) -> DataFrame:
    """Left rows (all kept, repeats included) with ``values`` of the right
    row of equal ``keys`` that has the greatest (``right_time``,
    ``tie_break``) with ``right_time <= left_time``; NULL when there is none
    or the left time is NULL.  Right rows with a NULL time are ignored.

    ``keys`` must name the same columns on both sides; ``values`` and
    ``tie_break`` are right-side columns whose names must not clash with the
    left side's.  ``block_micros=None`` scans each key in one window, for
    keys whose row count is bounded by construction.
    """
    lcols = left.columns
    l = left.select(*keys, F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                    F.struct(*lcols).alias("_l"), F.lit(None).alias("_rk"),
                    F.lit(None).alias("_r"))
    rk = F.struct(F.col(right_time).alias("t"), *[F.col(c) for c in tie_break])
    r = (right.where(F.col(right_time).isNotNull())
         .select(*keys, F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
                 F.lit(None).alias("_l"), rk.alias("_rk"),
                 F.struct(*[F.col(v) for v in values]).alias("_r")))
    r_typed = r.schema
    l = l.select(*keys, "_t", "_side", "_l", F.col("_rk").cast(r_typed["_rk"].dataType),
                 F.col("_r").cast(r_typed["_r"].dataType))
    r = r.select(*keys, "_t", "_side",
                 F.col("_l").cast(l.schema["_l"].dataType), "_rk", "_r")
    timed = l.where(F.col("_t").isNotNull()).unionByName(r)
    untimed = left.where(F.col(left_time).isNull()).select(
        *lcols, F.lit(None).cast(r_typed["_r"].dataType).alias("_v"))
    if block_micros is None:
        return _scan_whole_keys(timed, keys, lcols, values, untimed)
    # Read three times below (block summaries, block list, the scan): computed once.
    timed = materialize(timed.withColumn(
        "_blk", F.floor(F.unix_micros("_t") / block_micros).cast("long")))
    bkeys = list(keys) + ["_blk"]

    # Latest right row of each block, carried forward to later blocks.
    block_last = (timed.where(F.col("_side") == 0).groupBy(*bkeys)
                  .agg(F.max_by("_r", "_rk").alias("_blast")))
    blocks = (timed.where(F.col("_side") == 1).select(*bkeys).distinct()
              .join(block_last, bkeys, "full"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = blocks.select(*bkeys, F.last("_blast", ignorenulls=True).over(before)
                          .alias("_carry"))

    # Within a block: right rows sort before left rows at equal times, so a
    # right row timed exactly at the left time counts.
    within = (Window.partitionBy(*bkeys).orderBy("_t", "_side", "_rk")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = timed.select(*bkeys, "_side", "_l",
                           F.last("_r", ignorenulls=True).over(within).alias("_in"))
    hits = join_null_safe(scanned.where(F.col("_side") == 1), carry, bkeys, "left")
    found = hits.select("_l.*", F.coalesce("_in", "_carry").alias("_v"))
    return found.unionByName(untimed).select(*lcols, *[F.col(f"_v.{v}").alias(v)
                                                       for v in values])


def _scan_whole_keys(timed: DataFrame, keys: Sequence[str], lcols: Sequence[str],
                     values: Sequence[str], untimed: DataFrame) -> DataFrame:
    """One window per key: for keys whose groups are bounded by construction."""
    w = (Window.partitionBy(*keys).orderBy("_t", "_side", "_rk")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = timed.select("_side", "_l", F.last("_r", ignorenulls=True).over(w).alias("_v"))
    found = scanned.where(F.col("_side") == 1).select("_l.*", "_v")
    return found.unionByName(untimed).select(*lcols, *[F.col(f"_v.{v}").alias(v)
                                                       for v in values])


def totals_before(events: DataFrame, asks: DataFrame, keys: Sequence[str], time: str,
                  values: Sequence[str], block_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """For each distinct (``keys``, ``time``) of ``asks``: the sums of ``values``
    over the events with equal keys (NULL equal to NULL) and a strictly earlier
    time, 0 where there are none.

    Events of one time are added up first.  Events and asks then form one
    sequence per key, whose running sums are carried over time blocks, so a key
    with a large share of all events is spread over many tasks.  Rows without a
    time are ignored.
    """
    summed = events.where(F.col(time).isNotNull()).groupBy(*keys, time).agg(
        *[F.sum(v).alias(f"_in_{v}") for v in values]).withColumn("_event", F.lit(1))
    asked = asks.where(F.col(time).isNotNull()).select(*keys, time).distinct().select(
        "*", *[F.lit(None).cast(summed.schema[f"_in_{v}"].dataType).alias(f"_in_{v}")
               for v in values], F.lit(0).alias("_event"))
    # Of rows with equal times the asks come first.
    sums = positions(asked.unionByName(summed), keys, [time, "_event"],
                     [F.floor(F.unix_micros(time) / block_micros)],
                     sums={f"_sum_{v}": F.col(f"_in_{v}") for v in values})
    return sums.where("_event = 0").select(
        *keys, time, *[F.col(f"_sum_{v}").alias(v) for v in values])
