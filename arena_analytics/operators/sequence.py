"""Skew-safe operators over ordered sequences: positions, running sums,
rolling windows, runs, ranks and top-n.

A window partitioned by player sorts all of a player's rows in one task; a
placeholder account that holds a large share of all rows would then hold up
the whole job.  These operators split each entity's sequence into *blocks*
(contiguous ranges of the order, such as one hour of match starts) and work
in three steps:

1. block summaries (counts, sums, last value), a partially aggregated
   group-by that ships one row per block;
2. offsets carried across each entity's blocks, a window over block
   summaries only (one row per block, never per fact row);
3. a window per (entity, block) for the rows themselves, joined to the
   offsets.

The results equal a window over the whole entity.  Orders are given as
column names, ascending with NULLs first.  Block columns must be non-NULL and
non-decreasing along the order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .copies import COPIES, COPY, collapse_copies, expand_copies

MICROS_PER_HOUR = 3_600_000_000


def time_blocks(start: str, tie: str) -> list[Column]:
    """Block columns for an order that starts with ``start`` (NULLs first)
    followed by ``tie``: rows without a start form one block per ``tie``
    value, the others one block per hour of ``start``."""
    s, t = F.col(start), F.col(tie)
    return [s.isNotNull(),
            F.coalesce(F.floor(F.unix_micros(s) / MICROS_PER_HOUR).cast("long"), t.cast("long"))]


def asc(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def desc(order: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in order]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; keeps the left keys."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _with_blocks(df: DataFrame, blocks: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    names = [f"_blk{i}" for i in range(len(blocks))]
    return df.select("*", *[b.alias(n) for b, n in zip(blocks, names)]), names


def positions(df: DataFrame, entity: Sequence[str], order: Sequence[str],
              blocks: Sequence[Column], sums: Mapping[str, Column] | None = None,
              position: str = "position", weight: str | None = None) -> DataFrame:
    """Add a 1-based ``position`` along ``order`` within each entity and, for
    each ``sums`` entry, the running sum up to and including the row (NULLs
    count as 0).

    With ``weight``, each row stands for that many consecutive identical rows:
    ``position`` is the position of its last copy and the sums include all of
    its copies (the caller multiplies values by the weight).
    """
    sums = dict(sums or {})
    rows, blk = _with_blocks(df, blocks)
    w = F.col(weight) if weight else F.lit(1).cast("long")
    # Used twice below (block summaries and the rows' own window): computed once.
    rows = materialize(rows.select(
        "*", w.alias("_w"), *[F.coalesce(c, F.lit(0)).alias(f"_v_{k}") for k, c in sums.items()]))
    keys = list(entity) + blk
    summary = rows.groupBy(*keys).agg(
        F.sum("_w").alias("_n"), *[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    before = Window.partitionBy(*entity).orderBy(*blk).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = summary.select(
        *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_off_{k}")
          for k in sums])
    within = Window.partitionBy(*keys).orderBy(*asc(order))
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        "*", F.sum("_w").over(upto).alias("_rn"),
        *[F.sum(f"_v_{k}").over(upto).alias(f"_run_{k}") for k in sums])
    joined = join_null_safe(local, offsets, keys)
    return joined.select(
        *df.columns, (F.col("_off_n") + F.col("_rn")).cast("long").alias(position),
        *[(F.col(f"_off_{k}") + F.col(f"_run_{k}")).alias(k) for k in sums])


def rolling_mean(df: DataFrame, entity: Sequence[str], order: Sequence[str],
                 blocks: Sequence[Column], value: str, n: int,
                 out: str = "rolling_mean") -> DataFrame:
    """Mean of ``value`` over each row and the n-1 rows before it in its
    entity's order (fewer at the start); NULL values are skipped and the mean
    is NULL when none remain.  Returns the rows with ``position`` added.

    Identical rows are collapsed first and numbered as one weighted row, then
    expanded; the window total is S(p) - S(p - n) for running sums S, with
    S(p - n) found by an equi-join on (entity, position), a unique key.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    v = F.col(value)
    k = F.col(COPIES)
    pos = positions(collapse_copies(df), entity, order, blocks, weight=COPIES,
                    sums={"_s": v.cast("double") * k, "_c": v.isNotNull().cast("long") * k})
    # Copy i (from 0) of a row with k copies sits k - 1 - i places before the
    # row's last copy, whose position and sums ``positions`` returned.
    rows = expand_copies(pos.withColumn("_k", k))
    behind = F.col("_k") - 1 - F.col(COPY)
    each = materialize(rows.select(
        *df.columns, (F.col("position") - behind).alias("position"),
        (F.col("_s") - behind * F.coalesce(v.cast("double"), F.lit(0.0))).alias("_s"),
        (F.col("_c") - behind * v.isNotNull().cast("long")).alias("_c")))
    back = each.select(*entity, (F.col("position") + F.lit(n)).alias("position"),
                       F.col("_s").alias("_s_back"), F.col("_c").alias("_c_back"))
    j = join_null_safe(each, back, list(entity) + ["position"], "left")
    total = F.col("_s") - F.coalesce(F.col("_s_back"), F.lit(0.0))
    count = F.col("_c") - F.coalesce(F.col("_c_back"), F.lit(0))
    return j.select(*df.columns, "position", F.when(count > 0, total / count).alias(out))


def runs(df: DataFrame, entity: Sequence[str], order: Sequence[str],
         blocks: Sequence[Column], value: str, run: str = "run",
         expand: bool = True) -> DataFrame:
    """Number the maximal runs of equal ``value`` along each entity's order
    (1, 2, ...).  ``value`` must not be NULL.

    Identical rows are collapsed first (a copy never starts a run).  A row
    starts a run when the row before it (within its block, else the last row
    of the entity's previous block) has another value; the run number is the
    running count of starts.  With ``expand=False`` the distinct rows are
    returned with their multiplicity in ``_copies``.
    """
    grouped = collapse_copies(df)
    rows, blk = _with_blocks(grouped, blocks)
    rows = materialize(rows)  # read by the block summaries and by the rows' window
    keys = list(entity) + blk
    within = Window.partitionBy(*keys).orderBy(*asc(order))
    block_last = (rows.withColumn("_rd", F.row_number().over(
        Window.partitionBy(*keys).orderBy(*desc(order))))
        .where(F.col("_rd") == 1).select(*keys, F.col(value).alias("_last")))
    prev_block = block_last.select(
        *keys, F.lag("_last").over(Window.partitionBy(*entity).orderBy(*blk))
        .alias("_prev_block"))
    # Row number and lag come from one window pass, so rows tied in the order
    # are seen in the same order by both.
    local = rows.select("*", F.row_number().over(within).alias("_seq"),
                        F.lag(value).over(within).alias("_lag"))
    ranked = join_null_safe(local, prev_block, keys)
    prev = F.when(F.col("_seq") == 1, F.col("_prev_block")).otherwise(F.col("_lag"))
    flagged = ranked.withColumn("_start", (prev.isNull() | (prev != F.col(value))).cast("long"))
    # The first pass's row number keeps tied rows in the order the flags were
    # computed in.
    numbered = positions(flagged.select(*grouped.columns, "_start", "_seq"), entity,
                         list(order) + ["_seq"], blocks, sums={run: F.col("_start")},
                         position="_pos")
    out = numbered.select(*df.columns, COPIES, F.col(run).cast("long").alias(run))
    return expand_copies(out).drop(COPY) if expand else out


def top_n(df: DataFrame, entity: Sequence[str], order_desc: Sequence[Column], n: int,
          rank: str = "_rank") -> DataFrame:
    """Rows whose row number along ``order_desc`` within the entity is <= n.

    Spark plans a ``row_number() <= n`` filter with a partial group limit
    before the shuffle, so each task sends at most n rows per entity.
    """
    w = Window.partitionBy(*entity).orderBy(*order_desc)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def rank_desc(df: DataFrame, group: Sequence[str], value: str, out: str = "rank",
              ranges: int = 0) -> DataFrame:
    """SQL ``rank()`` by ``value`` descending within ``group``: 1 + the number
    of rows of the group with a strictly higher value; NULL for NULL values.

    Ranks are computed on the histogram of distinct values per group, which
    is far smaller than the rows when groups are coarse (a region, a pool),
    and joined back on (group, value).  Where a group has too many distinct
    values for one task, ``ranges`` cuts it into about so many ranges of values,
    which are ranked apart, with the counts of the higher ones carried over.
    """
    df = materialize(df)  # read by the histogram and by the join back
    hist = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(
        F.count(F.lit(1)).alias("_cnt"))
    if ranges:
        ranks = _higher_by_range(materialize(hist), group, value, ranges)
    else:
        higher = Window.partitionBy(*group).orderBy(F.col(value).desc()).rowsBetween(
            Window.unboundedPreceding, -1)
        ranks = hist.withColumn("_higher", F.coalesce(F.sum("_cnt").over(higher), F.lit(0)))
    ranks = ranks.select(*group, value, (F.col("_higher") + 1).cast("int").alias(out))
    return join_null_safe(df, ranks, list(group) + [value], "left")


def _higher_by_range(hist: DataFrame, group: Sequence[str], value: str, ranges: int) -> DataFrame:
    """A histogram with the number of rows above each value, from ranges between
    approximate quantiles.  Where they lie decides the tasks' sizes only."""
    quantiles = [k / ranges for k in range(1, ranges)] or [0.5]
    cuts = hist.groupBy(*group).agg(
        F.percentile_approx(value, quantiles, 10 * ranges).alias("_cuts"))
    above = F.size(F.filter("_cuts", lambda cut: cut > F.col(value)))
    placed = join_null_safe(hist, cuts, group).select(
        *hist.columns, above.alias("_range"), (-F.col(value)).alias("_down"))
    summed = positions(placed, group, ["_down"], [F.col("_range")], sums={"_upto": F.col("_cnt")})
    return summed.withColumn("_higher", F.col("_upto") - F.col("_cnt"))
