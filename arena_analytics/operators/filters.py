"""The fact's row filters and the audit of what each one drops.

The filters run as one conjunction, so Catalyst merges them, pushes the
region and phase tests below the joins and turns the outer joins they make
null-rejecting into inner joins.  The audit is a separate single-pass query
(one ``when`` chain and a group-by) so it never blocks those rewrites in the
fact's own plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X


def fact_filters(regions: Sequence[str] = X.DEFAULT_REGIONS,
                 phase_types: Sequence[str] = X.PHASE_TYPES,
                 complete_only: bool = False) -> list[tuple[str, Column]]:
    """(reason, keep-predicate) pairs in the order they are applied.

    A NULL predicate drops the row; an empty region list keeps nothing.
    """
    steps = [
        ("region", F.col("region").isin(list(regions)) if regions else F.lit(False)),
        ("phase_type", F.col("phase_type").isin(list(phase_types))),
        ("person", F.col("person_id").isNotNull()),
    ]
    if complete_only:
        steps.append(("complete", F.col("complete") == F.lit(True)))
    return steps


def apply_filters(df: DataFrame, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    keep = None
    for _, predicate in steps:
        keep = predicate if keep is None else keep & predicate
    return df if keep is None else df.filter(keep)


def drop_reason(steps: Sequence[tuple[str, Column]]) -> Column:
    """The first filter a row fails, NULL when it passes them all."""
    expr = None
    for reason, predicate in steps:
        fails = ~F.coalesce(predicate, F.lit(False))
        expr = F.when(fails, reason) if expr is None else expr.when(fails, reason)
    return expr if expr is not None else F.lit(None).cast("string")


def filter_audit(enriched: DataFrame, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """(reason, dropped): rows each filter drops, every row counted under the
    first filter it fails; every reason is listed, with 0 when nothing fails."""
    spark = enriched.sparkSession
    counts = (enriched.select(drop_reason(steps).alias("reason"))
              .where(F.col("reason").isNotNull())
              .groupBy("reason").agg(F.count(F.lit(1)).alias("dropped")))
    reasons = spark.createDataFrame([(r, i) for i, (r, _) in enumerate(steps)],
                                    "reason string, ord int")
    return (F.broadcast(reasons).join(counts, "reason", "left")
            .select("reason", F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"),
                    "ord")
            .orderBy("ord").drop("ord"))
