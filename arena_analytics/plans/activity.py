"""Players' activity over time: how workload affects scores, and how many players
were active over any run of months.

Repeated rows count each time; the placeholder account counts as one player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.asof import totals_before
from ..session import fresh_dir, materialize
from .fact import FactBuild
from .reference_sql import with_fact


def load_effect(fact: DataFrame, days: int = 7) -> DataFrame:
    """Each player's mean score after light and after heavy play.

    A row's load is the number of the player's rows in the ``days`` before it: those
    before its start less those before the start of that time.  Rows of one start
    share their load, so they are first added up to one row."""
    starts = materialize(fact.where(F.col("match_start").isNotNull()).groupBy(
        "fk_player", "match_start").agg(
        F.count(F.lit(1)).alias("maps"), F.count("fantasy_score").alias("scored"),
        F.sum("fantasy_score").alias("score")))
    since = F.col("match_start") - F.expr(f"INTERVAL {int(days)} DAYS")
    # Exactly ``days`` before counts, so rows before that instant are taken off.
    asks = starts.where("scored > 0").select("fk_player", F.explode(
        F.array("match_start", since)).alias("match_start"))
    before = materialize(totals_before(starts, asks, ["fk_player"], "match_start", ["maps"]))
    now, then = (before.select("fk_player", F.col("match_start").alias(t), F.col("maps").alias(n))
                 for t, n in (("match_start", "_now"), ("_since", "_then")))
    loads = (starts.where("scored > 0").withColumn("_since", since)
             .join(now, ["fk_player", "match_start"]).join(then, ["fk_player", "_since"])
             .select("fk_player", "scored", "score", (F.col("_now") - F.col("_then")).alias("load")))
    # Rows of equal load are added up before they are compared with the mean.
    loads = materialize(loads.groupBy("fk_player", "load").agg(
        F.sum("scored").alias("scored"), F.sum("score").alias("score")))
    means = loads.groupBy("fk_player").agg(
        (F.sum(F.col("load") * F.col("scored")) / F.sum("scored")).alias("mean_load"))
    heavy = F.col("load") > F.col("mean_load")
    part = lambda column, which: F.sum(F.when(which, F.col(column)))
    return loads.join(means, "fk_player").groupBy("fk_player", "mean_load").agg(
        F.coalesce(part("scored", ~heavy), F.lit(0)).alias("light_maps"),
        (part("score", ~heavy) / part("scored", ~heavy)).alias("light_score"),
        F.coalesce(part("scored", heavy), F.lit(0)).alias("heavy_maps"),
        (part("score", heavy) / part("scored", heavy)).alias("heavy_score"))


def workload_effect(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Whether a busy schedule costs points: each player's mean score after light
    and after heavy play in the days before."""
    return load_effect(FactBuild.files(spark, source_dir).kept_rows, days)


WORKLOAD_EFFECT_SQL = with_fact("""
, t AS (SELECT fk_player, match_start, fantasy_score, count(*) OVER (
          PARTITION BY fk_player ORDER BY epoch_us(match_start)
          RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) AS load
        FROM fact_ext WHERE match_start IS NOT NULL),
m AS (SELECT *, avg(load) OVER (PARTITION BY fk_player) AS mean_load
      FROM t WHERE fantasy_score IS NOT NULL)
SELECT fk_player, any_value(mean_load) AS mean_load,
       count(*) FILTER (WHERE load <= mean_load) AS light_maps,
       avg(fantasy_score) FILTER (WHERE load <= mean_load) AS light_score,
       count(*) FILTER (WHERE load > mean_load) AS heavy_maps,
       avg(fantasy_score) FILTER (WHERE load > mean_load) AS heavy_score
FROM m GROUP BY fk_player""")


# A sketch of 2^14 counters at most: its standard error is 0.8 %, so that an error
# of 5 % is over six times as large.
SKETCH_SIZE = 14


def month_summaries(fact: DataFrame) -> DataFrame:
    """One row per region and month with play: number of rows, and a sketch of the
    players that can be merged with those of other months."""
    return fact.where(F.col("match_start").isNotNull()).groupBy(
        "region", F.trunc("match_start", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("maps"),
        F.hll_sketch_agg("fk_player", F.lit(SKETCH_SIZE)).alias("players"))


def active_in_runs(summaries: DataFrame) -> DataFrame:
    """Rows and distinct players of every run of months, from the summaries alone:
    each month is sent to the runs it belongs to."""
    months = summaries.select("region", F.col("month").alias("from_month"))
    ends = summaries.select("region", F.col("month").alias("to_month"))
    runs = months.join(ends, "region").where("from_month <= to_month")
    return runs.join(summaries, "region").where("month BETWEEN from_month AND to_month").groupBy(
        "region", "from_month", "to_month").agg(
        F.sum("maps").alias("maps"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"))


def approx_active_players(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Approximate number of distinct players active in a region over any run of
    months.  The monthly summaries are written to ``output_dir``; further questions
    can be put to them with ``active_in_runs`` without reading the fact again."""
    out = output_dir or fresh_dir(spark, "active-players")
    month_summaries(FactBuild.files(spark, source_dir).kept_rows).write.mode("overwrite").parquet(
        out)
    return active_in_runs(spark.read.parquet(out))
