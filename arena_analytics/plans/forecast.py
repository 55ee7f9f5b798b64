"""Forecasts of weekly player scores from earlier play only.

Everything known at a week's start is a total over maps that started before it:
of the whole league, of each role, of each team's players in a role, and of the
player in a role.  A forecast starts from the league's mean and is drawn in turn
to each narrower mean, the more so the more maps that one rests on.  Most of the
difference between players of a role is chance, so the player's own mean counts
fully only after hundreds of maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import safe_ratio
from ..operators import sequence as Q
from ..operators.asof import totals_before
from ..session import materialize
from .fact import FactBuild
from .pricing import week_starts
from .reference_sql import with_fact

# Who a total is over, by the columns that its rows share.
LEVELS = {"league": (), "role": ("role",), "team": ("role", "fk_team"),
          "player_role": ("role", "fk_player"), "player": ("fk_player",)}
KEYS = ["level", "role", "fk_team", "fk_player"]
# Maps that a level's mean needs to count as much as all wider levels together.
MAPS_TO_TRUST = {"role": 20, "team": 1500, "player_role": 400}


def _by_level(rows: DataFrame, *others: str) -> DataFrame:
    """Each row once per level, with NULL in the keys the level leaves out."""
    levels = [F.struct(F.lit(level).alias("level"), *[
        (F.col(k) if k in used else F.lit(None).cast(rows.schema[k].dataType)).alias(k)
        for k in KEYS[1:]]) for level, used in LEVELS.items()]
    return rows.select(*others, F.inline(F.array(*levels)))


def earlier_totals(scores: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines`` with ``n_<level>`` and ``total_<level>`` for each level: number
    and sum of the scores before the line's ``week_start``.

    ``scores`` has role, fk_team, fk_player, match_start and fantasy_score;
    ``lines`` has the same keys, one row for each (fk_time, keys)."""
    # Scores of one match are added up before they are repeated by level.
    matches = scores.groupBy("role", "fk_team", "fk_player", "match_start").agg(
        F.count("fantasy_score").alias("n"), F.sum("fantasy_score").alias("total")).where("n > 0")
    events = _by_level(matches, "match_start", "n", "total").groupBy(*KEYS, "match_start").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    asks = _by_level(lines, "fk_time", "week_start", *[
        F.col(k).alias(f"_{k}") for k in KEYS[1:]])
    found = totals_before(events.withColumnRenamed("match_start", "week_start"), asks, KEYS,
                          "week_start", ["n", "total"])
    hits = Q.join_null_safe(asks, found, [*KEYS, "week_start"])
    one = hits.groupBy("fk_time", *[f"_{k}" for k in KEYS[1:]]).agg(*[
        F.max(F.when(F.col("level") == level, F.col(c))).alias(f"{c}_{level}")
        for level in LEVELS for c in ("n", "total")])
    renamed = one.withColumnsRenamed({f"_{k}": k for k in KEYS[1:]})
    return Q.join_null_safe(lines, renamed, ["fk_time", *KEYS[1:]])


def drawn_mean(trust=MAPS_TO_TRUST) -> F.Column:
    """The league's mean, drawn to each narrower one in turn."""
    mean = safe_ratio("total_league", "n_league")
    for level, maps in trust.items():
        mean = (F.col(f"total_{level}") + maps * mean) / (F.col(f"n_{level}") + maps)
    return mean


def forecasts(fact: DataFrame, weeks: DataFrame) -> DataFrame:
    """One row per player and week with a mean score and earlier maps.

    ``fact`` is the extended fact, ``weeks`` has each fk_time's ``week_start``.
    Of the week itself a forecast knows who plays how many maps in which role and
    for which team, but no result."""
    fact = materialize(fact.select("fk_player", "fk_team", "fk_time", "role", "match_start",
                                   "fantasy_score"))
    lines = fact.where(F.col("fk_time").isNotNull()).groupBy(
        "fk_time", "role", "fk_team", "fk_player").agg(
        F.count(F.lit(1)).alias("maps"), F.count("fantasy_score").alias("scored"),
        F.sum("fantasy_score").alias("score")).join(
        weeks.select("fk_time", "week_start"), "fk_time")
    known = earlier_totals(fact.drop("fk_time"), materialize(lines))
    # Added up in a fixed order, so that the same input gives the same last digit.
    parts = F.sort_array(F.collect_list(F.col("maps") * drawn_mean()))
    return known.where("n_player > 0").groupBy("fk_player", "fk_time").agg(
        F.max("n_player").alias("earlier_maps"),
        F.max(safe_ratio("total_player", "n_player")).alias("earlier_mean"),
        (F.aggregate(parts, F.lit(0.0), lambda total, part: total + part) / F.sum("maps"))
        .alias("forecast"),
        safe_ratio(F.sum("score"), F.sum("scored")).alias("actual")).where("actual IS NOT NULL")


def score_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's mean score per map in every week, forecast from earlier
    play, beside the player's earlier mean and the actual one."""
    build = FactBuild.files(spark, source_dir)
    return forecasts(build.extended_fact,
                     week_starts(build.dim_time, build.sources["tournament_phase"]))


# All columns but the forecast itself.
EARLIER_PLAY_SQL = with_fact("""
, wk AS (SELECT d.id AS fk_time, make_timestamp(epoch_us(tp.start_date)
                  + (d.week_number - 1) * 7 * 86400000000) AS week_start
         FROM dim_time d JOIN tournament_phase tp ON tp.id = d.stage_id),
w AS (SELECT fk_player, fk_time, avg(fantasy_score) AS actual
      FROM fact_ext WHERE fk_time IS NOT NULL GROUP BY 1, 2)
SELECT w.fk_player, w.fk_time, count(*) AS earlier_maps, avg(f.fantasy_score) AS earlier_mean,
       any_value(w.actual) AS actual
FROM w JOIN wk USING (fk_time)
JOIN fact_ext f ON f.fk_player = w.fk_player AND f.match_start < wk.week_start
WHERE w.actual IS NOT NULL AND f.fantasy_score IS NOT NULL GROUP BY 1, 2""")
