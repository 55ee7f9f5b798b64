"""Player analytics over the extended fact (default options).

Means skip NULL scores and are NULL when nothing remains; repeated rows count
each time.  A player's maps are ordered by match_start (NULL first),
match_id, match_map_id, stat_id.  Aggregations are group-bys with map-side
partial aggregation; per-player sequences use the skew-safe operators of
``operators.sequence``, so the placeholder account that plays a large share
of all maps never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import safe_ratio
from ..operators import sequence as Q
from ..operators.dimensions import dim_gamemap
from ..session import materialize
from .fact import FactBuild
from .reference_sql import with_fact

MAP_ORDER = ["match_start", "match_id", "match_map_id", "stat_id"]
# A region or pool holds a fixed share of all players, so its ranks are split.
RANK_RANGES = 100


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return FactBuild.files(spark, source_dir).kept_rows


def _weekly_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return FactBuild.files(spark, source_dir).extended_fact


def _mean_score() -> F.Column:
    return F.avg("fantasy_score")


# --------------------------------------------------------------------------
# Recent form

def last_maps_form(fact: DataFrame, n: int = 5) -> DataFrame:
    last = Q.top_n(fact, ["fk_player"], Q.desc(MAP_ORDER), n, rank="_rank")
    return last.groupBy("fk_player").agg(
        F.count(F.lit(1)).alias("maps"), _mean_score().alias("mean_score"),
        F.max(F.when(F.col("_rank") == 1, F.col("match_start"))).alias("last_start"))


def recent_form_maps(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Mean score per map over each player's last n maps."""
    return last_maps_form(_fact(spark, source_dir), n)


RECENT_FORM_MAPS_SQL = with_fact("""
, r AS (SELECT *, row_number() OVER (PARTITION BY fk_player ORDER BY match_start DESC NULLS LAST,
          match_id DESC, match_map_id DESC, stat_id DESC) AS rn FROM fact_ext)
SELECT fk_player, count(*) AS maps, avg(fantasy_score) AS mean_score,
       max(CASE WHEN rn = 1 THEN match_start END) AS last_start
FROM r WHERE rn <= 5 GROUP BY fk_player""")


def player_match_totals(fact: DataFrame) -> DataFrame:
    """One row per (player, match): earliest start, rows, score sum and count."""
    return fact.groupBy("fk_player", "match_id").agg(
        F.min("match_start").alias("first_start"), F.count(F.lit(1)).alias("rows"),
        F.sum("fantasy_score").alias("score_sum"), F.count("fantasy_score").alias("scored"))


def last_matches_form(fact: DataFrame, n: int = 5) -> DataFrame:
    per_match = player_match_totals(fact)
    last = Q.top_n(per_match, ["fk_player"], Q.desc(["first_start", "match_id"]), n)
    return last.groupBy("fk_player").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("rows").alias("maps"),
        (F.sum("score_sum") / F.sum("scored")).alias("mean_score"))


def recent_form_matches(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Mean score per map over each player's last n matches."""
    return last_matches_form(_fact(spark, source_dir), n)


RECENT_FORM_MATCHES_SQL = with_fact("""
, pm AS (SELECT fk_player, match_id, min(match_start) AS first_start, count(*) AS rows,
                sum(fantasy_score) AS s, count(fantasy_score) AS c
         FROM fact_ext GROUP BY fk_player, match_id),
r AS (SELECT *, row_number() OVER (PARTITION BY fk_player
        ORDER BY first_start DESC NULLS LAST, match_id DESC) AS rn FROM pm)
SELECT fk_player, count(*) AS matches, CAST(sum(rows) AS BIGINT) AS maps,
       sum(s) / nullif(sum(c), 0) AS mean_score
FROM r WHERE rn <= 5 GROUP BY fk_player""")


def week_starts(fact: DataFrame) -> DataFrame:
    """Earliest non-NULL match start of each warehouse week (fk_time)."""
    return (fact.where(F.col("fk_time").isNotNull()).groupBy("fk_time")
            .agg(F.min("match_start").alias("week_start")))


def last_weeks_form(fact: DataFrame, n: int = 5) -> DataFrame:
    # Read twice (player weeks and week starts): computed once.
    fact = materialize(fact.where(F.col("fk_time").isNotNull()).select(
        "fk_player", "fk_time", "match_start", "fantasy_score"))
    weekly = (fact.where(F.col("fk_time").isNotNull()).groupBy("fk_player", "fk_time")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("fantasy_score").alias("score_sum"),
                   F.count("fantasy_score").alias("scored")))
    ordered = weekly.join(week_starts(fact), "fk_time")
    last = Q.top_n(ordered, ["fk_player"], Q.desc(["week_start", "fk_time"]), n)
    return last.groupBy("fk_player").agg(
        F.count(F.lit(1)).alias("weeks"), F.sum("rows").alias("maps"),
        (F.sum("score_sum") / F.sum("scored")).alias("mean_score"))


def recent_form_weeks(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Mean score per map over each player's last n warehouse weeks."""
    return last_weeks_form(_weekly_fact(spark, source_dir), n)


RECENT_FORM_WEEKS_SQL = with_fact("""
, ws AS (SELECT fk_time, min(match_start) AS week_start FROM fact_ext
         WHERE fk_time IS NOT NULL GROUP BY fk_time),
pw AS (SELECT fk_player, fk_time, count(*) AS rows, sum(fantasy_score) AS s,
              count(fantasy_score) AS c
       FROM fact_ext WHERE fk_time IS NOT NULL GROUP BY fk_player, fk_time),
r AS (SELECT pw.*, row_number() OVER (PARTITION BY fk_player
        ORDER BY week_start DESC NULLS LAST, pw.fk_time DESC) AS rn
      FROM pw JOIN ws USING (fk_time))
SELECT fk_player, count(*) AS weeks, CAST(sum(rows) AS BIGINT) AS maps,
       sum(s) / nullif(sum(c), 0) AS mean_score
FROM r WHERE rn <= 5 GROUP BY fk_player""")


def rolling_form_rows(fact: DataFrame, n: int = 5) -> DataFrame:
    rows = fact.select("fk_player", "stat_id", "match_start", "match_id", "match_map_id",
                       "fantasy_score")
    rolled = Q.rolling_mean(rows, ["fk_player"], MAP_ORDER,
                            Q.time_blocks("match_start", "match_id"), "fantasy_score", n)
    return rolled.select("fk_player", "position", "stat_id", "match_start", "rolling_mean")


def rolling_form(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Rolling mean score over each player's current and previous n-1 maps."""
    return rolling_form_rows(_fact(spark, source_dir), n)


ROLLING_FORM_SQL = with_fact("""
SELECT fk_player,
       row_number() OVER w AS position, stat_id, match_start,
       avg(fantasy_score) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM fact_ext
WINDOW w AS (PARTITION BY fk_player ORDER BY match_start NULLS FIRST, match_id, match_map_id,
             stat_id)""")


def trend(fact: DataFrame, tolerance: float = 0.05) -> DataFrame:
    per_match = player_match_totals(fact).where(F.col("scored") > 0).withColumn(
        "match_mean", F.col("score_sum") / F.col("scored"))
    numbered = Q.positions(per_match, ["fk_player"], ["first_start", "match_id"],
                           Q.time_blocks("first_start", "match_id"), position="ordinal")
    slopes = numbered.groupBy("fk_player").agg(
        F.count(F.lit(1)).alias("matches"),
        F.regr_slope(F.col("match_mean"), F.col("ordinal").cast("double")).alias("_slope"))
    slope = F.when(F.col("matches") >= 2, F.col("_slope"))
    return slopes.select(
        "fk_player", "matches", slope.alias("slope"),
        F.when(slope > tolerance, "up").when(slope < -tolerance, "down")
        .when(slope.isNotNull(), "flat").alias("trend"))


def player_trend(spark: SparkSession, source_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Up, down or flat trend of each player's per-match mean score."""
    return trend(_fact(spark, source_dir), tolerance)


PLAYER_TREND_SQL = with_fact("""
, pm AS (SELECT fk_player, match_id, min(match_start) AS first_start,
                avg(fantasy_score) AS match_mean
         FROM fact_ext GROUP BY fk_player, match_id HAVING count(fantasy_score) > 0),
n AS (SELECT *, row_number() OVER (PARTITION BY fk_player
        ORDER BY first_start NULLS FIRST, match_id) AS x FROM pm),
s AS (SELECT fk_player, count(*) AS matches,
             CASE WHEN count(*) >= 2 THEN regr_slope(match_mean, x) END AS slope
      FROM n GROUP BY fk_player)
SELECT fk_player, matches, slope,
       CASE WHEN slope > 0.05 THEN 'up' WHEN slope < -0.05 THEN 'down'
            WHEN slope IS NOT NULL THEN 'flat' END AS trend
FROM s""")


# --------------------------------------------------------------------------
# Splits

def by_opponent_strength(fact: DataFrame, strength: DataFrame,
                         threshold: float = 0.5) -> DataFrame:
    rates = strength.select("region", F.col("fk_team").alias("fk_opponent"),
                            F.col("win_rate").alias("_rate"))
    # Grouped before the join, so one row per player and opponent meets the rates.
    against = fact.groupBy("fk_player", "region", "fk_opponent").agg(
        F.count(F.lit(1)).alias("maps"), F.sum("fantasy_score").alias("_sum"),
        F.count("fantasy_score").alias("_scored"))
    rated = Q.join_null_safe(against, rates, ["region", "fk_opponent"], "left")
    bucket = (F.when(F.col("_rate").isNull(), "unrated")
              .when(F.col("_rate") >= threshold, "strong").otherwise("weak"))
    return (rated.withColumn("bucket", bucket).groupBy("fk_player", "bucket")
            .agg(F.sum("maps").alias("maps"),
                 safe_ratio(F.sum("_sum"), F.sum("_scored")).alias("mean_score")))


def split_by_opponent_strength(spark: SparkSession, source_dir: str,
                               threshold: float = 0.5) -> DataFrame:
    """Player means against strong, weak and unrated opponents."""
    from .teams import TEAM_MATCH_INPUT, strength_table, team_matches_without_week
    # Read twice (team strength and the split itself): computed once.
    fact = materialize(_fact(spark, source_dir).select(
        *sorted(set(TEAM_MATCH_INPUT) | {"fk_player", "fk_opponent", "fantasy_score"})))
    return by_opponent_strength(fact, strength_table(team_matches_without_week(fact)),
                                threshold)


def by_result(fact: DataFrame, flag: str, with_matches: bool) -> DataFrame:
    result = (F.when(F.col(flag), "win").when(~F.col(flag), "loss").otherwise("undecided"))
    aggs = [F.count(F.lit(1)).alias("maps")]
    if with_matches:
        aggs.append(F.count_distinct("match_id").alias("matches"))
    aggs += [_mean_score().alias("mean_score"), F.avg("eliminations").alias("mean_eliminations"),
             F.avg("deaths").alias("mean_deaths")]
    return fact.withColumn("result", result).groupBy("fk_player", "result").agg(*aggs)


def split_by_map_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player means on maps won, lost and undecided."""
    return by_result(_fact(spark, source_dir), "map_win", with_matches=False)


def split_by_match_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player means in matches won, lost and undecided."""
    return by_result(_fact(spark, source_dir), "match_win", with_matches=True)


_RESULT = "CASE WHEN {f} THEN 'win' WHEN NOT {f} THEN 'loss' ELSE 'undecided' END"

SPLIT_BY_MAP_RESULT_SQL = with_fact(f"""
SELECT fk_player, {_RESULT.format(f='map_win')} AS result, count(*) AS maps,
       avg(fantasy_score) AS mean_score, avg(eliminations) AS mean_eliminations,
       avg(deaths) AS mean_deaths
FROM fact_ext GROUP BY 1, 2""")

SPLIT_BY_MATCH_RESULT_SQL = with_fact(f"""
SELECT fk_player, {_RESULT.format(f='match_win')} AS result, count(*) AS maps,
       count(DISTINCT match_id) AS matches,
       avg(fantasy_score) AS mean_score, avg(eliminations) AS mean_eliminations,
       avg(deaths) AS mean_deaths
FROM fact_ext GROUP BY 1, 2""")


def by_game_map(fact: DataFrame, maps: DataFrame) -> DataFrame:
    per_map = fact.groupBy("fk_player", "fk_map").agg(
        F.count(F.lit(1)).alias("maps"), _mean_score().alias("mean_score"))
    names = maps.select(F.col("id").alias("fk_map"), "map_name")
    # The game map table is fixed (a few dozen maps): a broadcast lookup.
    return (per_map.join(F.broadcast(names), "fk_map", "left")
            .select("fk_player", "fk_map", "map_name", "maps", "mean_score"))


def split_by_game_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's mean score on each game map."""
    build = FactBuild.files(spark, source_dir)
    return by_game_map(build.kept_rows, dim_gamemap(build.sources["game_map"]))


SPLIT_BY_GAME_MAP_SQL = with_fact("""
SELECT f.fk_player, f.fk_map, g.name AS map_name, count(*) AS maps,
       avg(f.fantasy_score) AS mean_score
FROM fact_ext f LEFT JOIN game_map g ON g.id = f.fk_map
GROUP BY f.fk_player, f.fk_map, g.name""")


def with_map_type(fact: DataFrame, maps: DataFrame) -> DataFrame:
    modes = maps.select(F.col("id").alias("fk_map"), "map_type")
    return fact.join(F.broadcast(modes), "fk_map", "left")


def by_map_mode(fact: DataFrame, maps: DataFrame) -> DataFrame:
    return (with_map_type(fact, maps).groupBy("fk_player", "map_type")
            .agg(F.count(F.lit(1)).alias("maps"), _mean_score().alias("mean_score")))


def split_by_map_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's mean score in each game mode."""
    build = FactBuild.files(spark, source_dir)
    return by_map_mode(build.kept_rows, dim_gamemap(build.sources["game_map"]))


SPLIT_BY_MAP_MODE_SQL = with_fact("""
SELECT f.fk_player, g.mode AS map_type, count(*) AS maps, avg(f.fantasy_score) AS mean_score
FROM fact_ext f LEFT JOIN game_map g ON g.id = f.fk_map
GROUP BY 1, 2""")


# --------------------------------------------------------------------------
# Totals

def match_lines(fact: DataFrame) -> DataFrame:
    return fact.groupBy("fk_player", "match_id", "region", "tournament_id").agg(
        F.count(F.lit(1)).alias("maps"), F.sum("fantasy_score").alias("fantasy_score"),
        _mean_score().alias("mean_score"), F.sum("eliminations").alias("eliminations"),
        F.sum("deaths").alias("deaths"), F.sum("damage").alias("damage"),
        F.sum("healing").alias("healing"), F.max("match_win").alias("match_win"))


def player_match_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's totals per match."""
    return match_lines(_fact(spark, source_dir))


PLAYER_MATCH_STATS_SQL = with_fact("""
SELECT fk_player, match_id, region, tournament_id, count(*) AS maps,
       sum(fantasy_score) AS fantasy_score, avg(fantasy_score) AS mean_score,
       CAST(sum(eliminations) AS BIGINT) AS eliminations, CAST(sum(deaths) AS BIGINT) AS deaths,
       CAST(sum(damage) AS BIGINT) AS damage, CAST(sum(healing) AS BIGINT) AS healing,
       bool_or(match_win) AS match_win
FROM fact_ext GROUP BY fk_player, match_id, region, tournament_id""")


def weekly_lines(fact: DataFrame) -> DataFrame:
    """One row per (player, warehouse week) with totals and activity."""
    return (fact.where(F.col("fk_time").isNotNull())
            .groupBy("fk_player", "fk_time", "region", "tournament_id", "stage_id",
                     "week_number")
            .agg(F.count(F.lit(1)).alias("maps"), F.count_distinct("match_id").alias("matches"),
                 F.sum("fantasy_score").alias("fantasy_score"), _mean_score().alias("mean_score")))


def player_weekly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's fantasy total and activity per warehouse week."""
    return weekly_lines(_weekly_fact(spark, source_dir))


PLAYER_WEEKLY_SCORES_SQL = with_fact("""
SELECT fk_player, fk_time, region, tournament_id, stage_id, week_number, count(*) AS maps,
       count(DISTINCT match_id) AS matches, sum(fantasy_score) AS fantasy_score,
       avg(fantasy_score) AS mean_score
FROM fact_ext WHERE fk_time IS NOT NULL
GROUP BY fk_player, fk_time, region, tournament_id, stage_id, week_number""")


def tournament_lines(fact: DataFrame) -> DataFrame:
    return fact.groupBy("fk_player", "tournament_id", "region").agg(
        F.count(F.lit(1)).alias("maps"), F.count_distinct("match_id").alias("matches"),
        F.sum("fantasy_score").alias("fantasy_score"), _mean_score().alias("mean_score"),
        *[F.sum(c).alias(c) for c in ("eliminations", "assists", "deaths", "damage",
                                      "healing", "mitigated")],
        F.count_if(F.col("map_win")).alias("maps_won"))


def player_tournament_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's season line per tournament."""
    return tournament_lines(_fact(spark, source_dir))


PLAYER_TOURNAMENT_TOTALS_SQL = with_fact("""
SELECT fk_player, tournament_id, region, count(*) AS maps, count(DISTINCT match_id) AS matches,
       sum(fantasy_score) AS fantasy_score, avg(fantasy_score) AS mean_score,
       CAST(sum(eliminations) AS BIGINT) AS eliminations, CAST(sum(assists) AS BIGINT) AS assists,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(damage) AS BIGINT) AS damage,
       CAST(sum(healing) AS BIGINT) AS healing, CAST(sum(mitigated) AS BIGINT) AS mitigated,
       count(*) FILTER (WHERE map_win) AS maps_won
FROM fact_ext GROUP BY fk_player, tournament_id, region""")


# --------------------------------------------------------------------------
# Rankings

def top_weekly(weekly: DataFrame, k: int = 10) -> DataFrame:
    scored = weekly.where(F.col("fantasy_score").isNotNull())
    w = Window.partitionBy("fk_time").orderBy(F.col("fantasy_score").desc())
    return (scored.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
            .select("fk_time", "fk_player", "region", "fantasy_score", "rank"))


def weekly_top_scorers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The top k players by fantasy total in every warehouse week (ties kept)."""
    return top_weekly(weekly_lines(_weekly_fact(spark, source_dir)), k)


_WEEKLY_CTE = """
, pw AS (SELECT fk_player, fk_time, region, tournament_id, stage_id, week_number,
                count(*) AS maps, count(DISTINCT match_id) AS matches,
                sum(fantasy_score) AS fantasy_score, avg(fantasy_score) AS mean_score
         FROM fact_ext WHERE fk_time IS NOT NULL
         GROUP BY fk_player, fk_time, region, tournament_id, stage_id, week_number)"""

WEEKLY_TOP_SCORERS_SQL = with_fact(_WEEKLY_CTE + """
, r AS (SELECT *, CAST(rank() OVER (PARTITION BY fk_time ORDER BY fantasy_score DESC) AS INT)
          AS rank FROM pw WHERE fantasy_score IS NOT NULL)
SELECT fk_time, fk_player, region, fantasy_score, rank FROM r WHERE rank <= 10""")


def role_board(fact: DataFrame, min_maps: int = 10) -> DataFrame:
    groups = (fact.where(F.col("role").isNotNull() & F.col("fantasy_score").isNotNull())
              .groupBy("region", "role", "fk_player")
              .agg(F.count(F.lit(1)).alias("maps"), _mean_score().alias("mean_score"))
              .where(F.col("maps") >= min_maps))
    return Q.rank_desc(groups, ["region", "role"], "mean_score", ranges=RANK_RANGES).select(
        "region", "role", "fk_player", "maps", "mean_score", "rank")


def role_leaderboard(spark: SparkSession, source_dir: str, min_maps: int = 10) -> DataFrame:
    """Players ranked by mean score per map within each region and role."""
    return role_board(_fact(spark, source_dir), min_maps)


ROLE_LEADERBOARD_SQL = with_fact("""
, g AS (SELECT region, role, fk_player, count(*) AS maps, avg(fantasy_score) AS mean_score
        FROM fact_ext WHERE role IS NOT NULL AND fantasy_score IS NOT NULL
        GROUP BY 1, 2, 3 HAVING count(*) >= 10)
SELECT region, role, fk_player, maps, mean_score,
       CAST(rank() OVER (PARTITION BY region, role ORDER BY mean_score DESC) AS INT) AS rank
FROM g""")


def season_running(fact: DataFrame) -> DataFrame:
    # Read twice (weekly totals and week starts): computed once.
    fact = materialize(fact.where(F.col("fk_time").isNotNull()).select(
        "fk_player", "fk_time", "region", "tournament_id", "stage_id", "week_number",
        "match_id", "match_start", "fantasy_score"))
    weekly = weekly_lines(fact).join(week_starts(fact), "fk_time")
    w = (Window.partitionBy("fk_player", "tournament_id")
         .orderBy(F.col("week_start").asc_nulls_first(), F.col("fk_time"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return weekly.select("fk_player", "tournament_id", "fk_time",
                         F.col("fantasy_score").alias("week_score"),
                         F.sum("fantasy_score").over(w).alias("cumulative_score"))


def running_season_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's weekly total and running season total per tournament."""
    return season_running(_weekly_fact(spark, source_dir))


RUNNING_SEASON_TOTALS_SQL = with_fact(_WEEKLY_CTE + """
, ws AS (SELECT fk_time, min(match_start) AS week_start FROM fact_ext
         WHERE fk_time IS NOT NULL GROUP BY fk_time)
SELECT fk_player, tournament_id, pw.fk_time, fantasy_score AS week_score,
       sum(fantasy_score) OVER (PARTITION BY fk_player, tournament_id
         ORDER BY week_start NULLS FIRST, pw.fk_time
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_score
FROM pw JOIN ws USING (fk_time)""")


def rank_movement(weekly: DataFrame) -> DataFrame:
    scored = weekly.where(F.col("fantasy_score").isNotNull())
    ranked = scored.withColumn("rank", F.rank().over(
        Window.partitionBy("fk_time").orderBy(F.col("fantasy_score").desc())).cast("int"))
    prev = F.lag("rank").over(Window.partitionBy("fk_player", "stage_id").orderBy("week_number"))
    return (ranked.withColumn("prev_rank", prev.cast("int"))
            .select("fk_time", "fk_player", "stage_id", "week_number", "fantasy_score", "rank",
                    "prev_rank", (F.col("prev_rank") - F.col("rank")).cast("int")
                    .alias("movement")))


def weekly_rank_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly rank within each week and places moved since the previous week."""
    return rank_movement(weekly_lines(_weekly_fact(spark, source_dir)))


WEEKLY_RANK_MOVEMENT_SQL = with_fact(_WEEKLY_CTE + """
, r AS (SELECT *, CAST(rank() OVER (PARTITION BY fk_time ORDER BY fantasy_score DESC) AS INT)
          AS rank FROM pw WHERE fantasy_score IS NOT NULL),
p AS (SELECT *, CAST(lag(rank) OVER (PARTITION BY fk_player, stage_id ORDER BY week_number)
          AS INT) AS prev_rank FROM r)
SELECT fk_time, fk_player, stage_id, week_number, fantasy_score, rank, prev_rank,
       CAST(prev_rank - rank AS INT) AS movement FROM p""")


def consistency(fact: DataFrame) -> DataFrame:
    stats = (fact.where(F.col("fantasy_score").isNotNull()).groupBy("fk_player")
             .agg(F.count(F.lit(1)).alias("maps"), _mean_score().alias("mean_score"),
                  F.stddev_samp("fantasy_score").alias("_sd")))
    sd = F.when(F.col("maps") >= 2, F.col("_sd"))
    return stats.select("fk_player", "maps", "mean_score", sd.alias("stddev_score"),
                        safe_ratio(sd, "mean_score").alias("cv"))


def player_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation of scores."""
    return consistency(_fact(spark, source_dir))


PLAYER_CONSISTENCY_SQL = with_fact("""
, s AS (SELECT fk_player, count(*) AS maps, avg(fantasy_score) AS mean_score,
               CASE WHEN count(*) >= 2 THEN stddev_samp(fantasy_score) END AS stddev_score
        FROM fact_ext WHERE fantasy_score IS NOT NULL GROUP BY fk_player)
SELECT *, stddev_score / nullif(mean_score, 0) AS cv FROM s""")


def score_share(fact: DataFrame) -> DataFrame:
    per_player = (fact.where(F.col("fk_team").isNotNull())
                  .groupBy("match_id", "fk_team", "fk_player")
                  .agg(F.sum("fantasy_score").alias("player_score")))
    team = F.sum("player_score").over(Window.partitionBy("match_id", "fk_team"))
    return per_player.withColumn("team_score", team).withColumn(
        "share", safe_ratio("player_score", "team_score"))


def player_score_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's share of the team's fantasy total in a match."""
    return score_share(_fact(spark, source_dir))


PLAYER_SCORE_SHARE_SQL = with_fact("""
, p AS (SELECT match_id, fk_team, fk_player, sum(fantasy_score) AS player_score
        FROM fact_ext WHERE fk_team IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT match_id, fk_team, sum(fantasy_score) AS team_score
      FROM fact_ext WHERE fk_team IS NOT NULL GROUP BY 1, 2)
SELECT p.match_id, p.fk_team, p.fk_player, player_score, team_score,
       player_score / nullif(team_score, 0) AS share
FROM p JOIN t USING (match_id, fk_team)""")


def pools(fact: DataFrame) -> DataFrame:
    pool = (F.when(F.col("region") == "korea", "korea")
            .when(F.col("region").isin("NA", "EMEA"), "western"))
    totals = (fact.withColumn("pool", pool).where(F.col("pool").isNotNull())
              .groupBy("pool", "fk_player")
              .agg(F.sum("fantasy_score").alias("total_score"), F.count(F.lit(1)).alias("maps"))
              .where(F.col("total_score").isNotNull()))
    return Q.rank_desc(totals, ["pool"], "total_score", ranges=RANK_RANGES).select(
        "pool", "fk_player", "total_score", "maps", "rank")


def roster_pool(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players ranked by total score within the korea and western pools."""
    return pools(_fact(spark, source_dir))


ROSTER_POOL_SQL = with_fact("""
, t AS (SELECT CASE WHEN region = 'korea' THEN 'korea' WHEN region IN ('NA', 'EMEA')
                    THEN 'western' END AS pool, fk_player,
               sum(fantasy_score) AS total_score, count(*) AS maps
        FROM fact_ext GROUP BY 1, 2)
SELECT pool, fk_player, total_score, maps,
       CAST(rank() OVER (PARTITION BY pool ORDER BY total_score DESC) AS INT) AS rank
FROM t WHERE pool IS NOT NULL AND total_score IS NOT NULL""")


def versus(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("fk_opponent").isNotNull()).groupBy("fk_player", "fk_opponent")
            .agg(F.count(F.lit(1)).alias("maps"), F.count_distinct("match_id").alias("matches"),
                 F.count_if(F.col("map_win")).alias("maps_won"),
                 F.count_if(~F.col("map_win")).alias("maps_lost"),
                 _mean_score().alias("mean_score")))


def player_vs_opponent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's record and mean score against each opposing team."""
    return versus(_fact(spark, source_dir))


PLAYER_VS_OPPONENT_SQL = with_fact("""
SELECT fk_player, fk_opponent, count(*) AS maps, count(DISTINCT match_id) AS matches,
       count(*) FILTER (WHERE map_win) AS maps_won,
       count(*) FILTER (WHERE NOT map_win) AS maps_lost, avg(fantasy_score) AS mean_score
FROM fact_ext WHERE fk_opponent IS NOT NULL GROUP BY 1, 2""")


def _strength_sql() -> str:
    from .teams import _STRENGTH_CTE
    return _STRENGTH_CTE


SPLIT_BY_OPPONENT_STRENGTH_SQL = with_fact(_strength_sql() + """
SELECT f.fk_player, CASE WHEN s.win_rate IS NULL THEN 'unrated' WHEN s.win_rate >= 0.5
                         THEN 'strong' ELSE 'weak' END AS bucket,
       count(*) AS maps, avg(f.fantasy_score) AS mean_score
FROM fact_ext f LEFT JOIN strength s ON s.region = f.region AND s.fk_team = f.fk_opponent
GROUP BY 1, 2""")


# --------------------------------------------------------------------------
# Opponent-adjusted scores

def adjusted_scores(fact: DataFrame) -> DataFrame:
    """Each player's mean score per map against each opponent's defence.

    An opponent's ``conceded`` is the mean score of all rows played against it
    in the region; the region mean is over all scored rows of the region.  A
    row's adjusted score is its score minus (conceded - region mean), so a
    point against a stingy opponent counts for more.  One row per player:
    maps (scored rows against a known opponent), mean_score, mean_adjusted.
    """
    # Read three times (opponent means, region means, the rows): computed once.
    rows = materialize(fact.where(F.col("fantasy_score").isNotNull()
                                  & F.col("fk_opponent").isNotNull())
                       .select("fk_player", "region", "fk_opponent", "fantasy_score"))
    conceded = rows.groupBy("region", "fk_opponent").agg(
        F.avg("fantasy_score").alias("conceded"))
    league = rows.groupBy("region").agg(F.avg("fantasy_score").alias("region_mean"))
    adjusted = (rows.join(conceded, ["region", "fk_opponent"]).join(league, "region")
                .withColumn("adjusted", F.col("fantasy_score")
                            - (F.col("conceded") - F.col("region_mean"))))
    return adjusted.groupBy("fk_player").agg(
        F.count(F.lit(1)).alias("maps"), F.avg("fantasy_score").alias("mean_score"),
        F.avg("adjusted").alias("mean_adjusted"))


def opponent_adjusted_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's mean score corrected for the defensive strength of the
    opponents faced, within each region."""
    return adjusted_scores(_fact(spark, source_dir))


OPPONENT_ADJUSTED_SCORES_SQL = with_fact("""
, r AS (SELECT fk_player, region, fk_opponent, fantasy_score FROM fact_ext
        WHERE fantasy_score IS NOT NULL AND fk_opponent IS NOT NULL),
c AS (SELECT region, fk_opponent, avg(fantasy_score) AS conceded FROM r GROUP BY 1, 2),
l AS (SELECT region, avg(fantasy_score) AS region_mean FROM r GROUP BY 1)
SELECT fk_player, count(*) AS maps, avg(fantasy_score) AS mean_score,
       avg(fantasy_score - (conceded - region_mean)) AS mean_adjusted
FROM r JOIN c USING (region, fk_opponent) JOIN l USING (region) GROUP BY fk_player""")


# --------------------------------------------------------------------------
# One entry point per analysis, with the unit or level as a parameter

def recent_form(spark: SparkSession, source_dir: str, unit: str = "maps",
                n: int = 5) -> DataFrame:
    """Mean score per map over each player's last n maps, matches or weeks."""
    jobs = {"maps": recent_form_maps, "matches": recent_form_matches,
            "weeks": recent_form_weeks}
    if unit not in jobs:
        raise ValueError(f"unit must be one of {sorted(jobs)}")
    return jobs[unit](spark, source_dir, n)


def split_by_result(spark: SparkSession, source_dir: str, level: str = "map") -> DataFrame:
    """Player means in wins, losses and undecided games, by map or by match result."""
    if level not in ("map", "match"):
        raise ValueError("level must be 'map' or 'match'")
    job = split_by_map_result if level == "map" else split_by_match_result
    return job(spark, source_dir)


def split_by_map(spark: SparkSession, source_dir: str, level: str = "map") -> DataFrame:
    """Player means per game map or per game mode."""
    if level not in ("map", "mode"):
        raise ValueError("level must be 'map' or 'mode'")
    job = split_by_game_map if level == "map" else split_by_map_mode
    return job(spark, source_dir)
