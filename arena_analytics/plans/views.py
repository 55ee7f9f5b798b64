"""Labelled views, roll-ups, distributions, map and ban rates, and
approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import safe_ratio
from ..operators import dimensions as D
from ..sources.readers import Sources
from ..sources.schemas import FACT_COLUMNS
from .fact import FactBuild
from .reference_sql import with_fact
from .scope import ban_slots, scoped_maps


def labelled_fact(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact with every dimension's labels; every join is a left join.

    The map, hero and region tables are fixed and small, so they are
    broadcast.  Player, team and week dimensions grow with the data and are
    joined without hints: adaptive execution broadcasts them at run time only
    when their measured size allows, and sort-merge joins them otherwise.
    """
    player = dims["dim_player"].select(F.col("id").alias("fk_player"), "player_name")
    team = dims["dim_team"].select(F.col("id").alias("fk_team"), "team_name")
    opp = dims["dim_team"].select(F.col("id").alias("fk_opponent"),
                                  F.col("team_name").alias("opponent_name"))
    gmap = dims["dim_gamemap"].select(F.col("id").alias("fk_map"), "map_name", "map_type")
    ban = dims["dim_hero"].select(F.col("id").alias("fk_team_ban"),
                                  F.col("hero_name").alias("team_ban_name"))
    oban = dims["dim_hero"].select(F.col("id").alias("fk_opponent_ban"),
                                   F.col("hero_name").alias("opponent_ban_name"))
    week = dims["dim_time"].select(F.col("id").alias("fk_time"), "week_number", "stage_name",
                                   "stage_type")
    region = dims["dim_region"].select(F.col("id").alias("fk_region"), "region_name")
    out = (fact.select(*FACT_COLUMNS)
           .join(player, "fk_player", "left").join(team, "fk_team", "left")
           .join(opp, "fk_opponent", "left").join(F.broadcast(gmap), "fk_map", "left")
           .join(F.broadcast(ban), "fk_team_ban", "left")
           .join(F.broadcast(oban), "fk_opponent_ban", "left")
           .join(week, "fk_time", "left").join(F.broadcast(region), "fk_region", "left"))
    return out.select(*FACT_COLUMNS, "player_name", "team_name", "opponent_name", "map_name",
                      "map_type", "team_ban_name", "opponent_ban_name", "week_number",
                      "stage_name", "stage_type", "region_name")


def star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with player, team, opponent, map, ban, week and region labels."""
    build = FactBuild.files(spark, source_dir)
    s = build.sources
    dims = {"dim_player": D.dim_player(s["person"]), "dim_team": D.dim_team(s["team"]),
            "dim_gamemap": D.dim_gamemap(s["game_map"]), "dim_hero": D.dim_hero(s["game_hero"]),
            "dim_time": build.dim_time, "dim_region": D.dim_region(spark)}
    return labelled_fact(build.fact, dims)


STAR_VIEW_SQL = with_fact(f"""
SELECT {', '.join('f.' + c for c in FACT_COLUMNS)},
       p.alias AS player_name, t.name AS team_name, o.name AS opponent_name,
       g.name AS map_name, g.mode AS map_type, hb.name AS team_ban_name,
       ho.name AS opponent_ban_name, d.week_number, d.stage_name, d.stage_type,
       CASE f.fk_region WHEN 1 THEN 'NA' WHEN 2 THEN 'EMEA' WHEN 3 THEN 'korea' END
         AS region_name
FROM fact_ext f
LEFT JOIN (SELECT * FROM person WHERE job = 'player') p ON p.id = f.fk_player
LEFT JOIN team t ON t.id = f.fk_team LEFT JOIN team o ON o.id = f.fk_opponent
LEFT JOIN game_map g ON g.id = f.fk_map LEFT JOIN game_hero hb ON hb.id = f.fk_team_ban
LEFT JOIN game_hero ho ON ho.id = f.fk_opponent_ban LEFT JOIN dim_time d ON d.id = f.fk_time""")


def rollup_weeks(fact: DataFrame) -> DataFrame:
    """Map counts and score totals by region > tournament > phase > week.

    The fact is first reduced to one row per week (a partial group-by); the
    roll-up then runs over those rows, so the grouping-set expansion never
    touches fact rows.  ``level`` tells a subtotal from a missing week.
    """
    known = F.col("fk_time").isNotNull()
    weekly = fact.select(
        "region", "tournament_id", F.when(known, F.col("stage_id")).alias("stage_id"),
        F.when(known, F.col("week_number")).alias("week_number"), "fantasy_score"
    ).groupBy("region", "tournament_id", "stage_id", "week_number").agg(
        F.count(F.lit(1)).alias("maps"), F.sum("fantasy_score").alias("fantasy_score"))
    r = weekly.rollup("region", "tournament_id", "stage_id", "week_number").agg(
        F.sum("maps").cast("long").alias("maps"), F.sum("fantasy_score").alias("fantasy_score"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).when(F.col("_gid") == 7, 3).otherwise(4))
    return r.select(level.cast("int").alias("level"), "region", "tournament_id", "stage_id",
                    "week_number", "maps", "fantasy_score")


def time_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map counts and fantasy totals rolled up by region, tournament, phase, week."""
    return rollup_weeks(FactBuild.files(spark, source_dir).extended_fact)


TIME_ROLLUP_SQL = with_fact("""
, w AS (SELECT region, tournament_id, CASE WHEN fk_time IS NOT NULL THEN stage_id END AS stage_id,
               CASE WHEN fk_time IS NOT NULL THEN week_number END AS week_number, fantasy_score
        FROM fact_ext)
SELECT CAST(CASE grouping(region, tournament_id, stage_id, week_number)
              WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 WHEN 7 THEN 3 ELSE 4 END AS INT) AS level,
       region, tournament_id, stage_id, week_number, count(*) AS maps,
       sum(fantasy_score) AS fantasy_score
FROM w GROUP BY ROLLUP (region, tournament_id, stage_id, week_number)""")


def histogram(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("role", F.floor("fantasy_score").cast("long").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))


def score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of per-map fantasy scores by role in one-point buckets."""
    return histogram(FactBuild.files(spark, source_dir).kept_rows)


SCORE_HISTOGRAM_SQL = with_fact("""
SELECT role, CAST(floor(fantasy_score) AS BIGINT) AS bucket, count(*) AS rows
FROM fact_ext GROUP BY 1, 2""")


def role_mode_table(fact: DataFrame, maps: DataFrame) -> DataFrame:
    modes = maps.select(F.col("id").alias("fk_map"), "map_type")
    return (fact.join(F.broadcast(modes), "fk_map", "left")
            .groupBy("region", "role", "map_type").agg(
                F.count(F.lit(1)).alias("maps"), F.avg("fantasy_score").alias("mean_score"),
                *[F.avg(c).alias(f"mean_{c}") for c in ("eliminations", "deaths", "damage",
                                                         "healing", "mitigated")]))


def role_mode_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average per-map output of each role in each game mode and region."""
    build = FactBuild.files(spark, source_dir)
    return role_mode_table(build.kept_rows, D.dim_gamemap(build.sources["game_map"]))


ROLE_MODE_AVERAGES_SQL = with_fact("""
SELECT f.region, f.role, g.mode AS map_type, count(*) AS maps,
       avg(fantasy_score) AS mean_score, avg(eliminations) AS mean_eliminations,
       avg(deaths) AS mean_deaths, avg(damage) AS mean_damage, avg(healing) AS mean_healing,
       avg(mitigated) AS mean_mitigated
FROM fact_ext f LEFT JOIN game_map g ON g.id = f.fk_map GROUP BY 1, 2, 3""")


_SCOPED_MAPS_SQL = """WITH smm AS (
  SELECT mm.*, t.region, tp.tournament_id, m.team1_id, m.team2_id
  FROM match_map mm JOIN matches m ON m.id = mm.match_id
  JOIN tournament_phase tp ON tp.id = m.tournament_phase_id
  JOIN tournament t ON t.id = tp.tournament_id
  WHERE t.region IN ('NA', 'EMEA', 'korea') AND tp.type IN ('regular_season', 'bracket'))"""


def pick_rates(sources: Sources) -> DataFrame:
    picks = (scoped_maps(sources).where(F.col("map_id").isNotNull())
             .groupBy("tournament_id", "map_id", "region").agg(F.count(F.lit(1)).alias("maps")))
    total = F.sum("maps").over(Window.partitionBy("tournament_id"))
    return picks.select("tournament_id", "map_id", "region", "maps",
                        (F.col("maps") / total).alias("share"))


def map_pick_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each game map was played per in-scope tournament."""
    return pick_rates(Sources.files(spark, source_dir))


MAP_PICK_RATES_SQL = _SCOPED_MAPS_SQL + """
SELECT tournament_id, map_id, region, count(*) AS maps,
       count(*) / sum(count(*)) OVER (PARTITION BY tournament_id) AS share
FROM smm WHERE map_id IS NOT NULL GROUP BY 1, 2, 3"""


def ban_rates(sources: Sources) -> DataFrame:
    maps = scoped_maps(sources)
    per_tournament = maps.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("maps"))
    bans = ban_slots(maps).groupBy("tournament_id", "hero_id", "region").agg(
        F.count(F.lit(1)).alias("bans"))
    heroes = sources["game_hero"].select(F.col("id").alias("hero_id"),
                                         F.col("name").alias("hero_name"))
    return (bans.join(per_tournament, "tournament_id").join(F.broadcast(heroes), "hero_id", "left")
            .select("tournament_id", "hero_id", "region", "hero_name", "bans", "maps",
                    (F.col("bans") / F.col("maps")).alias("ban_rate")))


def hero_ban_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each hero was banned per in-scope tournament."""
    return ban_rates(Sources.files(spark, source_dir))


HERO_BAN_RATES_SQL = _SCOPED_MAPS_SQL + """
, tm AS (SELECT tournament_id, count(*) AS maps FROM smm GROUP BY 1),
b AS (SELECT tournament_id, region, team1_ban_id AS hero_id FROM smm
      UNION ALL SELECT tournament_id, region, team2_ban_id FROM smm),
c AS (SELECT tournament_id, hero_id, region, count(*) AS bans FROM b
      WHERE hero_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.tournament_id, c.hero_id, c.region, h.name AS hero_name, bans, tm.maps,
       bans / tm.maps AS ban_rate
FROM c JOIN tm USING (tournament_id) LEFT JOIN game_hero h ON h.id = c.hero_id"""


def ban_results(sources: Sources) -> DataFrame:
    slots = ban_slots(scoped_maps(sources))
    w = F.col("winning_team_id")
    decided = (w == F.col("team1_id")) | (w == F.col("team2_id"))
    g = slots.groupBy("region", "hero_id").agg(
        F.count(F.lit(1)).alias("bans"), F.count_if(decided).alias("decided"),
        F.count_if(w == F.col("banned_by")).alias("wins"))
    heroes = sources["game_hero"].select(F.col("id").alias("hero_id"),
                                         F.col("name").alias("hero_name"))
    return (g.join(F.broadcast(heroes), "hero_id", "left")
            .select("region", "hero_id", "hero_name", "bans", "decided", "wins",
                    safe_ratio("wins", "decided").alias("win_rate")))


def ban_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map win rate of teams after banning each hero, per region."""
    return ban_results(Sources.files(spark, source_dir))


BAN_OUTCOMES_SQL = _SCOPED_MAPS_SQL + """
, b AS (SELECT region, team1_ban_id AS hero_id, team1_id AS by_team, winning_team_id AS w,
               team1_id, team2_id FROM smm
        UNION ALL SELECT region, team2_ban_id, team2_id, winning_team_id, team1_id, team2_id
        FROM smm),
g AS (SELECT region, hero_id, count(*) AS bans,
             count(*) FILTER (WHERE w = team1_id OR w = team2_id) AS decided,
             count(*) FILTER (WHERE w = by_team) AS wins
      FROM b WHERE hero_id IS NOT NULL GROUP BY 1, 2)
SELECT g.region, g.hero_id, h.name AS hero_name, bans, decided, wins,
       wins / nullif(decided, 0) AS win_rate
FROM g LEFT JOIN game_hero h ON h.id = g.hero_id"""


def score_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p10, p50 and p90 per region and role from a mergeable quantile sketch
    (rank error about n / accuracy), with the exact row count."""
    q = F.percentile_approx("fantasy_score", [0.1, 0.5, 0.9], accuracy)
    g = (fact.where(F.col("fantasy_score").isNotNull() & F.col("role").isNotNull())
         .groupBy("region", "role").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")))
    return g.select("region", "role", "rows", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile scores per region and role."""
    return score_quantiles(FactBuild.files(spark, source_dir).kept_rows)


def weekly_player_count(fact: DataFrame) -> DataFrame:
    """Rows and distinct players per week.

    Players are counted exactly, by grouping twice: many weeks have so few
    players that one collision in a sketch would be an error of over 5%.
    """
    by_player = (fact.where(F.col("fk_time").isNotNull() & F.col("fk_player").isNotNull())
                 .groupBy("fk_time", "region", "fk_player").agg(F.count(F.lit(1)).alias("_n")))
    return by_player.groupBy("fk_time", "region").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("players"))


def approx_weekly_player_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct players active in each warehouse week."""
    return weekly_player_count(FactBuild.files(spark, source_dir).fact)
