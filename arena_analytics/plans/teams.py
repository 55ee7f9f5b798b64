"""Team analytics: the team-match aggregate fact, strength, schedule,
player spells, rosters, head-to-head records, map records, side advantage,
upsets, recent form and Elo ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import safe_ratio
from ..operators import sequence as Q
from ..operators.solvers import elo_pass
from ..session import materialize
from ..sources.readers import Sources
from .fact import FactBuild
from .reference_sql import with_fact
from .scope import ban_slots, scoped_matches, scoped_maps

MEASURES = ("fantasy_score", "eliminations", "assists", "deaths", "damage", "healing",
            "mitigated")
# Fact columns the team-match aggregate reads.
TEAM_MATCH_INPUT = ("match_id", "fk_team", "fk_opponent", "region", "tournament_id",
                    "match_map_id", "map_win", "match_win", *MEASURES)
TEAM_MATCH_COLUMNS = ("match_id", "fk_team", "fk_opponent", "fk_time", "region",
                      "tournament_id", "maps_played", "maps_won", "maps_lost", "match_win",
                      *MEASURES)


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return FactBuild.files(spark, source_dir).kept_rows


def team_matches_without_week(kept: DataFrame) -> DataFrame:
    """The team-match table of rows that carry no week id."""
    return team_match_table(kept.withColumn("fk_time", F.lit(None).cast("long"))).drop("fk_time")


def _team_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_matches_without_week(_fact(spark, source_dir))


def team_match_table(fact: DataFrame) -> DataFrame:
    """One row per (match, team) with fk_team not NULL.

    Two group-bys instead of three distinct counts: first per map (did any
    row win, did any row lose), then per match.  Both aggregate map-side.
    """
    keys = ["match_id", "fk_team", "fk_opponent", "region", "tournament_id"]
    per_map = (fact.where(F.col("fk_team").isNotNull())
               .groupBy(*keys, "match_map_id")
               .agg(F.min("fk_time").alias("fk_time"), F.max("map_win").alias("_won"),
                    F.bool_or(~F.col("map_win")).alias("_lost"),
                    F.max("match_win").alias("match_win"),
                    *[F.sum(m).alias(m) for m in MEASURES]))
    return per_map.groupBy(*keys).agg(
        F.min("fk_time").alias("fk_time"), F.count(F.lit(1)).alias("maps_played"),
        F.count_if(F.col("_won")).alias("maps_won"), F.count_if(F.col("_lost")).alias("maps_lost"),
        F.max("match_win").alias("match_win"),
        *[F.sum(m).alias(m) for m in MEASURES]).select(*TEAM_MATCH_COLUMNS)


def fact_team_match_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate fact: one row per team per match."""
    return team_match_table(FactBuild.files(spark, source_dir).extended_fact)


_TMS_CTE = """
, tms AS (
  SELECT match_id, fk_team, fk_opponent, min(fk_time) AS fk_time, region, tournament_id,
         count(DISTINCT match_map_id) AS maps_played,
         count(DISTINCT match_map_id) FILTER (WHERE map_win) AS maps_won,
         count(DISTINCT match_map_id) FILTER (WHERE NOT map_win) AS maps_lost,
         bool_or(match_win) AS match_win, sum(fantasy_score) AS fantasy_score,
         CAST(sum(eliminations) AS BIGINT) AS eliminations,
         CAST(sum(assists) AS BIGINT) AS assists, CAST(sum(deaths) AS BIGINT) AS deaths,
         CAST(sum(damage) AS BIGINT) AS damage, CAST(sum(healing) AS BIGINT) AS healing,
         CAST(sum(mitigated) AS BIGINT) AS mitigated
  FROM fact_ext WHERE fk_team IS NOT NULL
  GROUP BY match_id, fk_team, fk_opponent, region, tournament_id)"""

FACT_TEAM_MATCH_STATS_SQL = with_fact(_TMS_CTE + "\nSELECT * FROM tms")


def strength_table(team_matches: DataFrame) -> DataFrame:
    t = team_matches.groupBy("region", "fk_team").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("match_win")).alias("wins"),
        F.count_if(~F.col("match_win")).alias("losses"),
        F.count_if(F.col("match_win").isNull()).alias("undecided"),
        (F.sum("maps_won") - F.sum("maps_lost")).alias("map_diff"))
    return t.withColumn("win_rate", safe_ratio("wins", F.col("wins") + F.col("losses")))


def team_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match wins, losses, undecided, map difference and win rate per region."""
    return strength_table(_team_matches(spark, source_dir))


_STRENGTH_CTE = _TMS_CTE + """
, strength AS (
  SELECT region, fk_team, count(*) AS matches, count(*) FILTER (WHERE match_win) AS wins,
         count(*) FILTER (WHERE NOT match_win) AS losses,
         count(*) FILTER (WHERE match_win IS NULL) AS undecided,
         CAST(sum(maps_won) - sum(maps_lost) AS BIGINT) AS map_diff,
         count(*) FILTER (WHERE match_win) / nullif(count(*) FILTER (WHERE match_win IS NOT NULL),
                                                    0) AS win_rate
  FROM tms GROUP BY region, fk_team)"""

TEAM_STRENGTH_SQL = with_fact(_STRENGTH_CTE + "\nSELECT * FROM strength")


def schedule_strength(team_matches: DataFrame, strength: DataFrame) -> DataFrame:
    rates = strength.select("region", F.col("fk_team").alias("fk_opponent"),
                            F.col("win_rate").alias("_rate"))
    met = Q.join_null_safe(team_matches, rates, ["region", "fk_opponent"], "left")
    return met.groupBy("region", "fk_team").agg(
        F.count(F.lit(1)).alias("matches"), F.count("_rate").alias("rated_matches"),
        F.avg("_rate").alias("sos"))


def strength_of_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean opponent win rate per region and team, one term per match."""
    tms = materialize(_team_matches(spark, source_dir))  # read twice
    return schedule_strength(tms, strength_table(tms))


STRENGTH_OF_SCHEDULE_SQL = with_fact(_STRENGTH_CTE + """
SELECT t.region, t.fk_team, count(*) AS matches, count(s.win_rate) AS rated_matches,
       avg(s.win_rate) AS sos
FROM tms t LEFT JOIN strength s ON s.region = t.region AND s.fk_team = t.fk_opponent
GROUP BY t.region, t.fk_team""")


def spells(fact: DataFrame) -> DataFrame:
    order = ["match_start", "match_id", "match_map_id", "stat_id"]
    rows = fact.where(F.col("fk_team").isNotNull()).select(
        "fk_player", "fk_team", "match_start", "match_id", "match_map_id", "stat_id")
    numbered = Q.runs(rows, ["fk_player"], order, Q.time_blocks("match_start", "match_id"),
                      "fk_team", run="spell", expand=False)
    key = F.struct(*[F.col(c) for c in order])
    first = F.min_by(F.struct("match_id", "match_start"), key)
    last = F.max_by(F.struct("match_id", "match_start"), key)
    g = numbered.groupBy("fk_player", "spell", "fk_team").agg(
        F.sum("_copies").alias("maps"), first.alias("_first"), last.alias("_last"))
    return g.select("fk_player", "spell", "fk_team", "maps",
                    F.col("_first.match_id").alias("first_match_id"),
                    F.col("_first.match_start").alias("first_start"),
                    F.col("_last.match_id").alias("last_match_id"),
                    F.col("_last.match_start").alias("last_start"))


def team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unbroken spell of a player with one team."""
    return spells(_fact(spark, source_dir))


SPELLS_CTE = """
, o AS (SELECT fk_player, fk_team, match_id, match_start,
               row_number() OVER w AS pos,
               CASE WHEN lag(fk_team) OVER w IS DISTINCT FROM fk_team THEN 1 ELSE 0 END AS st
        FROM fact_ext WHERE fk_team IS NOT NULL
        WINDOW w AS (PARTITION BY fk_player ORDER BY match_start NULLS FIRST, match_id,
                     match_map_id, stat_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY fk_player ORDER BY pos) AS spell FROM o),
spells AS (SELECT fk_player, CAST(spell AS BIGINT) AS spell, fk_team, count(*) AS maps,
       arg_min_null(match_id, pos) AS first_match_id, arg_min_null(match_start, pos) AS first_start,
       arg_max_null(match_id, pos) AS last_match_id, arg_max_null(match_start, pos) AS last_start
FROM s GROUP BY fk_player, spell, fk_team)"""

TEAM_HISTORY_SQL = with_fact(SPELLS_CTE + "\nSELECT * FROM spells")


def rosters(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("fk_team").isNotNull())
            .groupBy("tournament_id", "fk_team", "region")
            .agg(F.array_sort(F.collect_set("fk_player")).alias("players"),
                 F.count(F.lit(1)).alias("maps"))
            .select("tournament_id", "fk_team", "region", "players",
                    F.size("players").cast("long").alias("n_players"), "maps"))


def team_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The players who appeared for each team in each tournament."""
    return rosters(_fact(spark, source_dir))


TEAM_ROSTERS_SQL = with_fact("""
SELECT tournament_id, fk_team, region, list_sort(list(DISTINCT fk_player)) AS players,
       CAST(count(DISTINCT fk_player) AS BIGINT) AS n_players, count(*) AS maps
FROM fact_ext WHERE fk_team IS NOT NULL GROUP BY tournament_id, fk_team, region""")


def _team_wins_per_match(sources: Sources) -> DataFrame:
    """Per match: maps won by team 1 and by team 2 (all of its maps)."""
    maps = sources["match_map"].select("match_id", "winning_team_id")
    teams = sources["matches"].select(F.col("id").alias("match_id"), "team1_id", "team2_id")
    return (maps.join(teams, "match_id").groupBy("match_id").agg(
        F.count_if(F.col("winning_team_id") == F.col("team1_id")).alias("t1_maps"),
        F.count_if(F.col("winning_team_id") == F.col("team2_id")).alias("t2_maps")))


def head_to_head_table(sources: Sources) -> DataFrame:
    m = scoped_matches(sources).where(
        F.col("team1_id").isNotNull() & F.col("team2_id").isNotNull()
        & (F.col("team1_id") != F.col("team2_id")))
    m = m.join(_team_wins_per_match(sources), "match_id", "left")
    a_is_1 = F.col("team1_id") < F.col("team2_id")
    team_a = F.least("team1_id", "team2_id")
    team_b = F.greatest("team1_id", "team2_id")
    a_maps = F.when(a_is_1, F.col("t1_maps")).otherwise(F.col("t2_maps"))
    b_maps = F.when(a_is_1, F.col("t2_maps")).otherwise(F.col("t1_maps"))
    w = F.col("winning_team_id")
    return (m.select("region", team_a.alias("team_a"), team_b.alias("team_b"), w,
                     F.coalesce(a_maps, F.lit(0)).alias("am"),
                     F.coalesce(b_maps, F.lit(0)).alias("bm"))
            .groupBy("region", "team_a", "team_b").agg(
                F.count(F.lit(1)).alias("matches"),
                F.count_if(w == F.col("team_a")).alias("a_wins"),
                F.count_if(w == F.col("team_b")).alias("b_wins"),
                F.count_if(~F.coalesce((w == F.col("team_a")) | (w == F.col("team_b")),
                                       F.lit(False))).alias("undecided"),
                F.sum("am").alias("a_maps"), F.sum("bm").alias("b_maps")))


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Head-to-head record of every pair of teams that met in scope."""
    return head_to_head_table(Sources.files(spark, source_dir))


_SCOPED_MATCHES = """
sm AS (SELECT m.*, t.region, tp.tournament_id FROM matches m
       JOIN tournament_phase tp ON tp.id = m.tournament_phase_id
       JOIN tournament t ON t.id = tp.tournament_id
       WHERE t.region IN ('NA', 'EMEA', 'korea')
         AND tp.type IN ('regular_season', 'bracket'))"""

HEAD_TO_HEAD_SQL = f"""WITH {_SCOPED_MATCHES},
mw AS (SELECT mm.match_id,
              count(*) FILTER (WHERE mm.winning_team_id = m.team1_id) AS t1,
              count(*) FILTER (WHERE mm.winning_team_id = m.team2_id) AS t2
       FROM match_map mm JOIN matches m ON m.id = mm.match_id GROUP BY mm.match_id),
p AS (SELECT sm.region, least(team1_id, team2_id) AS team_a, greatest(team1_id, team2_id) AS team_b,
             winning_team_id AS w,
             CASE WHEN team1_id < team2_id THEN coalesce(t1, 0) ELSE coalesce(t2, 0) END AS am,
             CASE WHEN team1_id < team2_id THEN coalesce(t2, 0) ELSE coalesce(t1, 0) END AS bm
      FROM sm LEFT JOIN mw ON mw.match_id = sm.id
      WHERE team1_id IS NOT NULL AND team2_id IS NOT NULL AND team1_id <> team2_id)
SELECT region, team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE w = team_a) AS a_wins, count(*) FILTER (WHERE w = team_b) AS b_wins,
       count(*) FILTER (WHERE w IS NULL OR (w <> team_a AND w <> team_b)) AS undecided,
       CAST(sum(am) AS BIGINT) AS a_maps, CAST(sum(bm) AS BIGINT) AS b_maps
FROM p GROUP BY region, team_a, team_b"""


def _team_sides(maps: DataFrame) -> DataFrame:
    """Each map twice, once from each non-NULL team's side."""
    sides = F.array(F.struct(F.col("team1_id").alias("team_id"), F.col("team2_id").alias("other")),
                    F.struct(F.col("team2_id").alias("team_id"), F.col("team1_id").alias("other")))
    return (maps.select("*", F.inline(sides)).where(F.col("team_id").isNotNull()))


def map_records(sources: Sources) -> DataFrame:
    maps = scoped_maps(sources).where(F.col("map_id").isNotNull())
    w = F.col("winning_team_id")
    rec = (_team_sides(maps).groupBy("region", "team_id", "map_id").agg(
        F.count(F.lit(1)).alias("maps_played"),
        F.count_if(w == F.col("team_id")).alias("maps_won"),
        F.count_if(w == F.col("other")).alias("maps_lost")))
    names = sources["game_map"].select(F.col("id").alias("map_id"), F.col("name").alias("map_name"))
    return (rec.join(F.broadcast(names), "map_id", "left").select(
        "region", "team_id", "map_id", "map_name", "maps_played", "maps_won", "maps_lost",
        safe_ratio("maps_won", F.col("maps_won") + F.col("maps_lost")).alias("win_rate")))


def team_map_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's record on each game map in scope."""
    return map_records(Sources.files(spark, source_dir))


_SCOPED_MAPS = _SCOPED_MATCHES + """,
smm AS (SELECT mm.*, sm.region, sm.tournament_id, sm.team1_id, sm.team2_id
        FROM match_map mm JOIN sm ON sm.id = mm.match_id)"""

TEAM_MAP_WIN_RATES_SQL = f"""WITH {_SCOPED_MAPS},
sides AS (SELECT region, map_id, winning_team_id AS w, team1_id AS team_id, team2_id AS other
          FROM smm UNION ALL
          SELECT region, map_id, winning_team_id, team2_id, team1_id FROM smm),
r AS (SELECT region, team_id, map_id, count(*) AS maps_played,
             count(*) FILTER (WHERE w = team_id) AS maps_won,
             count(*) FILTER (WHERE w = other) AS maps_lost
      FROM sides WHERE team_id IS NOT NULL AND map_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT r.region, r.team_id, r.map_id, g.name AS map_name, maps_played, maps_won, maps_lost,
       maps_won / nullif(maps_won + maps_lost, 0) AS win_rate
FROM r LEFT JOIN game_map g ON g.id = r.map_id"""


def side_table(sources: Sources) -> DataFrame:
    maps = scoped_maps(sources)
    modes = sources["game_map"].select(F.col("id").alias("map_id"), "mode")
    w = F.col("winning_team_id")
    t = (maps.join(F.broadcast(modes), "map_id", "left").groupBy("region", "mode").agg(
        F.count(F.lit(1)).alias("maps"),
        F.count_if((w == F.col("team1_id")) | (w == F.col("team2_id"))).alias("decided"),
        F.count_if(w == F.col("team1_id")).alias("team1_wins")))
    return t.withColumn("team1_win_rate", safe_ratio("team1_wins", "decided"))


def side_advantage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the first-listed team wins a map, per region and mode."""
    return side_table(Sources.files(spark, source_dir))


SIDE_ADVANTAGE_SQL = f"""WITH {_SCOPED_MAPS}
SELECT region, g.mode, count(*) AS maps,
       count(*) FILTER (WHERE winning_team_id = team1_id OR winning_team_id = team2_id) AS decided,
       count(*) FILTER (WHERE winning_team_id = team1_id) AS team1_wins,
       count(*) FILTER (WHERE winning_team_id = team1_id)
         / nullif(count(*) FILTER (WHERE winning_team_id = team1_id
                                   OR winning_team_id = team2_id), 0) AS team1_win_rate
FROM smm LEFT JOIN game_map g ON g.id = smm.map_id GROUP BY region, g.mode"""


def upsets(team_matches: DataFrame, strength: DataFrame, margin: float = 0.2) -> DataFrame:
    rates = strength.select("region", "fk_team", "win_rate")
    won = team_matches.where(F.col("match_win")).select(
        "match_id", "region", F.col("fk_team").alias("winner"), F.col("fk_opponent").alias("loser"))
    w = won.join(rates.withColumnRenamed("fk_team", "winner")
                 .withColumnRenamed("win_rate", "winner_rate"), ["region", "winner"])
    w = w.join(rates.withColumnRenamed("fk_team", "loser")
               .withColumnRenamed("win_rate", "loser_rate"), ["region", "loser"])
    gap = F.col("loser_rate") - F.col("winner_rate")
    return (w.where(F.col("winner_rate").isNotNull() & F.col("loser_rate").isNotNull()
                    & (gap >= margin))
            .select("match_id", "region", "winner", "loser", "winner_rate", "loser_rate",
                    gap.alias("gap")))


def upset_report(spark: SparkSession, source_dir: str, margin: float = 0.2) -> DataFrame:
    """Matches won by the team with the clearly lower season win rate."""
    tms = materialize(_team_matches(spark, source_dir))  # read twice
    return upsets(tms, strength_table(tms), margin)


UPSET_REPORT_SQL = with_fact(_STRENGTH_CTE + """
SELECT t.match_id, t.region, t.fk_team AS winner, t.fk_opponent AS loser,
       w.win_rate AS winner_rate, l.win_rate AS loser_rate, l.win_rate - w.win_rate AS gap
FROM tms t JOIN strength w ON w.region = t.region AND w.fk_team = t.fk_team
JOIN strength l ON l.region = t.region AND l.fk_team = t.fk_opponent
WHERE t.match_win AND w.win_rate IS NOT NULL AND l.win_rate IS NOT NULL
  AND l.win_rate - w.win_rate >= 0.2""")


def recent_team_form(fact: DataFrame, n: int = 5) -> DataFrame:
    # Read twice (match starts and the team-match aggregate): computed once.
    fact = materialize(fact.select(*TEAM_MATCH_INPUT, "match_start"))
    starts = fact.groupBy("match_id").agg(F.min("match_start").alias("first_start"))
    tms = team_matches_without_week(fact).join(starts, "match_id")
    last = Q.top_n(tms, ["fk_team"], Q.desc(["first_start", "match_id"]), n)
    g = last.groupBy("fk_team").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("match_win")).alias("wins"),
        F.count_if(~F.col("match_win")).alias("losses"),
        F.sum("maps_won").alias("maps_won"), F.sum("maps_lost").alias("maps_lost"))
    return g.withColumn("win_rate", safe_ratio("wins", F.col("wins") + F.col("losses")))


def team_recent_form(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Each team's record over its last n matches."""
    return recent_team_form(_fact(spark, source_dir), n)


TEAM_RECENT_FORM_SQL = with_fact(_TMS_CTE + """
, st AS (SELECT match_id, min(match_start) AS first_start FROM fact_ext GROUP BY match_id),
r AS (SELECT tms.*, row_number() OVER (PARTITION BY fk_team
        ORDER BY first_start DESC NULLS LAST, tms.match_id DESC) AS rn
      FROM tms JOIN st USING (match_id))
SELECT fk_team, count(*) AS matches, count(*) FILTER (WHERE match_win) AS wins,
       count(*) FILTER (WHERE NOT match_win) AS losses, CAST(sum(maps_won) AS BIGINT) AS maps_won,
       CAST(sum(maps_lost) AS BIGINT) AS maps_lost,
       count(*) FILTER (WHERE match_win)
         / nullif(count(*) FILTER (WHERE match_win IS NOT NULL), 0) AS win_rate
FROM r WHERE rn <= 5 GROUP BY fk_team""")


# --------------------------------------------------------------------------
# Elo ratings

ELO_SCHEMA = "region string, team_id long, rating double, matches long"


def rated_matches(sources: Sources) -> DataFrame:
    """The decided in-scope matches of two different teams that have a date."""
    return scoped_matches(sources).where(
        F.col("team1_id").isNotNull() & F.col("team2_id").isNotNull()
        & (F.col("team1_id") != F.col("team2_id")) & F.col("start_date").isNotNull()
        & ((F.col("winning_team_id") == F.col("team1_id"))
           | (F.col("winning_team_id") == F.col("team2_id"))))


def elo_table(sources: Sources, k: float = 32.0, initial: float = 1500.0) -> DataFrame:
    """Replay decided in-scope matches in (start_date, id) order per region.

    Elo is a recurrence: each update needs the ratings left by every earlier
    match of the region, so a region's matches are replayed in one ordered
    pass.  The pass streams the sorted partition batch by batch and keeps only
    the ratings table (one entry per team) in memory; regions are spread over
    tasks by the hash partitioning.
    """
    m = rated_matches(sources)
    # An explicit partition count keeps regions on separate tasks (adaptive
    # coalescing would otherwise pack a small input into one).
    parallelism = sources["matches"].sparkSession.sparkContext.defaultParallelism
    ordered = (m.select("region", "start_date", "match_id", "team1_id", "team2_id",
                        "winning_team_id")
               .repartition(parallelism, "region")
               .sortWithinPartitions("region", "start_date", "match_id"))
    return ordered.mapInPandas(elo_pass(k, initial), ELO_SCHEMA)


def team_elo_ratings(spark: SparkSession, source_dir: str, k: float = 32.0) -> DataFrame:
    """Elo rating of every team per region after all decided in-scope matches."""
    return elo_table(Sources.files(spark, source_dir), k)


# --------------------------------------------------------------------------
# Ban priorities

def ban_priorities(sources: Sources) -> DataFrame:
    """Per region and team: how often it bans each hero, the share of its ban
    slots that hero takes, its rank among the team's bans, and the team's map
    record on maps where it banned the hero."""
    slots = ban_slots(scoped_maps(sources)).withColumnRenamed("banned_by", "team_id")
    w = F.col("winning_team_id")
    decided = (w == F.col("team1_id")) | (w == F.col("team2_id"))
    per_hero = (slots.where(F.col("team_id").isNotNull())
                .groupBy("region", "team_id", "hero_id").agg(
                    F.count(F.lit(1)).alias("bans"), F.count_if(decided).alias("decided"),
                    F.count_if(w == F.col("team_id")).alias("wins")))
    total = F.sum("bans").over(Window.partitionBy("region", "team_id"))
    ranked = Q.rank_desc(per_hero.withColumn("share", F.col("bans") / total),
                         ["region", "team_id"], "bans")
    return ranked.select("region", "team_id", "hero_id", "bans", "share", "rank", "decided",
                         "wins", safe_ratio("wins", "decided").alias("win_rate"))


def team_ban_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which heroes each team bans most, and how it fares when it does."""
    return ban_priorities(Sources.files(spark, source_dir))


TEAM_BAN_PRIORITY_SQL = f"""WITH {_SCOPED_MAPS},
b AS (SELECT region, team1_id AS team_id, team1_ban_id AS hero_id, winning_team_id AS w,
             team1_id, team2_id FROM smm
      UNION ALL SELECT region, team2_id, team2_ban_id, winning_team_id, team1_id, team2_id
      FROM smm),
g AS (SELECT region, team_id, hero_id, count(*) AS bans,
             count(*) FILTER (WHERE w = team1_id OR w = team2_id) AS decided,
             count(*) FILTER (WHERE w = team_id) AS wins
      FROM b WHERE hero_id IS NOT NULL AND team_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT region, team_id, hero_id, bans,
       bans / sum(bans) OVER (PARTITION BY region, team_id) AS share,
       CAST(rank() OVER (PARTITION BY region, team_id ORDER BY bans DESC) AS INT) AS rank,
       decided, wins, wins / nullif(decided, 0) AS win_rate
FROM g"""
