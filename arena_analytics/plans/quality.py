"""Data-quality jobs: the fantasy score check, source inspections, integrity
of the fact's keys and grain, repeated stat rows, match results against map
results, and a quarantine that splits stat rows into clean and rejected
tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import dimensions as D
from ..operators.copies import COPIES, COPY, collapse_copies, expand_copies
from ..session import fresh_dir, materialize
from ..sources.readers import Sources
from ..sources.schemas import SOURCE_SCHEMAS
from .fact import FactBuild
from .reference_sql import with_fact

COUNTERS = ("eliminations", "assists", "deaths", "damage_dealt", "healing_done",
            "damage_mitigated")


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return FactBuild.files(spark, source_dir).kept_rows


def recomputed_scores(fact: DataFrame, weights=X.SCORE_WEIGHTS) -> DataFrame:
    score = X.fantasy_score("eliminations", "deaths", "damage", "healing", weights)
    return fact.select("stat_id", "match_map_id", "fk_player",
                       F.col("fantasy_score").alias("cached_score"), score.alias("score"))


def fantasy_score(spark: SparkSession, source_dir: str, weights=X.SCORE_WEIGHTS) -> DataFrame:
    """Each fact row's score recomputed from its counters, beside the cached
    one; ``weights`` has the keys of ``SCORE_WEIGHTS``."""
    return recomputed_scores(_fact(spark, source_dir), weights)


_SCORE = ("(floor(eliminations / 3.0) - deaths + floor((damage + healing) / 1000.0) * 0.5)")

FANTASY_SCORE_SQL = with_fact(f"""
SELECT stat_id, match_map_id, fk_player, fantasy_score AS cached_score,
       CAST({_SCORE} AS DOUBLE) AS score FROM fact_ext""")

SCORE_STATUSES = ("missing_input", "missing_cached", "mismatch", "ok")


def score_classes(fact: DataFrame, weights=X.SCORE_WEIGHTS) -> DataFrame:
    status = X.score_status("eliminations", "deaths", "damage", "healing", "fantasy_score",
                            weights)
    counts = fact.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))
    spark = fact.sparkSession
    every = spark.createDataFrame([(s,) for s in SCORE_STATUSES], "status string")
    return (F.broadcast(every).join(counts, "status", "left")
            .select("status", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def score_audit(spark: SparkSession, source_dir: str, weights=X.SCORE_WEIGHTS) -> DataFrame:
    """Counts of fact rows per cached-score status (all four listed)."""
    return score_classes(_fact(spark, source_dir), weights)


SCORE_AUDIT_SQL = with_fact(f"""
, s AS (SELECT CASE WHEN eliminations IS NULL OR deaths IS NULL OR damage IS NULL
                         OR healing IS NULL THEN 'missing_input'
                    WHEN fantasy_score IS NULL THEN 'missing_cached'
                    WHEN fantasy_score <> {_SCORE} THEN 'mismatch' ELSE 'ok' END AS status
        FROM fact_ext)
SELECT v.status, count(s.status) AS rows
FROM (VALUES ('missing_input'), ('missing_cached'), ('mismatch'), ('ok')) v(status)
LEFT JOIN s ON s.status = v.status GROUP BY v.status""")


def profile(sources: Sources) -> DataFrame:
    phase = sources["tournament_phase"]
    label = F.concat(F.col("type"), F.lit(" | "), F.col("name"))
    by_phase = (phase.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit("phase_type_name").alias("subject"), "label", "rows"))
    by_region = (sources["tournament"].groupBy(F.col("region").alias("label"))
                 .agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("tournament_region").alias("subject"), "label", "rows"))
    null_person = sources["player_map_stats"].agg(
        F.count_if(F.col("person_id").isNull()).alias("rows")).select(
        F.lit("stat_null_person").alias("subject"), F.lit(None).cast("string").alias("label"),
        "rows")
    maps = sources["match_map"].agg(
        F.count_if(F.col("complete") == F.lit(False)).alias("f"),
        F.count_if(F.col("complete").isNull()).alias("n"))
    not_complete = maps.select(F.lit("map_not_complete").alias("subject"), F.inline(F.array(
        F.struct(F.lit("false").alias("label"), F.col("f").alias("rows")),
        F.struct(F.lit("null").alias("label"), F.col("n").alias("rows")))))
    parts = [by_phase, by_region, null_person, not_complete]
    return reduce(DataFrame.unionByName, [p.withColumn("rows", F.col("rows").cast("long"))
                                          for p in parts])


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phases by type and name, tournaments by region, stat rows without a
    person, and maps not complete."""
    return profile(Sources.files(spark, source_dir))


SOURCE_PROFILE_SQL = """
SELECT 'phase_type_name' AS subject, type || ' | ' || name AS label, count(*) AS rows
FROM tournament_phase GROUP BY 2
UNION ALL SELECT 'tournament_region', region, count(*) FROM tournament GROUP BY 2
UNION ALL SELECT 'stat_null_person', NULL, count(*) FILTER (WHERE person_id IS NULL)
FROM player_map_stats
UNION ALL SELECT 'map_not_complete', 'false', count(*) FILTER (WHERE complete = false)
FROM match_map
UNION ALL SELECT 'map_not_complete', 'null', count(*) FILTER (WHERE complete IS NULL)
FROM match_map"""

INTEGRITY_CHECKS = ("player_unknown", "team_unknown", "opponent_unknown", "map_unknown",
                    "team_ban_unknown", "opponent_ban_unknown", "time_null", "grain_repeat")


def integrity(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Breaches of the fact's foreign keys and grain, one row per check.

    Rows are counted per key value first, so a player with a large share of
    the fact is one row by the time the dimensions are looked up.
    """
    lookups = [("player_unknown", "fk_player", "dim_player"),
               ("team_unknown", "fk_team", "dim_team"),
               ("opponent_unknown", "fk_opponent", "dim_team"),
               ("map_unknown", "fk_map", "dim_gamemap"),
               ("team_ban_unknown", "fk_team_ban", "dim_hero"),
               ("opponent_ban_unknown", "fk_opponent_ban", "dim_hero")]
    # Read three times (keys, weeks and grain): computed once.
    fact = materialize(fact.select(*[key for _, key, _ in lookups], "fk_time", "match_map_id"))
    used = fact.select(F.inline(F.array(*[
        F.struct(F.lit(check).alias("check"), F.col(key).alias("id"))
        for check, key, _ in lookups]))).where(F.col("id").isNotNull()).groupBy(
        "check", "id").agg(F.count(F.lit(1)).alias("breaches"))
    known = reduce(DataFrame.unionByName, [
        dims[dim].select(F.lit(check).alias("check"), "id") for check, _, dim in lookups])
    unknown = used.join(known, ["check", "id"], "left_anti").select("check", "breaches")
    no_week = fact.agg(F.count_if(F.col("fk_time").isNull()).alias("breaches")).select(
        F.lit("time_null").alias("check"), "breaches")
    grain = (fact.groupBy("fk_player", "match_map_id").agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit("grain_repeat").alias("check"), (F.col("n") - 1).alias("breaches")))
    none = fact.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, INTEGRITY_CHECKS))).alias("check"),
        F.lit(0).cast("long").alias("breaches"))
    return reduce(DataFrame.unionByName, [none, unknown, no_week, grain]).groupBy("check").agg(
        F.sum("breaches").alias("breaches"))


def integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of fact rows breaching each declared key and the grain."""
    build = FactBuild.files(spark, source_dir)
    s = build.sources
    dims = {"dim_player": D.dim_player(s["person"]), "dim_team": D.dim_team(s["team"]),
            "dim_gamemap": D.dim_gamemap(s["game_map"]), "dim_hero": D.dim_hero(s["game_hero"])}
    return integrity(build.extended_fact, dims)


def _unknown_sql(key: str, table: str, where: str = "") -> str:
    return (f"SELECT count(*) FROM fact_ext f WHERE f.{key} IS NOT NULL AND f.{key} NOT IN "
            f"(SELECT id FROM {table} {where})")


INTEGRITY_REPORT_SQL = with_fact(f"""
SELECT * FROM (VALUES
 ('player_unknown', ({_unknown_sql('fk_player', 'person', "WHERE job = 'player'")})),
 ('team_unknown', ({_unknown_sql('fk_team', 'team')})),
 ('opponent_unknown', ({_unknown_sql('fk_opponent', 'team')})),
 ('map_unknown', ({_unknown_sql('fk_map', 'game_map')})),
 ('team_ban_unknown', ({_unknown_sql('fk_team_ban', 'game_hero')})),
 ('opponent_ban_unknown', ({_unknown_sql('fk_opponent_ban', 'game_hero')})),
 ('time_null', (SELECT count(*) FROM fact_ext WHERE fk_time IS NULL)),
 ('grain_repeat', (SELECT coalesce(sum(n - 1), 0) FROM
    (SELECT count(*) AS n FROM fact_ext GROUP BY fk_player, match_map_id)))
) v("check", breaches)""")


def repeated_entries(stats: DataFrame) -> DataFrame:
    """Groups of two or more stat rows for one player on one map.

    Three partial group-bys instead of two distinct counts: identical rows,
    then rows per id, then the (map, person) group.
    """
    cols = SOURCE_SCHEMAS["player_map_stats"].fieldNames()
    rows = stats.where(F.col("person_id").isNotNull())
    identical = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_id = identical.groupBy("match_map_id", "person_id", "id").agg(
        F.sum("copies").alias("n"), F.count(F.lit(1)).alias("variants"))
    g = per_id.groupBy("match_map_id", "person_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("variants").alias("distinct_rows"))
    return (g.where(F.col("rows") >= 2)
            .withColumn("identical", F.col("distinct_rows") == 1))


def duplicate_stat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stat rows entered more than once for one player on one map."""
    return repeated_entries(Sources.files(spark, source_dir)["player_map_stats"])


DUPLICATE_STAT_REPORT_SQL = """
WITH g AS (SELECT match_map_id, person_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM player_map_stats p
                    WHERE p.match_map_id IS NOT DISTINCT FROM s.match_map_id
                      AND p.person_id = s.person_id)) AS distinct_rows
           FROM player_map_stats s WHERE person_id IS NOT NULL
           GROUP BY match_map_id, person_id HAVING count(*) >= 2)
SELECT *, distinct_rows = 1 AS identical FROM g"""


def result_check(sources: Sources) -> DataFrame:
    m = sources["matches"].select(F.col("id").alias("match_id"), "team1_id", "team2_id",
                                  "winning_team_id")
    maps = sources["match_map"].select("match_id", F.col("winning_team_id").alias("w"))
    w, t1, t2 = F.col("w"), F.col("team1_id"), F.col("team2_id")
    per_match = maps.join(m, "match_id").groupBy(
        "match_id", "team1_id", "team2_id", "winning_team_id").agg(
        F.count_if(w == t1).alias("team1_maps"), F.count_if(w == t2).alias("team2_maps"),
        F.count_if(~F.coalesce((w == t1) | (w == t2), F.lit(False))).alias("undecided_maps"))
    win = F.col("winning_team_id")
    winner_maps = F.when(win == t1, F.col("team1_maps")).otherwise(F.col("team2_maps"))
    other_maps = F.when(win == t1, F.col("team2_maps")).otherwise(F.col("team1_maps"))
    verdict = (F.when(win.isNull(), "no_winner")
               .when(~F.coalesce((win == t1) | (win == t2), F.lit(False)), "foreign_winner")
               .when(F.col("team1_maps") == F.col("team2_maps"), "tied")
               .when(winner_maps > other_maps, "consistent").otherwise("contradicts"))
    return per_match.withColumn("verdict", verdict)


def match_result_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each match's recorded winner against the results of its maps."""
    return result_check(Sources.files(spark, source_dir))


MATCH_RESULT_CHECK_SQL = """
WITH p AS (
  SELECT m.id AS match_id, m.team1_id, m.team2_id, m.winning_team_id,
         count(*) FILTER (WHERE mm.winning_team_id = m.team1_id) AS team1_maps,
         count(*) FILTER (WHERE mm.winning_team_id = m.team2_id) AS team2_maps,
         count(*) FILTER (WHERE NOT coalesce(mm.winning_team_id = m.team1_id
                                             OR mm.winning_team_id = m.team2_id, false))
           AS undecided_maps
  FROM match_map mm JOIN matches m ON m.id = mm.match_id
  GROUP BY m.id, m.team1_id, m.team2_id, m.winning_team_id)
SELECT *, CASE WHEN winning_team_id IS NULL THEN 'no_winner'
               WHEN NOT coalesce(winning_team_id = team1_id OR winning_team_id = team2_id,
                                 false)
                 THEN 'foreign_winner'
               WHEN team1_maps = team2_maps THEN 'tied'
               WHEN (CASE WHEN winning_team_id = team1_id THEN team1_maps ELSE team2_maps END)
                  > (CASE WHEN winning_team_id = team1_id THEN team2_maps ELSE team1_maps END)
                 THEN 'consistent' ELSE 'contradicts' END AS verdict
FROM p"""


QUARANTINE_RULES = ("orphan_map", "null_person", "null_team", "team_not_in_match",
                    "null_counter", "negative_counter", "score_mismatch", "repeated_row")


def _first_failures(stats: DataFrame, sources: Sources) -> DataFrame:
    """Stat rows with the first of rules 1-7 they fail as ``reason`` (NULL when none)."""
    teams = (sources["match_map"].select(F.col("id").alias("_mm_id"), F.col("match_id").alias("_m"))
             .join(sources["matches"].select(F.col("id").alias("_m"), "team1_id", "team2_id"),
                   "_m", "left"))
    j = stats.join(teams.hint("shuffle_hash"), stats["match_map_id"] == teams["_mm_id"], "left")
    team = F.col("team_id")
    formula = X.fantasy_score("eliminations", "deaths", "damage_dealt", "healing_done")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in COUNTERS])
    any_negative = reduce(lambda a, b: a | b, [F.col(c) < 0 for c in COUNTERS])
    cached = F.col("cached_fantasy_score")
    reason = (F.when(F.col("_mm_id").isNull(), "orphan_map")
              .when(F.col("person_id").isNull(), "null_person")
              .when(team.isNull(), "null_team")
              .when(~F.coalesce((team == F.col("team1_id")) | (team == F.col("team2_id")),
                                F.lit(False)), "team_not_in_match")
              .when(any_null, "null_counter")
              .when(any_negative, "negative_counter")
              .when(cached.isNull() | (cached != formula), "score_mismatch"))
    return j.select(*stats.columns, reason.alias("reason"))


def judge_stat_rows(sources: Sources, many: int = 10_000) -> DataFrame:
    """Every raw stat row with the first rule it fails (NULL when clean).

    Rules, first failure wins: orphan_map, null_person, null_team,
    team_not_in_match, null_counter, negative_counter, score_mismatch, and
    repeated_row for the second and later copies of a row identical in every
    column.  Identical rows are judged once as a group and expanded where they
    are; only rows with more than ``many`` copies are spread over tasks for that.
    """
    stats = collapse_copies(sources["player_map_stats"])
    copies = F.col(COPIES)
    few = _first_failures(stats.where(copies <= many), sources).withColumn(
        COPY, F.explode(F.sequence(F.lit(0).cast("long"), copies - 1))).drop(COPIES)
    # Fresh column names let Spark see that both parts read the same shuffled rows.
    rows = few.toDF(*few.columns).unionByName(
        expand_copies(_first_failures(stats.where(copies > many), sources)))
    repeated = F.when(F.col(COPY) > 0, "repeated_row")
    return rows.withColumn("reason", F.coalesce("reason", repeated)).drop(COPY)


def quarantine_stat_rows(spark: SparkSession, source_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Split raw stat rows into a clean table and a quarantine table (with the
    first failed rule); return each row's verdict as read back from them.

    Both tables come from one pass over the stats: a single write partitioned
    by verdict, so ``<output_dir>/verdict=clean`` is the clean table and
    ``<output_dir>/verdict=quarantined`` the quarantine table.  Every input
    row lands in exactly one of them.
    """
    out = (output_dir or fresh_dir(spark, "quarantine")).rstrip("/")
    rows = judge_stat_rows(Sources.files(spark, source_dir))
    verdict = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    rows.withColumn("verdict", verdict).write.mode("overwrite").partitionBy("verdict").parquet(out)
    stored = spark.read.parquet(out)
    return stored.select(F.col("id").alias("stat_id"),
                         (F.col("verdict") == "quarantined").alias("quarantined"), "reason")


def quarantine_tables(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """(clean table, quarantine table) written by ``quarantine_stat_rows``."""
    out = output_dir.rstrip("/")
    clean = spark.read.parquet(f"{out}/verdict=clean").drop("reason")
    return clean, spark.read.parquet(f"{out}/verdict=quarantined")


QUARANTINE_STAT_ROWS_SQL = f"""
WITH j AS (
  SELECT s.*, mm.id AS mm_id, m.team1_id, m.team2_id,
         row_number() OVER (PARTITION BY s.id, s.match_map_id, s.person_id, s.team_id, s.role,
           s.eliminations, s.assists, s.deaths, s.damage_dealt, s.healing_done,
           s.damage_mitigated, s.cached_fantasy_score, s.match_start_date) AS copy_no
  FROM player_map_stats s LEFT JOIN match_map mm ON mm.id = s.match_map_id
  LEFT JOIN matches m ON m.id = mm.match_id),
r AS (
  SELECT id AS stat_id, CASE
    WHEN mm_id IS NULL THEN 'orphan_map'
    WHEN person_id IS NULL THEN 'null_person'
    WHEN team_id IS NULL THEN 'null_team'
    WHEN NOT coalesce(team_id = team1_id OR team_id = team2_id, false) THEN 'team_not_in_match'
    WHEN eliminations IS NULL OR assists IS NULL OR deaths IS NULL OR damage_dealt IS NULL
      OR healing_done IS NULL OR damage_mitigated IS NULL THEN 'null_counter'
    WHEN eliminations < 0 OR assists < 0 OR deaths < 0 OR damage_dealt < 0 OR healing_done < 0
      OR damage_mitigated < 0 THEN 'negative_counter'
    WHEN cached_fantasy_score IS NULL OR cached_fantasy_score <>
      floor(eliminations / 3.0) - deaths + floor((damage_dealt + healing_done) / 1000.0) * 0.5
      THEN 'score_mismatch'
    WHEN copy_no > 1 THEN 'repeated_row' END AS reason
  FROM j)
SELECT stat_id, reason IS NOT NULL AS quarantined, reason FROM r"""
