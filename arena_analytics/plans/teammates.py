"""Players of one team: how they score together, and when they were together.

Rows with a NULL team belong to no team.  The placeholder account counts as any
other player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import safe_ratio
from ..operators.intervals import overlaps
from ..session import materialize
from .fact import FactBuild
from .reference_sql import with_fact
from .teams import SPELLS_CTE, team_history


def effects(fact: DataFrame) -> DataFrame:
    """Each player's rows for a team on maps with a teammate, and on the others.

    A player's repeated rows on a map are first added up to one row, so a
    teammate's repeats cannot multiply them and an account that stands for many
    people is one partner per map and team.  Maps without the teammate are never
    looked for: they are the player's totals for the team less the shared ones."""
    on_map = materialize(
        fact.where(F.col("fk_team").isNotNull() & F.col("match_map_id").isNotNull())
        .groupBy("match_map_id", "fk_team", "fk_player").agg(
            F.count(F.lit(1)).alias("maps"), F.count("fantasy_score").alias("scored"),
            F.sum("fantasy_score").alias("score")))
    sums = lambda suffix: [F.sum(c).alias(f"{c}{suffix}") for c in ("maps", "scored", "score")]
    mates = on_map.select("match_map_id", "fk_team", F.col("fk_player").alias("fk_teammate"))
    shared = on_map.join(mates, ["match_map_id", "fk_team"]).where("fk_player != fk_teammate")
    together = shared.groupBy("fk_player", "fk_team", "fk_teammate").agg(*sums("_with"))
    overall = on_map.groupBy("fk_player", "fk_team").agg(*sums("_all"))
    none = F.lit(0.0)
    return together.join(overall, ["fk_player", "fk_team"]).select(
        "fk_player", "fk_team", "fk_teammate", F.col("maps_with"),
        (F.col("maps_all") - F.col("maps_with")).alias("maps_without"),
        safe_ratio("score_with", "scored_with").alias("score_with"),
        safe_ratio(F.col("score_all") - F.coalesce("score_with", none),
                   F.col("scored_all") - F.col("scored_with")).alias("score_without"))


def teammate_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's mean score on maps with a given teammate, against the
    player's other maps for the same team."""
    return effects(FactBuild.files(spark, source_dir).kept_rows)


TEAMMATE_EFFECT_SQL = with_fact("""
, t AS (SELECT * FROM fact_ext WHERE fk_team IS NOT NULL),
mates AS (SELECT DISTINCT match_map_id, fk_team, fk_player AS fk_teammate FROM t),
pairs AS (SELECT DISTINCT t.fk_player, t.fk_team, m.fk_teammate
          FROM t JOIN mates m USING (match_map_id, fk_team) WHERE t.fk_player <> m.fk_teammate)
SELECT p.fk_player, p.fk_team, p.fk_teammate,
       count(*) FILTER (WHERE m.fk_teammate IS NOT NULL) AS maps_with,
       count(*) FILTER (WHERE m.fk_teammate IS NULL) AS maps_without,
       avg(t.fantasy_score) FILTER (WHERE m.fk_teammate IS NOT NULL) AS score_with,
       avg(t.fantasy_score) FILTER (WHERE m.fk_teammate IS NULL) AS score_without
FROM pairs p JOIN t ON t.fk_player = p.fk_player AND t.fk_team = p.fk_team
LEFT JOIN mates m ON m.match_map_id = t.match_map_id AND m.fk_team = t.fk_team
                 AND m.fk_teammate = p.fk_teammate
GROUP BY 1, 2, 3""")


def shared_periods(history: DataFrame) -> DataFrame:
    """Overlaps of the spells that different players had with one team."""
    spells = history.select("fk_team", "fk_player", "spell", "first_start", "last_start")
    met = overlaps(spells, ["fk_team"], "first_start", "last_start", ["fk_player", "spell"]).where(
        F.col("earlier.fk_player") != F.col("later.fk_player"))
    first = F.col("earlier.fk_player") < F.col("later.fk_player")
    a, b = (F.when(x, F.col("earlier")).otherwise(F.col("later")) for x in (first, ~first))
    return met.select(
        a["fk_player"].alias("player_a"), a["spell"].alias("spell_a"),
        b["fk_player"].alias("player_b"), b["spell"].alias("spell_b"),
        F.col("later.fk_team").alias("fk_team"), F.col("later.first_start").alias("together_from"),
        F.least("earlier.last_start", "later.last_start").alias("together_to"))


def teammate_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every period in which two players belonged to one team at the same time,
    whether or not they shared a map."""
    return shared_periods(materialize(team_history(spark, source_dir)))


TEAMMATE_PERIODS_SQL = with_fact(SPELLS_CTE + """
SELECT a.fk_player AS player_a, a.spell AS spell_a, b.fk_player AS player_b, b.spell AS spell_b,
       a.fk_team, greatest(a.first_start, b.first_start) AS together_from,
       least(a.last_start, b.last_start) AS together_to
FROM spells a JOIN spells b ON b.fk_team = a.fk_team AND b.fk_player > a.fk_player
 AND b.first_start <= a.last_start AND a.first_start <= b.last_start""")
