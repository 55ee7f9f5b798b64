"""The six dimensions and the week key of the fact."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..sources.schemas import OUTPUT_SCHEMAS
from .sequence import positions


def dim_region(spark: SparkSession, region_ids: Mapping[str, int] = X.REGION_IDS) -> DataFrame:
    """The constant region dimension; it does not follow the region option."""
    rows = [(int(rid), name) for name, rid in region_ids.items()]
    return spark.createDataFrame(rows, OUTPUT_SCHEMAS["dim_region"])


def dim_player(person: DataFrame) -> DataFrame:
    """Persons whose job is exactly 'player'; the alias is kept unchanged."""
    return (person.where(F.col("job") == F.lit("player"))
            .select("id", F.col("alias").alias("player_name")))


def dim_team(team: DataFrame) -> DataFrame:
    return team.select("id", F.col("name").alias("team_name"))


def dim_gamemap(game_map: DataFrame) -> DataFrame:
    return game_map.select("id", F.col("name").alias("map_name"), F.col("mode").alias("map_type"))


def dim_hero(game_hero: DataFrame) -> DataFrame:
    return game_hero.select("id", F.col("name").alias("hero_name"),
                            F.col("game_role").alias("role"))


def phase_weeks(filtered: DataFrame, region_ids: Mapping[str, int] = X.REGION_IDS) -> DataFrame:
    """Distinct (phase, week) pairs of the filtered rows that have a week.

    The distinct is computed with map-side partial aggregation, so each task
    ships only the few distinct weeks it saw.
    """
    return (filtered.where(F.col("week_number").isNotNull())
            .select(F.col("tournament_phase_id").alias("stage_id"),
                    F.col("phase_name").alias("stage_name"),
                    F.col("phase_type").alias("stage_type"),
                    "tournament_id", "region", "week_number")
            .distinct()
            .withColumn("fk_region", X.region_key("region", region_ids))
            .drop("region"))


# Phases per numbering block: weeks are numbered within ranges of phase ids,
# and block offsets are carried from one summary row per block.
PHASES_PER_BLOCK = 1000


def number_weeks(weeks: DataFrame, start: int = 0) -> DataFrame:
    """Add ``id``: start + 1, start + 2, ... in order of stage_id, then
    week_number, without gaps.

    No task sorts all weeks: the order is cut into ranges of phase ids, each
    range is numbered on its own and offset by the sizes of the ranges
    before it.
    """
    block = [F.coalesce(F.floor(F.col("stage_id") / PHASES_PER_BLOCK), F.lit(-1)).cast("long")]
    numbered = positions(weeks, [], ["stage_id", "week_number"], block, position="_pos")
    return numbered.withColumn("id", (F.lit(int(start)) + F.col("_pos")).cast("long")).drop(
        "_pos")


def dim_time(filtered: DataFrame, region_ids: Mapping[str, int] = X.REGION_IDS) -> DataFrame:
    """Week dimension: ids 1..n without gaps by phase id, then week."""
    return numbered_dim_time(phase_weeks(filtered, region_ids))


def numbered_dim_time(weeks: DataFrame) -> DataFrame:
    """Week dimension of distinct (phase, week) pairs."""
    return number_weeks(weeks).select(
        "id", "week_number", "stage_id", "stage_name", "stage_type", "tournament_id",
        "fk_region")


def phase_week_ids(dim_time_df: DataFrame) -> DataFrame:
    """The ids of each phase's weeks as a map from week number (``week_ids``), keyed
    by ``tournament_phase_id``.  A phase has a few dozen weeks."""
    return dim_time_df.groupBy(F.col("stage_id").alias("tournament_phase_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("week_number", "id"))).alias("week_ids"))


def attach_time_key(kept: DataFrame, dim_time_df: DataFrame) -> DataFrame:
    """Add fk_time by (phase, week); rows without a week get NULL."""
    keys = dim_time_df.select(F.col("id").alias("fk_time"), "stage_id", "week_number")
    return kept.join(keys, ["stage_id", "week_number"], "left")
