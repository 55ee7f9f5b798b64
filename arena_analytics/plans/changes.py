"""What an incremental refresh would change in a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.difference import row_changes
from ..sources.schemas import FACT_COLUMNS
from .fact import FactBuild, FactOptions
from .warehouse import read_output

WEEK = ("stage_id", "week_number")
OTHER_COLUMNS = [c for c in FACT_COLUMNS if c != "fk_time"]


def stored_rows(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """A stored fact with each week id replaced by the phase and week it stands
    for: another build may number its weeks otherwise."""
    weeks = dim_time.select(F.col("id").alias("fk_time"), *WEEK)
    return fact.join(weeks, "fk_time", "left").select(*OTHER_COLUMNS, *WEEK)


def current_rows(build: FactBuild) -> DataFrame:
    """The rows a build would store, in the same form."""
    in_week = F.col("week_number").isNotNull()
    return build.kept_rows.select(*OTHER_COLUMNS, *[F.when(in_week, F.col(c)).alias(c)
                                                    for c in WEEK])


def changes_by_tournament(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows kept, added and removed per tournament, which is listed under its new
    region if it moved."""
    in_new = F.col("kept") + F.col("added") > 0
    return row_changes(old, new).groupBy("tournament_id").agg(
        F.coalesce(F.max(F.when(in_new, F.col("region"))), F.max("region")).alias("region"),
        *[F.sum(c).alias(c) for c in ("kept", "added", "removed")])


def warehouse_changes(spark: SparkSession, source_dir: str, warehouse_dir: str) -> DataFrame:
    """Per tournament, the fact rows that ``recurring_ingest`` would leave, add and
    remove.  Nothing is written; a tournament with nothing added or removed needs
    no refresh."""
    stored = stored_rows(read_output(spark, warehouse_dir, "fact_player_map_stats"),
                         read_output(spark, warehouse_dir, "dim_time"))
    return changes_by_tournament(stored, current_rows(
        FactBuild.files(spark, source_dir, FactOptions(complete_only=True))))
