"""Live form board: each player's mean over the last maps beside the overall mean.

Stat rows arrive in any order, so the last maps cannot be told from the last rows:
each player's state keeps totals and the latest ``n`` rows in map order, and a row
that arrives late takes its place among them or falls behind.  State stays at ``n``
rows however long the stream runs, and nothing is dropped for lateness.

One account may hold a large share of all rows.  Rows are therefore dealt into a
few parts per player, each with its own state; the last maps of a player are among
the last maps of the parts, which are merged when the board is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.expressions import safe_ratio
from ..operators.sequence import top_n
from ..operators.solvers import keep_last
from ..plans.reference_sql import with_fact
from ..session import fresh_dir
from ..sources.readers import Sources
from .ingest import kept_rows, latest_versions, read_stream, run_stream, versioned_sink

PARTS = 4
NO_START = -(1 << 63)
STATE = ("maps long, scored long, total double, start array<long>, match_id array<long>, "
         "match_map_id array<long>, stat_id array<long>, score array<double>")
VERSION = f"fk_player long, part int, {STATE}"


def update_board(spark: SparkSession, stats_path: str, sources: Sources, output_dir: str,
                 n: int = 5, max_files_per_trigger: int | None = None) -> None:
    """Process every stat file not yet seen; each batch writes the players it
    changed.  The board belongs to its ``n``: use another folder for another one."""
    rows = kept_rows(read_stream(spark, stats_path, "player_map_stats", max_files_per_trigger),
                     sources)
    parts = rows.select(
        F.col("person_id").alias("fk_player"),
        F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int").alias("part"),
        F.coalesce(F.unix_micros("match_start"), F.lit(NO_START)).alias("start"),
        "match_id", "match_map_id", F.col("id").alias("stat_id"),
        F.col("cached_fantasy_score").cast("double").alias("fantasy_score"))
    boards = parts.groupBy("fk_player", "part").applyInPandasWithState(
        keep_last(n), VERSION, STATE, "update", "NoTimeout")
    run_stream(boards.writeStream.outputMode("update")
               .foreachBatch(versioned_sink(f"{output_dir}/updates")), f"{output_dir}/checkpoint")


def read_board(spark: SparkSession, output_dir: str, n: int = 5) -> DataFrame:
    """The board as of the last batch."""
    latest = latest_versions(spark, f"{output_dir}/updates", ["fk_player", "part"],
                             StructType.fromDDL(VERSION))
    totals = latest.groupBy("fk_player").agg(
        F.sum("maps").alias("maps"), safe_ratio(F.sum("total"), F.sum("scored")).alias(
            "overall_score"))
    order = ["start", "match_id", "match_map_id", "stat_id"]
    rows = latest.select("fk_player", F.inline(F.arrays_zip(*order, "score")))
    last = top_n(rows, ["fk_player"], [F.col(c).desc() for c in order], n)
    recent = last.groupBy("fk_player").agg(
        F.avg(F.when(~F.isnan("score"), F.col("score"))).alias("recent_score"),
        F.max(F.when((F.col("_rank") == 1) & (F.col("start") != NO_START),
                     F.timestamp_micros("start"))).alias("last_start"))
    return totals.join(recent, "fk_player").select(
        "fk_player", "maps", "overall_score", "recent_score", "last_start")


def stream_form_board(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      n: int = 5, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each player's mean score over the last ``n`` maps and over all maps, kept up
    to date as stat rows arrive.  Reusing ``output_dir`` resumes the stream."""
    out = (output_dir or fresh_dir(spark, "form-board")).rstrip("/")
    update_board(spark, f"{source_dir}/player_map_stats.parquet", Sources.files(spark, source_dir),
                 out, n, max_files_per_trigger)
    return read_board(spark, out, n)


STREAM_FORM_BOARD_SQL = with_fact("""
, r AS (SELECT *, row_number() OVER (PARTITION BY fk_player ORDER BY match_start DESC NULLS LAST,
          match_id DESC, match_map_id DESC, stat_id DESC) AS rn FROM fact_ext)
SELECT fk_player, count(*) AS maps, avg(fantasy_score) AS overall_score,
       avg(fantasy_score) FILTER (WHERE rn <= 5) AS recent_score,
       max(CASE WHEN rn = 1 THEN match_start END) AS last_start
FROM r GROUP BY fk_player""")
