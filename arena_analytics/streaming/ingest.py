"""Structured Streaming: appending stat rows to the fact as they arrive,
running weekly player totals, and running team standings.

Each job reads its large table as a file stream and its parent tables as
static DataFrames (stream-static joins), keeps its progress in a checkpoint
folder, and stops once everything available has been processed
(``availableNow``).  Rerunning with the same checkpoint resumes where the
last run stopped: no input row is lost or read twice.

No watermark is set: late rows (earlier dates arriving after later ones) are
never dropped, and aggregation state is kept per key for the life of the
query.  Running totals are written per micro-batch as the rows each batch
changed (update mode), tagged with the batch id; a batch that is replayed
after a failure overwrites its own folder, so the sink is exactly-once, and
the current table is the latest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import expressions as X
from ..operators import enrich, filters
from ..plans.reference_sql import ENRICHED_CTES
from ..plans.scope import scoped_matches
from ..session import fresh_dir
from ..sources.readers import Sources, conform
from ..sources.schemas import SOURCE_SCHEMAS

STREAM_FACT_COLUMNS = (
    "stat_id", "match_map_id", "fk_player", "fk_team", "fk_opponent", "fk_map", "fk_region",
    "fk_team_ban", "fk_opponent_ban", "role", "match_id", "stage_id", "week_number",
    "fantasy_score", "map_win", "match_win", "region", "tournament_id",
)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream of one source table with its declared schema.

    ``path`` is a folder that new files arrive in, or a single stored file
    (streamed as its folder filtered to that file name).
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_folder(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return conform(reader.parquet(path), SOURCE_SCHEMAS[table], table)


def kept_rows(stats: DataFrame, sources: Sources) -> DataFrame:
    """Stat rows (a stream or a table) enriched and filtered like the fact under
    default options."""
    maps = enrich.map_records(sources["match_map"], sources["matches"],
                              sources["tournament_phase"], sources["tournament"])
    return filters.apply_filters(enrich.enrich_stats(stats, maps), filters.fact_filters())


def kept_stat_rows(stats: DataFrame, sources: Sources) -> DataFrame:
    """The kept rows with the streamed fact's columns: stage_id and week_number
    take the place of fk_time."""
    return kept_rows(stats, sources).select(
        F.col("id").alias("stat_id"), "match_map_id", F.col("person_id").alias("fk_player"),
        F.col("team_id").alias("fk_team"), "fk_opponent", F.col("map_id").alias("fk_map"),
        "fk_region", "fk_team_ban", "fk_opponent_ban", "role", "match_id",
        F.col("tournament_phase_id").alias("stage_id"), "week_number",
        F.col("cached_fantasy_score").alias("fantasy_score"), "map_win", "match_win", "region",
        "tournament_id")


def run_stream(query_writer, checkpoint: str, available_now: bool = True):
    """Start a stream on its checkpoint and wait until it has processed what is
    there."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def append_fact_stream(spark: SparkSession, stats_path: str, sources: Sources, sink: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process every stat file not yet seen: enrich, filter and append to a
    Parquet table partitioned by region, then tournament_id.

    One sink belongs to one checkpoint: the sink's commit log numbers its
    batches, and a rerun with the same checkpoint resumes after the last
    committed one.  A batch's rows are dealt by tournament before they are written:
    otherwise every task would add a file to nearly every tournament's folder."""
    stream = read_stream(spark, stats_path, "player_map_stats", max_files_per_trigger)
    rows = kept_stat_rows(stream, sources).repartition("region", "tournament_id")
    run_stream(rows.writeStream.format("parquet").outputMode("append")
         .partitionBy("region", "tournament_id").option("path", sink), checkpoint)


def stream_fact_schema() -> T.StructType:
    types = {"stat_id": T.LongType(), "match_map_id": T.LongType(), "role": T.StringType(),
             "fantasy_score": T.DoubleType(), "map_win": T.BooleanType(),
             "match_win": T.BooleanType(), "region": T.StringType()}
    return T.StructType([T.StructField(c, types.get(c, T.LongType()), True)
                         for c in STREAM_FACT_COLUMNS])


def read_fact_stream_table(spark: SparkSession, sink: str) -> DataFrame:
    """The appended fact table as committed by the stream's sink log."""
    return spark.read.schema(stream_fact_schema()).parquet(sink).select(*STREAM_FACT_COLUMNS)


def stream_fact_append(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ingest of player_map_stats into a partitioned fact table.

    ``output_dir`` holds the table (``fact``) and its checkpoint; reusing it
    resumes the stream.  Returns the table's rows."""
    out = (output_dir or fresh_dir(spark, "stream-fact")).rstrip("/")
    append_fact_stream(spark, f"{source_dir}/player_map_stats.parquet",
                       Sources.files(spark, source_dir), f"{out}/fact", f"{out}/checkpoint",
                       max_files_per_trigger)
    return read_fact_stream_table(spark, f"{out}/fact")


def versioned_sink(path: str):
    """foreachBatch writer: each batch's updated rows go to their own
    ``batch=<id>`` folder, overwritten if the batch is replayed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def latest_versions(spark: SparkSession, path: str, keys: list[str],
                    schema: T.StructType) -> DataFrame:
    """Current value of every key of a versioned sink: its row from the
    highest batch id."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType(), True)])
    updates = spark.read.schema(full).parquet(path)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


WEEK_SCORE_SCHEMA = T.StructType([
    T.StructField("fk_player", T.LongType()), T.StructField("stage_id", T.LongType()),
    T.StructField("week_number", T.LongType()), T.StructField("maps", T.LongType()),
    T.StructField("fantasy_score", T.DoubleType())])


def player_week_totals(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("week_number").isNotNull())
            .groupBy("fk_player", "stage_id", "week_number")
            .agg(F.count(F.lit(1)).alias("maps"), F.sum("fantasy_score").alias("fantasy_score")))


def stream_player_week_scores(spark: SparkSession, source_dir: str,
                              output_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running fantasy total per player and phase week, updated per batch."""
    out = (output_dir or fresh_dir(spark, "stream-week-scores")).rstrip("/")
    stream = read_stream(spark, f"{source_dir}/player_map_stats.parquet", "player_map_stats",
                         max_files_per_trigger)
    totals = player_week_totals(kept_stat_rows(stream, Sources.files(spark, source_dir)))
    run_stream(totals.writeStream.outputMode("update")
         .foreachBatch(versioned_sink(f"{out}/updates")), f"{out}/checkpoint")
    return latest_versions(spark, f"{out}/updates", ["fk_player", "stage_id", "week_number"],
                           WEEK_SCORE_SCHEMA)


STANDINGS_SCHEMA = T.StructType([
    T.StructField("tournament_id", T.LongType()), T.StructField("team_id", T.LongType()),
    T.StructField("maps_played", T.LongType()), T.StructField("maps_won", T.LongType()),
    T.StructField("maps_lost", T.LongType())])


def standings(maps: DataFrame, sources: Sources) -> DataFrame:
    """Maps played, won and lost per (tournament, team) for in-scope maps."""
    m = scoped_matches(sources, X.DEFAULT_REGIONS, X.PHASE_TYPES).select(
        "match_id", "tournament_id", "team1_id", "team2_id")
    j = maps.select("match_id", "winning_team_id").join(m, "match_id")
    sides = F.array(F.struct(F.col("team1_id").alias("team_id"), F.col("team2_id").alias("other")),
                    F.struct(F.col("team2_id").alias("team_id"), F.col("team1_id").alias("other")))
    w = F.col("winning_team_id")
    return (j.select("tournament_id", w, F.inline(sides)).where(F.col("team_id").isNotNull())
            .groupBy("tournament_id", "team_id").agg(
                F.count(F.lit(1)).alias("maps_played"),
                F.count_if(w == F.col("team_id")).alias("maps_won"),
                F.count_if(w == F.col("other")).alias("maps_lost")))


def stream_team_standings(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running standings per in-scope tournament and team as maps arrive."""
    out = (output_dir or fresh_dir(spark, "stream-standings")).rstrip("/")
    stream = read_stream(spark, f"{source_dir}/match_map.parquet", "match_map",
                         max_files_per_trigger)
    table = standings(stream, Sources.files(spark, source_dir))
    run_stream(table.writeStream.outputMode("update")
         .foreachBatch(versioned_sink(f"{out}/updates")), f"{out}/checkpoint")
    return latest_versions(spark, f"{out}/updates", ["tournament_id", "team_id"],
                           STANDINGS_SCHEMA)


# Batch statements of what each stream's final table holds, in DuckDB SQL.
_KEPT = """
kept AS (SELECT * FROM enriched WHERE region IN ('NA', 'EMEA', 'korea')
         AND phase_type IN ('regular_season', 'bracket') AND person_id IS NOT NULL)"""

STREAM_FACT_APPEND_SQL = f"""WITH {ENRICHED_CTES},{_KEPT}
SELECT stat_id, match_map_id, person_id AS fk_player, team_id AS fk_team, fk_opponent,
       map_id AS fk_map, fk_region, fk_team_ban, fk_opponent_ban, role, match_id,
       tournament_phase_id AS stage_id, week_number, cached_fantasy_score AS fantasy_score,
       map_win, match_win, region, tournament_id
FROM kept"""

STREAM_PLAYER_WEEK_SCORES_SQL = f"""WITH {ENRICHED_CTES},{_KEPT}
SELECT person_id AS fk_player, tournament_phase_id AS stage_id, week_number, count(*) AS maps,
       sum(cached_fantasy_score) AS fantasy_score
FROM kept WHERE week_number IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_TEAM_STANDINGS_SQL = """
WITH smm AS (
  SELECT mm.winning_team_id AS w, tp.tournament_id, m.team1_id, m.team2_id
  FROM match_map mm JOIN matches m ON m.id = mm.match_id
  JOIN tournament_phase tp ON tp.id = m.tournament_phase_id
  JOIN tournament t ON t.id = tp.tournament_id
  WHERE t.region IN ('NA', 'EMEA', 'korea') AND tp.type IN ('regular_season', 'bracket')),
s AS (SELECT tournament_id, w, team1_id AS team_id, team2_id AS other FROM smm
      UNION ALL SELECT tournament_id, w, team2_id, team1_id FROM smm)
SELECT tournament_id, team_id, count(*) AS maps_played,
       count(*) FILTER (WHERE w = team_id) AS maps_won,
       count(*) FILTER (WHERE w = other) AS maps_lost
FROM s WHERE team_id IS NOT NULL GROUP BY 1, 2"""
