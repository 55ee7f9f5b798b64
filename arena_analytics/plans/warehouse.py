"""Warehouse jobs: the fact, the dimensions, their audits, full and
incremental builds, dry runs and source staging.

Every job takes ``(spark, source_dir, ...)``: ``source_dir`` holds the source
tables as ``<table>.parquet``.  Output folders default to fresh folders under
the session's shared working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import dimensions as D
from ..operators import enrich, filters
from ..session import apply_job_settings, fresh_dir
from ..sources.readers import Sources, read_files
from ..sources.schemas import FACT_COLUMNS, OUTPUT_SCHEMAS, OUTPUT_TABLES, WAREHOUSE_SOURCES
from .fact import FactBuild, FactOptions
from .reference_sql import FACT_SELECT, with_enriched, with_fact


def _options(regions, complete_only) -> FactOptions:
    return FactOptions(regions=tuple(X.DEFAULT_REGIONS if regions is None else regions),
                       complete_only=complete_only)


# --------------------------------------------------------------------------
# Fact, enriched rows and dimensions

def enriched_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stat row, none dropped, with parent attributes and derived keys."""
    return enrich.enriched_view(FactBuild.files(spark, source_dir).enriched)


ENRICHED_STATS_SQL = with_enriched("""
SELECT stat_id, match_map_id, match_id, map_id, tournament_phase_id, phase_type, tournament_id,
       region, person_id, team_id, complete, match_start, week_number, fk_opponent, fk_team_ban,
       fk_opponent_ban, map_win, match_win, fk_region, cached_fantasy_score
FROM enriched""")


def fact_player_map_stats(spark: SparkSession, source_dir: str,
                          regions: Sequence[str] | None = None,
                          complete_only: bool = False) -> DataFrame:
    """The warehouse fact: one row per kept stat row."""
    return FactBuild.files(spark, source_dir, _options(regions, complete_only)).fact


FACT_PLAYER_MAP_STATS_SQL = with_fact(f"SELECT {FACT_SELECT} FROM fact_ext")


def dim_time(spark: SparkSession, source_dir: str, regions: Sequence[str] | None = None,
             complete_only: bool = False) -> DataFrame:
    """Week dimension of the filtered fact."""
    return FactBuild.files(spark, source_dir, _options(regions, complete_only)).dim_time


DIM_TIME_SQL = with_fact("SELECT * FROM dim_time")


def dim_region(spark: SparkSession, source_dir: str | None = None) -> DataFrame:
    """The constant region dimension (NA 1, EMEA 2, korea 3)."""
    return D.dim_region(spark)


def dim_player(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dim_player(read_files(spark, f"{source_dir}/person.parquet", "person"))


DIM_PLAYER_SQL = "SELECT id, alias AS player_name FROM person WHERE job = 'player'"


def dim_team(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dim_team(read_files(spark, f"{source_dir}/team.parquet", "team"))


DIM_TEAM_SQL = "SELECT id, name AS team_name FROM team"


def dim_gamemap(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dim_gamemap(read_files(spark, f"{source_dir}/game_map.parquet", "game_map"))


DIM_GAMEMAP_SQL = "SELECT id, name AS map_name, mode AS map_type FROM game_map"


def dim_hero(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dim_hero(read_files(spark, f"{source_dir}/game_hero.parquet", "game_hero"))


DIM_HERO_SQL = "SELECT id, name AS hero_name, game_role AS role FROM game_hero"


def dimensions(sources: Sources, build: FactBuild, numbered: bool = True,
               ) -> dict[str, DataFrame]:
    """The six dimension DataFrames of a build, by table name.  Numbering the
    weeks stores them in the working folder; counts can do without."""
    spark = build.enriched.sparkSession
    return {
        "dim_region": D.dim_region(spark, build.options.region_ids),
        "dim_player": D.dim_player(sources["person"]),
        "dim_team": D.dim_team(sources["team"]),
        "dim_gamemap": D.dim_gamemap(sources["game_map"]),
        "dim_hero": D.dim_hero(sources["game_hero"]),
        "dim_time": build.dim_time if numbered else build.weeks,
    }


# --------------------------------------------------------------------------
# Audits

def filter_audit(spark: SparkSession, source_dir: str, regions: Sequence[str] | None = None,
                 complete_only: bool = False) -> DataFrame:
    """Stat rows each fact filter drops, each under the first filter it fails."""
    build = FactBuild.files(spark, source_dir, _options(regions, complete_only))
    return filters.filter_audit(build.enriched, build.options.steps())


FILTER_AUDIT_SQL = with_enriched("""
, reasons AS (
  SELECT CASE WHEN NOT coalesce(region IN ('NA', 'EMEA', 'korea'), false) THEN 'region'
              WHEN NOT coalesce(phase_type IN ('regular_season', 'bracket'), false)
                THEN 'phase_type'
              WHEN person_id IS NULL THEN 'person' END AS reason
  FROM enriched)
SELECT r.reason, CAST(count(x.reason) AS BIGINT) AS dropped
FROM (VALUES ('region'), ('phase_type'), ('person')) r(reason)
LEFT JOIN reasons x ON x.reason = r.reason
GROUP BY r.reason""")


def dimension_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """persons_not_player and fact_rows_null_week, as (metric, value)."""
    build = FactBuild.files(spark, source_dir)
    persons = build.sources["person"].agg(
        F.count_if(~F.coalesce(F.col("job") == F.lit("player"), F.lit(False))).alias("value")
    ).select(F.lit("persons_not_player").alias("metric"), F.col("value").cast("long"))
    null_week = build.kept_rows.agg(
        F.count_if(F.col("week_number").isNull()).alias("value")
    ).select(F.lit("fact_rows_null_week").alias("metric"), F.col("value").cast("long"))
    return persons.unionByName(null_week)


DIMENSION_AUDIT_SQL = with_fact("""
SELECT 'persons_not_player' AS metric,
       CAST(count(*) FILTER (WHERE job IS DISTINCT FROM 'player') AS BIGINT) AS value
FROM person
UNION ALL
SELECT 'fact_rows_null_week', CAST(count(*) FILTER (WHERE week_number IS NULL) AS BIGINT)
FROM fact_ext""")


def _count_rows(df: DataFrame, **labels: str) -> DataFrame:
    cols = [F.lit(v).alias(k) for k, v in labels.items()]
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(*cols, "rows")


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each source table and of each table a default build writes.

    All sixteen counts run as one query; each count reads no columns beyond
    what its table needs.
    """
    sources = Sources.files(spark, source_dir)
    build = FactBuild(sources)
    parts = [_count_rows(sources[name], layer="source", table_name=name)
             for name in WAREHOUSE_SOURCES]
    outputs = dimensions(sources, build, numbered=False)
    outputs["fact_player_map_stats"] = build.kept_rows
    parts += [_count_rows(outputs[name], layer="output", table_name=name)
              for name in OUTPUT_TABLES]
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------
# Full build, dry run, incremental refresh, staging

def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` whole (static overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_output(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """A written warehouse table, read with its declared schema (the fact's
    partition columns come back from the folder names as declared)."""
    schema = OUTPUT_SCHEMAS[table]
    df = spark.read.schema(schema).parquet(f"{warehouse_dir}/{table}")
    return df.select(*schema.fieldNames())


def rebalanced_fact(fact: DataFrame) -> DataFrame:
    """The fact ready for a write partitioned by region, then tournament_id."""
    # Rebalance on the partition columns: each task writes few partition
    # folders, and adaptive execution splits a partition that holds a large
    # tournament instead of sending it to one task.
    return fact.hint("rebalance", "region", "tournament_id")


def write_warehouse(sources: Sources, output_dir: str,
                    options: FactOptions | None = None) -> dict[str, str]:
    """Write the six dimensions and the partitioned fact; return their paths.

    ``dim_time`` is written first and read back, so the fact's ``fk_time``
    comes from exactly the ids that were stored.  Each table is replaced
    whole (static overwrite), so no stale partition survives a refresh with
    fewer regions, and a rerun after a failed run gives the same tables.
    """
    build = FactBuild(sources, options)
    spark = build.enriched.sparkSession
    out = output_dir.rstrip("/")
    paths = {}
    for name, df in dimensions(sources, build).items():
        write_table(df, f"{out}/{name}")
        paths[name] = f"{out}/{name}"
    build.use_dim_time(read_output(spark, out, "dim_time"))
    write_table(rebalanced_fact(build.fact), f"{out}/fact_player_map_stats",
                 ("region", "tournament_id"))
    paths["fact_player_map_stats"] = f"{out}/fact_player_map_stats"
    return paths


def build_warehouse(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                    regions: Sequence[str] | None = None,
                    complete_only: bool = False) -> DataFrame:
    """Full refresh: read the nine sources, write six dimensions and the fact
    partitioned by region then tournament_id, and return (table_name, rows)
    counted from the written tables."""
    apply_job_settings(spark)  # ANSI casts: a bad value fails the build
    out = output_dir or fresh_dir(spark, "warehouse")
    write_warehouse(Sources.files(spark, source_dir), out, _options(regions, complete_only))
    return reduce(DataFrame.unionByName, [
        _count_rows(read_output(spark, out, name), table_name=name) for name in OUTPUT_TABLES])


def warehouse_dry_run(spark: SparkSession, source_dir: str,
                      regions: Sequence[str] | None = None,
                      complete_only: bool = False) -> DataFrame:
    """The whole build without writing: (table_name, rows, partitions), where
    partitions is the fact's distinct (region, tournament_id) count."""
    sources = Sources.files(spark, source_dir)
    build = FactBuild(sources, _options(regions, complete_only))
    parts = [_count_rows(df, table_name=name).withColumn("partitions",
                                                         F.lit(None).cast("long"))
             for name, df in dimensions(sources, build, numbered=False).items()]
    parts.append(build.kept_rows.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(F.struct("region", "tournament_id")).cast("long").alias("partitions"),
    ).select(F.lit("fact_player_map_stats").alias("table_name"), "rows", "partitions"))
    return reduce(DataFrame.unionByName, parts)


def _ids_frame(spark: SparkSession, tournament_ids) -> DataFrame:
    if isinstance(tournament_ids, DataFrame):
        return tournament_ids.select(F.col(tournament_ids.columns[0]).cast("long")
                                     .alias("tournament_id")).distinct()
    return spark.createDataFrame([(int(t),) for t in tournament_ids], "tournament_id long")


def recurring_ingest(spark: SparkSession, source_dir: str, warehouse_dir: str,
                     tournament_ids) -> DataFrame:
    """Rebuild the fact partitions of the given tournaments from complete maps.

    Existing week ids are kept; weeks new to ``dim_time`` get ids from the
    current maximum plus 1, by phase then week.  The new ``dim_time`` is
    written to a staging folder and read back before it replaces the stored
    one.  Fact partitions are replaced with dynamic partition overwrite, so
    other tournaments keep their files; a partition of a given tournament
    that is left without rows is overwritten with nothing.  Returns the
    warehouse's fact rows of those tournaments afterwards (a read of the
    stored table: collect or write it before the next refresh replaces the
    files it lists).
    """
    wh = warehouse_dir.rstrip("/")
    ids = _ids_frame(spark, tournament_ids)
    build = FactBuild.files(spark, source_dir, FactOptions(complete_only=True))
    rows = build.filtered.join(ids, "tournament_id", "left_semi")

    old_weeks = read_output(spark, wh, "dim_time")
    fresh = (D.phase_weeks(rows, build.options.region_ids)
             .join(old_weeks.select("stage_id", "week_number"),
                   ["stage_id", "week_number"], "left_anti"))
    top = old_weeks.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]  # one number
    added = D.number_weeks(fresh, top).select(*OUTPUT_SCHEMAS["dim_time"].fieldNames())
    staging = fresh_dir(spark, "dim-time-staging")
    write_table(old_weeks.unionByName(added), staging)
    weeks = spark.read.schema(OUTPUT_SCHEMAS["dim_time"]).parquet(staging)
    write_table(weeks, f"{wh}/dim_time")
    weeks = read_output(spark, wh, "dim_time")

    new_fact = FactBuild.restricted(build, rows, weeks).fact
    fact_path = f"{wh}/fact_player_map_stats"
    (rebalanced_fact(new_fact).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("region", "tournament_id").parquet(fact_path))
    _clear_emptied_partitions(spark, fact_path, ids, new_fact)
    stored = read_output(spark, wh, "fact_player_map_stats")
    return stored.join(ids, "tournament_id", "left_semi").select(*FACT_COLUMNS)


def _clear_emptied_partitions(spark: SparkSession, fact_path: str, ids: DataFrame,
                              new_fact: DataFrame) -> None:
    """Overwrite, with no rows, each stored partition of the given tournaments
    that the new rows no longer fill (a static partition overwrite through a
    temporary catalog table over the fact folder)."""
    stored = read_output(spark, fact_path.rsplit("/", 1)[0], "fact_player_map_stats")
    emptied = (stored.select("region", "tournament_id").distinct()
               .join(ids, "tournament_id", "left_semi")
               .join(new_fact.select("region", "tournament_id").distinct(),
                     ["region", "tournament_id"], "left_anti"))
    stale = emptied.collect()  # at most one row per given tournament and region
    if not stale:
        return
    table = f"fact_refresh_{abs(hash(fact_path)) % 10**9}"
    schema = OUTPUT_SCHEMAS["fact_player_map_stats"]
    data_cols = [f for f in schema.fields if f.name not in ("region", "tournament_id")]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet "
              f"PARTITIONED BY (region, tournament_id) LOCATION '{fact_path}'")
    try:
        for row in stale:
            select = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_cols)
            region = row["region"].replace("'", "''")
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (region = '{region}', "
                      f"tournament_id = {int(row['tournament_id'])}) "
                      f"SELECT {select} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def stage_sources(spark: SparkSession, source_dir: str, stage_dir: str | None = None,
                  sources: Sources | None = None) -> DataFrame:
    """Read the nine sources with declared schemas and stage one snapshot.

    Each source is conformed (a missing column or a bad cast fails the job)
    and written to ``stage_dir``; later steps read the staged copies, so they
    all see the same rows however often they read them.  Returns
    (table_name, rows) counted from the staged copies.
    """
    apply_job_settings(spark)  # ANSI casts: a bad value fails the staging
    out = (stage_dir or fresh_dir(spark, "staged-sources")).rstrip("/")
    src = sources or Sources.files(spark, source_dir)
    for name in WAREHOUSE_SOURCES:
        write_table(src[name], f"{out}/{name}")
    staged = staged_sources(spark, out)
    return reduce(DataFrame.unionByName,
                  [_count_rows(staged[name], table_name=name) for name in WAREHOUSE_SOURCES])


def staged_sources(spark: SparkSession, stage_dir: str) -> Sources:
    """Sources read from a folder written by ``stage_sources``."""
    return Sources.files(spark, stage_dir, suffix="")




_OUTPUT_COUNTS = """
SELECT 'dim_region' AS table_name, CAST(3 AS BIGINT) AS rows
UNION ALL SELECT 'dim_player', count(*) FROM person WHERE job = 'player'
UNION ALL SELECT 'dim_team', count(*) FROM team
UNION ALL SELECT 'dim_gamemap', count(*) FROM game_map
UNION ALL SELECT 'dim_hero', count(*) FROM game_hero
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'fact_player_map_stats', count(*) FROM fact_ext"""

BUILD_WAREHOUSE_SQL = with_fact(_OUTPUT_COUNTS)

WAREHOUSE_DRY_RUN_SQL = with_fact(f"""
, c AS ({_OUTPUT_COUNTS})
SELECT table_name, rows,
       CASE WHEN table_name = 'fact_player_map_stats' THEN
         (SELECT count(*) FROM (SELECT DISTINCT region, tournament_id FROM fact_ext)) END
         AS partitions
FROM c""")

_SOURCE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in WAREHOUSE_SOURCES)

STAGE_SOURCES_SQL = _SOURCE_COUNTS

TABLE_ROW_COUNTS_SQL = with_fact(f"""
SELECT 'source' AS layer, table_name, rows FROM ({_SOURCE_COUNTS})
UNION ALL SELECT 'output', table_name, rows FROM ({_OUTPUT_COUNTS})""")
