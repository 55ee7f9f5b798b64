"""Each stage of the fact pipeline as a job of its own.

Reading a source, each join, each derived column and each filter can be run
and inspected alone, for example to see which rows a filter drops or how a
week number came about.  Every stage is the fact's own plan cut at that
point, built from the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimensions as D
from ..operators import enrich, filters
from ..session import fresh_dir
from ..sources.readers import Sources, read_files
from ..sources.schemas import SOURCE_SCHEMAS
from .fact import FactBuild, FactOptions
from .reference_sql import FACT_SELECT, with_enriched, with_fact
from .warehouse import dimensions, read_output, rebalanced_fact, write_table


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_files(spark, f"{source_dir}/{table}.parquet", table)


# --------------------------------------------------------------------------
# Sources read with their declared schemas

def scan_tournament(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "tournament")


def scan_tournament_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "tournament_phase")


def scan_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "matches")


def scan_match_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "match_map")


def scan_player_map_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "player_map_stats")


def scan_person(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "person")


def scan_team(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "team")


def scan_game_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "game_map")


def scan_game_hero(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "game_hero")


SCAN_TOURNAMENT_SQL = "SELECT * FROM tournament"
SCAN_TOURNAMENT_PHASE_SQL = "SELECT * FROM tournament_phase"
SCAN_MATCH_SQL = "SELECT * FROM matches"
SCAN_MATCH_MAP_SQL = "SELECT * FROM match_map"
SCAN_PLAYER_MAP_STATS_SQL = "SELECT * FROM player_map_stats"
SCAN_PERSON_SQL = "SELECT * FROM person"
SCAN_TEAM_SQL = "SELECT * FROM team"
SCAN_GAME_MAP_SQL = "SELECT * FROM game_map"
SCAN_GAME_HERO_SQL = "SELECT * FROM game_hero"


# --------------------------------------------------------------------------
# The four left joins, in the order stat rows meet their parents

# Parent table, prefix of its columns, and the column that refers to it.
_PARENTS = (("match_map", "map", "match_map_id"), ("matches", "fixture", "map_match_id"),
            ("tournament_phase", "phase", "fixture_tournament_phase_id"),
            ("tournament", "tournament", "phase_tournament_id"))


def _joined(spark: SparkSession, source_dir: str, depth: int) -> DataFrame:
    """Stat rows with all columns of their first ``depth`` parents.

    The parents are joined with each other first, so that the stat table crosses the
    network once, by map.  The hint keeps it from being sorted for that: a task holds
    its maps' records instead, a tenth of the rows."""
    sources = Sources.files(spark, source_dir)
    parents = None
    for table, prefix, key in _PARENTS[:depth]:
        parent = sources[table].select(
            *[F.col(c).alias(f"{prefix}_{c}") for c in sources[table].columns])
        parents = parent if parents is None else parents.join(
            parent, F.col(key) == F.col(f"{prefix}_id"), "left")
    return sources["player_map_stats"].join(
        parents.hint("shuffle_hash"), F.col("match_map_id") == F.col("map_id"), "left")


def join_match_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stat rows with their map's match, map, bans, winner and completeness."""
    return _joined(spark, source_dir, 1)


def join_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """... plus the match's phase, teams, winner and start."""
    return _joined(spark, source_dir, 2)


def join_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """... plus the phase's tournament, type, name and start."""
    return _joined(spark, source_dir, 3)


def join_tournament(spark: SparkSession, source_dir: str) -> DataFrame:
    """... plus the tournament's region."""
    return _joined(spark, source_dir, 4)


def _joined_sql(depth: int) -> str:
    query = "SELECT * FROM player_map_stats"
    for table, prefix, key in _PARENTS[:depth]:
        columns = ", ".join(f"p.{c} AS {prefix}_{c}" for c in SOURCE_SCHEMAS[table].fieldNames())
        query = f"SELECT r.*, {columns} FROM ({query}) r LEFT JOIN {table} p ON p.id = r.{key}"
    return query


JOIN_MATCH_MAP_SQL = _joined_sql(1)
JOIN_MATCH_SQL = _joined_sql(2)
JOIN_PHASE_SQL = _joined_sql(3)
JOIN_TOURNAMENT_SQL = _joined_sql(4)


# --------------------------------------------------------------------------
# Derived columns, one job each: the stat id, the inputs and the result

def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return FactBuild.files(spark, source_dir).enriched


def match_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stat row's own date, else its match's."""
    return _enriched(spark, source_dir).select(
        F.col("id").alias("stat_id"), "match_start_date", "match_date", "match_start")


def week_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole days from the phase start, floor-divided by 7, plus 1."""
    return _enriched(spark, source_dir).select(
        F.col("id").alias("stat_id"), "match_start", "phase_date", "week_number")


def ban_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team 1 and team 2 bans turned into the row's own and opponent's ban."""
    return _enriched(spark, source_dir).select(
        F.col("id").alias("stat_id"), "team_id", "first_team", F.col("first.fk_team_ban").alias("first_ban"),
        F.col("second.fk_team_ban").alias("second_ban"), "fk_team_ban", "fk_opponent_ban")


def opponent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The other team of the match (team 1 for anything not team 1)."""
    return _enriched(spark, source_dir).select(
        F.col("id").alias("stat_id"), "team_id", "first_team",
        F.col("first.fk_opponent").alias("second_team"), "fk_opponent")


def map_win(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the row's team won the map (NULL when either side is NULL)."""
    return _enriched(spark, source_dir).select(
        F.col("id").alias("stat_id"), "team_id", "map_winner", "map_win")


def match_win(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the row's team won the match (NULL when either side is NULL)."""
    return _enriched(spark, source_dir).select(
        F.col("id").alias("stat_id"), "team_id", "match_winner", "match_win")


def region_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region id by exact name: NA 1, EMEA 2, korea 3, anything else NULL."""
    return _enriched(spark, source_dir).select(F.col("id").alias("stat_id"), "region",
                                               "fk_region")


def cast_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact's measures with their declared types (score double, counters
    bigint); a value that cannot be cast fails the job."""
    return FactBuild.files(spark, source_dir).kept_rows.select(
        "stat_id", "fantasy_score", "eliminations", "assists", "deaths", "damage", "healing",
        "mitigated")


MATCH_START_SQL = with_enriched(
    "SELECT stat_id, match_start_date, match_date, match_start FROM enriched")


def _e(cols: str) -> str:
    return with_enriched(f"SELECT {cols} FROM enriched")


WEEK_NUMBER_SQL = _e("stat_id, match_start, phase_date, week_number")
BAN_ALIGNMENT_SQL = _e("stat_id, team_id, first_team, first_ban, second_ban, fk_team_ban, "
                       "fk_opponent_ban")
OPPONENT_SQL = _e("stat_id, team_id, first_team, second_team, fk_opponent")
MAP_WIN_SQL = _e("stat_id, team_id, map_winner, map_win")
MATCH_WIN_SQL = _e("stat_id, team_id, match_winner, match_win")
REGION_KEY_SQL = _e("stat_id, region, fk_region")
CAST_MEASURES_SQL = with_fact("""
SELECT stat_id, fantasy_score, eliminations, assists, deaths, damage, healing, mitigated
FROM fact_ext""")


# --------------------------------------------------------------------------
# Filters, cumulative in the order the fact applies them

def _kept(spark: SparkSession, source_dir: str, upto: int,
          complete_only: bool = False) -> DataFrame:
    build = FactBuild.files(spark, source_dir, FactOptions(complete_only=complete_only))
    steps = build.options.steps()[:upto]
    return enrich.enriched_view(filters.apply_filters(build.enriched, steps))


def filter_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched rows whose region is in the allow-list (exact case)."""
    return _kept(spark, source_dir, 1)


def filter_phase_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """... and whose phase is regular_season or bracket."""
    return _kept(spark, source_dir, 2)


def filter_known_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """... and that name a person: the rows the fact keeps."""
    return _kept(spark, source_dir, 3)


def filter_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """... and whose map is complete: the rows a complete-only fact keeps."""
    return _kept(spark, source_dir, 4, complete_only=True)


def filter_known_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept rows that have a week number: the rows the week table is made of."""
    return _kept(spark, source_dir, 3).where(F.col("week_number").isNotNull())


_ENRICHED_COLS = ("stat_id, match_map_id, match_id, map_id, tournament_phase_id, phase_type, "
                  "tournament_id, region, person_id, team_id, complete, match_start, week_number, "
                  "fk_opponent, fk_team_ban, fk_opponent_ban, map_win, match_win, fk_region, "
                  "cached_fantasy_score")
_REGION = "region IN ('NA', 'EMEA', 'korea')"
_PHASE = "phase_type IN ('regular_season', 'bracket')"
FILTER_REGION_SQL = with_enriched(f"SELECT {_ENRICHED_COLS} FROM enriched WHERE {_REGION}")
FILTER_PHASE_TYPE_SQL = with_enriched(
    f"SELECT {_ENRICHED_COLS} FROM enriched WHERE {_REGION} AND {_PHASE}")
FILTER_KNOWN_PERSON_SQL = with_enriched(
    f"SELECT {_ENRICHED_COLS} FROM enriched WHERE {_REGION} AND {_PHASE} "
    "AND person_id IS NOT NULL")
FILTER_COMPLETE_SQL = with_enriched(
    f"SELECT {_ENRICHED_COLS} FROM enriched WHERE {_REGION} AND {_PHASE} "
    "AND person_id IS NOT NULL AND complete = true")
FILTER_KNOWN_WEEK_SQL = with_enriched(
    f"SELECT {_ENRICHED_COLS} FROM enriched WHERE {_REGION} AND {_PHASE} "
    "AND person_id IS NOT NULL AND week_number IS NOT NULL")


# --------------------------------------------------------------------------
# Weeks and week keys

def distinct_phase_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct (phase, week) pairs of the kept rows with their phase
    attributes and region key, before numbering."""
    build = FactBuild.files(spark, source_dir)
    return D.phase_weeks(build.filtered, build.options.region_ids)


DISTINCT_PHASE_WEEKS_SQL = with_fact("""
SELECT DISTINCT tournament_phase_id AS stage_id, phase_name AS stage_name,
       phase_type AS stage_type, tournament_id, week_number, fk_region
FROM filtered WHERE week_number IS NOT NULL""")


def join_time_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept rows with the week key attached (NULL for rows without a week)."""
    return FactBuild.files(spark, source_dir).extended_fact.select(
        "stat_id", "stage_id", "week_number", "fk_time")


JOIN_TIME_KEY_SQL = with_fact("SELECT stat_id, stage_id, week_number, fk_time FROM fact_ext")


# --------------------------------------------------------------------------
# Sinks

def write_dimension(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                    name: str = "dim_player") -> DataFrame:
    """Write one dimension as an unpartitioned table; return it read back."""
    out = (output_dir or fresh_dir(spark, "dimension")).rstrip("/")
    build = FactBuild.files(spark, source_dir)
    write_table(dimensions(build.sources, build)[name], f"{out}/{name}")
    return read_output(spark, out, name)


WRITE_DIMENSION_SQL = "SELECT id, alias AS player_name FROM person WHERE job = 'player'"


def write_fact(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the fact partitioned by region, then tournament_id; return it
    read back with its declared schema."""
    out = (output_dir or fresh_dir(spark, "fact")).rstrip("/")
    write_table(rebalanced_fact(FactBuild.files(spark, source_dir).fact),
                 f"{out}/fact_player_map_stats", ("region", "tournament_id"))
    return read_output(spark, out, "fact_player_map_stats")


WRITE_FACT_SQL = with_fact(f"SELECT {FACT_SELECT} FROM fact_ext")
