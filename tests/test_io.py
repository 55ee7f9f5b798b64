"""Writing and refreshing the warehouse, staging, quarantine and streaming
restarts, on small built tables and the smallest test tables."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from arena_analytics.plans import quality, warehouse
from arena_analytics.plans.fact import FactBuild, FactOptions
from arena_analytics.sources.readers import Sources, conform
from arena_analytics.sources.schemas import FACT_COLUMNS, SOURCE_SCHEMAS
from arena_analytics.streaming import ingest
from fixtures import edge_sources


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="arena-test-")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_build_writes_declared_tables_and_replaces_old_partitions(spark):
    out = _scratch()
    sources = edge_sources(spark)
    warehouse.write_warehouse(sources, out, FactOptions(regions=("NA", "EMEA", "korea", "japan")))
    assert len(glob.glob(f"{out}/fact_player_map_stats/region=japan")) == 1
    warehouse.write_warehouse(sources, out, FactOptions())
    assert glob.glob(f"{out}/fact_player_map_stats/region=japan") == []
    fact = warehouse.read_output(spark, out, "fact_player_map_stats")
    assert fact.columns == list(FACT_COLUMNS)
    assert dict(fact.dtypes)["tournament_id"] == "bigint"
    assert _rows(fact) == _rows(FactBuild(sources).fact)
    weeks = warehouse.read_output(spark, out, "dim_time")
    assert [r.id for r in weeks.orderBy("id").collect()] == [1, 2, 3, 4]


def test_empty_fact_is_written_and_read_back(spark):
    out = _scratch()
    warehouse.write_warehouse(edge_sources(spark), out, FactOptions(regions=()))
    assert warehouse.read_output(spark, out, "fact_player_map_stats").count() == 0


def test_dry_run_reports_the_build_and_writes_nothing(spark, test_data_dir):
    src = os.path.join(test_data_dir, "sf0.001")
    out = _scratch()
    built = {r.table_name: r.rows for r in warehouse.build_warehouse(spark, src, out).collect()}
    files = lambda folder: set(glob.glob(f"{folder}/**", recursive=True))
    working = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before, checkpoints = files(out), files(working)
    dry = {r.table_name: (r.rows, r.partitions)
           for r in warehouse.warehouse_dry_run(spark, src).collect()}
    assert {k: v[0] for k, v in dry.items()} == built
    assert files(out) == before
    # Spark may meanwhile clear checkpoints of earlier jobs, but none is added.
    assert files(working) <= checkpoints
    fact = warehouse.read_output(spark, out, "fact_player_map_stats")
    assert dry["fact_player_map_stats"][1] == fact.select("region", "tournament_id").distinct().count()


def test_recurring_ingest_keeps_week_ids_and_other_partitions(spark, test_data_dir):
    src = os.path.join(test_data_dir, "sf0.01")
    out = _scratch()
    warehouse.build_warehouse(spark, src, out).collect()
    old_weeks = {(r.stage_id, r.week_number): r.id
                 for r in warehouse.read_output(spark, out, "dim_time").collect()}
    fact = warehouse.read_output(spark, out, "fact_player_map_stats")
    tournaments = [r.tournament_id for r in
                   fact.select("tournament_id").distinct().orderBy("tournament_id").collect()]
    chosen, others = tournaments[:2], tournaments[2:]
    other_files = sorted(f for t in others for f in glob.glob(
        f"{out}/fact_player_map_stats/*/tournament_id={t}/*"))
    other_rows = _rows(fact.where(F.col("tournament_id").isin(others)))

    got = warehouse.recurring_ingest(spark, src, out, chosen)
    got_rows = _rows(got)
    build = FactBuild.files(spark, src, FactOptions(complete_only=True))
    want = build.fact.where(F.col("tournament_id").isin(chosen)).drop("fk_time")
    assert _rows(got.drop("fk_time")) == _rows(want)
    new_weeks = {(r.stage_id, r.week_number): r.id
                 for r in warehouse.read_output(spark, out, "dim_time").collect()}
    assert all(new_weeks[k] == v for k, v in old_weeks.items())
    after = warehouse.read_output(spark, out, "fact_player_map_stats")
    assert _rows(after.where(F.col("tournament_id").isin(others))) == other_rows
    assert sorted(f for t in others for f in glob.glob(
        f"{out}/fact_player_map_stats/*/tournament_id={t}/*")) == other_files
    again = warehouse.recurring_ingest(spark, src, out, chosen)
    assert _rows(again) == got_rows


def test_recurring_ingest_removes_partitions_left_empty(spark):
    out = _scratch()
    sources = edge_sources(spark)
    warehouse.write_warehouse(sources, out, FactOptions())
    # Mark every map of tournament 3 incomplete: its partition must go.
    frames = {n: sources[n] for n in SOURCE_SCHEMAS}
    frames["match_map"] = frames["match_map"].withColumn(
        "complete", F.when(F.col("id") == 3000, F.lit(False)).otherwise(F.col("complete")))
    src_dir = _scratch()
    for name, df in frames.items():
        df.write.parquet(f"{src_dir}/{name}.parquet")
    assert warehouse.recurring_ingest(spark, src_dir, out, [3]).count() == 0
    # The partition's data files are gone (an empty folder is not a partition).
    assert glob.glob(f"{out}/fact_player_map_stats/region=korea/tournament_id=3/*") == []
    fact = warehouse.read_output(spark, out, "fact_player_map_stats")
    assert fact.select("region").distinct().collect() == [("NA",)]
    assert glob.glob(f"{out}/fact_player_map_stats/region=NA/tournament_id=1/*.parquet")


def test_staging_counts_and_fails_on_missing_columns_and_bad_casts(spark, test_data_dir):
    src = os.path.join(test_data_dir, "sf0.001")
    counts = {r.table_name: r.rows for r in warehouse.stage_sources(spark, src).collect()}
    assert counts["player_map_stats"] == spark.read.parquet(
        f"{src}/player_map_stats.parquet").count()
    with pytest.raises(ValueError, match="missing columns"):
        conform(spark.createDataFrame([(1,)], "id long"), SOURCE_SCHEMAS["team"], "team")
    bad = spark.createDataFrame([("x", "n")], "id string, name string")
    with pytest.raises(Exception):
        conform(bad, SOURCE_SCHEMAS["team"], "team").collect()


def test_quarantine_puts_every_row_in_exactly_one_table(spark, test_data_dir):
    src = os.path.join(test_data_dir, "odd")
    out = _scratch()
    verdicts = quality.quarantine_stat_rows(spark, src, out)
    stats = spark.read.parquet(f"{src}/player_map_stats.parquet")
    clean, bad = quality.quarantine_tables(spark, out)
    assert clean.count() + bad.count() == stats.count() == verdicts.count()
    assert _rows(clean.unionByName(bad.drop("reason"))) == _rows(stats)
    assert bad.where(F.col("reason").isNull()).count() == 0


def _arrive(df, inbox: str, name: str) -> None:
    """Write ``df`` as files named ``name-*`` directly into ``inbox``."""
    tmp = _scratch() + "/part"
    df.coalesce(2).write.parquet(tmp)
    os.makedirs(inbox, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(f"{tmp}/*.parquet"))):
        shutil.copy(f, f"{inbox}/{name}-{i}.parquet")


def test_stream_restart_neither_loses_nor_repeats_rows(spark, test_data_dir):
    src = os.path.join(test_data_dir, "sf0.001")
    sources = Sources.files(spark, src)
    inbox = _scratch() + "/inbox"
    out = _scratch()
    stats = sources["player_map_stats"]
    # Arrival order: later ids first, so late rows come after later dates.
    parts = [stats.where(F.col("id") % 3 == i) for i in (2, 0, 1)]
    _arrive(parts[0], inbox, "a")
    run = dict(sources=sources, sink=f"{out}/fact", checkpoint=f"{out}/ckpt",
               max_files_per_trigger=1)
    ingest.append_fact_stream(spark, inbox, **run)
    first = ingest.read_fact_stream_table(spark, f"{out}/fact").count()
    _arrive(parts[1], inbox, "b")
    _arrive(parts[2], inbox, "c")
    ingest.append_fact_stream(spark, inbox, **run)   # restart: only new files
    ingest.append_fact_stream(spark, inbox, **run)   # nothing new: adds nothing
    got = ingest.read_fact_stream_table(spark, f"{out}/fact")
    want = ingest.kept_stat_rows(stats, sources)
    assert 0 < first < got.count()
    assert _rows(got) == _rows(want.select(*got.columns))


def test_a_streamed_batch_adds_one_file_to_a_tournament(spark, test_data_dir):
    sources = Sources.files(spark, os.path.join(test_data_dir, "sf0.001"))
    inbox, out = _scratch(), _scratch()
    for i in range(16):
        _arrive(sources["player_map_stats"].where(F.col("id") % 16 == i), inbox, f"p{i}")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would leave one task here
    try:
        ingest.append_fact_stream(spark, inbox, sources, f"{out}/fact", f"{out}/ckpt")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    folders = glob.glob(f"{out}/fact/region=*/tournament_id=*")
    assert folders and all(len(glob.glob(f"{f}/*.parquet")) == 1 for f in folders)


def test_streamed_weekly_totals_survive_a_restart(spark, test_data_dir):
    src = os.path.join(test_data_dir, "sf0.001")
    inbox = _scratch()
    stats = Sources.files(spark, src)["player_map_stats"]
    for i in range(3):
        _arrive(stats.where(F.col("id") % 3 == i), f"{inbox}/player_map_stats.parquet", f"p{i}")
    # The job streams the folder; copy the other tables next to it.
    for name in SOURCE_SCHEMAS:
        if name != "player_map_stats":
            spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{inbox}/{name}.parquet")
    out = _scratch()
    first = ingest.stream_player_week_scores(spark, inbox, out, max_files_per_trigger=1)
    again = ingest.stream_player_week_scores(spark, inbox, out, max_files_per_trigger=1)
    batch = ingest.player_week_totals(ingest.kept_stat_rows(stats, Sources.files(spark, src)))
    assert _rows(first) == _rows(batch.select(*first.columns)) == _rows(again)


def test_streamed_standings_equal_the_batch_result_after_restart(spark, test_data_dir):
    src = os.path.join(test_data_dir, "sf0.001")
    inbox = _scratch()
    maps = Sources.files(spark, src)["match_map"]
    _arrive(maps.where(F.col("id") % 2 == 0), f"{inbox}/match_map.parquet", "even")
    for name in SOURCE_SCHEMAS:
        if name != "match_map":
            spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{inbox}/{name}.parquet")
    out = _scratch()
    first = _rows(ingest.stream_team_standings(spark, inbox, out))
    _arrive(maps.where(F.col("id") % 2 == 1), f"{inbox}/match_map.parquet", "odd")
    final = ingest.stream_team_standings(spark, inbox, out)   # restart: only new maps
    batch = ingest.standings(maps, Sources.files(spark, src))
    assert first != _rows(final)
    assert _rows(final) == _rows(batch.select(*final.columns))
