"""Plan shapes: filters reach the scans, no Python in the fact's hot path,
top-n limits before the shuffle, and per-player windows are split into
blocks."""

from __future__ import annotations

import contextlib
import io
import os

from arena_analytics.plans import players, quality, stages, teams
from arena_analytics.plans.fact import FactBuild
from arena_analytics.sources.readers import Sources


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@contextlib.contextmanager
def _setting(spark, key, value):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _dir(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


def test_fact_filters_reach_the_scans_and_no_python(spark, test_data_dir):
    plan = _plan(FactBuild.files(spark, _dir(test_data_dir)).fact)
    assert "PushedFilters: [In(region, [EMEA,NA,korea])" in plan
    assert "In(type, [bracket,regular_season])" in plan
    assert "IsNotNull(person_id)" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_fact_scan_reads_only_needed_columns(spark, test_data_dir):
    plan = _plan(players.player_consistency(spark, _dir(test_data_dir)))
    stat_scan = [line for line in plan.splitlines()
                 if line.startswith("ReadSchema") and "cached_fantasy_score" in line]
    assert stat_scan and "damage_mitigated" not in stat_scan[0]


def test_last_n_is_limited_before_the_shuffle(spark, test_data_dir):
    plan = _plan(players.recent_form_maps(spark, _dir(test_data_dir)))
    assert "WindowGroupLimit" in plan


def test_player_sequences_are_windowed_per_block(spark, test_data_dir):
    src = _dir(test_data_dir)
    for df in (teams.team_history(spark, src), players.player_trend(spark, src)):
        windows = [line for line in _plan(df).splitlines()
                   if "windowspecdefinition(fk_player" in line]
        assert windows and all("_blk" in line for line in windows)
    for df in (players.rolling_form(spark, src), players.recent_form_weeks(spark, src)):
        assert all("_blk" in line or "_rank" in line or "week_start" in line
                   for line in _plan(df).splitlines()
                   if "windowspecdefinition(fk_player" in line)


def test_shared_intermediates_are_computed_once(spark, test_data_dir):
    plan = _plan(players.rolling_form(spark, _dir(test_data_dir)))
    assert "player_map_stats.parquet" not in plan  # reads the materialized rows only


def test_jobs_without_weeks_shuffle_stat_rows_once(spark, test_data_dir):
    """With broadcasts off, stat rows meet their maps in one shuffle before the
    grouping, and no week table is joined."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (players.player_consistency, players.split_by_match_result,
                    players.player_match_stats, players.player_vs_opponent):
            plan = _plan(job(spark, _dir(test_data_dir)))
            assert plan.count("player_map_stats.parquet]") == 1
            assert "fk_time" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_week_ids_cost_stat_rows_no_second_shuffle(spark, test_data_dir):
    """With broadcasts off, the fact's rows cross the network by map only: week ids
    come with the map's record."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        build = FactBuild.files(spark, _dir(test_data_dir))
        build.use_dim_time(build.dim_time)
        shuffles = [part for part in _plan(build.fact).split("\n\n")
                    if "Exchange" in part and "damage_dealt" in part]
        assert len(shuffles) == 1 and "hashpartitioning(match_map_id" in shuffles[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_stat_rows_are_read_and_grouped_once_to_be_judged(spark, test_data_dir):
    with _setting(spark, "spark.sql.adaptive.enabled", "false"):
        plan = _plan(quality.judge_stat_rows(Sources.files(spark, _dir(test_data_dir))))
    assert plan.count("player_map_stats.parquet]") == 1


def test_stat_rows_cross_the_network_once_to_meet_all_parents(spark, test_data_dir):
    with _setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for job in (stages.join_match, stages.join_phase, stages.join_tournament):
            shuffles = [part for part in _plan(job(spark, _dir(test_data_dir))).split("\n\n")
                        if "Exchange" in part and "damage_dealt" in part]
            assert len(shuffles) == 1


def test_stat_rows_are_not_sorted_to_meet_their_maps(spark, test_data_dir):
    with _setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = _plan(FactBuild.files(spark, _dir(test_data_dir)).enriched)
    assert not [part for part in plan.split("\n\n") if ") Sort\n" in part
                and "damage_dealt" in part]
