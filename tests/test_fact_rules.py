"""Warehouse rules on a hand-made fixture: weeks, side alignment, win flags,
region keys, filters, week ids and options."""

from __future__ import annotations

from pyspark.sql import functions as F

from arena_analytics.functions import expressions as X
from arena_analytics.operators import filters
from arena_analytics.plans.fact import FactBuild, FactOptions
from arena_analytics.plans.quality import result_check
from fixtures import edge_sources, make_sources


def _by_stat(build: FactBuild) -> dict[int, dict]:
    rows = build.extended_fact.collect()
    return {r["stat_id"]: r.asDict() for r in rows}


def test_fact_rows_follow_the_rules(spark):
    fact = _by_stat(FactBuild(edge_sources(spark)))
    expected = {  # stat_id: week, fk_time, fk_region, opponent, team ban, opponent ban,
        #                      map_win, match_win
        1: (1, 2, 1, 2, 7, 8, True, True),
        2: (1, 2, 1, 1, 8, 7, False, False),
        3: (1, 2, 1, 2, None, 8, None, True),
        4: (2, 3, 1, 2, 7, 8, False, None),
        5: (1, 2, 1, 1, 8, 7, False, False),
        6: (0, 1, 1, 1, 8, 7, None, None),
        7: (None, None, 1, 1, None, None, True, True),
        8: (3, 4, 3, 3, None, 7, True, True),
    }
    assert sorted(fact) == sorted(expected)
    for stat_id, want in expected.items():
        r = fact[stat_id]
        got = (r["week_number"], r["fk_time"], r["fk_region"], r["fk_opponent"],
               r["fk_team_ban"], r["fk_opponent_ban"], r["map_win"], r["match_win"])
        assert got == want, stat_id


def test_dim_time_numbers_weeks_by_phase_then_week(spark):
    weeks = FactBuild(edge_sources(spark)).dim_time.orderBy("id").collect()
    assert [(r.id, r.stage_id, r.week_number) for r in weeks] == [
        (1, 10, 0), (2, 10, 1), (3, 10, 2), (4, 30, 3)]
    assert weeks[3].stage_name == "Last Chance Qualifier" and weeks[3].fk_region == 3


def test_filter_audit_counts_first_failure(spark):
    build = FactBuild(edge_sources(spark))
    audit = {r.reason: r.dropped for r in
             filters.filter_audit(build.enriched, build.options.steps()).collect()}
    assert audit == {"region": 2, "phase_type": 1, "person": 1}
    assert sum(audit.values()) + build.fact.count() == 12


def test_complete_only_drops_incomplete_maps_and_renumbers(spark):
    build = FactBuild(edge_sources(spark), FactOptions(complete_only=True))
    fact = _by_stat(build)
    assert sorted(fact) == [1, 2, 5, 6, 7, 8]
    assert fact[8]["fk_time"] == 3
    audit = {r.reason: r.dropped for r in
             filters.filter_audit(build.enriched, build.options.steps()).collect()}
    assert audit["complete"] == 2


def test_extra_region_keeps_rows_without_region_key(spark):
    build = FactBuild(edge_sources(spark), FactOptions(regions=("NA", "EMEA", "korea", "japan")))
    fact = _by_stat(build)
    assert fact[10]["fk_region"] is None and fact[10]["fk_time"] == 5
    assert fact[10]["week_number"] == 1


def test_empty_region_list_keeps_nothing(spark):
    assert FactBuild(edge_sources(spark), FactOptions(regions=())).fact.count() == 0


def test_enriched_keeps_every_row_and_orphans(spark):
    enriched = FactBuild(edge_sources(spark)).enriched
    assert enriched.count() == 12
    orphan = enriched.where(F.col("id") == 11).first()
    assert orphan["region"] is None and orphan["match_id"] is None


def test_score_formula(spark):
    rows = [(0, 0, 0, 0, 0.0), (2, 0, 999, 0, 0.0), (3, 0, 600, 400, 1.5),
            (20, 5, 9500, 1600, 6.5), (1, 9, 1999, 0, -8.5), (None, 1, 1000, 0, None)]
    df = spark.createDataFrame(rows, "e long, d long, dmg long, h long, want double")
    got = df.select(X.fantasy_score("e", "d", "dmg", "h").alias("s"), "want").collect()
    assert all(r.s == r.want for r in got)


def test_week_number_is_elapsed_time_not_calendar_days(spark):
    # 6 days 23:59:59 is still week 1; one second more is week 2; 12 hours
    # early is week 1 (whole days truncate toward zero); 24 hours early is 0;
    # 7 days and 1 second early is still 0, 8 days early is -1.
    rows = [("2026-03-09 17:59:59", 1), ("2026-03-09 18:00:00", 2),
            ("2026-03-02 06:00:00", 1), ("2026-03-01 18:00:00", 0),
            ("2026-02-23 17:59:59", 0), ("2026-02-22 17:00:00", -1)]
    df = spark.createDataFrame(rows, "t string, want long").select(
        F.to_timestamp("t").alias("t"), F.to_timestamp(F.lit("2026-03-02 18:00:00")).alias("p"),
        "want")
    got = df.select(X.week_number("t", "p").alias("w"), "want").collect()
    assert [r.w for r in got] == [r.want for r in got]


def test_score_weights_are_parameters(spark):
    df = spark.createDataFrame([(6, 1, 2500, 500)], "e long, d long, dmg long, h long")
    weights = {"elims_divisor": 2, "death": -2, "heal_and_dmg_per_1000": 1.0}
    got = df.select(X.fantasy_score("e", "d", "dmg", "h", weights).alias("s")).first().s
    assert got == 3 - 2 + 3.0


def test_parameterised_entry_points_choose_their_job(spark, test_data_dir):
    import os

    import pytest

    from arena_analytics.plans import players
    src = os.path.join(test_data_dir, "sf0.001")
    assert players.recent_form(spark, src, "weeks", 3).columns == [
        "fk_player", "weeks", "maps", "mean_score"]
    assert "matches" in players.split_by_result(spark, src, "match").columns
    assert "map_type" in players.split_by_map(spark, src, "mode").columns
    with pytest.raises(ValueError):
        players.recent_form(spark, src, "days")


def test_result_check_with_missing_teams(spark):
    """Expected verdicts are worked out by hand."""
    matches = [dict(id=1, team1_id=None, team2_id=30, winning_team_id=29),
               dict(id=2, team1_id=29, team2_id=None, winning_team_id=30),
               dict(id=3, team1_id=29, team2_id=30, winning_team_id=31),
               dict(id=4, team1_id=None, team2_id=30, winning_team_id=30),
               dict(id=5, team1_id=29, team2_id=30, winning_team_id=None),
               dict(id=6, team1_id=29, team2_id=30, winning_team_id=29),
               dict(id=7, team1_id=29, team2_id=30, winning_team_id=30)]
    maps = [dict(id=10 * m + k, match_id=m, winning_team_id=w)
            for m in range(1, 8) for k, w in enumerate([30, 30, 29])]
    sources = make_sources(spark, {"matches": matches, "match_map": maps})
    found = {r.match_id: (r.team1_maps, r.team2_maps, r.undecided_maps, r.verdict)
             for r in result_check(sources).collect()}
    assert found == {1: (0, 2, 1, "foreign_winner"), 2: (1, 0, 2, "foreign_winner"),
                     3: (1, 2, 0, "foreign_winner"), 4: (0, 2, 1, "consistent"),
                     5: (1, 2, 0, "no_winner"), 6: (1, 2, 0, "contradicts"),
                     7: (1, 2, 0, "consistent")}
