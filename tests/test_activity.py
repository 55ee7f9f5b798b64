"""Workload by hand, and player counts against exact ones."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

import oracle
from arena_analytics.plans import activity
from arena_analytics.plans.reference_sql import with_fact

BASE = datetime(2025, 5, 1, 12, tzinfo=timezone.utc)

EXACT = with_fact("""
, r AS (SELECT region, CAST(date_trunc('month', match_start AT TIME ZONE 'UTC') AS DATE) AS month,
               fk_player FROM fact_ext WHERE match_start IS NOT NULL),
m AS (SELECT DISTINCT region, month FROM r)
SELECT a.region, a.month AS from_month, b.month AS to_month, count(*) AS maps,
       count(DISTINCT fk_player) AS players
FROM m a JOIN m b ON b.region = a.region AND b.month >= a.month
JOIN r ON r.region = a.region AND r.month BETWEEN a.month AND b.month GROUP BY 1, 2, 3""")


def test_a_load_worked_out_by_hand(spark):
    """Loads are 0, 0 (same instant), 2, 3 (day 0 is exactly 7 days before) and 2."""
    day = lambda d, s=0: None if d is None else BASE + timedelta(days=d, seconds=s)
    rows = [(1, day(0), 8.0), (1, day(0), 4.0), (1, day(3), None), (1, day(7), 1.0),
            (1, day(7, 1), 3.0), (1, None, 50.0), (2, day(1), None), (3, day(1), 2.0)]
    got = activity.load_effect(spark.createDataFrame(
        rows, "fk_player long, match_start timestamp, fantasy_score double"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 1.25, 2, 6.0, 2, 2.0), (3, 0.0, 1, 2.0, 0, None)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_players_of_any_run_of_months(spark, test_data_dir, folder):
    source_dir = os.path.join(test_data_dir, folder)
    got = {tuple(r)[:4]: r.players for r in activity.approx_active_players(
        spark, source_dir).collect()}
    want = {(r[0], r[1], r[2], r[3]): r[4]
            for r in oracle.duck(source_dir).execute(EXACT).fetchall()}
    assert set(got) == set(want) and want
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
