"""Forecasts use earlier play only, and beat the plain earlier mean."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import oracle
from arena_analytics.operators.asof import totals_before
from arena_analytics.plans import forecast
from arena_analytics.plans.fact import FactBuild
from arena_analytics.plans.pricing import week_starts

BASE = datetime(2025, 3, 3, 18, tzinfo=timezone.utc)
FACT = ("fk_player long, fk_team long, fk_time long, role string, match_start timestamp, "
        "fantasy_score double")
WEEKS = "fk_time long, week_start timestamp"


def at(days):
    return None if days is None else BASE + timedelta(days=days)


def test_totals_before_are_strictly_earlier(spark):
    events = [(k, at(d), v) for k, d, v in [
        (1, 0, 1.0), (1, 0, 2.0), (1, 2, 4.0), (1, None, 8.0), (None, 1, 16.0), (2, 5, None)]]
    asks = [(k, at(d)) for k, d in [(1, 0), (1, 0), (1, 2), (1, 3), (None, 2), (2, 9), (3, 1),
                                    (1, None)]]
    got = totals_before(spark.createDataFrame(events, "k long, t timestamp, v double"),
                        spark.createDataFrame(asks, "k long, t timestamp"), ["k"], "t", ["v"])
    assert sorted((r.k or 0, (r.t - at(0).replace(tzinfo=None)).days, r.v) for r in got.select(
        "k", F.col("t").cast("timestamp_ntz").alias("t"), "v").collect()) == [
        (0, 2, 16.0), (1, 0, 0.0), (1, 2, 3.0), (1, 3, 7.0), (2, 9, 0.0), (3, 1, 0.0)]


def test_a_forecast_worked_out_by_hand(spark):
    """Before week 2, player 1 has one map as TANK (10 points); the league has
    two maps, 10 and 4, the other one as SUPPORT."""
    rows = [(1, 5, 1, "TANK", at(0), 10.0), (2, 6, 1, "SUPPORT", at(1), 4.0),
            (1, 5, 2, "TANK", at(7), 3.0), (1, 5, 2, "TANK", None, 5.0)]
    weeks = [(1, at(0)), (2, at(7))]
    got = forecast.forecasts(spark.createDataFrame(rows, FACT),
                             spark.createDataFrame(weeks, WEEKS)).collect()
    mean = 7.0
    for maps in (20, 1500, 400):  # role, team in the role, player in the role
        mean = (10 + maps * mean) / (1 + maps)
    assert [(r.fk_player, r.fk_time, r.earlier_maps, r.earlier_mean, r.actual) for r in got] == [
        (1, 2, 1, 10.0, 4.0)]
    assert got[0].forecast == pytest.approx(mean)


def test_later_results_change_no_forecast_and_errors_shrink(spark, test_data_dir):
    build = FactBuild.files(spark, os.path.join(test_data_dir, "sf0.01"))
    fact = build.extended_fact
    weeks = week_starts(build.dim_time, build.sources["tournament_phase"])
    plain = forecast.forecasts(fact, weeks).toPandas()
    error = (plain.forecast - plain.actual).abs().mean()
    assert error <= 0.95 * (plain.earlier_mean - plain.actual).abs().mean()

    cut = F.lit("2025-07-01").cast("timestamp")
    known = F.coalesce(F.col("match_start") < cut, F.lit(False))
    changed = fact.withColumn("fantasy_score", F.when(known, F.col("fantasy_score")).otherwise(
        F.pmod(F.col("stat_id") * 7, F.lit(90)).cast("double")))
    after = forecast.forecasts(changed, weeks).toPandas()
    early = weeks.where(F.col("week_start") <= cut).select("fk_time").toPandas().fk_time
    keys = ["fk_player", "fk_time"]
    both = plain.merge(after, on=keys, suffixes=("", "_after"))
    assert (both.actual != both.actual_after).any()
    both = both[both.fk_time.isin(early)]
    assert len(both) > 300
    assert (both.forecast == both.forecast_after).all()
    assert (both.earlier_mean == both.earlier_mean_after).all()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_earlier_play_matches_sql(spark, test_data_dir, folder):
    source_dir = os.path.join(test_data_dir, folder)
    found = forecast.score_forecast(spark, source_dir)
    assert found.where("forecast IS NULL").count() == 0
    oracle.assert_same(found.drop("forecast"), forecast.EARLIER_PLAY_SQL, source_dir)
