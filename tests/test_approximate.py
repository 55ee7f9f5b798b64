"""Approximate statistics stay within their stated bounds of the exact
values, computed here by brute force."""

from __future__ import annotations

import math
import os

from arena_analytics.plans import views
from arena_analytics.plans.fact import FactBuild


def test_score_quantiles_within_one_percent_of_rank(spark, test_data_dir):
    src = os.path.join(test_data_dir, "odd")
    fact = FactBuild.files(spark, src).fact.toPandas()
    fact = fact[fact["fantasy_score"].notna() & fact["role"].notna()]
    got = views.approx_score_quantiles(spark, src).toPandas()
    assert len(got) == fact.groupby(["region", "role"]).ngroups
    for r in got.itertuples():
        scores = sorted(fact[(fact.region == r.region) & (fact.role == r.role)]["fantasy_score"])
        n = len(scores)
        assert r.rows == n
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks, (r.region, r.role, q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_weekly_player_count_is_exact(spark, test_data_dir):
    src = os.path.join(test_data_dir, "sf0.01")
    fact = FactBuild.files(spark, src).fact.toPandas()
    fact = fact[fact["fk_time"].notna() & fact["fk_player"].notna()]
    exact = fact.groupby("fk_time").agg(rows=("fk_player", "size"),
                                        players=("fk_player", "nunique"))
    got = views.approx_weekly_player_count(spark, src).toPandas().set_index("fk_time")
    assert sorted(got.index) == sorted(exact.index)
    joined = got.join(exact, rsuffix="_exact")
    assert (joined["rows"] == joined["rows_exact"]).all()
    assert (joined["players"] == joined["players_exact"]).all()
