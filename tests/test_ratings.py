"""Joint ratings against a direct solution in memory."""

from __future__ import annotations

import os
import random

import numpy as np

from arena_analytics.plans.ratings import joint_ratings
from arena_analytics.plans.teams import rated_matches
from arena_analytics.sources.readers import Sources

SCHEMA = "region string, team1_id long, team2_id long, winning_team_id long"


def solve(matches):
    """Newton's method on all teams of one region: team -> rating."""
    teams = sorted({t for m in matches for t in m[:2]})
    place = {t: k for k, t in enumerate(teams)}
    met = np.zeros((len(teams),) * 2)
    wins = np.ones(len(teams))
    for a, b, w in matches:
        met[place[a], place[b]] += 1
        met[place[b], place[a]] += 1
        wins[place[w]] += 1
    x = np.zeros(len(teams))
    for _ in range(100):
        p = 1 / (1 + np.exp(x[None, :] - x[:, None]))
        fixed = 1 / (1 + np.exp(-x))
        slope = met * p * (1 - p)
        full = np.diag(slope.sum(1) + 2 * fixed * (1 - fixed)) - slope
        x += np.clip(np.linalg.solve(full, wins - (met * p).sum(1) - 2 * fixed), -1, 1)
    ratings = dict(zip(teams, 1500 + 400 / np.log(10) * x))
    return {t: (sum(t in m[:2] for m in matches), sum(t == m[2] for m in matches), ratings[t],
                np.mean([ratings[m[m[0] == t]] for m in matches if t in m[:2]])) for t in teams}


def check(spark, matches, **options):
    got = joint_ratings(spark.createDataFrame(matches, SCHEMA), **options).collect()
    want = {(r, t): v for r in {m[0] for m in matches}
            for t, v in solve([m[1:] for m in matches if m[0] == r]).items()}
    assert {(r.region, r.team_id) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        matches_, wins, rating, opponents = want[r.region, r.team_id]
        assert (r.matches, r.wins) == (matches_, wins)
        assert abs(r.rating - rating) < 0.06 and abs(r.opponent_rating - opponents) < 0.06


def test_leagues_of_all_shapes(spark):
    pick = random.Random(4)
    matches = [("one", 1, 2, 1)]  # a single match
    matches += [("pair", 1, 2, 1)] * 60 + [("pair", 2, 1, 2)] * 2  # two teams that only meet
    matches += [("beaten", 1, t, 1) for t in range(2, 12)] * 9  # one team wins all
    # Strong and weak teams, in two halves that never meet.
    for _ in range(500):
        half = pick.choice([0, 100])
        a, b = pick.sample(range(half, half + 9), 2)
        matches.append(("halves", a, b, a if pick.random() < 1 / (1 + 2.0 ** (a - b)) else b))
    check(spark, matches)


def test_a_region_split_over_tasks(spark):
    pick = random.Random(6)
    teams = [pick.sample(range(12), 2) for _ in range(400)]
    check(spark, [("one", a, b, pick.choice([a, a, b] if a < b else [a, b, b])) for a, b in teams],
          block_teams=5)


def test_separate_leagues_of_a_split_region_settle_in_few_rounds(spark):
    pick = random.Random(8)
    matches = []
    for league in range(0, 300, 10):
        for _ in range(150):
            a, b = pick.sample(range(league, league + 6), 2)
            matches.append(("one", a, b, pick.choice([a, a, b] if a < b else [a, b, b])))
    check(spark, matches, block_teams=20, max_rounds=40)


def test_order_and_sides_do_not_matter(spark, test_data_dir):
    rows = rated_matches(Sources.files(spark, os.path.join(test_data_dir, "sf0.01"))).select(
        "region", "team1_id", "team2_id", "winning_team_id").collect()
    check(spark, [tuple(r) for r in rows])
    check(spark, [(r[0], r[2], r[1], r[3]) for r in reversed(rows)])


def test_no_matches(spark):
    assert joint_ratings(spark.createDataFrame([], SCHEMA)).count() == 0
