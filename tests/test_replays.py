"""The Elo replay and the lineup solver against plain Python versions."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta, timezone

from arena_analytics.plans.pricing import best_lineups
from arena_analytics.plans.teams import elo_table
from fixtures import make_sources

BASE = datetime(2025, 1, 1, tzinfo=timezone.utc)


def test_elo_replays_matches_in_time_order(spark):
    rnd = random.Random(11)
    tournaments = [dict(id=1, region="NA"), dict(id=2, region="korea"), dict(id=3, region="asia")]
    phases = [dict(id=10 + t, tournament_id=t, type="regular_season") for t in (1, 2, 3)]
    matches = []
    for mid in range(1, 160):
        t = rnd.choice([1, 2, 3])
        a, b = rnd.sample(range(1, 7), 2)
        w = rnd.choice([a, b, a, b, None, 99])
        start = None if rnd.random() < 0.05 else BASE + timedelta(hours=rnd.randint(0, 500))
        matches.append(dict(id=mid, tournament_phase_id=10 + t, team1_id=a, team2_id=b,
                            winning_team_id=w, start_date=start))
    got = {(r.region, r.team_id): (r.rating, r.matches)
           for r in elo_table(make_sources(spark, {
               "tournament": tournaments, "tournament_phase": phases, "matches": matches
           })).collect()}
    ratings, played = {}, {}
    region = {1: "NA", 2: "korea"}
    kept = [m for m in matches if m["tournament_phase_id"] - 10 in region and m["start_date"]
            and m["winning_team_id"] in (m["team1_id"], m["team2_id"])]
    for m in sorted(kept, key=lambda m: (m["start_date"], m["id"])):
        reg = region[m["tournament_phase_id"] - 10]
        a, b = (reg, m["team1_id"]), (reg, m["team2_id"])
        ra, rb = ratings.get(a, 1500.0), ratings.get(b, 1500.0)
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        d = 32 * (1 - ea) if m["winning_team_id"] == m["team1_id"] else -32 * ea
        ratings[a], ratings[b] = ra + d, rb - d
        played[a], played[b] = played.get(a, 0) + 1, played.get(b, 0) + 1
    assert set(got) == set(ratings)
    for key, (rating, n) in got.items():
        assert abs(rating - ratings[key]) < 1e-9 and n == played[key]


def test_lineup_is_the_best_affordable_one(spark):
    rnd = random.Random(5)
    rows = []
    for week in (1, 2, 3):
        for p in range(14):
            rows.append((week, rnd.choice(["TANK", "DAMAGE", "SUPPORT"]), 100 * week + p,
                         rnd.randint(2, 20) * 0.5, float(rnd.randint(-5, 60))))
    df = spark.createDataFrame(rows, "fk_time long, role string, fk_player long, price double, "
                                     "fantasy_score double")
    slots = {"TANK": 1, "DAMAGE": 2, "SUPPORT": 2}
    got = best_lineups(df, budget=30.0, slots=slots).collect()
    for week in (1, 2, 3):
        pool = [r for r in rows if r[0] == week]
        best = None
        by_role = {role: [r for r in pool if r[1] == role] for role in slots}
        for t in itertools.combinations(by_role["TANK"], 1):
            for d in itertools.combinations(by_role["DAMAGE"], 2):
                for s in itertools.combinations(by_role["SUPPORT"], 2):
                    team = t + d + s
                    cost = sum(x[3] for x in team)
                    if cost <= 30.0:
                        score = sum(x[4] for x in team)
                        if best is None or score > best:
                            best = score
        mine = [r for r in got if r.fk_time == week]
        if best is None:
            assert not mine
            continue
        assert len(mine) == 5
        assert abs(mine[0].lineup_score - best) < 1e-9
        assert sum(r.price for r in mine) <= 30.0
        assert sorted(r.role for r in mine) == ["DAMAGE", "DAMAGE", "SUPPORT", "SUPPORT", "TANK"]


def test_lineup_with_no_affordable_team_returns_no_rows(spark):
    rows = [(1, role, p, 10.0, 5.0) for p, role in enumerate(
        ["TANK", "DAMAGE", "DAMAGE", "SUPPORT", "SUPPORT", "DAMAGE"])]
    df = spark.createDataFrame(rows, "fk_time long, role string, fk_player long, price double, "
                                     "fantasy_score double")
    assert best_lineups(df, budget=40.0).count() == 0
    assert best_lineups(df, budget=50.0).count() == 5
