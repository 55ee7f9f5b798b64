"""Skew-safe operators checked against brute force on small built rows that
include a hot key, exact repeats, ties and NULL times."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from arena_analytics.operators import sequence as Q
from arena_analytics.operators.asof import latest_at_or_before

ORDER = ["t", "g", "k"]
BASE = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _rows(seed: int = 7, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    for k in range(n):
        entity = 1 if rnd.random() < 0.4 else rnd.randint(2, 12)  # entity 1 is hot
        t = None if rnd.random() < 0.08 else BASE + timedelta(minutes=rnd.randint(0, 60 * 24 * 9))
        g = rnd.randint(1, 40)
        v = None if rnd.random() < 0.1 else rnd.randint(-4, 12) * 0.5
        team = rnd.choice([10, 10, 11]) if entity == 1 else rnd.choice([20, 21])
        rows.append((entity, t, g, k, v, team))
        if rnd.random() < 0.05:
            rows.append((entity, t, g, k, v, team))  # an exact repeat
    return rows


SCHEMA = "e long, t timestamp, g long, k long, v double, team long"


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    key = pdf["t"].isna().map(lambda x: 0 if x else 1)
    return (pdf.assign(_n=key, _tt=pdf["t"].fillna(pd.Timestamp(0, tz="UTC")))
            .sort_values(["e", "_n", "_tt", "g", "k"], kind="mergesort")
            .drop(columns=["_n", "_tt"]))


@pytest.fixture(scope="module")
def data(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    pdf = pd.DataFrame(rows, columns=["e", "t", "g", "k", "v", "team"])
    pdf["t"] = pd.to_datetime(pdf["t"], utc=True)
    return df, _sorted(pdf)


def test_positions_and_rolling_mean(data):
    df, pdf = data
    got = Q.rolling_mean(df, ["e"], ORDER, Q.time_blocks("t", "g"), "v", 3).toPandas()
    want = pdf.copy()
    want["position"] = want.groupby("e").cumcount() + 1
    want["rolling_mean"] = (want.groupby("e")["v"]
                            .transform(lambda s: s.rolling(3, min_periods=1).mean()))
    key = ["e", "position"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert list(got["k"]) == list(want["k"])
    pd.testing.assert_series_equal(got["rolling_mean"], want["rolling_mean"],
                                   check_names=False, rtol=1e-9)


def test_runs_match_a_sequential_scan(data):
    df, pdf = data
    got = Q.runs(df, ["e"], ORDER, Q.time_blocks("t", "g"), "team", run="run").toPandas()
    want = pdf.copy()
    change = want.groupby("e")["team"].transform(lambda s: (s != s.shift()).astype(int))
    want["run"] = change.groupby(want["e"]).cumsum()
    g = got.groupby(["e", "run", "team"]).size().sort_index()
    w = want.groupby(["e", "run", "team"]).size().sort_index()
    pd.testing.assert_series_equal(g, w, check_names=False)


@pytest.mark.parametrize("ranges", [0, 1, 5, 100])
def test_rank_desc_is_sql_rank(data, spark, ranges):
    df, pdf = data
    got = Q.rank_desc(df, ["e"], "v", ranges=ranges).select("e", "k", "v", "rank").toPandas()
    want = pdf.copy()
    want["rank"] = want.groupby("e")["v"].rank(method="min", ascending=False)
    m = got.merge(want[["e", "k", "rank"]].drop_duplicates(), on=["e", "k"],
                  suffixes=("", "_w"))
    assert ((m["rank"].isna() & m["rank_w"].isna()) | (m["rank"] == m["rank_w"])).all()


def test_top_n_keeps_the_last_rows(data):
    df, pdf = data
    got = Q.top_n(df, ["e"], Q.desc(ORDER), 4).groupBy("e").agg(
        F.sort_array(F.collect_list("k")).alias("ks")).toPandas()
    want = pdf.groupby("e").tail(4).groupby("e")["k"].apply(sorted)
    assert {r.e: list(r.ks) for r in got.itertuples()} == want.to_dict()


def test_asof_matches_brute_force(spark):
    rnd = random.Random(3)
    quotes = []
    for qid in range(300):
        person = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)
        t = BASE + timedelta(hours=rnd.randint(0, 24 * 20))
        quotes.append((qid, person, t, rnd.randint(1, 30) * 0.5))
    quotes += [(1000 + i, p, t, pr + 1) for i, (_, p, t, pr) in enumerate(quotes[:20])]  # ties
    lefts = []
    for sid in range(400):
        person = 1 if rnd.random() < 0.4 else rnd.randint(2, 7)
        t = None if rnd.random() < 0.05 else BASE + timedelta(hours=rnd.randint(-24, 24 * 21))
        lefts.append((sid, person, t))
    lefts.append(lefts[0])  # a repeated left row stays twice
    q = spark.createDataFrame(quotes, "quote_id long, p long, qt timestamp, price double")
    left = spark.createDataFrame(lefts, "sid long, p long, lt timestamp")
    got = latest_at_or_before(left, q, ["p"], "lt", "qt", ["quote_id"],
                              ["price", "quote_id"]).collect()
    assert len(got) == len(lefts)
    for r in got:
        lt = r.lt.replace(tzinfo=timezone.utc) if r.lt is not None else None
        cands = [x for x in quotes if x[1] == r.p and lt is not None and x[2] <= lt]
        want = max(cands, key=lambda x: (x[2], x[0])) if cands else None
        assert r.quote_id == (want[0] if want else None), r


def test_asof_without_blocks_matches_blocked(spark):
    rnd = random.Random(9)
    quotes = [(q, rnd.randint(1, 3), BASE + timedelta(hours=rnd.randint(0, 300)),
               rnd.randint(1, 9) * 0.5) for q in range(120)]
    lefts = [(i, rnd.randint(1, 4), BASE + timedelta(hours=rnd.randint(-10, 320)))
             for i in range(150)]
    q = spark.createDataFrame(quotes, "quote_id long, p long, qt timestamp, price double")
    left = spark.createDataFrame(lefts, "sid long, p long, lt timestamp")
    args = (left, q, ["p"], "lt", "qt", ["quote_id"], ["price", "quote_id"])
    blocked = sorted(tuple(r) for r in latest_at_or_before(*args).collect())
    whole = sorted(tuple(r) for r in latest_at_or_before(*args, block_micros=None).collect())
    assert blocked == whole


def test_copies_round_trip_in_chunks(spark):
    from arena_analytics.operators.copies import collapse_copies, expand_copies
    rows = [(1, "a")] * 7 + [(2, None)] * 3 + [(3, "c")]
    df = spark.createDataFrame(rows, "x long, y string")
    grouped = collapse_copies(df)
    assert grouped.count() == 3
    back = expand_copies(grouped, chunk=2)
    assert sorted(back.drop("_copy").collect(), key=str) == sorted(df.collect(), key=str)
    numbers = sorted(r._copy for r in back.where("x = 1").collect())
    assert numbers == list(range(7))


def test_sequence_operators_with_a_large_group_of_copies(spark):
    # One row repeated many times next to ordinary rows of the same entity.
    base = [(1, BASE + timedelta(minutes=m), m, m, float(m % 5), 10 + m % 2) for m in range(30)]
    hot = [(1, BASE + timedelta(minutes=12, seconds=30), 12, 999, 2.5, 10)] * 250
    rows = base + hot
    df = spark.createDataFrame(rows, SCHEMA)
    pdf = _sorted(pd.DataFrame(rows, columns=["e", "t", "g", "k", "v", "team"]).assign(
        t=lambda x: pd.to_datetime(x["t"], utc=True)))
    got = Q.rolling_mean(df, ["e"], ORDER, Q.time_blocks("t", "g"), "v", 4).toPandas()
    want = pdf.assign(position=range(1, len(pdf) + 1),
                      rolling_mean=pdf["v"].rolling(4, min_periods=1).mean().to_numpy())
    got = got.sort_values("position").reset_index(drop=True)
    assert list(got["position"]) == list(want["position"])
    assert (abs(got["rolling_mean"].to_numpy() - want["rolling_mean"].to_numpy()) < 1e-9).all()
    runs = Q.runs(df, ["e"], ORDER, Q.time_blocks("t", "g"), "team").toPandas()
    change = (pdf["team"] != pdf["team"].shift()).astype(int).cumsum()
    assert sorted(runs["run"]) == sorted(change)
