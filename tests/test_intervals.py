"""Overlapping intervals against all pairs, on small rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from arena_analytics.operators.intervals import overlaps

SCHEMA = "team long, id long, a timestamp, b timestamp"


@pytest.mark.parametrize("bin_days", [1, 30, 10_000])
def test_every_overlap_once(spark, bin_days):
    pick, base = random.Random(bin_days), datetime(2024, 1, 1)
    at = lambda day: None if pick.random() < 0.05 else base + timedelta(days=day)
    rows = []
    for k in range(250):
        start = pick.randint(0, 400)
        rows.append((pick.choice([1, 1, 2, None]), k, at(start),
                     at(start + pick.choice([0, 0, 1, 5, 90, 500]) * pick.random().__ceil__())))
    got = sorted(tuple(sorted((r.earlier.id, r.later.id))) for r in overlaps(
        spark.createDataFrame(rows, SCHEMA), ["team"], "a", "b", ["id"], bin_days).collect())
    full = [r for r in rows if None not in r]
    assert got == sorted((x[1], y[1]) for x in full for y in full
                         if x[1] < y[1] and x[0] == y[0] and x[2] <= y[3] and y[2] <= x[3])
