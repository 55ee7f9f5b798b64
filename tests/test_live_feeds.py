"""Streams with late, missing and repeated rows, stopped and resumed."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

import oracle
from arena_analytics.sources.readers import Sources
from arena_analytics.streaming.form_board import STREAM_FORM_BOARD_SQL, read_board, update_board
from arena_analytics.streaming.map_arrival import MAP_FEED, STAT_FEED, watch_arrivals

BASE = datetime(2025, 5, 1, tzinfo=timezone.utc)


def test_form_board_in_any_order_of_arrival(spark, test_data_dir):
    source_dir = os.path.join(test_data_dir, "odd")
    sources, inbox, out = Sources.files(spark, source_dir), tempfile.mkdtemp(), tempfile.mkdtemp()
    stats = sources["player_map_stats"]
    sizes = []
    for part in (2, 0, 1):  # later dates do not come last
        stats.where(F.pmod(F.xxhash64("id"), F.lit(3)) == part).coalesce(2).write.mode(
            "append").parquet(inbox)
        update_board(spark, inbox, sources, out, max_files_per_trigger=1)
        sizes.append(read_board(spark, out).agg(F.sum("maps")).first()[0])
    update_board(spark, inbox, sources, out)  # nothing new
    assert sizes[0] < sizes[1] < sizes[2]
    oracle.assert_same(read_board(spark, out), STREAM_FORM_BOARD_SQL, source_dir)


def test_maps_on_time_late_and_missing(spark):
    """Hours are made up so that each limit is met exactly and missed by a second."""
    feeds, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    at = lambda hours, seconds=0: BASE + timedelta(hours=hours, seconds=seconds)

    def arrive(stats, maps):
        for name, rows, schema in (("s", stats, STAT_FEED), ("m", maps, MAP_FEED)):
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{feeds}/{name}")
        return Counter(tuple(r) for r in watch_arrivals(
            spark, f"{feeds}/s", f"{feeds}/m", out).collect())

    first = arrive(
        [(1, 10, at(1)), (1, 10, at(1)), (2, 10, at(1, 1)), (3, 11, at(2)), (4, 12, at(3)),
         (5, None, at(3)), (6, 10, None), (7, 13, at(5)), (8, 14, at(30))],
        [(10, at(0)), (14, at(6)), (99, at(30))])
    want = Counter([(1, 10, "on_time"), (1, 10, "on_time"), (2, 10, "late"), (6, 10, "undated"),
                    (8, 14, "late")])
    # The feeds have passed hours 2, 3 and 5 by more than 24 hours.
    want.update([(3, 11, "missing"), (4, 12, "missing"), (5, None, "missing"), (7, 13, "missing")])
    assert first == want
    # Map 11 comes too late to change what was settled; map 16 comes after its row.
    second = arrive([(9, 15, at(40)), (10, 16, at(41))], [(11, at(42)), (16, at(65))])
    want.update([(10, 16, "late")])
    assert second == want
    final = arrive([(None, None, at(200))], [(None, at(200))])
    want.update([(9, 15, "missing")])
    assert final == want
