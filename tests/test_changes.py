"""Comparison of a stored warehouse with current sources."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from arena_analytics.operators.difference import row_changes
from arena_analytics.plans import changes, warehouse
from arena_analytics.plans.fact import FactBuild, FactOptions
from fixtures import edge_sources


def test_repeated_rows_are_paired_off(spark):
    old = [(1, "a")] * 3 + [(None, None)] * 2 + [(2, None)] + [(3, "x")] * 500
    new = [("a", 1)] + [(None, None)] * 4 + [("b", 2)] + [("x", 3)] * 499
    got = {(r.k, r.v): (r.kept, r.added, r.removed) for r in row_changes(
        spark.createDataFrame(old, "k long, v string"),
        spark.createDataFrame(new, "v string, k long")).collect()}
    assert got == {(1, "a"): (1, 0, 2), (None, None): (2, 2, 0), (2, None): (0, 0, 1),
                   (2, "b"): (0, 1, 0), (3, "x"): (499, 0, 1)}


def _compare(spark, stored, current, options=FactOptions()):
    out = tempfile.mkdtemp()
    warehouse.write_warehouse(stored, out)
    old = changes.stored_rows(warehouse.read_output(spark, out, "fact_player_map_stats"),
                              warehouse.read_output(spark, out, "dim_time"))
    rows = changes.changes_by_tournament(old, changes.current_rows(FactBuild(current, options)))
    return sorted(tuple(r) for r in rows.collect())


def test_counts_worked_out_by_hand(spark):
    """The sources hold seven fact rows of tournament 1 (stat ids 1 to 7) and one of
    tournament 3."""
    sources = edge_sources(spark)
    assert _compare(spark, sources, sources) == [(1, "NA", 7, 0, 0), (3, "korea", 1, 0, 0)]
    # One map of tournament 1 is incomplete and one unknown, with a row each.
    assert _compare(spark, sources, sources, FactOptions(complete_only=True)) == [
        (1, "NA", 5, 0, 2), (3, "korea", 1, 0, 0)]


def test_weeks_are_compared_by_meaning(spark):
    """Without its first week the stored table numbers the others from 1; they
    still count as kept, and a changed score as one row removed and one added."""
    sources = edge_sources(spark)
    stats = sources["player_map_stats"]
    late = stats.where(~F.col("id").isin(5, 6)).withColumn("eliminations", F.when(
        F.col("id") == 8, F.lit(7)).otherwise(F.col("eliminations")).cast("long"))
    frames = {n: sources[n] for n in sources.names} | {"player_map_stats": late}
    stored = type(sources).frames(frames)
    assert _compare(spark, stored, sources) == [(1, "NA", 5, 2, 0), (3, "korea", 0, 1, 1)]
