"""Matches and maps in scope, read straight from the sources (no stat rows).

In scope means: the tournament's region is in the allow-list (exact case) and
the phase type is regular_season or bracket.  Joins are inner, so Catalyst
pushes both tests into the phase and tournament scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..sources.readers import Sources


def scoped_matches(sources: Sources, regions: Sequence[str] = X.DEFAULT_REGIONS,
                   phase_types: Sequence[str] = X.PHASE_TYPES) -> DataFrame:
    """Matches in scope with region and tournament_id."""
    phase = (sources["tournament_phase"].where(F.col("type").isin(list(phase_types)))
             .select(F.col("id").alias("tournament_phase_id"), "tournament_id"))
    tour = (sources["tournament"].where(F.col("region").isin(list(regions)))
            .select(F.col("id").alias("tournament_id"), "region"))
    return (sources["matches"].withColumnRenamed("id", "match_id")
            .join(phase, "tournament_phase_id").join(tour, "tournament_id"))


def scoped_maps(sources: Sources, regions: Sequence[str] = X.DEFAULT_REGIONS,
                phase_types: Sequence[str] = X.PHASE_TYPES) -> DataFrame:
    """Match maps in scope with their match's teams, winner, region and
    tournament_id (the map's own winner is ``winning_team_id``)."""
    m = scoped_matches(sources, regions, phase_types).select(
        "match_id", "tournament_id", "region", "team1_id", "team2_id",
        F.col("winning_team_id").alias("match_winner"), "start_date")
    return sources["match_map"].withColumnRenamed("id", "match_map_id").join(m, "match_id")


def ban_slots(maps: DataFrame) -> DataFrame:
    """Each map's two ban slots as rows: ``hero_id`` banned by ``banned_by``
    (team 1's ban belongs to the match's team 1); NULL bans are skipped."""
    slots = F.array(F.struct(F.col("team1_ban_id").alias("hero_id"),
                             F.col("team1_id").alias("banned_by")),
                    F.struct(F.col("team2_ban_id").alias("hero_id"),
                             F.col("team2_id").alias("banned_by")))
    return maps.select("*", F.inline(slots)).where(F.col("hero_id").isNotNull())
