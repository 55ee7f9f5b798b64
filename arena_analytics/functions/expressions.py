"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  NULL handling follows the warehouse rules: a NULL input to a
comparison gives NULL (never false), and anything that is not team 1 counts as
team 2.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region ids of the region dimension.
REGION_IDS: dict[str, int] = {"NA": 1, "EMEA": 2, "korea": 3}
# Regions kept in the fact by default (exact case).
DEFAULT_REGIONS: tuple[str, ...] = ("NA", "EMEA", "korea")
# Phase types kept in the fact; qualifiers are stored as regular_season.
PHASE_TYPES: tuple[str, ...] = ("regular_season", "bracket")
# Fantasy score weights: eliminations per point, points per death, points per
# full 1000 of damage plus healing.
SCORE_WEIGHTS: dict[str, float] = {"elims_divisor": 3, "death": -1, "heal_and_dmg_per_1000": 0.5}

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_start(stat_start: str | Column, match_start_date: str | Column) -> Column:
    """The stat row's own date, else its match's."""
    return F.coalesce(col(stat_start), col(match_start_date))


def week_number(start: str | Column, phase_start: str | Column) -> Column:
    """Week of a match within its phase, counted from 1.

    Whole days elapsed (truncated toward zero) are floor-divided by 7.  The
    difference is taken on microseconds since the epoch, so neither calendar
    dates nor the session time zone affect it; weeks of zero or less are kept.
    """
    diff = F.unix_micros(col(start)) - F.unix_micros(col(phase_start))
    days = F.when(diff >= 0, F.floor(diff / MICROS_PER_DAY)).otherwise(
        F.ceil(diff / MICROS_PER_DAY))
    return (F.floor(days / 7) + 1).cast("long")


def is_team1(team_id: str | Column, team1_id: str | Column) -> Column:
    """True only when the row's team equals the match's team 1."""
    return col(team_id) == col(team1_id)


def won(winner_id: str | Column, team_id: str | Column) -> Column:
    """Three-valued win flag: NULL when the winner or the team is NULL."""
    return col(winner_id) == col(team_id)


def region_key(region: str | Column, ids: Mapping[str, int] = REGION_IDS) -> Column:
    """Region id by exact name; unknown names and NULL give NULL."""
    expr = None
    for name, rid in ids.items():
        cond = col(region) == F.lit(name)
        expr = F.when(cond, F.lit(rid).cast("long")) if expr is None else expr.when(
            cond, F.lit(rid).cast("long"))
    return expr if expr is not None else F.lit(None).cast("long")


def fantasy_score(eliminations, deaths, damage, healing,
                  weights: Mapping[str, float] = SCORE_WEIGHTS) -> Column:
    """floor(eliminations / 3) - deaths + floor((damage + healing) / 1000) * 0.5.

    Damage and healing are added before flooring; floor rounds toward minus
    infinity; a NULL input gives NULL.  Result is a double.
    """
    elim_pts = F.floor(col(eliminations) / F.lit(weights["elims_divisor"])).cast("double")
    death_pts = col(deaths).cast("double") * F.lit(float(weights["death"]))
    output_pts = (F.floor((col(damage) + col(healing)) / F.lit(1000)).cast("double")
                  * F.lit(float(weights["heal_and_dmg_per_1000"])))
    return elim_pts + death_pts + output_pts


def score_status(eliminations, deaths, damage, healing, cached,
                 weights: Mapping[str, float] = SCORE_WEIGHTS) -> Column:
    """missing_input, missing_cached, mismatch or ok, tested in that order."""
    missing_input = (col(eliminations).isNull() | col(deaths).isNull()
                     | col(damage).isNull() | col(healing).isNull())
    formula = fantasy_score(eliminations, deaths, damage, healing, weights)
    return (F.when(missing_input, "missing_input")
            .when(col(cached).isNull(), "missing_cached")
            .when(col(cached) != formula, "mismatch")
            .otherwise("ok"))


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, NULL when either is NULL or the
    denominator is 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
