"""The warehouse fact and the models every analysis job starts from.

``FactBuild`` assembles, lazily, the enriched stat rows, the filtered rows,
the week dimension and the fact.  Nothing runs until a job asks for rows, and
Catalyst sees each job's whole plan: columns a job does not use are never
read, and the region and phase tests reach the parent tables' scans.

The *extended fact* is the fact plus ``stat_id``, ``match_map_id``,
``match_start``, ``stage_id`` and ``week_number``: the fact alone cannot order
a player's maps, which the form and history jobs need.  Its *kept rows* are the
same without ``fk_time``.  The week id costs a pass that finds all weeks, so jobs
that do not use it start from the kept rows.  The ids reach the stat rows with
their map's record, which holds those of its phase: stat rows are not shuffled a
second time for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import dimensions as D
from ..operators import enrich, filters
from ..sources.readers import Sources
from ..sources.schemas import FACT_COLUMNS

EXTENDED_COLUMNS = FACT_COLUMNS + ("stat_id", "match_map_id", "match_start", "stage_id",
                                   "week_number")


@dataclass(frozen=True)
class FactOptions:
    """Options of a warehouse build."""
    regions: Sequence[str] = X.DEFAULT_REGIONS
    phase_types: Sequence[str] = X.PHASE_TYPES
    complete_only: bool = False
    region_ids: dict = field(default_factory=lambda: dict(X.REGION_IDS))

    def steps(self):
        return filters.fact_filters(self.regions, self.phase_types, self.complete_only)


def _kept_columns() -> list[Column]:
    """The extended fact's columns, but for the week id, of enriched rows."""
    return [
        F.col("person_id").alias("fk_player"), F.col("team_id").alias("fk_team"),
        F.col("fk_opponent"), F.col("map_id").alias("fk_map"),
        *map(F.col, ("fk_region", "fk_team_ban", "fk_opponent_ban", "role", "match_id")),
        F.col("cached_fantasy_score").cast("double").alias("fantasy_score"),
        *[F.col(c).cast("long").alias(name) for c, name in (
            ("eliminations", "eliminations"), ("assists", "assists"), ("deaths", "deaths"),
            ("damage_dealt", "damage"), ("healing_done", "healing"),
            ("damage_mitigated", "mitigated"))],
        *map(F.col, ("map_win", "match_win", "region", "tournament_id")),
        F.col("id").alias("stat_id"), F.col("match_map_id"), F.col("match_start"),
        F.col("tournament_phase_id").alias("stage_id"), F.col("week_number")]


class FactBuild:
    """Lazily built enriched rows, filtered rows, dim_time and fact."""

    def __init__(self, sources: Sources, options: FactOptions | None = None):
        self.sources = sources
        self.options = options or FactOptions()
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def files(cls, spark: SparkSession, source_dir: str,
              options: FactOptions | None = None) -> "FactBuild":
        return cls(Sources.files(spark, source_dir), options)

    @classmethod
    def restricted(cls, build: "FactBuild", filtered: DataFrame,
                   weeks: DataFrame) -> "FactBuild":
        """A build over given filtered rows and a given week dimension."""
        other = cls(build.sources, build.options)
        other._cache.update(enriched=build.enriched, filtered=filtered, dim_time=weeks)
        other._cache["extended_fact"] = D.attach_time_key(other.kept_rows, weeks).select(
            *EXTENDED_COLUMNS)
        return other

    def use_dim_time(self, weeks: DataFrame) -> None:
        """Take fk_time from a stored week dimension instead of deriving it."""
        for key in ("weeks", "dim_time", "extended_fact", "fact"):
            self._cache.pop(key, None)
        self._cache["dim_time"] = weeks

    def _memo(self, key, make):
        if key not in self._cache:
            self._cache[key] = make()
        return self._cache[key]

    @property
    def maps(self) -> DataFrame:
        """The record of every match map."""
        s = self.sources
        return self._memo("maps", lambda: enrich.map_records(
            s["match_map"], s["matches"], s["tournament_phase"], s["tournament"]))

    def _enriched(self, maps: DataFrame) -> DataFrame:
        return enrich.enrich_stats(self.sources["player_map_stats"], maps,
                                   self.options.region_ids)

    @property
    def enriched(self) -> DataFrame:
        """Every stat row with parent attributes and derived columns."""
        return self._memo("enriched", lambda: self._enriched(self.maps))

    @property
    def filtered(self) -> DataFrame:
        return self._memo("filtered", lambda: filters.apply_filters(
            self.enriched, self.options.steps()))

    @property
    def weeks(self) -> DataFrame:
        """The (phase, week) pairs of the filtered rows, not yet numbered.

        The set of (phase, week) pairs depends only on each kept stat row's
        map and own date, so the stat table is first reduced to its distinct
        (match_map_id, match_start_date) pairs among rows with a person, a
        partial aggregation that ships about one row per map instead of one
        per player, and only those pairs are joined to the map context.
        """
        def make():
            keys = (self.sources["player_map_stats"].where(F.col("person_id").isNotNull())
                    .select("match_map_id", "match_start_date").distinct())
            start = X.match_start("match_start_date", "match_date")
            rows = keys.join(self.maps, "match_map_id", "left").withColumns({
                "person_id": F.lit(0).cast("long"),
                "week_number": X.week_number(start, "phase_date")})
            kept = filters.apply_filters(rows, self.options.steps())
            return D.phase_weeks(kept, self.options.region_ids)
        return self._memo("weeks", make)

    @property
    def dim_time(self) -> DataFrame:
        """Week dimension of the filtered rows."""
        return self._memo("dim_time", lambda: D.numbered_dim_time(self.weeks))

    @property
    def kept_rows(self) -> DataFrame:
        """The extended fact without its week id."""
        return self._memo("kept_rows", lambda: self.filtered.select(*_kept_columns()))

    @property
    def extended_fact(self) -> DataFrame:
        def make():
            maps = self.maps.join(D.phase_week_ids(self.dim_time), "tournament_phase_id", "left")
            rows = filters.apply_filters(self._enriched(maps), self.options.steps())
            return rows.select(
                *_kept_columns(), F.try_element_at("week_ids", "week_number").alias("fk_time")
            ).select(*EXTENDED_COLUMNS)
        return self._memo("extended_fact", make)

    @property
    def fact(self) -> DataFrame:
        """The 21-column warehouse fact."""
        return self._memo("fact", lambda: self.extended_fact.select(*FACT_COLUMNS))
