"""Small hand-made source tables that each aim at one warehouse rule."""

from __future__ import annotations

from datetime import datetime, timezone

from arena_analytics.sources.readers import Sources
from arena_analytics.sources.schemas import SOURCE_SCHEMAS


def ts(text: str | None):
    if text is None:
        return None
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def _rows(table: str, rows: list[dict]) -> list[tuple]:
    names = SOURCE_SCHEMAS[table].fieldNames()
    return [tuple(r.get(n) for n in names) for r in rows]


EDGE = {
    "tournament": [dict(id=1, region="NA"), dict(id=2, region="EMEA"), dict(id=3, region="korea"),
                   dict(id=4, region="japan")],
    "tournament_phase": [
        dict(id=10, tournament_id=1, type="regular_season", name="Regular Season",
             start_date=ts("2026-03-02 18:00:00")),
        dict(id=11, tournament_id=1, type="bracket", name="Playoffs", start_date=None),
        dict(id=20, tournament_id=2, type="groups", name="Groups",
             start_date=ts("2026-03-02 18:00:00")),
        dict(id=30, tournament_id=3, type="regular_season", name="Last Chance Qualifier",
             start_date=ts("2026-03-09 09:00:00")),
        dict(id=40, tournament_id=4, type="regular_season", name="Regular Season",
             start_date=ts("2026-03-02 18:00:00"))],
    "matches": [
        dict(id=100, tournament_phase_id=10, team1_id=1, team2_id=2, winning_team_id=1,
             start_date=ts("2026-03-02 18:00:00")),
        dict(id=101, tournament_phase_id=10, team1_id=2, team2_id=1, winning_team_id=None,
             start_date=ts("2026-03-09 18:00:00")),
        dict(id=110, tournament_phase_id=11, team1_id=1, team2_id=2, winning_team_id=2,
             start_date=ts("2026-04-01 18:00:00")),
        dict(id=200, tournament_phase_id=20, team1_id=3, team2_id=4, winning_team_id=3,
             start_date=ts("2026-03-03 18:00:00")),
        dict(id=300, tournament_phase_id=30, team1_id=3, team2_id=4, winning_team_id=4,
             start_date=ts("2026-03-23 09:00:00")),
        dict(id=400, tournament_phase_id=40, team1_id=3, team2_id=4, winning_team_id=3,
             start_date=ts("2026-03-03 18:00:00"))],
    "match_map": [
        dict(id=1000, match_id=100, map_id=1, team1_ban_id=7, team2_ban_id=8, winning_team_id=1,
             complete=True),
        dict(id=1001, match_id=100, map_id=2, team1_ban_id=None, team2_ban_id=8,
             winning_team_id=None, complete=False),
        dict(id=1010, match_id=101, map_id=1, team1_ban_id=8, team2_ban_id=7, winning_team_id=2,
             complete=None),
        dict(id=1100, match_id=110, map_id=1, team1_ban_id=None, team2_ban_id=None,
             winning_team_id=2, complete=True),
        dict(id=2000, match_id=200, map_id=1, team1_ban_id=7, team2_ban_id=8, winning_team_id=3,
             complete=True),
        dict(id=3000, match_id=300, map_id=2, team1_ban_id=7, team2_ban_id=None,
             winning_team_id=4, complete=True),
        dict(id=4000, match_id=400, map_id=1, team1_ban_id=7, team2_ban_id=8, winning_team_id=3,
             complete=True)],
    "person": [dict(id=1, alias="p1", job="player"), dict(id=2, alias="p2", job="player"),
               dict(id=3, alias="c3", job="caster"), dict(id=4, alias="p4", job="player"),
               dict(id=5, alias="n5", job=None)],
    "player_map_stats": [
        dict(id=1, match_map_id=1000, person_id=1, team_id=1,
             match_start_date=ts("2026-03-02 18:00:00")),
        dict(id=2, match_map_id=1000, person_id=2, team_id=2),
        dict(id=3, match_map_id=1001, person_id=1, team_id=1,
             match_start_date=ts("2026-03-09 17:59:59")),
        dict(id=4, match_map_id=1010, person_id=1, team_id=1),
        dict(id=5, match_map_id=1000, person_id=3, team_id=9,
             match_start_date=ts("2026-03-02 06:00:00")),
        dict(id=6, match_map_id=1000, person_id=4, team_id=None,
             match_start_date=ts("2026-03-01 18:00:00")),
        dict(id=7, match_map_id=1100, person_id=2, team_id=2),
        dict(id=8, match_map_id=3000, person_id=4, team_id=4),
        dict(id=9, match_map_id=2000, person_id=4, team_id=3),
        dict(id=10, match_map_id=4000, person_id=4, team_id=3),
        dict(id=11, match_map_id=9999, person_id=1, team_id=1),
        dict(id=12, match_map_id=1000, person_id=None, team_id=1)],
    "team": [dict(id=t, name=f"T{t}") for t in (1, 2, 3, 4)],
    "game_map": [dict(id=1, name="m1", mode="control"), dict(id=2, name="m2", mode=None)],
    "game_hero": [dict(id=7, name="h7", game_role="TANK"), dict(id=8, name="h8",
                                                             game_role="SUPPORT")],
    "price_quote": [],
}


def edge_sources(spark) -> Sources:
    frames = {t: spark.createDataFrame(_rows(t, rows), SOURCE_SCHEMAS[t])
              for t, rows in EDGE.items()}
    return Sources.frames(frames)


def make_sources(spark, tables: dict[str, list[dict]]) -> Sources:
    """Sources from dict rows; tables not given are empty."""
    frames = {t: spark.createDataFrame(_rows(t, tables.get(t, [])), SOURCE_SCHEMAS[t])
              for t in SOURCE_SCHEMAS}
    return Sources.frames(frames)
