"""Declared schemas of the nine sources, the price quotes and the outputs.

Every source is read with these types, so empty tables and all-NULL columns
keep their types and a value that cannot be cast fails the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DoubleType()
TS = T.TimestampType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "tournament": _struct(("id", L), ("name", S), ("region", S), ("tier", S),
                          ("start_date", TS), ("end_date", TS)),
    "tournament_phase": _struct(("id", L), ("tournament_id", L), ("type", S), ("name", S),
                                ("start_date", TS), ("end_date", TS)),
    "matches": _struct(("id", L), ("tournament_phase_id", L), ("team1_id", L), ("team2_id", L),
                       ("winning_team_id", L), ("start_date", TS)),
    "match_map": _struct(("id", L), ("match_id", L), ("map_id", L), ("team1_ban_id", L),
                         ("team2_ban_id", L), ("winning_team_id", L), ("complete", B)),
    "player_map_stats": _struct(("id", L), ("match_map_id", L), ("person_id", L), ("team_id", L),
                                ("role", S), ("eliminations", L), ("assists", L), ("deaths", L),
                                ("damage_dealt", L), ("healing_done", L), ("damage_mitigated", L),
                                ("cached_fantasy_score", D), ("match_start_date", TS)),
    "person": _struct(("id", L), ("alias", S), ("job", S)),
    "team": _struct(("id", L), ("name", S)),
    "game_map": _struct(("id", L), ("name", S), ("mode", S)),
    "game_hero": _struct(("id", L), ("name", S), ("game_role", S)),
    "price_quote": _struct(("id", L), ("person_id", L), ("tournament_phase_id", L),
                           ("quoted_at", TS), ("price", D)),
}

# The nine tables a warehouse build reads, in the order they are staged.
WAREHOUSE_SOURCES = ("tournament", "tournament_phase", "matches", "match_map",
                     "player_map_stats", "person", "team", "game_map", "game_hero")

# The fact's 21 columns, in order; region and tournament_id are its partition columns.
FACT_COLUMNS = (
    "fk_player", "fk_team", "fk_opponent", "fk_map", "fk_time", "fk_region",
    "fk_team_ban", "fk_opponent_ban", "role", "match_id", "fantasy_score",
    "eliminations", "assists", "deaths", "damage", "healing", "mitigated",
    "map_win", "match_win", "region", "tournament_id",
)

OUTPUT_SCHEMAS: dict[str, T.StructType] = {
    "dim_region": _struct(("id", L), ("region_name", S)),
    "dim_player": _struct(("id", L), ("player_name", S)),
    "dim_team": _struct(("id", L), ("team_name", S)),
    "dim_gamemap": _struct(("id", L), ("map_name", S), ("map_type", S)),
    "dim_hero": _struct(("id", L), ("hero_name", S), ("role", S)),
    "dim_time": _struct(("id", L), ("week_number", L), ("stage_id", L), ("stage_name", S),
                        ("stage_type", S), ("tournament_id", L), ("fk_region", L)),
    "fact_player_map_stats": _struct(
        ("fk_player", L), ("fk_team", L), ("fk_opponent", L), ("fk_map", L), ("fk_time", L),
        ("fk_region", L), ("fk_team_ban", L), ("fk_opponent_ban", L), ("role", S),
        ("match_id", L), ("fantasy_score", D), ("eliminations", L), ("assists", L),
        ("deaths", L), ("damage", L), ("healing", L), ("mitigated", L), ("map_win", B),
        ("match_win", B), ("region", S), ("tournament_id", L)),
}

# Dimensions first, fact last: the order a build writes them in.
OUTPUT_TABLES = ("dim_region", "dim_player", "dim_team", "dim_gamemap", "dim_hero",
                 "dim_time", "fact_player_map_stats")
