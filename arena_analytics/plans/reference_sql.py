"""DuckDB SQL that states what the fact-based jobs return.

The test suite runs these texts in DuckDB over the same source tables
(registered as views under their table names) and compares the rows with the
Spark jobs.  ``FACT_CTES`` defines, in order, ``ctx`` (the map context),
``enriched`` (every stat row), ``filtered``, ``dim_time`` and ``fact_ext``
(the extended fact under default options); each job's text appends its own
query to it.
"""

from __future__ import annotations

ENRICHED_CTES = """
ctx AS (
  SELECT mm.id AS match_map_id, mm.match_id, mm.map_id, mm.team1_ban_id, mm.team2_ban_id,
         mm.winning_team_id AS mm_winner, mm.complete,
         m.tournament_phase_id, m.team1_id, m.team2_id, m.winning_team_id AS m_winner,
         m.start_date AS m_start,
         tp.tournament_id, tp.type AS phase_type, tp.name AS phase_name,
         tp.start_date AS phase_start, t.region
  FROM match_map mm
  LEFT JOIN matches m ON m.id = mm.match_id
  LEFT JOIN tournament_phase tp ON tp.id = m.tournament_phase_id
  LEFT JOIN tournament t ON t.id = tp.tournament_id
),
enriched AS (
  SELECT s.id AS stat_id, s.match_map_id, c.match_id, c.map_id, c.tournament_phase_id,
         c.phase_type, c.phase_name, c.tournament_id, c.region, s.person_id, s.team_id,
         c.complete, s.role, s.eliminations, s.assists, s.deaths, s.damage_dealt,
         s.healing_done, s.damage_mitigated, s.cached_fantasy_score,
         coalesce(s.match_start_date, c.m_start) AS match_start,
         CAST(floor(trunc((epoch_us(coalesce(s.match_start_date, c.m_start))
                           - epoch_us(c.phase_start)) / 86400000000.0) / 7.0) + 1 AS BIGINT)
           AS week_number,
         CASE WHEN s.team_id = c.team1_id THEN c.team2_id ELSE c.team1_id END AS fk_opponent,
         CASE WHEN s.team_id = c.team1_id THEN c.team1_ban_id ELSE c.team2_ban_id END
           AS fk_team_ban,
         CASE WHEN s.team_id = c.team1_id THEN c.team2_ban_id ELSE c.team1_ban_id END
           AS fk_opponent_ban,
         s.match_start_date, c.m_start AS match_date, c.phase_start AS phase_date,
         c.team1_id AS first_team, c.team2_id AS second_team, c.team1_ban_id AS first_ban,
         c.team2_ban_id AS second_ban,
         c.mm_winner AS map_winner, c.m_winner AS match_winner,
         (c.mm_winner = s.team_id) AS map_win,
         (c.m_winner = s.team_id) AS match_win,
         CAST(CASE c.region WHEN 'NA' THEN 1 WHEN 'EMEA' THEN 2 WHEN 'korea' THEN 3 END
              AS BIGINT) AS fk_region
  FROM player_map_stats s LEFT JOIN ctx c ON c.match_map_id = s.match_map_id
)"""

FACT_CTES = ENRICHED_CTES + """,
filtered AS (
  SELECT * FROM enriched
  WHERE region IN ('NA', 'EMEA', 'korea')
    AND phase_type IN ('regular_season', 'bracket')
    AND person_id IS NOT NULL
),
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY stage_id, week_number) AS BIGINT) AS id,
         week_number, stage_id, stage_name, stage_type, tournament_id,
         CAST(CASE region WHEN 'NA' THEN 1 WHEN 'EMEA' THEN 2 WHEN 'korea' THEN 3 END
              AS BIGINT) AS fk_region
  FROM (SELECT DISTINCT tournament_phase_id AS stage_id, phase_name AS stage_name,
               phase_type AS stage_type, tournament_id, region, week_number
        FROM filtered WHERE week_number IS NOT NULL) w
),
fact_ext AS (
  SELECT f.person_id AS fk_player, f.team_id AS fk_team, f.fk_opponent, f.map_id AS fk_map,
         d.id AS fk_time, f.fk_region, f.fk_team_ban, f.fk_opponent_ban, f.role, f.match_id,
         CAST(f.cached_fantasy_score AS DOUBLE) AS fantasy_score,
         f.eliminations, f.assists, f.deaths, f.damage_dealt AS damage,
         f.healing_done AS healing, f.damage_mitigated AS mitigated,
         f.map_win, f.match_win, f.region, f.tournament_id,
         f.stat_id, f.match_map_id, f.match_start, f.tournament_phase_id AS stage_id,
         f.week_number
  FROM filtered f
  LEFT JOIN dim_time d ON d.stage_id = f.tournament_phase_id AND d.week_number = f.week_number
)"""

FACT_SELECT = """fk_player, fk_team, fk_opponent, fk_map, fk_time, fk_region, fk_team_ban,
  fk_opponent_ban, role, match_id, fantasy_score, eliminations, assists, deaths, damage,
  healing, mitigated, map_win, match_win, region, tournament_id"""


def with_fact(query: str) -> str:
    """A full query text: the fact CTEs followed by ``query``."""
    return f"WITH {FACT_CTES}\n{query}"


def with_enriched(query: str) -> str:
    return f"WITH {ENRICHED_CTES}\n{query}"
