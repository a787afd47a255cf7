"""Reference SQL (DuckDB) for stat lines."""

MATCH_STAT_LINES = """WITH e AS (
  SELECT DISTINCT ON (match_id, index) match_id, team.id AS team_id, player.id AS player_id, type.name AS kind, shot FROM match_events),
l AS (SELECT 'player' AS level, * FROM e WHERE player_id IS NOT NULL
      UNION ALL SELECT 'team', * REPLACE (NULL AS player_id) FROM e)
SELECT level, match_id, team_id, player_id, count(*) AS events,
       count(*) FILTER (WHERE kind = 'Pass') AS passes, count(*) FILTER (WHERE kind = 'Carry') AS carries,
       count(*) FILTER (WHERE kind = 'Dribble') AS dribbles, count(*) FILTER (WHERE kind = 'Duel') AS duels,
       count(*) FILTER (WHERE kind = 'Pressure') AS pressures, count(*) FILTER (WHERE kind = 'Interception') AS interceptions,
       count(*) FILTER (WHERE kind = 'Clearance') AS clearances, count(*) FILTER (WHERE kind = 'Ball Recovery') AS recoveries,
       count(*) FILTER (WHERE kind = 'Foul Committed') AS fouls, count(*) FILTER (WHERE kind = 'Shot') AS shots,
       count(*) FILTER (WHERE kind = 'Shot' AND shot.outcome.name = 'Goal') AS goals,
       coalesce(sum(shot.xg) FILTER (WHERE kind = 'Shot'), 0) AS xg
FROM l GROUP BY ALL"""

QUERIES = {"match_stat_lines": MATCH_STAT_LINES}
