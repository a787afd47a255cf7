"""Reference SQL (DuckDB) for what chances were worth.

The number of goals from shots of chance p each is found from its characteristic
function: the product of 1 - p + p * exp(i*t) at as many angles t as there are
possible results.  The queries build the same chances up shot by shot instead.
"""

EXPECTED_POINTS_TABLE = """WITH
s AS (SELECT DISTINCT ON (match_id, index) match_id, team.id AS team_id, coalesce(shot.xg, 0) AS p
      FROM match_events WHERE type.name = 'Shot'),
m AS (SELECT competition_id, season_id, match_id, home_team.home_team_id AS home, away_team.away_team_id AS away,
             home_score - away_score AS diff
      FROM matches WHERE competition_stage.name = 'Regular Season' AND match_id IN (SELECT match_id FROM match_events)),
side AS (SELECT competition_id, season_id, match_id, home AS team_id, away AS other, diff FROM m
         UNION ALL SELECT competition_id, season_id, match_id, away, home, -diff FROM m),
shot AS (SELECT side.match_id, side.team_id, p, if(s.team_id = side.team_id, 1, -1) AS sign
         FROM side JOIN s ON s.match_id = side.match_id AND s.team_id IN (side.team_id, other)),
n AS (SELECT match_id, team_id, count(*) AS n FROM shot GROUP BY ALL),
angle AS (SELECT match_id, team_id, n, 2 * pi() * unnest(range(2 * n + 1)) / (2 * n + 1) AS t FROM n),
wave AS (SELECT match_id, team_id, n, t, exp(sum(ln(pow(1 - p + p * cos(t), 2) + pow(p * sin(t), 2)) / 2)) AS size,
                sum(sign * atan2(p * sin(t), 1 - p + p * cos(t))) AS turn
         FROM angle JOIN shot USING (match_id, team_id) GROUP BY ALL),
worth AS (SELECT match_id, team_id, sum(size * cos(turn - t * d) * if(d > 0, 3, 1) / (2 * n + 1)) AS worth
          FROM (SELECT *, unnest(range(n + 1)) AS d FROM wave) GROUP BY ALL),
t AS (SELECT competition_id, season_id, team_id, count(*) AS played,
             sum(CASE WHEN diff > 0 THEN 3 WHEN diff = 0 THEN 1 ELSE 0 END) AS points, sum(diff) AS goal_diff,
             sum(coalesce(worth, 1)) AS xpoints
      FROM side LEFT JOIN worth USING (match_id, team_id) GROUP BY ALL)
SELECT competition_id, season_id, team_id,
       row_number() OVER (PARTITION BY competition_id, season_id ORDER BY points DESC, goal_diff DESC, team_id) AS position,
       played, points, goal_diff, xpoints, points - xpoints AS luck,
       row_number() OVER (PARTITION BY competition_id, season_id
                          ORDER BY round(abs(points - xpoints), 9) DESC, team_id) = 1 AS highlight
FROM t"""

FINISHING_SKILL_TEST = """WITH
s AS (SELECT DISTINCT ON (match_id, index) player.id AS player_id, shot.xg AS p, shot.outcome.name IS NOT DISTINCT FROM 'Goal' AS goal
      FROM match_events WHERE type.name = 'Shot' AND player.id IS NOT NULL AND shot.xg IS NOT NULL),
n AS (SELECT player_id, count(*) AS shots, count(*) FILTER (WHERE goal) AS goals, sum(p) AS xg, 2 * count(*) + 1 AS n
      FROM s GROUP BY ALL),
angle AS (SELECT player_id, n, 2 * pi() * unnest(range(n)) / n AS t FROM n),
wave AS (SELECT player_id, t, exp(sum(ln(pow(1 - p + p * cos(t), 2) + pow(p * sin(t), 2)) / 2)) AS size,
                sum(atan2(p * sin(t), 1 - p + p * cos(t))) AS turn
         FROM angle JOIN s USING (player_id) GROUP BY ALL),
chance AS (SELECT player_id, k, sum(size * cos(turn - t * k)) / any_value(n) AS p
           FROM wave JOIN (SELECT player_id, n, unnest(range(shots + 1)) AS k FROM n) USING (player_id) GROUP BY ALL),
j AS (SELECT player_id, shots, goals, xg, sum(p) FILTER (WHERE k >= goals) AS p_more, sum(p) FILTER (WHERE k <= goals) AS p_fewer
      FROM n JOIN chance USING (player_id) GROUP BY ALL)
SELECT *, CASE WHEN p_more < 0.05 THEN 'above' WHEN p_fewer < 0.05 THEN 'below' ELSE 'open' END AS verdict FROM j"""

QUERIES = {"expected_points_table": EXPECTED_POINTS_TABLE, "finishing_skill_test": FINISHING_SKILL_TEST}
