"""Reference SQL (DuckDB) for chances and trends, over the input tables."""

SHOTS = """
s AS (SELECT DISTINCT ON (match_id, index) match_id, index AS event_pos, period, minute, second, team.id AS team_id,
             CAST(coalesce(shot.xg, 0) AS DECIMAL(24, 12)) AS xg,
             CASE WHEN shot.outcome.name = 'Goal' THEN 1 ELSE 0 END AS goal
      FROM match_events WHERE type.name = 'Shot')"""

XG_RACE = f"""WITH {SHOTS.strip()}
SELECT a.match_id, a.event_pos, a.period, a.minute, a.second, a.team_id, CAST(a.xg AS DOUBLE) AS xg,
       CAST(sum(CASE WHEN b.team_id IS NOT DISTINCT FROM a.team_id THEN b.xg ELSE 0 END) AS DOUBLE) AS team_xg,
       CAST(sum(CASE WHEN b.team_id IS DISTINCT FROM a.team_id THEN b.xg ELSE 0 END) AS DOUBLE) AS other_xg,
       sum(CASE WHEN b.team_id IS NOT DISTINCT FROM a.team_id THEN b.goal ELSE 0 END) AS team_goals,
       sum(CASE WHEN b.team_id IS DISTINCT FROM a.team_id THEN b.goal ELSE 0 END) AS other_goals
FROM s a JOIN s b ON a.match_id = b.match_id AND b.event_pos <= a.event_pos GROUP BY ALL"""

RESULTS_AGAINST_XG = f"""WITH {SHOTS.strip()}, r AS (
  SELECT competition_id, season_id, match_id, home_score - away_score AS goal_diff,
    coalesce((SELECT sum(xg) FROM s WHERE s.match_id = m.match_id AND s.team_id = m.home_team.home_team_id), 0) AS home_xg,
    coalesce((SELECT sum(xg) FROM s WHERE s.match_id = m.match_id AND s.team_id = m.away_team.away_team_id), 0) AS away_xg
  FROM matches m WHERE match_id IN (SELECT match_id FROM match_events))
SELECT competition_id, season_id, match_id, CAST(home_xg AS DOUBLE) AS home_xg, CAST(away_xg AS DOUBLE) AS away_xg,
       goal_diff, CAST(home_xg - away_xg AS DOUBLE) AS xg_diff, CAST(goal_diff - (home_xg - away_xg) AS DOUBLE) AS surprise,
       row_number() OVER (PARTITION BY competition_id, season_id
                          ORDER BY abs(goal_diff - (home_xg - away_xg)) DESC, match_id) = 1 AS highlight
FROM r"""

PLAYER_YEAR_OVER_YEAR = """WITH cur AS (
  SELECT DISTINCT ON (player_id, season) * FROM player_xgoals ORDER BY player_id, season, fetched_at DESC),
p AS (SELECT league, season, player_id, xgoals / minutes * 96 AS xg96, xassists / minutes * 96 AS xa96
      FROM cur WHERE minutes >= 500),
c AS (SELECT p.*, q.season AS prev_season, p.xg96 - q.xg96 AS xg96_change, p.xa96 - q.xa96 AS xa96_change
      FROM p LEFT JOIN p q ON q.player_id = p.player_id
        AND q.season = (SELECT max(season) FROM p o WHERE o.player_id = p.player_id AND o.season < p.season))
SELECT *, xg96_change IS NOT NULL AND row_number() OVER (
  PARTITION BY league, season ORDER BY xg96_change DESC NULLS LAST, player_id) = 1 AS highlight
FROM c"""

WEEKLY_FORM = """WITH f AS (
  SELECT DISTINCT ON (player_id, season, fetched_at) * REPLACE (
    xgoals::DECIMAL(24, 12) AS xgoals, xassists::DECIMAL(24, 12) AS xassists) FROM player_xgoals),
w AS (SELECT b.league, b.season, b.player_id, b.fetched_at, a.fetched_at AS since,
             date_trunc('week', b.fetched_at)::DATE AS week, b.minutes - a.minutes AS minutes,
             (b.xgoals - a.xgoals)::DOUBLE AS xgoals, (b.xassists - a.xassists)::DOUBLE AS xassists,
             b.goals - a.goals AS goals, b.shots - a.shots AS shots
      FROM f b ASOF JOIN f a ON a.player_id = b.player_id AND a.season = b.season AND b.fetched_at > a.fetched_at)
SELECT *, coalesce(xgoals > 0, false) AND row_number() OVER (
  PARTITION BY league, season, week ORDER BY xgoals DESC NULLS LAST, player_id, fetched_at DESC) = 1 AS highlight
FROM w"""

QUERIES = {
    "weekly_form": WEEKLY_FORM,
    "xg_race": XG_RACE,
    "results_against_xg": RESULTS_AGAINST_XG,
    "player_year_over_year": PLAYER_YEAR_OVER_YEAR,
}
