"""Reference SQL (DuckDB) for the historical box-score results."""

CLUBS = """
c AS (
  SELECT f.*, regexp_replace(f.squad, '^\\s+|\\s+$', '', 'g') AS stripped FROM field_player_seasons f),
k AS (SELECT c.*, coalesce(a.team_id, c.stripped) AS club FROM c LEFT JOIN squad_aliases a ON a.alias = lower(c.stripped)),
cg AS (SELECT season, club, coalesce(sum(gls), 0)::BIGINT AS goals FROM k GROUP BY ALL)"""

TOTALS = """
tot AS (SELECT season, coalesce(sum(gls), 0)::BIGINT AS goals, count(*) AS players FROM field_player_seasons GROUP BY ALL)"""

SEASON_GOAL_TOTALS = f"""WITH {TOTALS.strip()} SELECT * FROM tot"""

TEAM_SEASON_GOAL_TOTALS = f"""WITH {CLUBS.strip()} SELECT * FROM cg"""

LEAGUE_SCORING_TREND = f"""WITH {TOTALS.strip()},
p AS (SELECT arg_min(season, (-goals, season)) AS peak, arg_min(season, (goals, season)) AS trough FROM tot)
SELECT season, goals, season = p.peak AS is_peak, season = p.trough AS is_trough FROM tot, p"""

CANONICAL_TEAM = """WITH s AS (SELECT DISTINCT squad FROM field_player_seasons),
c AS (SELECT squad, regexp_replace(squad, '^\\s+|\\s+$', '', 'g') AS stripped FROM s)
SELECT c.squad, coalesce(a.team_id, c.stripped) AS team_id, coalesce(a.display_name, c.stripped) AS display_name,
       a.team_id IS NOT NULL AS matched
FROM c LEFT JOIN squad_aliases a ON a.alias = lower(c.stripped)"""

LEADERS = """
lead AS (SELECT season, arg_min(club, (-goals, club IS NULL, club)) AS leader_team,
                arg_min(goals, (-goals, club IS NULL, club)) AS leader_goals FROM cg GROUP BY ALL)"""

KNOWN_LEADERS = LEADERS.replace("(-goals, club IS NULL, club)", "(club IS NULL, -goals, club)")

TEAM_SCORING_BY_SEASON = f"""WITH {CLUBS.strip()}, {KNOWN_LEADERS.strip()}
SELECT cg.season, club, goals, coalesce(club IS NOT DISTINCT FROM leader_team, false) AS is_leader
FROM cg JOIN lead USING (season)"""

HISTORICAL_TREND_REPORT = f"""WITH {CLUBS.strip()}, {LEADERS.strip()}, {TOTALS.strip()},
p AS (SELECT arg_min(season, (-goals, season)) AS peak, arg_min(season, (goals, season)) AS trough FROM tot)
SELECT tot.season, tot.goals AS total_goals, tot.season = p.peak AS is_peak, tot.season = p.trough AS is_trough,
       lead.leader_team, lead.leader_goals
FROM tot CROSS JOIN p LEFT JOIN lead USING (season)"""

HISTORICAL_CLUB_RECORD = """WITH
club AS (SELECT squad, coalesce(a.team_id, stripped) AS club FROM (
  SELECT squad, regexp_replace(squad, '^\\s+|\\s+$', '', 'g') AS stripped FROM (
    SELECT squad FROM field_player_seasons UNION SELECT squad FROM goalkeeper_seasons)) s
  LEFT JOIN squad_aliases a ON a.alias = lower(stripped)),
f AS (SELECT season, club, sum(coalesce(gls, 0))::BIGINT AS goals_for
      FROM field_player_seasons t JOIN club ON t.squad IS NOT DISTINCT FROM club.squad GROUP BY ALL),
k AS (SELECT season, club, sum(coalesce(ga, 0))::BIGINT AS goals_against,
        (sum(saves) FILTER (WHERE sota IS NOT NULL))::DOUBLE / nullif(sum(sota) FILTER (WHERE saves IS NOT NULL), 0) AS save_share
      FROM goalkeeper_seasons t JOIN club ON t.squad IS NOT DISTINCT FROM club.squad GROUP BY ALL)
SELECT coalesce(f.season, k.season) AS season, coalesce(f.club, k.club) AS club, goals_for, goals_against,
       goals_for - goals_against AS goal_diff, save_share
FROM f FULL JOIN k ON f.season = k.season AND f.club IS NOT DISTINCT FROM k.club"""

CLUB_GOAL_HISTORY = """WITH
cur AS (SELECT DISTINCT ON (team_id, season) * FROM team_xgoals ORDER BY team_id, season, fetched_at DESC),
r AS (SELECT season, squad, coalesce(gls, 0) AS box, NULL AS service FROM field_player_seasons
      UNION ALL SELECT season, coalesce(team_name, cur.team_id), NULL, goals_for FROM cur LEFT JOIN teams USING (team_id)),
k AS (SELECT season, regexp_replace(squad, '^\\s+|\\s+$', '', 'g') AS name, box, service FROM r),
g AS (SELECT season, coalesce(a.team_id, name) AS club, sum(box)::BIGINT AS box_goals, sum(service)::BIGINT AS service_goals,
             coalesce(sum(service), sum(box))::BIGINT AS goals
      FROM k LEFT JOIN squad_aliases a ON a.alias = lower(name) GROUP BY ALL)
SELECT g.*, p.season AS prev_season, g.goals - p.goals AS change
FROM g LEFT JOIN g p ON p.club IS NOT DISTINCT FROM g.club
  AND p.season = (SELECT max(season) FROM g o WHERE o.club IS NOT DISTINCT FROM g.club AND o.season < g.season)"""

QUERIES = {
    "club_goal_history": CLUB_GOAL_HISTORY,
    "historical_club_record": HISTORICAL_CLUB_RECORD,
    "season_goal_totals": SEASON_GOAL_TOTALS,
    "team_season_goal_totals": TEAM_SEASON_GOAL_TOTALS,
    "league_scoring_trend": LEAGUE_SCORING_TREND,
    "canonical_team": CANONICAL_TEAM,
    "team_scoring_by_season": TEAM_SCORING_BY_SEASON,
    "historical_trend_report": HISTORICAL_TREND_REPORT,
}
