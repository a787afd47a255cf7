"""Reference SQL (DuckDB) for the event-feed results, over the input tables."""

SHOTS = """
ev AS (SELECT DISTINCT ON (match_id, index) * FROM match_events WHERE type.name = 'Shot'),
flat AS (
  SELECT match_id, index AS event_pos, player.name AS player, team.name AS team, minute, second,
         location[1] AS x, location[2] AS y, shot.xg AS xg, shot.outcome.name AS outcome,
         shot.body_part.name AS body_part, shot.technique.name AS technique, period, loaded_at
  FROM ev)"""

LABEL = """CASE outcome WHEN 'Goal' THEN 'Goal' WHEN 'Saved' THEN 'Saved' WHEN 'Off T' THEN 'Off target'
  WHEN 'Blocked' THEN 'Blocked' WHEN 'Wayward' THEN 'Wayward' WHEN 'Post' THEN 'Hit the post'
  WHEN 'Saved to Post' THEN 'Saved (post)' WHEN 'Saved Off Target' THEN 'Saved' ELSE outcome END"""

FLATTEN_SHOTS = f"""WITH {SHOTS.strip()}
SELECT match_id, event_pos, player, team, minute, second, x, y, xg, outcome, body_part, technique FROM flat"""

MIRROR_SHOTS = f"""WITH {SHOTS.strip()}
SELECT match_id, event_pos, CASE WHEN x < 60 THEN 120 - x ELSE x END AS x,
       CASE WHEN x < 60 THEN 80 - y ELSE y END AS y
FROM flat WHERE x IS NOT NULL"""

RELATIVE_SHOT_WEIGHT = f"""WITH {SHOTS.strip()}, v AS (SELECT match_id, event_pos, coalesce(xg, 0.0) AS xg FROM flat),
m AS (SELECT *, max(xg) OVER (PARTITION BY match_id) AS mx FROM v)
SELECT match_id, event_pos, xg, sqrt(xg / CASE WHEN mx = 0 THEN 0.1 ELSE mx END) AS weight FROM m"""

SHOT_MAP = f"""WITH {SHOTS.strip()}, v AS (
  SELECT *, coalesce(xg, 0.0) AS xg0, max(coalesce(xg, 0.0)) OVER (PARTITION BY match_id) AS mx,
    row_number() OVER (PARTITION BY match_id ORDER BY (xg IS NULL), NOT (outcome = 'Goal' AND xg IS NOT NULL),
                       CASE WHEN outcome = 'Goal' THEN xg ELSE -xg END NULLS LAST, event_pos) AS rk
  FROM flat)
SELECT match_id, event_pos, player, minute, CASE WHEN x < 60 THEN 120 - x ELSE x END AS x,
       CASE WHEN x < 60 THEN 80 - y ELSE y END AS y, xg, outcome, {LABEL} AS label,
       sqrt(xg0 / CASE WHEN mx = 0 THEN 0.1 ELSE mx END) AS weight, (rk = 1 AND xg IS NOT NULL) AS highlight
FROM v"""

SEASON_SHOTS = f"""WITH {SHOTS.strip()}
SELECT f.match_id, m.match_date, f.event_pos, f.player, f.team, f.xg, f.outcome
FROM flat f JOIN matches m USING (match_id)"""

MATCH_LABEL = """WITH ids AS (SELECT DISTINCT match_id FROM match_events)
SELECT i.match_id, CASE WHEN m.match_id IS NULL THEN 'match ' || i.match_id::VARCHAR
  ELSE m.home_team.home_team_name || ' ' || m.home_score::VARCHAR || '-' || m.away_score::VARCHAR || ' '
       || m.away_team.away_team_name || ' (' || strftime(m.match_date, '%Y-%m-%d') || ')' END AS label
FROM ids i LEFT JOIN matches m USING (match_id)"""

MATCH_LISTING = """SELECT competition_id, season_id,
  row_number() OVER (PARTITION BY competition_id, season_id ORDER BY match_date, match_id)::INTEGER AS position,
  match_id, match_date, home_team.home_team_name AS home_team, away_team.away_team_name AS away_team,
  home_score, away_score, coalesce(competition_stage.name, '') AS stage
FROM matches"""

FILTER_MATCH_STAGE = """SELECT match_id, competition_id, season_id, match_date, competition_stage.name AS stage_name
FROM matches WHERE competition_stage.name = 'Final'"""

RECODE_OUTCOME = f"""SELECT outcome, {LABEL} AS label FROM (
  SELECT DISTINCT shot.outcome.name AS outcome FROM match_events WHERE type.name = 'Shot')"""

SCAN_COMPETITIONS = """SELECT DISTINCT competition_id, season_id, competition_name, season_name, country_name, match_updated
FROM competitions WHERE competition_name = 'MWL Premier Division'"""

SCAN_MATCHES = """WITH s AS (SELECT DISTINCT competition_id, season_id FROM competitions
  WHERE competition_name = 'MWL Premier Division' AND season_name = '2022/2023' LIMIT 1)
SELECT match_id, match_date, home_team.home_team_name AS home_team_name, away_team.away_team_name AS away_team_name,
       home_score, away_score, competition_stage.name AS stage_name
FROM matches JOIN s USING (competition_id, season_id)"""

MATCH_EVENT_LOAD = """WITH ev AS (SELECT DISTINCT ON (match_id, index) * FROM match_events
                  WHERE match_id IN (SELECT match_id FROM matches))
SELECT e.match_id, e.index AS event_pos, e.period, e.minute, e.second, e.type.name AS type_name,
       e.team.id AS team_id, e.team.name AS team_name, e.player.id AS player_id, e.player.name AS player_name,
       e.location[1] AS x, e.location[2] AS y, e.shot.xg AS xg, e.shot.outcome.name AS outcome,
       m.competition_id, m.season_id, m.match_date
FROM ev e JOIN matches m USING (match_id)"""

QUERIES = {
    "flatten_shots": FLATTEN_SHOTS,
    "mirror_shots": MIRROR_SHOTS,
    "relative_shot_weight": RELATIVE_SHOT_WEIGHT,
    "shot_map": SHOT_MAP,
    "season_shots": SEASON_SHOTS,
    "match_label": MATCH_LABEL,
    "match_listing": MATCH_LISTING,
    "filter_match_stage": FILTER_MATCH_STAGE,
    "recode_outcome": RECODE_OUTCOME,
    "scan_competitions": SCAN_COMPETITIONS,
    "scan_matches": SCAN_MATCHES,
    "match_event_load": MATCH_EVENT_LOAD,
}
