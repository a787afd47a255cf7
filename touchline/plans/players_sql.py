"""Reference SQL (DuckDB) for the player results, over the input tables."""

CURRENT = """
cur AS (
  SELECT * FROM player_xgoals
  QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY fetched_at DESC) = 1),
names AS (
  SELECT player_id, player_name FROM players
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC) = 1)"""

CREDITED = "CASE WHEN starts_with({c}, '[') THEN json_extract_string({c}, '$[0]') ELSE {c} END"

GA_CURRENT = """
ga_cur AS (
  SELECT * FROM player_goals_added
  QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY fetched_at DESC) = 1),
ga_tot AS (
  SELECT *, coalesce(list_reduce(list_transform(kept, lambda e: coalesce(e.goals_added_above_avg, 0.0)),
                                 lambda a, b: a + b, 0.0), 0.0) AS total,
         coalesce(len(kept), 0)::INTEGER AS n_actions
  FROM (SELECT *, list_filter(data, lambda e, i: NOT coalesce(list_bool_or(list_transform(
                    data[i + 1:], lambda f: f.action_type IS NOT DISTINCT FROM e.action_type)), false)) AS kept
        FROM ga_cur))"""


def per96(v: str, m: str = "minutes") -> str:
    return f"(CASE WHEN {m} <> 0 THEN CAST({v} AS DOUBLE) / {m} * 96 ELSE 0.0 END)"


def r(x: str, n: int) -> str:
    return f"(round_even(({x}) * 1e{n}, 0) / 1e{n} + 0.0)"


PER96_RATES = f"""WITH {CURRENT}
SELECT player_id, season, minutes, {per96('xgoals')} AS xg96, {per96('xassists')} AS xa96,
       {per96('goals')} AS goals96, {per96('shots')} AS shots96
FROM cur"""

FIRST_TEAM_ID = f"""
SELECT DISTINCT team_id, {CREDITED.format(c='team_id')} AS team FROM (
  SELECT team_id FROM player_xgoals UNION ALL SELECT team_id FROM player_goals_added
  UNION ALL SELECT team_id FROM goalkeeper_xgoals)"""

FILTER_QUALIFIED = f"""WITH {CURRENT}
SELECT player_id, season, league, team_id, minutes, xgoals, xassists, goals, shots FROM cur WHERE minutes >= 500"""

FILTER_ROSTER_FLOOR = f"""WITH {CURRENT}
SELECT player_id, season, league, team_id, minutes, xgoals, xassists, goals, shots FROM cur WHERE minutes >= 90"""

FILTER_MIN_SHOTS = f"""WITH {CURRENT}
SELECT player_id, season, league, minutes, xgoals, goals, shots FROM cur
WHERE minutes >= 500 AND coalesce(shots, 0) >= 10"""

PLAYER_POOL = f"""WITH {CURRENT}, pool AS (
  SELECT *, {CREDITED.format(c='team_id')} AS credited FROM cur WHERE minutes >= 500)
SELECT p.league, p.season, p.player_id AS id, coalesce(n.player_name, p.player_id) AS name,
       coalesce(t.team_abbreviation, p.credited) AS team, p.minutes, p.xgoals AS xg, p.xassists AS xa, p.goals,
       coalesce(p.shots, 0) AS shots
FROM pool p LEFT JOIN names n USING (player_id) LEFT JOIN teams t ON t.team_id = p.credited"""

JOIN_PLAYER_LEFT = f"""WITH {CURRENT}
SELECT c.player_id, c.season, c.league, n.player_name, c.minutes, c.xgoals, c.goals
FROM cur c LEFT JOIN names n USING (player_id)"""

LOOKUP_WITH_FALLBACK = f"""WITH {CURRENT}, c AS (SELECT *, {CREDITED.format(c='team_id')} AS team_ref FROM cur)
SELECT c.player_id, c.season, coalesce(n.player_name, c.player_id) AS name, c.team_ref,
       coalesce(t.team_abbreviation, c.team_ref) AS team,
       CASE WHEN t.team_id IS NULL THEN coalesce(t.team_abbreviation, c.team_ref) ELSE t.team_name END AS team_name
FROM c LEFT JOIN names n USING (player_id) LEFT JOIN teams t ON t.team_id = c.team_ref"""

LOOKUP_ID_THEN_NAME = f"""WITH {CURRENT}, {GA_CURRENT.strip()},
pool AS (SELECT g.league, g.season, g.player_id, coalesce(n.player_name, g.player_id) AS name, g.total
         FROM ga_tot g LEFT JOIN names n USING (player_id) WHERE g.minutes_played >= 500),
by_name AS (SELECT league, season, name, arg_min(total, player_id) AS total FROM pool GROUP BY ALL),
roster AS (SELECT c.*, coalesce(n.player_name, c.player_id) AS name FROM cur c LEFT JOIN names n USING (player_id)
           WHERE c.minutes >= 90)
SELECT r.player_id, r.season, r.league, r.name, coalesce(i.total, b.total, 0.0) AS ga,
       (i.player_id IS NOT NULL OR b.name IS NOT NULL) AS ga_known
FROM roster r LEFT JOIN pool i ON i.player_id = r.player_id AND i.season = r.season
LEFT JOIN by_name b ON b.league = r.league AND b.season = r.season AND b.name = r.name"""

PLAYER_ACTION_TOTAL = f"""WITH {GA_CURRENT.strip()}
SELECT player_id, season, league, total, n_actions FROM ga_tot"""

PIVOT_ACTIONS = """WITH ga_cur AS (
  SELECT * FROM player_goals_added
  QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY fetched_at DESC) = 1)
SELECT player_id, season, minutes_played,
  coalesce(list_filter(data, lambda e: e.action_type = 'Dribbling')[-1].goals_added_above_avg, 0.0) AS dribbling,
  coalesce(list_filter(data, lambda e: e.action_type = 'Passing')[-1].goals_added_above_avg, 0.0) AS passing,
  coalesce(list_filter(data, lambda e: e.action_type = 'Shooting')[-1].goals_added_above_avg, 0.0) AS shooting
FROM ga_cur"""

ROUND_METRICS = f"""WITH {CURRENT}, k AS (
  SELECT * FROM goalkeeper_xgoals
  QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY fetched_at DESC) = 1)
SELECT player_id, season, 'player' AS kind, {r(per96('xgoals'), 4)} AS xg96_r, {r('xgoals', 3)} AS xg_r,
       NULL::DOUBLE AS gsae_r FROM cur
UNION ALL
SELECT player_id, season, 'keeper', NULL, NULL, {r('xgoals_gk_faced - goals_conceded', 3)} FROM k"""

PLAYER_LABELS = f"""WITH {CURRENT}, c AS (SELECT *, {CREDITED.format(c='team_id')} AS team_ref FROM cur),
l AS (SELECT c.player_id, c.season, coalesce(n.player_name, c.player_id) AS name,
             coalesce(t.team_abbreviation, c.team_ref, 'None') AS team
      FROM c LEFT JOIN names n USING (player_id) LEFT JOIN teams t ON t.team_id = c.team_ref)
SELECT player_id, season, name, regexp_extract(name, '(\\S+)\\s*$', 1) AS last_word,
       name || ' (' || team || ')' AS label, split_part(name || ' (' || team || ')', ' (', 1) AS recovered
FROM l"""

PICK_EXTREME = f"""WITH {CURRENT}, p AS (
  SELECT league, season, player_id, goals - xgoals AS score FROM cur
  WHERE minutes >= 500 AND goals - xgoals IS NOT NULL)
SELECT league, season, 'max' AS mode, arg_min(player_id, (-score, player_id)) AS player_id,
       arg_min(score, (-score, player_id)) AS score FROM p GROUP BY ALL
UNION ALL
SELECT league, season, 'min', arg_min(player_id, (score, player_id)), arg_min(score, (score, player_id))
FROM p GROUP BY ALL
UNION ALL
SELECT league, season, 'abs', arg_min(player_id, (-abs(score), player_id)), arg_min(score, (-abs(score), player_id))
FROM p GROUP BY ALL"""

POOL_SUMMARY = f"""WITH {CURRENT}, p AS (SELECT league, season, goals - xgoals AS m FROM cur WHERE minutes >= 500)
SELECT league, season, count(*) AS n, min(m) AS min_value, max(m) AS max_value, max(abs(m)) AS max_abs
FROM p GROUP BY ALL"""

COLLECT_GROUPS = f"""WITH {CURRENT}, p AS (
  SELECT league, season, {CREDITED.format(c='team_id')} AS team_id, player_id, minutes FROM cur WHERE minutes >= 90)
SELECT league, season, team_id, count(*)::INTEGER AS n,
       list({{'player_id': player_id, 'minutes': minutes}} ORDER BY minutes DESC, player_id) AS players
FROM p GROUP BY ALL"""

FLAG_HIGHLIGHT = f"""WITH {CURRENT}, v AS (SELECT league, season, player_id, xgoals AS score FROM cur WHERE minutes >= 500),
w AS (SELECT league, season, arg_min(player_id, (-score, player_id)) AS win FROM v WHERE score IS NOT NULL GROUP BY ALL)
SELECT v.league, v.season, v.player_id, v.score, coalesce(v.player_id = w.win, false) AS highlight,
       CASE WHEN v.player_id = w.win THEN 'most xG' END AS annotation
FROM v LEFT JOIN w USING (league, season)"""

TOP_N_BY_SCORE = f"""WITH {CURRENT}, v AS (
  SELECT league, season, player_id, xgoals + xassists AS score FROM cur
  WHERE minutes >= 500 AND xgoals + xassists IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY score DESC, player_id)::INTEGER AS position FROM v)
SELECT league, season, position, player_id, score FROM r WHERE position <= 20"""

ROSTER_CAP = f"""WITH {CURRENT}, p AS (
  SELECT league, season, {CREDITED.format(c='team_id')} AS team_id, player_id, minutes FROM cur WHERE minutes >= 90),
r AS (SELECT *, row_number() OVER (PARTITION BY league, season, team_id ORDER BY minutes DESC, player_id)::INTEGER AS slot
      FROM p)
SELECT league, season, team_id, slot, player_id, minutes FROM r WHERE slot <= 18"""


def _flag(view: str, score: str, mode: str = "max") -> str:
    order = {"max": f"(-{score}, player_id)", "abs": f"(-abs({score}), player_id)", "min": f"({score}, player_id)"}[mode]
    return f"""w AS (SELECT league, season, arg_min(player_id, {order}) AS win FROM {view}
                 WHERE {score} IS NOT NULL GROUP BY ALL)"""


PLAYER_FINISHING = f"""WITH {CURRENT}, v AS (
  SELECT league, season, player_id, minutes, {per96('goals')} AS g96, {per96('xgoals')} AS xg96 FROM cur
  WHERE minutes >= 500),
v2 AS (SELECT *, g96 - xg96 AS skill FROM v), {_flag('v2', 'skill')}
SELECT v2.league, v2.season, player_id, minutes, g96, xg96, skill, coalesce(player_id = w.win, false) AS highlight
FROM v2 LEFT JOIN w USING (league, season)"""

PLAYER_CREATION = f"""WITH {CURRENT}, v AS (
  SELECT league, season, player_id, {per96('xgoals')} AS xg96, {per96('xassists')} AS xa96 FROM cur
  WHERE minutes >= 500),
v2 AS (SELECT *, CASE WHEN xg96 IS NULL OR xa96 IS NULL THEN NULL ELSE least(xg96, xa96) END AS balance FROM v),
{_flag('v2', 'balance')}
SELECT v2.league, v2.season, player_id, xg96, xa96, balance, coalesce(player_id = w.win, false) AS highlight
FROM v2 LEFT JOIN w USING (league, season)"""

SHOT_QUALITY = f"""WITH {CURRENT}, v AS (
  SELECT league, season, player_id, shots, {per96('shots')} AS shots96, xgoals / shots AS xg_per_shot FROM cur
  WHERE minutes >= 500 AND coalesce(shots, 0) >= 10),
{_flag('v', 'xg_per_shot')}
SELECT v.league, v.season, player_id, shots, shots96, xg_per_shot, coalesce(player_id = w.win, false) AS highlight
FROM v LEFT JOIN w USING (league, season)"""

PLAYER_FINISHING_TOTALS = f"""WITH {CURRENT}, t AS (
  SELECT league, season, player_id, xgoals, goals,
         row_number() OVER (PARTITION BY league, season ORDER BY xgoals DESC, player_id)::INTEGER AS position
  FROM cur WHERE minutes >= 900 AND xgoals IS NOT NULL),
v AS (SELECT t.*, n.player_name AS name, goals - xgoals AS diff FROM t LEFT JOIN names n USING (player_id)
      WHERE position <= 20),
{_flag('v', 'diff', 'abs')}
SELECT v.league, v.season, position, player_id, name, xgoals, goals, diff,
       coalesce(player_id = w.win, false) AS highlight,
       CASE WHEN player_id = w.win THEN CASE WHEN diff > 0 THEN 'over' ELSE 'under' END END AS verdict
FROM v LEFT JOIN w USING (league, season)"""

GOALS_ADDED_LEADERBOARD = f"""WITH {GA_CURRENT.strip()},
p AS (SELECT * FROM ga_tot WHERE minutes_played >= 500),
n AS (SELECT league, season, count(*) AS n_qualified FROM p GROUP BY ALL),
r AS (SELECT league, season, player_id, total,
             row_number() OVER (PARTITION BY league, season ORDER BY total DESC, player_id)::INTEGER AS position FROM p)
SELECT r.league, r.season, position, player_id, total, n_qualified, position = 1 AS highlight
FROM r JOIN n USING (league, season) WHERE position <= 20"""

PLAYMAKING_STYLE = f"""WITH ga_cur AS (
  SELECT * FROM player_goals_added
  QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY fetched_at DESC) = 1),
v AS (SELECT league, season, player_id, minutes_played,
  {per96("coalesce(list_filter(data, lambda e: e.action_type = 'Dribbling')[-1].goals_added_above_avg, 0.0)", 'minutes_played')} AS drib96,
  {per96("coalesce(list_filter(data, lambda e: e.action_type = 'Passing')[-1].goals_added_above_avg, 0.0)", 'minutes_played')} AS passing96
  FROM ga_cur WHERE minutes_played >= 500),
v2 AS (SELECT *, passing96 - drib96 AS skew FROM v), {_flag('v2', 'skew')}
SELECT v2.league, v2.season, player_id, minutes_played, drib96, passing96, skew,
       coalesce(player_id = w.win, false) AS highlight
FROM v2 LEFT JOIN w USING (league, season)"""

GOALKEEPER_PERFORMANCE = f"""WITH {CURRENT}, k AS (
  SELECT * FROM goalkeeper_xgoals
  QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY fetched_at DESC) = 1),
v AS (SELECT k.league, k.season, k.player_id, coalesce(n.player_name, k.player_id) AS name,
             {per96('shots_faced', 'minutes_played')} AS shots96, xgoals_gk_faced - goals_conceded AS gsae
      FROM k LEFT JOIN names n USING (player_id) WHERE minutes_played >= 500),
{_flag('v', 'gsae')}
SELECT v.league, v.season, player_id, name, shots96, gsae, coalesce(player_id = w.win, false) AS highlight
FROM v LEFT JOIN w USING (league, season)"""

TEAM_ROSTERS = f"""WITH {CURRENT}, {GA_CURRENT.strip()},
pool AS (SELECT g.league, g.season, g.player_id, coalesce(n.player_name, g.player_id) AS name, g.total
         FROM ga_tot g LEFT JOIN names n USING (player_id) WHERE g.minutes_played >= 500),
by_name AS (SELECT league, season, name, arg_min(total, player_id) AS total FROM pool GROUP BY ALL),
roster AS (
  SELECT c.*, {CREDITED.format(c='c.team_id')} AS credited, coalesce(n.player_name, c.player_id) AS name,
         row_number() OVER (PARTITION BY c.league, c.season, {CREDITED.format(c='c.team_id')}
                            ORDER BY c.minutes DESC, c.player_id) AS slot
  FROM cur c LEFT JOIN names n USING (player_id) WHERE c.minutes >= 90)
SELECT r.league, r.season, r.credited AS team_id, r.player_id, r.name, r.minutes,
       {r(per96('r.xgoals', 'r.minutes'), 4)} AS xg96, {r(per96('r.xassists', 'r.minutes'), 4)} AS xa96,
       {r(per96('r.goals', 'r.minutes'), 4)} AS goals96, {r(per96('coalesce(r.shots, 0)', 'r.minutes'), 4)} AS shots96,
       {r('coalesce(i.total, b.total, 0.0)', 3)} AS ga, (i.player_id IS NOT NULL OR b.name IS NOT NULL) AS ga_known
FROM roster r LEFT JOIN pool i ON i.player_id = r.player_id AND i.season = r.season
LEFT JOIN by_name b ON b.league = r.league AND b.season = r.season AND b.name = r.name
WHERE r.slot <= 18"""

TEAMMATE_LEADERS = f"""WITH ros AS ({TEAM_ROSTERS.replace('WITH ', 'WITH ', 1)}),
long AS (
  SELECT league, season, team_id, player_id, minutes, m.metric, m.value
  FROM ros, LATERAL (VALUES ('xg96', xg96), ('xa96', xa96), ('goals96', goals96), ('shots96', shots96),
                            ('minutes', minutes::DOUBLE), ('ga', ga)) m(metric, value)
  WHERE m.value IS NOT NULL)
SELECT league, season, team_id, metric, arg_min(player_id, (-value, -minutes, player_id)) AS player_id,
       arg_min(value, (-value, -minutes, player_id)) AS value
FROM long GROUP BY ALL"""

SCAN_DIMENSIONS = """SELECT player_id, player_name, updated_at FROM players
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC) = 1"""

QUERIES = {
    "per96_rates": PER96_RATES,
    "first_team_id": FIRST_TEAM_ID,
    "filter_qualified": FILTER_QUALIFIED,
    "filter_roster_floor": FILTER_ROSTER_FLOOR,
    "filter_min_shots": FILTER_MIN_SHOTS,
    "player_pool": PLAYER_POOL,
    "join_player_left": JOIN_PLAYER_LEFT,
    "lookup_with_fallback": LOOKUP_WITH_FALLBACK,
    "lookup_id_then_name": LOOKUP_ID_THEN_NAME,
    "player_action_total": PLAYER_ACTION_TOTAL,
    "pivot_actions": PIVOT_ACTIONS,
    "round_metrics": ROUND_METRICS,
    "player_labels": PLAYER_LABELS,
    "pick_extreme": PICK_EXTREME,
    "pool_summary": POOL_SUMMARY,
    "collect_groups": COLLECT_GROUPS,
    "flag_highlight": FLAG_HIGHLIGHT,
    "top_n_by_score": TOP_N_BY_SCORE,
    "roster_cap": ROSTER_CAP,
    "player_finishing": PLAYER_FINISHING,
    "player_creation": PLAYER_CREATION,
    "shot_quality": SHOT_QUALITY,
    "player_finishing_totals": PLAYER_FINISHING_TOTALS,
    "goals_added_leaderboard": GOALS_ADDED_LEADERBOARD,
    "playmaking_style": PLAYMAKING_STYLE,
    "goalkeeper_performance": GOALKEEPER_PERFORMANCE,
    "team_rosters": TEAM_ROSTERS,
    "teammate_leaders": TEAMMATE_LEADERS,
    "scan_dimensions": SCAN_DIMENSIONS,
    "sink_view_json": """WITH cur AS (SELECT * FROM player_xgoals
  QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY fetched_at DESC) = 1)
SELECT league, season, team_id,
  list({'player_id': player_id, 'minutes': minutes, 'xgoals': xgoals} ORDER BY minutes DESC NULLS LAST, player_id)
    AS players
FROM cur GROUP BY ALL""",
    "sink_csv": """SELECT player_id, season, league, team_id, minutes, xgoals, xassists, goals, shots, fetched_at
FROM player_xgoals QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY fetched_at DESC) = 1""",
    "tabular_export": f"""WITH {CURRENT}
SELECT c.league, c.season, c.player_id, n.player_name, c.team_id, c.minutes, c.xgoals, c.xassists, c.goals, c.shots
FROM cur c LEFT JOIN names n USING (player_id) WHERE c.minutes >= 900""",
    "validate_stats_rows": """SELECT player_id, team_id, league, season, minutes, xgoals, xassists, goals,
  coalesce(shots, 0) AS shots, fetched_at,
  NOT (player_id IS NULL OR team_id IS NULL OR minutes IS NULL OR xgoals IS NULL OR xassists IS NULL OR goals IS NULL) AS valid,
  CASE WHEN player_id IS NULL THEN 'player_id' WHEN team_id IS NULL THEN 'team_id' WHEN minutes IS NULL THEN 'minutes'
       WHEN xgoals IS NULL THEN 'xgoals' WHEN xassists IS NULL THEN 'xassists' WHEN goals IS NULL THEN 'goals' END AS reason
FROM player_xgoals""",
}
