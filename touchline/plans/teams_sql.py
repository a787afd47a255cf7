"""Reference SQL (DuckDB) for the team results, over the input tables."""

CURRENT = """
cur AS (
  SELECT * FROM team_xgoals
  QUALIFY row_number() OVER (PARTITION BY team_id, season ORDER BY fetched_at DESC) = 1)"""

CREDITED = "CASE WHEN starts_with(team_id, '[') THEN json_extract_string(team_id, '$[0]') ELSE team_id END"

TOTALS = f"""
parts AS (
  SELECT league, season, {CREDITED} AS team_id,
    coalesce(list_reduce(list_transform(data, lambda e: coalesce(e.goals_added_for::VARCHAR::DECIMAL(38, 18), 0)),
                         lambda a, b: a + b, 0::DECIMAL(38, 18)), 0) AS f,
    coalesce(list_reduce(list_transform(data, lambda e: coalesce(e.goals_added_against::VARCHAR::DECIMAL(38, 18), 0)),
                         lambda a, b: a + b, 0::DECIMAL(38, 18)), 0) AS a
  FROM team_goals_added),
tot AS (SELECT league, season, team_id, sum(f)::DOUBLE AS ga_for, sum(a)::DOUBLE AS ga_against
        FROM parts GROUP BY ALL)"""

RANKS = f"""WITH {CURRENT.strip()}
SELECT league, season, team_id,
  row_number() OVER (PARTITION BY league, season ORDER BY xgoals_for DESC, team_id)::INTEGER AS attack_rank,
  row_number() OVER (PARTITION BY league, season ORDER BY xgoals_against, team_id)::INTEGER AS defence_rank,
  (attack_rank + defence_rank)::INTEGER AS rank_sum
FROM cur"""

RANK_SUM_AVERAGE = f"""WITH {CURRENT.strip()}, r AS (
  SELECT league, season, team_id,
    (rank() OVER (PARTITION BY league, season ORDER BY xgoals_for DESC)
     + (count(*) OVER (PARTITION BY league, season, xgoals_for) - 1) / 2.0)::DOUBLE AS attack_rank,
    (rank() OVER (PARTITION BY league, season ORDER BY xgoals_against)
     + (count(*) OVER (PARTITION BY league, season, xgoals_against) - 1) / 2.0)::DOUBLE AS defence_rank
  FROM cur)
SELECT *, attack_rank + defence_rank AS rank_sum FROM r"""

LEAGUE_MEDIANS = f"""WITH {CURRENT.strip()}
SELECT league, season, count(*) AS n_teams,
  percentile_cont(0.5) WITHIN GROUP (ORDER BY xgoals_for) AS median_xgf,
  percentile_cont(0.5) WITHIN GROUP (ORDER BY xgoals_against) AS median_xga,
  list_sort(list(xgoals_for))[(count(*) // 2 + 1)::INTEGER] AS upper_xgf,
  list_sort(list(xgoals_against))[(count(*) // 2 + 1)::INTEGER] AS upper_xga
FROM cur GROUP BY ALL"""

LEAGUE_PICTURE = f"""WITH {CURRENT.strip()}, r AS (
  SELECT c.league, c.season, c.team_id, coalesce(t.team_abbreviation, c.team_id) AS abbr,
    c.xgoals_for AS xgf, c.xgoals_against AS xga,
    row_number() OVER (PARTITION BY c.league, c.season ORDER BY c.xgoals_for DESC, c.team_id)::INTEGER AS attack_rank,
    row_number() OVER (PARTITION BY c.league, c.season ORDER BY c.xgoals_against, c.team_id)::INTEGER AS defence_rank
  FROM cur c LEFT JOIN teams t USING (team_id)),
r2 AS (SELECT *, (attack_rank + defence_rank)::INTEGER AS rank_sum,
  quantile_cont(xgf, 0.5) OVER (PARTITION BY league, season) AS median_xgf,
  quantile_cont(xga, 0.5) OVER (PARTITION BY league, season) AS median_xga FROM r),
w AS (SELECT league, season, arg_min(team_id, (rank_sum, team_id)) AS win FROM r2 GROUP BY ALL)
SELECT r2.league, r2.season, team_id, abbr, xgf, xga, attack_rank, defence_rank, rank_sum, median_xgf, median_xga,
       team_id = w.win AS highlight
FROM r2 JOIN w USING (league, season)"""

TEAM_XG_DIFFERENTIAL = f"""WITH {CURRENT.strip()}, v AS (
  SELECT league, season, team_id, xgoals_for - xgoals_against AS diff FROM cur),
w AS (SELECT league, season, arg_min(team_id, (-abs(diff), team_id)) AS win FROM v GROUP BY ALL)
SELECT v.league, v.season, team_id, diff,
  row_number() OVER (PARTITION BY v.league, v.season ORDER BY diff DESC, team_id)::INTEGER AS position,
  team_id = w.win AS highlight,
  CASE WHEN team_id = w.win THEN CASE WHEN diff < 0 THEN 'deficit' ELSE 'edge' END END AS direction
FROM v JOIN w USING (league, season)"""

TEAM_ACTION_TOTALS = f"""WITH {TOTALS.strip()}
SELECT league, season, team_id, ga_for, ga_against FROM tot"""

# Net values stay decimals until the end: halves are exact, and round to the even side.
TEAM_GOALS_ADDED = f"""WITH {TOTALS.strip()}, v AS (
  SELECT league, season, team_id, sum(f)::DOUBLE AS ga_for, sum(a)::DOUBLE AS ga_against,
         (sum(f) - sum(a))::DECIMAL(20, 12) AS net, net * 100::DECIMAL(3, 0) AS hundredths, floor(hundredths) AS below
  FROM parts GROUP BY ALL),
w AS (SELECT league, season, arg_min(team_id, (-abs(net), team_id)) AS win FROM v GROUP BY ALL)
SELECT v.league, v.season, team_id, coalesce(t.team_abbreviation, team_id) AS abbr, ga_for, ga_against, net::DOUBLE AS net,
  (below + CASE WHEN hundredths - below > 0.5 THEN 1 WHEN hundredths - below < 0.5 THEN 0
                ELSE abs(below % 2) END)::DOUBLE / 100 AS net_r,
  coalesce(team_id = w.win, false) AS highlight,
  CASE WHEN team_id = w.win THEN CASE WHEN net >= 0 THEN 'positive' ELSE 'negative' END END AS direction
FROM v LEFT JOIN w USING (league, season) LEFT JOIN teams t USING (team_id)"""

JOIN_TEAM_INNER = f"""WITH {CURRENT.strip()}
SELECT c.league, c.season, c.team_id, t.team_name, t.team_abbreviation, c.xgoals_for, c.xgoals_against,
       c.xgoal_difference
FROM cur c JOIN teams t USING (team_id)"""

SNAPSHOT_HISTORY = """
d AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS snapshot_date FROM team_xgoals),
h AS (
  SELECT d.snapshot_date, x.team_id, x.season, x.league, x.xgoals_for, x.xgoals_against, x.goals_for,
         x.goals_against, x.fetched_at
  FROM d JOIN team_xgoals x ON CAST(x.fetched_at AS DATE) <= d.snapshot_date
  QUALIFY row_number() OVER (PARTITION BY d.snapshot_date, x.team_id, x.season ORDER BY x.fetched_at DESC) = 1)"""

SINK_SNAPSHOT = f"""WITH {SNAPSHOT_HISTORY.strip()}
SELECT * FROM h"""

SNAPSHOT_RETENTION = f"""WITH {SNAPSHOT_HISTORY.strip()},
k AS (SELECT snapshot_date FROM d ORDER BY snapshot_date DESC LIMIT 12)
SELECT snapshot_date, team_id, season, league, xgoals_for, xgoals_against, fetched_at FROM h
WHERE snapshot_date IN (SELECT snapshot_date FROM k)"""

SNAPSHOT_CHANGES = f"""WITH {SNAPSHOT_HISTORY.strip()},
k AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date DESC) AS rk FROM d),
n AS (SELECT team_id, season, league, xgoals_for, xgoals_against, goals_for, goals_against, fetched_at
      FROM h JOIN k USING (snapshot_date) WHERE rk = 1),
o AS (SELECT team_id, season, league, xgoals_for, xgoals_against, goals_for, goals_against, fetched_at
      FROM h JOIN k USING (snapshot_date) WHERE rk = 2)
SELECT 'added' AS change, * FROM (SELECT * FROM n EXCEPT ALL SELECT * FROM o)
UNION ALL
SELECT 'removed', * FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM n)"""

ORDER_RESULTS = f"""WITH {CURRENT.strip()}, n AS (
  SELECT c.league, c.season, c.team_id,
    coalesce(regexp_replace(t.team_name, '^\\s+|\\s+$', '', 'g'), c.team_id) AS name,
    c.xgoals_for - c.xgoals_against AS v
  FROM cur c LEFT JOIN teams t USING (team_id))
SELECT league, season, team_id, name,
  row_number() OVER (PARTITION BY league, season ORDER BY v DESC, team_id)::INTEGER AS by_value,
  row_number() OVER (PARTITION BY league, season ORDER BY icu_sort_key(name, 'und'), team_id)::INTEGER AS by_name
FROM n"""

QUERIES = {
    "rank_sum_ordinal": RANKS,
    "rank_sum_average": RANK_SUM_AVERAGE,
    "league_medians": LEAGUE_MEDIANS,
    "league_picture": LEAGUE_PICTURE,
    "order_results": ORDER_RESULTS,
    "team_xg_differential": TEAM_XG_DIFFERENTIAL,
    "team_action_totals": TEAM_ACTION_TOTALS,
    "team_goals_added": TEAM_GOALS_ADDED,
    "join_team_inner": JOIN_TEAM_INNER,
    "sink_snapshot": SINK_SNAPSHOT,
    "snapshot_retention": SNAPSHOT_RETENTION,
    "snapshot_changes": SNAPSHOT_CHANGES,
}
