"""Reference SQL (DuckDB) for links between the providers' players."""


def _key(name: str) -> str:
    return f"nullif(lower(regexp_replace(regexp_replace({name}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), '')"


PLAYER_BRIDGE = f"""WITH c AS (
  SELECT DISTINCT x.season, {_key('p.player_name')} AS key, p.player_id
  FROM players p JOIN player_xgoals x USING (player_id))
SELECT b.season, b.player, count(c.player_id) AS n_candidates,
       CASE WHEN count(c.player_id) = 1 THEN min(c.player_id) END AS player_id
FROM (SELECT DISTINCT season, player FROM field_player_seasons) b
LEFT JOIN c ON c.season = b.season AND c.key = {_key('b.player')}
GROUP BY b.season, b.player"""

QUERIES = {"player_bridge": PLAYER_BRIDGE}
