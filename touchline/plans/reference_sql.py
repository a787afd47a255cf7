"""Reference SQL (DuckDB dialect) stating what each result holds.

Tests run these over the input tables, registered as views under their
names, and compare with the Spark results.  The constants live beside the
query code in the ``*_sql`` modules; this module gathers them by result name.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from touchline.plans import (
        expected_sql, history_sql, match_stats_sql, player_links_sql, players_sql, shots_sql, teams_sql, trends_sql,
    )

    out: dict[str, str] = {}
    for mod in (players_sql, teams_sql, shots_sql, history_sql, trends_sql, player_links_sql,
                expected_sql, match_stats_sql):
        out.update(mod.QUERIES)
    return out
