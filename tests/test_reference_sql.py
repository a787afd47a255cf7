"""Every library query with reference SQL returns the rows the SQL states.

The SQL (DuckDB) runs over the same Parquet tables, registered as views
under their names; rows are compared as multisets with a tight float
tolerance.  The queries run over the small odd-rows folder (nulls, repeats,
repeated keys) and the smallest scale.
"""

from __future__ import annotations

import pytest

from tests.sql_compare import compare
from touchline.plans import chances, expected, history, jobs, match_stats, player_links, players, shots, teams, trends
from touchline.plans.reference_sql import reference_sql

QUERIES = {
    "scan_dimensions": players.scan_dimensions,
    "scan_competitions": shots.scan_competitions,
    "scan_matches": shots.scan_matches,
    "sink_csv": jobs.sink_csv,
    "sink_view_json": jobs.sink_view_json,
    "sink_snapshot": jobs.sink_snapshot,
    "filter_qualified": players.filter_qualified_rows,
    "filter_roster_floor": players.filter_roster_rows,
    "filter_min_shots": players.filter_min_shots_rows,
    "filter_match_stage": shots.filter_match_stage_rows,
    "player_pool": players.player_pool,
    "flatten_shots": shots.flatten_shots,
    "mirror_shots": shots.mirror_shots,
    "join_team_inner": teams.join_team_inner,
    "join_player_left": players.join_player_names,
    "lookup_with_fallback": players.lookup_with_fallback,
    "lookup_id_then_name": players.roster_goals_added_lookup,
    "season_shots": shots.season_shots,
    "match_label": shots.match_label,
    "team_action_totals": teams.team_action_totals,
    "player_action_total": players.player_action_total,
    "season_goal_totals": history.season_goal_totals,
    "team_season_goal_totals": history.team_season_goal_totals,
    "pick_extreme": players.pick_extreme,
    "league_medians": teams.league_medians,
    "collect_groups": players.collect_roster_groups,
    "pool_summary": players.pool_summary,
    "rank_sum_ordinal": teams.rank_sum_ordinal,
    "rank_sum_average": teams.rank_sum_average,
    "flag_highlight": players.flag_most_xg,
    "relative_shot_weight": shots.relative_shot_weight,
    "top_n_by_score": players.top_n_by_score,
    "roster_cap": players.roster_cap,
    "snapshot_retention": jobs.snapshot_retention,
    "snapshot_changes": jobs.snapshot_changes,
    "per96_rates": players.per96_rates,
    "first_team_id": players.first_team_id_values,
    "canonical_team": history.canonical_team,
    "pivot_actions": players.pivot_actions,
    "recode_outcome": shots.outcome_labels,
    "round_metrics": players.round_metrics,
    "player_labels": players.player_labels,
    "league_picture": teams.league_picture,
    "team_xg_differential": teams.team_xg_differential,
    "team_goals_added": teams.team_goals_added,
    "player_finishing": players.player_finishing,
    "player_finishing_totals": players.player_finishing_totals,
    "player_creation": players.player_creation,
    "shot_quality": players.shot_quality,
    "goals_added_leaderboard": players.goals_added_leaderboard,
    "playmaking_style": players.playmaking_style,
    "goalkeeper_performance": players.goalkeeper_performance,
    "team_rosters": players.team_rosters,
    "league_scoring_trend": history.league_scoring_trend,
    "teammate_leaders": players.teammate_leaders,
    "team_scoring_by_season": history.team_scoring_by_season,
    "shot_map": shots.shot_map,
    "match_listing": shots.match_listing,
    "order_results": teams.order_results,
    "tabular_export": jobs.tabular_export,
    "historical_trend_report": history.historical_trend_report,
    "match_event_load": jobs.match_event_load,
    "validate_stats_rows": jobs.validate_stats_rows,
    "xg_race": chances.xg_race,
    "results_against_xg": chances.results_against_xg,
    "player_year_over_year": trends.player_year_over_year,
    "historical_club_record": history.historical_club_record,
    "player_bridge": player_links.player_bridge,
    "expected_points_table": expected.expected_points_table,
    "finishing_skill_test": expected.finishing_skill_test,
    "match_stat_lines": match_stats.match_stat_lines,
    "weekly_form": trends.weekly_form,
    "club_goal_history": history.club_goal_history,
}

# Jobs that write thousands of partition folders run on one folder only.
SLOW = {"sink_snapshot", "snapshot_retention", "snapshot_changes"}


def test_every_reference_statement_has_a_query():
    assert set(reference_sql()) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    sql = reference_sql().get(name)
    if sql is None:
        pytest.skip("no reference SQL")
    msg = compare(QUERIES[name](spark, odd_dir), odd_dir, sql)
    assert msg is None, msg


@pytest.mark.parametrize("name", sorted(set(QUERIES) - SLOW))
def test_matches_reference_sql_at_small_scale(spark, small_dir, name):
    sql = reference_sql().get(name)
    if sql is None:
        pytest.skip("no reference SQL")
    msg = compare(QUERIES[name](spark, small_dir), small_dir, sql)
    assert msg is None, msg
