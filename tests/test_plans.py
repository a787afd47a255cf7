"""Physical plans and plan-level properties of the views."""

from __future__ import annotations

import re
from touchline.plans.shots import clean_events_view
from touchline.plans import match_stats
import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.plans import history, jobs, players, shots, teams
from touchline.plans.players import player_finishing_view
from touchline.tables import Tables

VIEWS = {
    "league_picture": teams.league_picture,
    "team_goals_added": teams.team_goals_added,
    "player_finishing": players.player_finishing,
    "player_finishing_totals": players.player_finishing_totals,
    "goals_added_leaderboard": players.goals_added_leaderboard,
    "team_rosters": players.team_rosters,
    "teammate_leaders": players.teammate_leaders,
    "shot_map": shots.shot_map,
    "season_shots": shots.season_shots,
    "team_scoring_by_season": history.team_scoring_by_season,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(VIEWS))
def test_views_run_in_the_jvm_without_pair_joins(spark, small_dir, name):
    plan = _plan(VIEWS[name](spark, small_dir))
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_player_picks_aggregate_instead_of_sorting_a_scope(spark, small_dir):
    plan = _plan(players.player_finishing(spark, small_dir))
    assert "Window" not in plan
    assert "max_by" in plan and "min_by" in plan


def test_top_n_limits_each_partition_before_the_shuffle(spark, small_dir):
    df = players.top_n_by_score(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    pool = Tables(spark, small_dir).player_xgoals.filter(F.col("season") == 2026).select("player_id", "minutes")
    plan = _plan(pool)
    assert "PushedFilters: [IsNotNull(season), EqualTo(season,2026)]" in plan
    assert "ReadSchema: struct<player_id:string,season:int,minutes:bigint>" in plan


def test_current_rows_read_only_the_columns_in_use(spark, small_dir):
    plan = _plan(teams.team_xg_differential(spark, small_dir))
    assert "xgoals_for:double,xgoals_against:double" in plan
    assert not any(column in plan for column in ("shots_for", "points", "count_games"))


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    raw = Tables(spark, small_dir).player_xgoals
    one = sorted(tuple(r) for r in player_finishing_view(raw.coalesce(1)).collect())
    many = sorted(tuple(r) for r in player_finishing_view(raw.repartition(7, "team_id")).collect())
    assert one == many and one


def test_one_scope_alone_equals_its_share_of_all_scopes(spark, small_dir):
    raw = Tables(spark, small_dir).player_xgoals
    league, season = raw.select("league", "season").orderBy("league", "season").first()
    alone = player_finishing_view(raw.filter((F.col("league") == league) & (F.col("season") == season)))
    everything = player_finishing_view(raw).filter((F.col("league") == league) & (F.col("season") == season))
    assert sorted(tuple(r) for r in alone.collect()) == sorted(tuple(r) for r in everything.collect())


def test_each_scope_has_one_highlight(spark, small_dir):
    view = players.player_creation(spark, small_dir)
    counts = view.groupBy("league", "season").agg(F.sum(F.col("highlight").cast("int")).alias("n"))
    scored = view.filter(F.col("balance").isNotNull()).select("league", "season").distinct()
    flagged = counts.join(scored, ["league", "season"]).collect()
    assert flagged and all(r["n"] == 1 for r in flagged)


def test_mirroring_twice_equals_mirroring_once(spark, small_dir):
    once = shots.mirror_shots(spark, small_dir)
    mx, my = shots.mirrored()
    twice = once.select("match_id", "event_pos", mx.alias("x"), my.alias("y"))
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())


def test_event_load_rerun_replaces_instead_of_adding(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    table, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    jobs.match_event_load_job(t.match_events, t.matches, table, quarantine)
    first = spark.read.parquet(table).count()
    jobs.match_event_load_job(t.match_events, t.matches, table, quarantine)
    assert spark.read.parquet(table).count() == first
    unknown = t.match_events.join(t.matches.select("match_id"), "match_id", "left_anti").count()
    assert spark.read.parquet(quarantine).count() == unknown


def test_match_positions_run_across_days_and_restart_per_season(spark):
    schema = ("match_id BIGINT, competition_id BIGINT, season_id BIGINT, match_date DATE, "
              "home_team STRUCT<home_team_id: BIGINT, home_team_name: STRING>, "
              "away_team STRUCT<away_team_id: BIGINT, away_team_name: STRING>, home_score INT, away_score INT, "
              "competition_stage STRUCT<id: INT, name: STRING>")
    day = dt.date(2023, 5, 1)
    rows = [(30, 1, 9, day, (1, "A"), (2, "B"), 1, 0, None),
            (10, 1, 9, day, (3, "C"), (4, "D"), 2, 2, (1, "Final")),
            (20, 1, 9, day + dt.timedelta(days=3), (1, "A"), (3, "C"), 0, 1, None),
            (5, 1, 9, day + dt.timedelta(days=3), (2, "B"), (4, "D"), 0, 0, None),
            (7, 1, 8, day, (1, "A"), (2, "B"), 3, 1, None)]
    got = sorted((r["season_id"], r["position"], r["match_id"], r["stage"])
                 for r in shots.match_listing_view(spark.createDataFrame(rows, schema)).collect())
    assert got == [(8, 1, 7, ""), (9, 1, 10, "Final"), (9, 2, 30, ""), (9, 3, 5, ""), (9, 4, 20, "")]


def test_stat_lines_spread_over_more_tasks_as_events_grow(spark, small_dir, monkeypatch):
    monkeypatch.setattr(match_stats, "TASK_EVENTS", 100)
    events = Tables(spark, small_dir).match_events.limit(1950)
    plan = match_stats.match_stat_lines_view(events)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(match_id#\d+L, 20\)", plan)


def test_clean_events_are_shuffled_once(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = clean_events_view(t.match_events, t.matches)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(?<!Broadcast)Exchange (\w+)\(", plan) == ["rangepartitioning"]
