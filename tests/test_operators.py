"""Operators on small hand-built tables: ties, nulls, repeats and empty scopes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.operators.aggregates import collect_groups, league_medians, pool_summary, team_action_totals
from touchline.operators.current import latest_rows
from touchline.operators.filters import filter_min_shots, filter_qualified, filter_roster_floor, roster_floor
from touchline.operators.joins import lookup_id_then_name
from touchline.operators.ranking import (
    average_rank, flag_highlight, flag_highlight_in_small_groups, pick_extreme, pick_winners, top_n,
)
from touchline.operators.sets import added_and_removed, union_by_name
from touchline.sinks.history import as_of_snapshots

SCOPE = ["league", "season"]


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_latest_rows_newest_fetch_wins_and_copies_collapse(spark):
    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1)
    rows = [("p1", 2026, 100, t1), ("p1", 2026, 300, t2), ("p1", 2026, 300, t2), ("p2", 2026, None, t1),
            ("p1", 2025, 50, t1)]
    df = spark.createDataFrame(rows, "player_id STRING, season INT, minutes BIGINT, fetched_at TIMESTAMP")
    got = _rows(latest_rows(df, ["player_id", "season"]), "player_id", "season", "minutes")
    assert got == [("p1", 2025, 50), ("p1", 2026, 300), ("p2", 2026, None)]
    assert latest_rows(df, ["player_id", "season"]).columns == df.columns


def test_floors(spark):
    df = spark.createDataFrame([("a", 2026, 500, 10), ("b", 2026, 499, None), ("c", 2025, None, 20),
                                ("d", 2026, 90, 9), ("e", 2025, 1, 10)],
                               "player_id STRING, season INT, minutes BIGINT, shots BIGINT")
    assert _rows(filter_qualified(df), "player_id") == [("a",)]
    assert _rows(filter_qualified(df, 1, seasons=[2025]), "player_id") == [("e",)]
    assert _rows(filter_roster_floor(df), "player_id") == [("a",), ("b",), ("d",)]
    assert roster_floor(0) == 1 and roster_floor(500) == 90 and roster_floor(45) == 45
    assert _rows(filter_min_shots(df), "player_id") == [("a",), ("c",), ("e",)]


def test_pick_winners_breaks_ties_by_key_and_ignores_null_scores(spark):
    rows = [("L", 1, "b", 2.0), ("L", 1, "a", 2.0), ("L", 1, "c", None), ("L", 1, "d", -3.0),
            ("L", 2, "z", None)]
    df = spark.createDataFrame(rows, "league STRING, season INT, player_id STRING, s DOUBLE")
    assert _rows(pick_winners(df, "s"), "season", "player_id") == [(1, "a")]
    assert _rows(pick_winners(df, "s", mode="min"), "season", "player_id") == [(1, "d")]
    assert _rows(pick_winners(df, "s", mode="abs"), "season", "player_id") == [(1, "d")]
    ext = _rows(pick_extreme(df, "s"), "mode", "player_id", "score")
    assert ext == [("abs", "d", -3.0), ("max", "a", 2.0), ("min", "d", -3.0)]
    with pytest.raises(ValueError):
        pick_winners(df, "s", mode="median")


def test_flag_highlight_one_row_per_scored_scope(spark):
    rows = [("L", 1, "b", 2.0), ("L", 1, "a", 2.0), ("L", 1, "c", None), ("L", 2, "z", None),
            ("M", 1, "q", -1.0)]
    df = spark.createDataFrame(rows, "league STRING, season INT, player_id STRING, s DOUBLE")
    out = flag_highlight(df, "s", annotation="top")
    got = _rows(out, "league", "season", "player_id", "highlight", "annotation")
    assert got == [("L", 1, "a", True, "top"), ("L", 1, "b", False, None), ("L", 1, "c", False, None),
                   ("L", 2, "z", False, None), ("M", 1, "q", True, "top")]


def test_small_group_highlight_agrees_with_the_aggregate_pick(spark):
    rows = [("L", 1, "b", -2.0), ("L", 1, "a", 2.0), ("L", 1, "c", None), ("L", 2, "z", None),
            ("M", 1, "q", -1.0), ("M", 1, "p", 0.5)]
    df = spark.createDataFrame(rows, "league STRING, season INT, team_id STRING, s DOUBLE")
    for mode in ("max", "min", "abs"):
        window = flag_highlight_in_small_groups(df, "s", "team_id", mode=mode)
        grouped = flag_highlight(df, "s", "team_id", mode=mode)
        assert _rows(window, "team_id", "highlight") == _rows(grouped, "team_id", "highlight")
    assert _rows(flag_highlight_in_small_groups(df, "s", "team_id", mode="abs").filter("highlight"),
                 "team_id") == [("a",), ("q",)]


def test_flag_highlight_without_scope(spark):
    df = spark.createDataFrame([(2019, 10), (2017, 12), (2018, 12)], "season INT, goals BIGINT")
    out = flag_highlight(flag_highlight(df, "goals", "season", [], "max", out="peak"),
                         "goals", "season", [], "min", out="trough")
    assert _rows(out, "season", "peak", "trough") == [(2017, True, False), (2018, False, False),
                                                       (2019, False, True)]


def test_average_rank_shares_tied_positions(spark):
    df = spark.createDataFrame([("L", 1, "t1", 1.0), ("L", 1, "t2", 2.0), ("L", 1, "t3", 2.0),
                                ("L", 1, "t4", 3.0)], "league STRING, season INT, team_id STRING, v DOUBLE")
    got = _rows(df.select("team_id", average_rank("v", True).alias("r")), "team_id", "r")
    assert got == [("t1", 1.0), ("t2", 2.5), ("t3", 2.5), ("t4", 4.0)]
    desc = _rows(df.select("team_id", average_rank("v", False).alias("r")), "team_id", "r")
    assert desc == [("t1", 4.0), ("t2", 2.5), ("t3", 2.5), ("t4", 1.0)]


def test_two_medians(spark):
    df = spark.createDataFrame([("L", 1, float(v), float(v)) for v in (4, 2, 1, 3)] + [("M", 1, 5.0, 6.0)],
                               "league STRING, season INT, xgoals_for DOUBLE, xgoals_against DOUBLE")
    got = {r["league"]: r for r in league_medians(df).collect()}
    assert (got["L"]["median_xgf"], got["L"]["upper_xgf"], got["L"]["n_teams"]) == (2.5, 3.0, 4)
    assert (got["M"]["median_xga"], got["M"]["upper_xga"]) == (6.0, 6.0)


def test_top_n_none_keeps_all_and_n_cuts_with_tie_break(spark):
    rows = [("L", 1, "a", 1.0), ("L", 1, "b", 3.0), ("L", 1, "c", 3.0), ("L", 1, "d", 0.5)]
    df = spark.createDataFrame(rows, "league STRING, season INT, player_id STRING, s DOUBLE")
    order = [F.col("s").desc(), F.col("player_id").asc()]
    assert len(top_n(df, order, None).collect()) == 4
    assert len(top_n(df, order, 0).collect()) == 4
    assert _rows(top_n(df, order, 2), "position", "player_id") == [(1, "b"), (2, "c")]


def test_pool_summary_counts_null_measures(spark):
    df = spark.createDataFrame([("L", 1, 1.5), ("L", 1, -2.0), ("L", 1, None), ("M", 1, None)],
                               "league STRING, season INT, m DOUBLE")
    got = {r["league"]: tuple(r)[2:] for r in pool_summary(df, "m").collect()}
    assert got == {"L": (3, -2.0, 1.5, 2.0), "M": (1, None, None, None)}


def test_collect_groups_orders_with_nulls_last(spark):
    rows = [("L", 1, "T", "b", 100), ("L", 1, "T", "a", 100), ("L", 1, "T", "c", None), ("L", 1, "T", "d", 300)]
    df = spark.createDataFrame(rows, "league STRING, season INT, team STRING, player_id STRING, minutes BIGINT")
    out = collect_groups(df, ["league", "season", "team"], ["player_id", "minutes"],
                         [("minutes", True), ("player_id", False)]).collect()
    assert [(e["player_id"], e["minutes"]) for e in out[0]["items"]] == [("d", 300), ("a", 100), ("b", 100),
                                                                          ("c", None)]


def test_team_action_totals_add_split_rows_and_repeats(spark):
    schema = ("team_id STRING, league STRING, season INT, data ARRAY<STRUCT<action_type: STRING, "
              "goals_added_for: DOUBLE, goals_added_against: DOUBLE>>")
    rows = [("T1", "L", 1, [("Passing", 1.0, 0.5), ("Passing", 0.25, None)]), ('["T1"]', "L", 1, [("Shooting", 2.0, 1.0)]),
            ("T2", "L", 1, None), ("T3", "L", 1, [])]
    got = _rows(team_action_totals(spark.createDataFrame(rows, schema)), "team_id", "ga_for", "ga_against")
    assert got == [("T1", 3.25, 1.5), ("T2", 0.0, 0.0), ("T3", 0.0, 0.0)]


def test_lookup_by_id_then_name_then_zero(spark):
    roster = spark.createDataFrame(
        [("p1", "Ann", "L", 1), ("p2", "Bea", "L", 1), ("p3", "Cat", "L", 1), ("p4", "Ann", "M", 1)],
        "player_id STRING, name STRING, league STRING, season INT")
    pool = spark.createDataFrame(
        [("p1", "Ann", "L", 1, 1.0), ("x9", "Bea", "L", 1, 2.0), ("x1", "Bea", "L", 1, 3.0)],
        "player_id STRING, name STRING, league STRING, season INT, total DOUBLE")
    got = _rows(lookup_id_then_name(roster, pool), "player_id", "league", "ga", "ga_known")
    assert got == [("p1", "L", 1.0, True), ("p2", "L", 3.0, True), ("p3", "L", 0.0, False),
                   ("p4", "M", 0.0, False)]


def test_union_by_name_fills_absent_columns(spark):
    a = spark.createDataFrame([(2014, "x")], "season INT, player STRING")
    b = spark.createDataFrame([("y", 3, 2016), ("y", 3, 2016)], "player STRING, pk INT, season INT")
    got = _rows(union_by_name([a, b]), "season", "player", "pk")
    assert got == [(2014, "x", None), (2016, "y", 3), (2016, "y", 3)]
    with pytest.raises(ValueError):
        union_by_name([])


def test_added_and_removed_are_multisets(spark):
    new = spark.createDataFrame([(1,), (1,), (2,)], "v INT")
    old = spark.createDataFrame([(1,), (3,)], "v INT")
    added, removed = added_and_removed(new, old)
    assert _rows(added, "v") == [(1,), (2,)] and _rows(removed, "v") == [(3,)]


def _brute_force_snapshots(rows):
    dates = sorted({r[2].date() for r in rows})
    out = set()
    for d in dates:
        best = {}
        for key, value, ts in rows:
            if ts.date() <= d and (key not in best or ts > best[key][1]):
                best[key] = (value, ts)
        out |= {(d, k, v, ts) for k, (v, ts) in best.items()}
    return sorted(out)


def test_as_of_snapshots_equal_brute_force(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [("a", 1.0, day), ("a", 2.0, day + dt.timedelta(hours=5)), ("b", 7.0, day + dt.timedelta(days=3)),
            ("a", 3.0, day + dt.timedelta(days=10)), ("c", 0.0, day + dt.timedelta(days=10, hours=1)),
            ("b", 8.0, day + dt.timedelta(days=400))]
    df = spark.createDataFrame(rows, "team_id STRING, v DOUBLE, fetched_at TIMESTAMP")
    got = sorted(tuple(r) for r in as_of_snapshots(df, ["team_id"]).select(
        "snapshot_date", "team_id", "v", "fetched_at").collect())
    assert got == _brute_force_snapshots(rows)


def test_a_null_club_leads_only_alone(spark):
    from touchline.plans.history import team_scoring_by_season_view
    rows = [(2016, None, 9), (2016, "Alpha", 3), (2017, None, 2)]
    players = spark.createDataFrame(rows, "season INT, squad STRING, gls INT")
    aliases = spark.createDataFrame([], "alias STRING, team_id STRING, display_name STRING")
    got = {(r.season, r.club): r.is_leader for r in team_scoring_by_season_view(players, aliases).collect()}
    assert got == {(2016, None): False, (2016, "Alpha"): True, (2017, None): True}


def test_an_ambiguous_season_name_is_an_error(spark):
    import pytest

    from touchline.sources.event_feed import resolve_season
    catalogue = spark.createDataFrame([(1, 10, "Cup", "2023", "X", None), (1, 11, "Cup", "2023", "X", None)],
                                      "competition_id LONG, season_id LONG, competition_name STRING, season_name STRING, "
                                      "country_name STRING, match_updated TIMESTAMP")
    with pytest.raises(ValueError, match="several ids"):
        resolve_season(catalogue, "Cup", "2023")
