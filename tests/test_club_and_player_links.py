"""Exact net goals added, club records and player links on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import zip_longest

from touchline.plans.history import historical_club_record_view
from touchline.plans.player_links import player_bridge_view
from touchline.plans.teams import team_goals_added_view

ACTIONS = ("team_id STRING, league STRING, season INT, "
           "data ARRAY<STRUCT<action_type STRING, goals_added_for DOUBLE, goals_added_against DOUBLE>>")


def test_net_goals_added_round_exact_halves_to_even(spark):
    values = {"a": ([-1.1, -1.975], [0.0]), "b": ([2.065], [0.0]), "c": ([1.1, 2.2], [4.905]), "d": ([0.3], [0.1, 0.2]),
              "e": ([None], [None])}
    rows = [(team, "L", 2026, [("Passing", f, a) for f, a in zip_longest(*both)]) for team, both in values.items()]
    teams = spark.createDataFrame([], "team_id STRING, team_name STRING, team_abbreviation STRING, league STRING")
    got = {r.team_id: r for r in team_goals_added_view(spark.createDataFrame(rows, ACTIONS), teams).collect()}
    assert {t: (r.net, r.net_r) for t, r in got.items()} == {
        "a": (-3.075, -3.08), "b": (2.065, 2.06), "c": (-1.605, -1.6), "d": (0.0, 0.0), "e": (0.0, 0.0)}
    assert [t for t, r in got.items() if r.highlight] == ["a"] and got["a"].direction == "negative"


def test_clubs_of_either_table_have_a_record(spark):
    field = spark.createDataFrame([(2015, " Reds\t", 3), (2015, "REDS", None), (2015, "Blues", 2), (2015, None, 1)],
                                  "season INT, squad STRING, gls INT")
    keepers = spark.createDataFrame([(2015, "reds", 5, 10, 6), (2015, "reds", 1, None, 9), (2015, None, 2, 0, 0), (2016, "Blues", None, 4, 4)],
                                    "season INT, squad STRING, ga INT, sota INT, saves INT")
    aliases = spark.createDataFrame([("reds", "T1", "The Reds")], "alias STRING, team_id STRING, display_name STRING")
    got = {(r.season, r.club): tuple(r)[2:] for r in historical_club_record_view(field, keepers, aliases).collect()}
    assert got == {(2015, "T1"): (3, 6, -3, 0.6), (2015, "Blues"): (2, None, None, None), (2015, None): (1, 2, -1, None),
                   (2016, "Blues"): (None, 0, None, 1.0)}


def test_only_unambiguous_names_are_linked(spark):
    box = spark.createDataFrame([(2015, n) for n in ("Ana  Lee", "ana lee ", "Zoë", "Zoe", " ", "Bea", "Bea")] + [(2016, "Zoë"), (2016, "Ana Lee")],
                                "season INT, player STRING")
    day = dt.datetime(2026, 1, 1)
    players = spark.createDataFrame([("p1", "ANA LEE\t", day), ("p1", "Ana Lee-Ray", day), ("p2", "Zoë", day), ("p3", "zoë", day),
                                     ("p4", None, day), ("p5", "", day), ("p6", "Bea", day)],
                                    "player_id STRING, player_name STRING, updated_at TIMESTAMP")
    totals = spark.createDataFrame([(p, 2015) for p in ("p1", "p1", "p2", "p3", "p4", "p5")] + [("p3", 2016)], "player_id STRING, season INT")
    got = {(r.season, r.player): (r.n_candidates, r.player_id) for r in player_bridge_view(box, players, totals).collect()}
    assert got == {(2015, "Ana  Lee"): (1, "p1"), (2015, "ana lee "): (1, "p1"), (2015, "Zoë"): (2, None), (2015, "Zoe"): (0, None),
                   (2015, " "): (0, None), (2015, "Bea"): (0, None), (2016, "Zoë"): (1, "p3"), (2016, "Ana Lee"): (0, None)}
