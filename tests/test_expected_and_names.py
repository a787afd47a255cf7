"""Goal chances, stat lines, weekly gains and name search against brute force, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product
from math import isclose, prod

from touchline.plans.expected import expected_points_view, finishing_skill_view
from touchline.plans.player_links import name_key, player_name_search_view, similar_names
from touchline.plans.trends import weekly_form_view

EVENTS = ("match_id BIGINT, index BIGINT, type STRUCT<name: STRING>, team STRUCT<id: BIGINT>, player STRUCT<id: BIGINT>, "
          "shot STRUCT<xg: DOUBLE, outcome: STRUCT<name: STRING>>")


def _shot(match, index, team, player, xg, outcome="Saved"):
    return match, index, ("Shot",), (team,), (player,), (xg, (outcome,))


def _outcomes(xgs):
    """Every combination of goals and misses with its chance."""
    for scored in product((0, 1), repeat=len(xgs)):
        yield scored, prod(p if hit else 1 - p for p, hit in zip(xgs, scored))


def test_expected_points_equal_all_ways_the_shots_could_end(spark):
    home, away = [0.1, 0.75, 0.3], [0.5, 0.02]
    events = ([_shot(1, i, 10, 1, p) for i, p in enumerate(home)] + [_shot(1, 10 + i, 20, 2, p) for i, p in enumerate(away)]
              + [_shot(1, 0, 10, 1, 0.1), _shot(1, 30, 20, 2, None), _shot(1, 31, 99, 3, 0.9), (2, 1, ("Pass",), (10,), None, None)])
    matches = spark.createDataFrame(
        [(1, 5, 6, (10,), (20,), 0, 2, ("Regular Season",)), (2, 5, 6, (20,), (10,), 1, 1, ("Regular Season",)),
         (3, 5, 6, (20,), (10,), 1, 0, ("Regular Season",)), (1, 5, 7, (10,), (20,), 0, 2, None)],
        "match_id BIGINT, competition_id BIGINT, season_id BIGINT, home_team STRUCT<home_team_id: BIGINT>, "
        "away_team STRUCT<away_team_id: BIGINT>, home_score INT, away_score INT, competition_stage STRUCT<name: STRING>")
    got = {r.team_id: r for r in expected_points_view(matches, spark.createDataFrame(events, EVENTS)).collect()}
    worth = {10: 1.0, 20: 1.0}  # the second match has no shots: certainly a draw
    for scored, chance in _outcomes(home + away):
        diff = sum(scored[:3]) - sum(scored[3:])
        worth[10] += chance * (3 if diff > 0 else diff == 0)
        worth[20] += chance * (3 if diff < 0 else diff == 0)
    assert {t: (r.position, r.played, r.points, r.goal_diff) for t, r in got.items()} == {20: (1, 2, 4, 2), 10: (2, 2, 1, -2)}
    assert all(isclose(got[t].xpoints, worth[t], rel_tol=1e-12) for t in worth)
    assert [t for t, r in got.items() if r.highlight] == [max(worth, key=lambda t: abs(got[t].points - worth[t]))]


def test_finishing_chances_equal_all_ways_the_shots_could_end(spark):
    careers = {1: ([0.1, 0.2, 0.05, 0.4], 3), 2: ([0.9, 0.95, 0.8], 0), 3: ([0.5], 1), 4: ([0.3, 0.3], 1), 5: ([1e-6] * 4, 4)}
    events = [_shot(m, i, 1, player, xg, "Goal" if i < goals else "Post")
              for player, (xgs, goals) in careers.items() for m in [player] for i, xg in enumerate(xgs)]
    events += [events[0], _shot(9, 1, 1, None, 0.5), _shot(9, 2, 1, 1, None, "Goal")]
    got = {r.player_id: r for r in finishing_skill_view(spark.createDataFrame(events, EVENTS)).collect()}
    assert set(got) == set(careers)
    for player, (xgs, goals) in careers.items():
        more = sum(chance for scored, chance in _outcomes(xgs) if sum(scored) >= goals)
        fewer = sum(chance for scored, chance in _outcomes(xgs) if sum(scored) <= goals)
        row = got[player]
        assert (row.shots, row.goals) == (len(xgs), goals)
        assert isclose(row.p_more, more, rel_tol=1e-9) and isclose(row.p_fewer, fewer, rel_tol=1e-9)
    assert {p: r.verdict for p, r in got.items()} == {1: "above", 2: "below", 3: "open", 4: "open", 5: "above"}


def test_weekly_gains_are_exact_and_one_player_a_week_stands_out(spark):
    day = lambda d: dt.datetime(2026, 3, d, 12)
    rows = [("a", day(1), 0.1), ("a", day(3), 0.3), ("a", day(4), 0.5), ("b", day(1), 1.0), ("b", day(8), 1.2), ("b", day(8), 1.2),
            ("c", day(1), None), ("c", day(9), 2.0), ("d", day(2), 3.0), ("e", day(1), 1.0), ("e", day(10), 0.5)]
    totals = spark.createDataFrame([("L", 2026, p, t, 90, x, 0.0, 1, 2) for p, t, x in rows],
                                   "league STRING, season INT, player_id STRING, fetched_at TIMESTAMP_NTZ, minutes BIGINT, "
                                   "xgoals DOUBLE, xassists DOUBLE, goals BIGINT, shots BIGINT")
    got = {(r.player_id, r.fetched_at.day): (r.since.day, r.week.day, r.xgoals, r.highlight) for r in weekly_form_view(totals).collect()}
    assert got == {("a", 3): (1, 2, 0.2, False), ("a", 4): (3, 2, 0.2, True), ("b", 8): (1, 2, 0.2, False),
                   ("c", 9): (1, 9, None, False), ("e", 10): (1, 9, -0.5, False)}


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_similar_name_is_missed(spark):
    rng = random.Random(3)
    names = {"".join(rng.choice("abé") for _ in range(n)) for n in [1, 2, 3, 5, 6, 7] * 12}
    for length in (19, 20, 21, 22, 60):  # around and beyond the beginning that keys are made of
        base = [rng.choice("abcdeé𝄞") for _ in range(length)]
        for _ in range(25):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(text))
                text[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            names.add("".join(text))
    table = spark.createDataFrame([(n,) for n in names], "name STRING")
    for edits in (1, 2):
        got = {(r.name, r.other): r.distance for r in similar_names(table, table, edits).collect()}
        assert got == {(a, b): d for a in names for b in names if (d := _distance(a, b)) <= edits}


def test_name_search_ranks_the_nearest_players(spark):
    names = spark.createDataFrame([(" Ana  LEE",), ("ana lee",), ("Zoë",), (None,), (" ",), ("Nobody Near",)], "player STRING")
    players = spark.createDataFrame(
        [("p9", "Ana Lee"), ("p9", "Anna Lee"), ("p1", "Anna Leeh"), ("p2", "Ana Lea"), ("p3", "Bob"), ("p4", None), ("p5", "zoé")]
        + [(f"q{i}", "ana  leo") for i in range(7)], "player_id STRING, player_name STRING")
    got = sorted(tuple(r) for r in player_name_search_view(names, players).collect())
    assert got == [("ana lee", 1, "p9", 0), ("ana lee", 2, "p2", 1), ("ana lee", 3, "q0", 1), ("ana lee", 4, "q1", 1),
                   ("ana lee", 5, "q2", 1), ("zoë", 1, "p5", 1), ("zoë", 2, "p3", 2)]


def test_name_search_equals_comparing_all_names(spark, odd_dir):
    read = lambda table: spark.read.parquet(f"{odd_dir}/{table}.parquet")
    asked = read("field_player_seasons").select("player").union(read("goalkeeper_seasons").select("player"))
    players = read("players")
    searched = {r.n for r in asked.select(name_key("player").alias("n")).distinct().collect()} - {None}
    known = [(r.n, r.player_id) for r in players.select(name_key("player_name").alias("n"), "player_id").distinct().collect() if r.n]
    expected = set()
    for name in searched:
        near: dict[str, int] = {}
        for other, player in known:
            if abs(len(name) - len(other)) <= 2 and (d := _distance(name, other)) <= 2:
                near[player] = min(d, near.get(player, d))
        ranked = sorted(near.items(), key=lambda hit: (hit[1], hit[0]))[:5]
        expected |= {(name, rank, player, d) for rank, (player, d) in enumerate(ranked, 1)}
    assert {tuple(r) for r in player_name_search_view(asked, players).collect()} == expected
