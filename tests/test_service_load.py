"""The load of all stats-service endpoints, with a replaced opener: no request leaves the process.

All answers are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import urllib.request
from email.message import Message
from urllib.response import addinfourl

import pytest

from touchline.plans.service_load import (
    DIMENSIONS, PIECE, TOTALS, array_pieces, fetch_answers, load_stats_service, read_loaded, service_requests,
)
from touchline.sources.http_transport import fetch

BASE = "http://stats.invalid/v1"
FETCHED = "2026-03-01T12:00:00.000001"
TEAM = {"team_id": "t1", "team_name": " Zoë \"FC\" ", "team_abbreviation": None, "league": "north"}
PLAYER = {"player_id": "p1", "player_name": None, "updated_at": FETCHED}
TOTAL = {"player_id": "p1", "team_id": "[\"t1\",\"t2\"]", "minutes": None, "xgoals": 0.1, "xassists": 1e-7, "goals": 3,
         "shots": 9, "fetched_at": FETCHED}
ACTIONS = {"player_id": "p1", "team_id": "t1", "minutes_played": 90, "fetched_at": FETCHED,
           "data": [{"action_type": "Passing", "goals_added_above_avg": None}, {"action_type": None, "goals_added_above_avg": -0.5}]}


def service(answers: dict, status: int = 200):
    """A transport whose requests are answered by URL; any other URL gets an empty array."""
    def ask(base, endpoint, league, params):
        class Answers(urllib.request.HTTPHandler):
            def http_open(self, request):
                found = answers.get(request.full_url.removeprefix(BASE), [])
                failed = found == "failure"
                response = addinfourl(io.BytesIO(b"[]" if failed else json.dumps(found).encode()), Message(), request.full_url,
                                      503 if failed else status)
                response.msg = "made up for the test"
                return response

        urllib.request.install_opener(urllib.request.build_opener(urllib.request.ProxyHandler({}), Answers))
        return fetch(base, endpoint, league, params)

    return ask


@pytest.fixture
def requests(spark):
    rows = [(name, league, 2026) for name in TOTALS for league in ("north", "south")]
    return service_requests(spark.createDataFrame(rows + rows[:1], "endpoint STRING, league STRING, season INT"))


def stored(spark, store):
    return {name: sorted(map(str, read_loaded(spark, store, name).collect())) for name in DIMENSIONS | TOTALS}


def test_every_endpoint_is_stored_and_a_failure_changes_nothing(spark, requests, tmp_path):
    store = str(tmp_path / "store")
    answers = {"/teams": [TEAM], "/players": [PLAYER, PLAYER], "/north/players/xgoals?season_name=2026": [TOTAL, TOTAL],
               "/south/players/goals-added?season_name=2026": [ACTIONS, {**ACTIONS, "player_id": "P1", "data": None}]}
    report = {(r.endpoint, r.league): (r.season, r.n_rows, r.n_ids)
              for r in load_stats_service(requests, store, BASE, service(answers)).collect()}
    assert len(report) == 12
    assert report["teams", None] == (None, 1, 1) and report["players", None] == (None, 2, 1)
    assert report["player_xgoals", "north"] == (2026, 2, 1) and report["player_xgoals", "south"] == (2026, 0, 0)
    assert report["player_goals_added", "south"] == (2026, 2, 2)
    moment = dt.datetime.fromisoformat(FETCHED)
    assert [tuple(r) for r in read_loaded(spark, store, "teams").collect()] == [tuple(TEAM.values())]
    assert [tuple(r) for r in read_loaded(spark, store, "player_xgoals").collect()] == [
        ("p1", "[\"t1\",\"t2\"]", "north", 2026, None, 0.1, 1e-7, 3, 9, moment)] * 2
    actions = read_loaded(spark, store, "player_goals_added").where("player_id = 'p1'").first()
    assert [tuple(a) for a in actions.data] == [("Passing", None), (None, -0.5)]

    before = stored(spark, store)
    assert load_stats_service(requests, store, BASE, service(answers)).count() == 12
    assert stored(spark, store) == before
    broken = {**answers, "/teams": [], "/south/teams/xgoals?season_name=2026": "failure"}
    with pytest.raises(Exception, match="request for team_xgoals, south, 2026 failed: HTTP Error 503"):
        load_stats_service(requests, store, BASE, service(broken))
    with pytest.raises(Exception, match="request for teams failed: the answer isn't an array"):
        load_stats_service(requests, store, BASE, service({**answers, "/teams": {"error": "not an array"}}))
    assert stored(spark, store) == before


def test_answers_are_read_and_kept_in_pieces(spark):
    rows = [{"a": ' ],[{"\\ é', "b": [1, {"c": None}]}, {}, {"a": "x" * 50}, {"b": []}] * 3
    for text in (json.dumps(rows), " \n" + json.dumps(rows, indent=1, ensure_ascii=False) + "\n", "[]", "[ ]", json.dumps(rows[:1])):
        for size in (3, 20, 100, 10_000):
            pieces = list(array_pieces(io.StringIO(text), size))
            assert [row for piece in pieces for row in json.loads(piece)] == json.loads(text) and pieces
    for broken in ('[{"a": 1}', '[{"a": 1},]', '[{"a": 1} {"a": 2}]', "["):
        with pytest.raises(ValueError, match="isn't a complete array"):
            list(array_pieces(io.StringIO(broken), 5))

    teams = [{**TEAM, "team_id": f"t{i}"} for i in range(30_000)]
    asked = spark.createDataFrame([("teams", None, None)], "endpoint string, league string, season int")
    bodies = [r.body for r in fetch_answers(asked, BASE, service({"/teams": teams})).orderBy("piece").collect()]
    assert max(map(len, bodies)) <= PIECE + 200 and [team for body in bodies for team in json.loads(body)] == teams
