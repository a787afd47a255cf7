"""Incremental jobs: deliveries landed in turns, with restarts in between,
give the same table as one batch run over everything.  All rows are made up
for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.operators.current import latest_rows
from touchline.sinks.versions import current_parts, read_parts, replace_parts
from touchline.streaming.dimension import read_players_table, upsert_players
from touchline.streaming.refresh import read_result, read_totals, refresh_player_totals
from touchline.streaming.schemas import MATCH_EVENT_ROW, PLAYER_ROW, PLAYER_XG_ROW
from touchline.streaming.shots import ingest_available_shots, read_shot_table, shot_rows

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _event(match_id, index, kind, hours, xg=None, location=None):
    shot = (xg, ("Goal",), ("Left Foot",), ("Normal",)) if kind == "Shot" else None
    return (match_id, index, 1, index, 0, (16 if kind == "Shot" else 30, kind), (1, "Alpha"), (9, "Zoë"),
            location, shot, T0 + dt.timedelta(hours=hours))


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_shot_ingest_adds_each_shot_once_across_restarts(spark, tmp_path):
    landing, table, ck = str(tmp_path / "landing"), str(tmp_path / "shots"), str(tmp_path / "ck")
    first = [_event(1, 1, "Pass", 1), _event(1, 2, "Shot", 1, 0.2, [100.0, 40.0]), _event(1, 3, "Shot", 1, None)]
    second = [_event(2, 1, "Shot", 30, 0.7, [20.0, 10.0]), _event(2, 1, "Shot", 30, 0.7, [20.0, 10.0]),
              _event(2, 2, "Carry", 30)]
    _land(spark, first, MATCH_EVENT_ROW, landing)
    ingest_available_shots(spark, landing, table, ck)
    assert read_shot_table(spark, table).count() == 2
    _land(spark, second, MATCH_EVENT_ROW, landing)
    _land(spark, first, MATCH_EVENT_ROW, landing)
    ingest_available_shots(spark, landing, table, ck)
    ingest_available_shots(spark, landing, table, ck)
    got = sorted(tuple(r) for r in read_shot_table(spark, table).collect())
    batch = shot_rows(spark.createDataFrame(first + second, MATCH_EVENT_ROW))
    assert got == sorted(tuple(r) for r in batch.collect())
    assert [(r[0], r[1]) for r in got] == [(1, 2), (1, 3), (2, 1)]


def test_shot_ingest_keeps_no_growing_state(spark, tmp_path):
    landing, table, ck = str(tmp_path / "landing"), str(tmp_path / "shots"), str(tmp_path / "ck")
    rows = [_event(m, i, "Shot", m, 0.1) for m in range(5) for i in range(3)]
    for part in (rows[:9], rows[6:], rows[:4]):
        _land(spark, part, MATCH_EVENT_ROW, landing)
        ingest_available_shots(spark, landing, table, ck)
    # With a new checkpoint everything arrives again, and batches without shots are no trouble.
    _land(spark, [_event(9, 1, "Pass", 1)], MATCH_EVENT_ROW, landing)
    ingest_available_shots(spark, landing, table, str(tmp_path / "another"))
    assert sorted((r.match_id, r.event_pos) for r in read_shot_table(spark, table).collect()) == [(m, i) for m in range(5) for i in range(3)]
    assert not (tmp_path / "ck" / "state").exists()


def test_players_upsert_newest_update_wins(spark, tmp_path):
    landing, table, ck = str(tmp_path / "landing"), str(tmp_path / "players"), str(tmp_path / "ck")
    newer = [("p1", "Ana  ", T0 + dt.timedelta(days=2)), ("p2", None, T0 + dt.timedelta(days=1))]
    older = [("p1", "Ana", T0), ("p2", "Bea", T0), ("p3", "Åsa\t", T0), ("p3", "Åsa\t", T0)]
    _land(spark, newer, PLAYER_ROW, landing)
    upsert_players(spark, landing, table, ck, max_files_per_trigger=1)
    _land(spark, older, PLAYER_ROW, landing)
    upsert_players(spark, landing, table, ck, max_files_per_trigger=1)
    upsert_players(spark, landing, table, ck, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in read_players_table(spark, table).collect())
    assert got == [("p1", "Ana  ", T0 + dt.timedelta(days=2)), ("p2", None, T0 + dt.timedelta(days=1)),
                   ("p3", "Åsa\t", T0)]


def _fetch(player, league, season, minutes, goals, days):
    return (player, "t1", league, season, minutes, 1.0, 0.5, goals, None, T0 + dt.timedelta(days=days))


def test_refresh_keeps_current_totals_and_rewrites_touched_scopes_only(spark, tmp_path):
    root = str(tmp_path)
    landing, totals, ck = f"{root}/landing", f"{root}/totals", f"{root}/ck"
    results, history = f"{root}/results", f"{root}/history"
    day = dt.date(2026, 3, 20)
    first = [_fetch("p1", "L1", 2026, 600, 1, 1), _fetch("p2", "L1", 2026, 700, 0, 1),
             _fetch("p3", "L2", 2026, 800, 2, 1)]
    _land(spark, first, PLAYER_XG_ROW, landing)
    refresh_player_totals(spark, landing, totals, ck, results, history, day)
    untouched = current_parts(spark, f"{results}/player_finishing")[1]["L1|2026"]
    second = [_fetch("p3", "L2", 2026, 900, 3, 8), _fetch("p3", "L2", 2026, 100, 0, 0)]
    _land(spark, second, PLAYER_XG_ROW, landing)
    refresh_player_totals(spark, landing, totals, ck, results, history, day)
    assert current_parts(spark, f"{results}/player_finishing")[1]["L1|2026"] == untouched
    got = sorted(tuple(r) for r in read_totals(spark, totals).collect())
    everything = spark.createDataFrame(first + second, PLAYER_XG_ROW)
    batch = latest_rows(everything, ["player_id", "season"]).select(*read_totals(spark, totals).columns)
    assert got == sorted(tuple(r) for r in batch.collect())
    l2 = read_result(spark, results, "player_finishing").filter(F.col("league") == "L2").collect()
    assert [(r["player_id"], r["minutes"]) for r in l2] == [("p3", 900)]


def test_refresh_follows_players_to_another_league_and_empties_results(spark, tmp_path):
    root = str(tmp_path)
    landing, places = f"{root}/landing", [f"{root}/{x}" for x in ("totals", "ck", "results", "history")]
    day = dt.date(2026, 3, 20)
    shots = lambda league, n, days: ("p1", "t1", league, 2026, 900, 1.0, 0.5, 1, n, T0 + dt.timedelta(days=days))
    _land(spark, [shots("L1", 12, 1)], PLAYER_XG_ROW, landing)
    refresh_player_totals(spark, landing, *places, day)
    assert [r.league for r in read_result(spark, places[2], "shot_quality").collect()] == ["L1"]
    _land(spark, [shots("L2", 12, 2)], PLAYER_XG_ROW, landing)
    refresh_player_totals(spark, landing, *places, day)
    assert [(r.player_id, r.league) for r in read_totals(spark, places[0]).collect()] == [("p1", "L2")]
    assert [r.league for r in read_result(spark, places[2], "shot_quality").collect()] == ["L2"]
    # Corrected below the view's ten shots, the player leaves it.
    _land(spark, [shots("L2", 5, 3)], PLAYER_XG_ROW, landing)
    refresh_player_totals(spark, landing, *places, day)
    assert read_result(spark, places[2], "shot_quality").count() == 0


def test_refresh_stopped_after_the_merge_still_leaves_no_stale_row(spark, tmp_path, monkeypatch):
    root, day = str(tmp_path), dt.date(2026, 3, 20)
    landing, places = f"{root}/landing", [f"{root}/{x}" for x in ("totals", "ck", "results", "history")]
    _land(spark, [_fetch("p1", "L1", 2026, 600, 1, 1), _fetch("p2", "L3", 2026, 600, 1, 1)], PLAYER_XG_ROW, landing)
    refresh_player_totals(spark, landing, *places, day)
    untouched = current_parts(spark, f"{places[2]}/player_finishing")[1]["L3|2026"]

    def stop(*_):
        raise RuntimeError("stopped between merge and refresh")

    _land(spark, [_fetch("p1", "L2", 2026, 700, 2, 2)], PLAYER_XG_ROW, landing)
    for _ in range(2):  # the replayed batch is stopped as well
        with monkeypatch.context() as patch:
            patch.setattr("touchline.streaming.refresh.refresh_scopes", stop)
            with pytest.raises(Exception, match="stopped between"):
                refresh_player_totals(spark, landing, *places, day)
    assert [r.league for r in read_totals(spark, places[0]).where("player_id = 'p1'").collect()] == ["L2"]
    refresh_player_totals(spark, landing, *places, day)
    found = read_result(spark, places[2], "player_finishing").collect()
    assert sorted((r.player_id, r.league) for r in found) == [("p1", "L2"), ("p2", "L3")]
    assert current_parts(spark, f"{places[2]}/player_finishing")[1]["L3|2026"] == untouched


def test_rows_written_but_not_recorded_change_nothing(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "v INT, part STRING"
    replace_parts(spark.createDataFrame([(1, "a"), (2, "b")], schema), table, {"a", "b"})
    spark.createDataFrame([(9, "a")], schema).write.partitionBy("part").parquet(f"{table}/rows/2-stopped")
    assert sorted(r.v for r in read_parts(spark, table, schema).collect()) == [1, 2]
    replace_parts(spark.createDataFrame([(3, "b")], schema), table, {"a", "b"})
    assert [r.v for r in read_parts(spark, table, schema).collect()] == [3]
