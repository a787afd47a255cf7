"""Readers and writers: round trips through real files in a fresh folder.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tracemalloc
from collections import deque

import pytest
from pyspark.sql import functions as F

from touchline.sinks.workbooks import workbook_bytes, write_workbook
from touchline.sinks.files import read_csv, read_json, write_csv, write_json
from touchline.sinks.history import read_history, retain_newest, snapshot_changes, write_snapshot, write_version
from touchline.sinks.layout import write_partitions
from touchline.sources.delimited import read_franchises, read_stadiums
from touchline.sources.event_feed import read_event_files, read_match_files
from touchline.sources.stats_api import ENDPOINT_SCHEMAS, read_saved_responses, read_stats_service
from touchline.sources.workbooks import read_workbooks, read_yearly_workbooks, sheet_rows

PLAYER_XG = ENDPOINT_SCHEMAS["players/xgoals"]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _response_rows():
    return {
        ("mwl", 2025): [
            {"player_id": "p1", "team_id": '["t1","t2"]', "minutes": 900, "xgoals": 1.5, "xassists": 0.5,
             "goals": 2, "shots": 11, "fetched_at": "2025-10-01T10:00:00.123456"},
            {"player_id": "p2", "team_id": "t1", "minutes": None, "xgoals": None, "xassists": 0.1,
             "goals": 0, "shots": None, "fetched_at": "2025-10-01T10:00:00.000001"},
        ],
        ("mwl", 2026): [
            {"player_id": "p1", "team_id": "t1", "minutes": 100, "xgoals": 0.2, "xassists": 0.0,
             "goals": 0, "shots": 1, "fetched_at": "2026-04-01T08:00:00.000000"},
            {"player_id": "p1", "team_id": "t1", "minutes": 100, "xgoals": 0.2, "xassists": 0.0,
             "goals": 0, "shots": 1, "fetched_at": "2026-04-01T08:00:00.000000"},
        ],
        ("apl", 2026): [
            {"player_id": "p9", "team_id": "t9", "minutes": 600, "xgoals": 3.0, "xassists": 1.0,
             "goals": 4, "shots": 20, "fetched_at": "2026-04-02T08:00:00.000000"},
        ],
    }


def test_saved_responses_attach_scope_and_apply_requests(spark, tmp_path):
    root = tmp_path / "responses"
    for (league, season), rows in _response_rows().items():
        _write(str(root / f"league={league}" / f"season={season}" / "part.json"), json.dumps(rows))
    every = read_saved_responses(spark, str(root), PLAYER_XG)
    assert every.count() == 5
    assert every.columns[:2] == ["league", "season"]
    got = read_saved_responses(spark, str(root), PLAYER_XG, seasons=[2025], minimum_minutes=500)
    assert [(r["league"], r["season"], r["player_id"], r["minutes"]) for r in got.collect()] == [
        ("mwl", 2025, "p1", 900)]
    assert got.first()["fetched_at"] == dt.datetime(2025, 10, 1, 10, 0, 0, 123456)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "season" in plan
    zero = read_saved_responses(spark, str(root), PLAYER_XG, seasons=[2025])
    assert zero.count() == 2


def test_malformed_response_fails_the_read(spark, tmp_path):
    root = tmp_path / "responses"
    _write(str(root / "league=mwl" / "season=2025" / "part.json"), '[{"player_id": "p1", "minutes": 5},')
    with pytest.raises(Exception):
        read_saved_responses(spark, str(root), PLAYER_XG).collect()


def test_stats_service_source_sends_pushed_requests(spark, tmp_path):
    base = tmp_path / "service"
    for (league, season), rows in _response_rows().items():
        _write(str(base / "players_xgoals" / league / f"{season}.json"), json.dumps(rows))
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "stats_transport.py"))
    df = read_stats_service(spark, "players/xgoals", ["mwl", "apl"], [2025, 2026],
                            "stats_transport:read_folder", base=str(base))
    got = df.filter((F.col("season") == 2026) & (F.col("minutes") >= 500)).collect()
    assert [(r["league"], r["player_id"]) for r in got] == [("apl", "p9")]
    requests = [json.load(open(p)) for p in glob.glob(str(base / "requests" / "*.json"))]
    assert requests and {r["season_name"] for r in requests} == {"2026"}
    assert all(r.get("minimum_minutes") == "500" for r in requests)


def test_event_files_keep_file_order_and_match_id(spark, tmp_path):
    root = tmp_path / "events"
    events_101 = [{"type": {"id": 35, "name": "Starting XI"}, "team": {"id": 1, "name": "Alpha"}, "period": 1,
                   "minute": 0, "second": 0},
                  {"type": {"id": 16, "name": "Shot"}, "team": {"id": 1, "name": "Alpha"},
                   "player": {"id": 7, "name": "Zoë"}, "period": 1, "minute": 12, "second": 5,
                   "location": [100.5, 40.0],
                   "shot": {"xg": 0.31, "outcome": {"name": "Goal"}, "body_part": {"name": "Head"}}}]
    _write(str(root / "101.json"), json.dumps(events_101))
    _write(str(root / "202.json"), json.dumps([{"type": {"id": 1, "name": "Pass"}, "period": 2, "minute": 50,
                                                "second": 1, "team": {"id": 2, "name": "Beta"}}]))
    rows = sorted(read_event_files(spark, str(root)).collect(), key=lambda r: (r["match_id"], r["event_pos"]))
    assert [(r["match_id"], r["event_pos"], r["type"]["name"]) for r in rows] == [
        (101, 1, "Starting XI"), (101, 2, "Shot"), (202, 1, "Pass")]
    assert rows[0]["player"] is None and rows[0]["location"] is None
    assert rows[1]["location"] == [100.5, 40.0] and rows[1]["shot"]["technique"] is None
    assert rows[1]["player"]["name"] == "Zoë"


def test_event_file_names_are_searched_once_per_file(spark, tmp_path):
    (tmp_path / "7.json").write_text('[{"period": 1}, {"period": 2}]')
    plan = read_event_files(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "regexp_extract" not in plan[:plan.index("Generate")]
    assert "regexp_extract" in plan[plan.index("Generate"):]


def test_match_files_take_ids_from_the_path(spark, tmp_path):
    root = tmp_path / "matches"
    _write(str(root / "11" / "90.json"), json.dumps([{"match_id": 5, "match_date": "2023-05-04"}]))
    rows = read_match_files(spark, str(root), "match_id BIGINT, match_date DATE").collect()
    assert [(r["competition_id"], r["season_id"], r["match_id"]) for r in rows] == [(11, 90, 5)]


def test_workbooks_read_first_sheet_by_header(spark, tmp_path):
    root = tmp_path / "books"
    os.makedirs(root)
    header = ["player", "squad", "gls", "born"]
    (root / "a_2016.xlsx").write_bytes(workbook_bytes(header, [["Ana María", "  Alpha\t", 3, 1990],
                                                               ["Bo", None, None, 1991],
                                                               ["Bo", None, None, 1991]]))
    (root / "b_2017.xlsx").write_bytes(workbook_bytes(["squad", "player", "gls"], [["Beta", "Cy", 0]]))
    rows = read_workbooks(spark, str(root), "player STRING, squad STRING, gls INT, born INT").collect()
    got = sorted((r["player"], r["squad"], r["gls"], r["born"]) for r in rows)
    assert got == [("Ana María", "  Alpha\t", 3, 1990), ("Bo", None, None, 1991), ("Bo", None, None, 1991),
                   ("Cy", "Beta", 0, None)]
    yearly = read_yearly_workbooks(spark, str(root), [2017], "player STRING, squad STRING, gls INT")
    assert [(r["season"], r["player"]) for r in yearly.collect()] == [(2017, "Cy")]
    with pytest.raises(ValueError, match="2018"):
        read_yearly_workbooks(spark, str(root), [2017, 2018], "player STRING")


def test_franchise_csv_is_read_by_header_name(spark, tmp_path):
    path = tmp_path / "franchises.csv"
    path.write_text('league,note,team_abbreviation,team_id,team_name\n'
                    'mwl,x,BOS,t1," Alpha, FC "\n'
                    'mwl,y,,t2,Beta "Club"\n', encoding="utf-8")
    rows = sorted(read_franchises(spark, str(path)).collect())
    assert [tuple(r) for r in rows] == [("t1", " Alpha, FC ", "BOS", "mwl"), ("t2", 'Beta "Club"', None, "mwl")]
    assert read_franchises(spark, str(path)).columns == ["team_id", "team_name", "team_abbreviation", "league"]


def test_stadium_csv_header_is_stripped(spark, tmp_path):
    path = tmp_path / "venues.csv"
    path.write_text(' alias,team_id\t ,  display_name \nalpha, T001 ,Alpha FC\n', encoding="utf-8")
    df = read_stadiums(spark, str(path))
    assert df.columns == ["alias", "team_id", "display_name"]
    assert tuple(df.first()) == ("alpha", " T001 ", "Alpha FC")


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_path):
    schema = "player_id STRING, team_id STRING, minutes BIGINT, xgoals DOUBLE, fetched_at TIMESTAMP_NTZ, season INT"
    rows = [("p,1", '["a","b"]', 90, 0.1, dt.datetime(2026, 1, 2, 3, 4, 5, 6), 2026),
            ('say "hi"', "", None, None, None, 2026),
            ("Zoë\tÅ", None, 0, -1.5, dt.datetime(2025, 1, 1), 2025)]
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "csv")
    write_csv(df, out, ["season"])
    assert sorted(os.path.basename(p) for p in glob.glob(out + "/season=*")) == ["season=2025", "season=2026"]
    first = sorted(glob.glob(out + "/season=2026/*.csv"))
    assert open(first[0], encoding="utf-8").readline().startswith("player_id,")
    back = read_csv(spark, out, schema)
    assert sorted(tuple(r) for r in back.select(*df.columns).collect()) == sorted(rows)


def test_json_writes_nulls_and_nested_lists(spark, tmp_path):
    schema = "team_id STRING, players ARRAY<STRUCT<player_id: STRING, minutes: BIGINT>>"
    df = spark.createDataFrame([("t1", [("a", None), ("b", 5)]), ("t2", None)], schema)
    out = str(tmp_path / "json")
    write_json(df, out)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(out + "/*.json"))
    assert '"minutes":null' in text and '"players":null' in text
    back = read_json(spark, out, schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def _snapshots(spark, rows):
    return spark.createDataFrame(rows, "snapshot_date DATE, league STRING, season INT, team_id STRING, v DOUBLE")


def test_snapshot_rewrite_replaces_only_its_date_and_scope(spark, tmp_path):
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 8)
    path = str(tmp_path / "history")
    write_snapshot(_snapshots(spark, [(d1, "L", 1, "a", 1.0), (d1, "M", 1, "b", 2.0), (d2, "L", 1, "a", 3.0)]), path)
    write_snapshot(_snapshots(spark, [(d1, "L", 1, "a", 9.0)]), path)
    write_snapshot(_snapshots(spark, [(d1, "L", 1, "a", 9.0)]), path)
    got = sorted((r["snapshot_date"], r["league"], r["v"]) for r in read_history(spark, path).collect())
    assert got == [(d1, "L", 9.0), (d1, "M", 2.0), (d2, "L", 3.0)]


def test_retention_and_changes(spark, tmp_path):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=7 * i) for i in range(5)]
    path = str(tmp_path / "history")
    rows = [(d, "L", 1, "a", float(i)) for i, d in enumerate(days)] + [(d, "L", 1, "b", 1.0) for d in days]
    write_snapshot(_snapshots(spark, rows), path)
    kept = retain_newest(spark, path, str(tmp_path / "kept"), keep=3)
    dates = sorted({r["snapshot_date"] for r in read_history(spark, kept).collect()})
    assert dates == days[2:]
    assert not os.path.exists(str(tmp_path / "history-kept"))
    changes = snapshot_changes(read_history(spark, kept), ["team_id", "v"])
    assert sorted(tuple(r) for r in changes.collect()) == [("added", "a", 4.0), ("removed", "a", 3.0)]
    same = _snapshots(spark, [(days[0], "L", 1, "a", 1.0), (days[1], "L", 1, "a", 1.0)])
    assert snapshot_changes(same, ["team_id", "v"]).count() == 0


def test_versions_keep_the_newest_dates_and_reruns_replace(spark, tmp_path):
    root = str(tmp_path / "versions")
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=7 * i) for i in range(5)]
    for i, d in enumerate(days):
        today = spark.createDataFrame([(d, "L", float(i))], "snapshot_date DATE, league STRING, v DOUBLE")
        version = write_version(spark, root, today, d, keep=3)
    assert sorted(r["snapshot_date"] for r in version.collect()) == days[2:]
    again = spark.createDataFrame([(days[-1], "L", 9.0)], "snapshot_date DATE, league STRING, v DOUBLE")
    version = write_version(spark, root, again, days[-1], keep=3)
    assert sorted((r["snapshot_date"], r["v"]) for r in version.collect()) == [
        (days[2], 2.0), (days[3], 3.0), (days[4], 9.0)]


def test_a_hot_partition_is_written_by_several_tasks(spark, tmp_path):
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(30)]
    df = spark.createDataFrame(rows, "league STRING, v INT")
    out = str(tmp_path / "spread")
    # The rows are few, so adaptive execution would merge every range into one task; large data
    # is merged only up to the advisory partition size.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        write_partitions(df, out, ["league"])
    finally:
        spark.conf.unset(key)
    assert len(glob.glob(out + "/league=hot/*.parquet")) > 1
    assert len(glob.glob(out + "/league=cold/*.parquet")) >= 1
    assert spark.read.parquet(out).count() == len(rows)


def _peak(work) -> int:
    tracemalloc.start()
    work()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def _long_table(n: int):
    return ((f"player {i}", f"squad {i % 50}", i) for i in range(n))


def test_a_long_workbook_is_read_row_by_row():
    book = workbook_bytes(["player", "squad", "gls"], _long_table(30_000))
    assert sum(1 for _ in sheet_rows(book)) == 30_001
    assert _peak(lambda: deque(sheet_rows(book), maxlen=1)) < 12_000_000


def test_a_long_workbook_is_written_row_by_row(tmp_path):
    with open(tmp_path / "long.xlsx", "wb") as out:
        assert _peak(lambda: write_workbook(out, ["player", "squad", "gls"], _long_table(60_000))) < 12_000_000
    assert sum(1 for _ in sheet_rows((tmp_path / "long.xlsx").read_bytes())) == 60_001
