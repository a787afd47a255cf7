"""Findings and the lede, on hand-built headline rows and on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline.plans import findings as FI
from touchline.plans import players, teams
from touchline.tables import Tables

SCHEMA = "league STRING, season INT, position INT, view STRING, subject STRING, value DOUBLE, headline STRING"


def test_lede_picks_league_picture_and_first_preferred_player_view(spark):
    rows = [
        ("A", 1, 1, "league_picture", "t1", 3.0, "Alpha leads.."),
        ("A", 1, 2, "shot_quality", "p1", 0.2, "Bea takes the best chances"),
        ("A", 1, 3, "player_finishing", "p2", 0.1, "Cy finishes best."),
        ("A", 1, 4, "team_rosters", None, None, "Rosters."),
        ("B", 1, 1, "team_goals_added", "t2", 1.0, "Beta adds most"),
        ("B", 1, 2, "playmaking_style", "p3", 0.3, "Di passes."),
        ("B", 1, 3, "goalkeeper_performance", "p4", 2.0, "Ed saves."),
        ("C", 1, 1, "player_finishing", "p5", 0.4, "Flo finishes."),
        ("C", 1, 2, "team_rosters", None, None, "Rosters."),
        ("D", 1, 1, "player_finishing", "p6", 0.4, "Gus finishes."),
        ("D", 1, 2, "player_creation", "p7", 0.4, "Hal creates..."),
    ]
    got = {r["league"]: (r["lead_view"], r["second_view"], r["lede"])
           for r in FI.story_lede_view(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["A"] == ("league_picture", "player_finishing", "Alpha leads. Cy finishes best.")
    assert got["B"] == ("team_goals_added", "playmaking_style", "Beta adds most. Di passes.")
    assert got["C"] == ("player_finishing", None, "Flo finishes.")
    assert got["D"] == ("player_finishing", "player_creation", "Gus finishes. Hal creates.")


def test_findings_follow_view_order_and_story_rows(spark, small_dir):
    t = Tables(spark, small_dir)
    report = FI.findings_view(t).cache()
    rows = report.collect()
    by_scope = {}
    for r in rows:
        by_scope.setdefault((r["league"], r["season"]), []).append(r)
    assert by_scope
    for scope_rows in by_scope.values():
        scope_rows.sort(key=lambda r: r["position"])
        assert [r["position"] for r in scope_rows] == list(range(1, len(scope_rows) + 1))
        order = [FI.VIEW_ORDER.index(r["view"]) for r in scope_rows]
        assert order == sorted(order)
        assert scope_rows[-1]["view"] == "team_rosters" and scope_rows[-1]["subject"] is None
        assert all(r["headline"] and r["headline"].endswith(".") for r in scope_rows)
    picture = teams.league_picture(spark, small_dir).filter("highlight").select(
        "league", "season", F.col("team_id").alias("subject"), F.col("rank_sum").cast("double").alias("value"))
    stated = report.filter(F.col("view") == "league_picture").select("league", "season", "subject", "value")
    assert sorted(map(tuple, picture.collect())) == sorted(map(tuple, stated.collect()))
    finishing = players.player_finishing(spark, small_dir).filter("highlight").select(
        "league", "season", F.col("player_id").alias("subject"), F.col("skill").alias("value"))
    scopes = report.select("league", "season").distinct()
    expected = finishing.join(scopes, ["league", "season"], "left_semi")
    stated = report.filter(F.col("view") == "player_finishing").select("league", "season", "subject", "value")
    assert sorted(map(tuple, expected.collect())) == sorted(map(tuple, stated.collect()))
