"""Headlines of matches and of scoring trends, on rows made up for the tests."""

from __future__ import annotations

from touchline.plans.chances import match_headlines
from touchline.plans.trends import scoring_trend_findings_view


def test_match_headline_tells_goals_from_missed_chances(spark):
    shots = spark.createDataFrame(
        [(1, 4, "Ann Example", 12, 0.125, "Goal", True), (1, 9, "Bo Example", 50, 0.4, "Saved", False),
         (2, 3, None, 7, 0.375, "Post", True), (3, 2, "Cy Example", 7, None, "Goal", False)],
        "match_id bigint, event_pos bigint, player string, minute int, xg double, outcome string, highlight boolean")
    matches = spark.sql(
        "SELECT 1L AS match_id, struct('Reds' AS home_team_name) AS home_team, struct('Blues' AS away_team_name) AS away_team, "
        "2 AS home_score, 0 AS away_score, DATE'2024-03-02' AS match_date")
    rows = {r["match_id"]: r for r in match_headlines(shots, matches).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["label"], rows[1]["scored"], rows[1]["pct"]) == ("Reds 2-0 Blues (2024-03-02)", True, 12)
    assert "Ann Example scored" in rows[1]["headline"] and "12%" in rows[1]["headline"]
    assert (rows[2]["label"], rows[2]["scored"], rows[2]["pct"]) == ("match 2", False, 38)
    assert "missed" in rows[2]["headline"] and "38%" in rows[2]["headline"]


def test_scoring_trend_names_the_earliest_peak_and_trough_of_each_club(spark):
    players = spark.createDataFrame(
        [(2019, " REDS ", 5), (2020, "reds", 5), (2021, "Reds", None), (2021, "Other FC", 2), (2019, None, 1)],
        "season int, squad string, gls bigint")
    aliases = spark.createDataFrame([("reds", "t1", "Reds")], "alias string, team_id string, display_name string")
    rows = {(r["level"], r["club"]): tuple(r)[2:7] for r in scoring_trend_findings_view(players, aliases).collect()}
    assert rows == {("all", None): (3, 2019, 6, 2021, 2), ("club", "t1"): (3, 2019, 5, 2021, 0),
                    ("club", "Other FC"): (1, 2021, 2, 2021, 2), ("club", None): (1, 2019, 1, 2019, 1)}
