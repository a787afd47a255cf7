"""Matches told by their chances: the xG race, results against xG, and one headline per match.

Shots are cut to the needed columns before their copies are removed, so only
those columns of shot events are shuffled.  Windows run over the shots of one
match.  xG is summed as decimals, which leaves no binary error in the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.ranking import flag_highlight
from touchline.plans.expected import shots_by_match
from touchline.plans.shots import EVENT_KEY, match_label_view, shot_map_view
from touchline.storage import run_folder
from touchline.tables import Tables

XG = "decimal(28,18)"


def _team_shots(events: DataFrame) -> DataFrame:
    """Distinct shots with their team, exact xG (missing: 0) and whether they are goals."""
    shots = events.filter(F.col("type.name") == F.lit("Shot")).select(
        "match_id", "index", "period", "minute", "second", F.col("team.id").alias("team_id"),
        F.coalesce(F.col("shot.xg"), F.lit(0.0)).cast(XG).alias("xg"),
        F.coalesce(F.col("shot.outcome.name") == F.lit("Goal"), F.lit(False)).cast("int").alias("goal"))
    return shots.dropDuplicates(EVENT_KEY)


def xg_race_view(events: DataFrame) -> DataFrame:
    """Both sides' running xG and goals after each shot, seen from the shooting team."""
    match = Window.partitionBy("match_id").orderBy("index").rowsBetween(Window.unboundedPreceding, 0)
    team = Window.partitionBy("match_id", "team_id").orderBy("index").rowsBetween(Window.unboundedPreceding, 0)
    running = _team_shots(events).select(
        "*", F.sum("xg").over(match).cast(XG).alias("all_xg"), F.sum("goal").over(match).alias("all_goals"),
        F.sum("xg").over(team).cast(XG).alias("team_xg"), F.sum("goal").over(team).alias("team_goals"))
    return running.select(
        "match_id", F.col("index").alias("event_pos"), "period", "minute", "second", "team_id",
        F.col("xg").cast("double").alias("xg"), F.col("team_xg").cast("double").alias("team_xg"),
        (F.col("all_xg") - F.col("team_xg")).cast("double").alias("other_xg"), "team_goals",
        (F.col("all_goals") - F.col("team_goals")).alias("other_goals"))


def results_against_xg_view(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Every match with events: its goal difference against its xG difference.

    The story row of a competition season is the result that strays furthest
    from the chances.  Shots of a team that isn't in the match header don't count.
    """
    season = ["competition_id", "season_id"]
    header = matches.select(*season, "match_id", F.col("home_team.home_team_id").alias("home"),
                            F.col("away_team.away_team_id").alias("away"),
                            (F.col("home_score") - F.col("away_score")).cast("int").alias("goal_diff"))

    def side(team: str) -> Column:
        own = F.filter("shots", lambda shot: shot["team_id"] == F.col(team))
        return F.aggregate(own, F.lit(0).cast(XG), lambda total, shot: (total + shot["xg"].cast(XG)).cast(XG))

    sides = header.join(shots_by_match(events), "match_id").select(
        *season, "match_id", "goal_diff", side("home").alias("home_xg"), side("away").alias("away_xg"))
    compared = (sides.withColumn("xg_diff", (F.col("home_xg") - F.col("away_xg")).cast(XG))
                .withColumn("surprise", (F.col("goal_diff") - F.col("xg_diff")).cast(XG)))
    flagged = flag_highlight(compared, "surprise", "match_id", season, "abs")
    return flagged.select(*season, "match_id", F.col("home_xg").cast("double").alias("home_xg"),
                          F.col("away_xg").cast("double").alias("away_xg"), "goal_diff",
                          F.col("xg_diff").cast("double").alias("xg_diff"),
                          F.col("surprise").cast("double").alias("surprise"), "highlight")


def match_headlines(shot_map: DataFrame, matches: DataFrame) -> DataFrame:
    """One headline per match from its story shot: the least likely goal, else the best missed chance."""
    story = shot_map.filter("highlight").select(
        "match_id", "event_pos", "player", "minute",
        F.coalesce(F.col("outcome") == F.lit("Goal"), F.lit(False)).alias("scored"),
        F.rint(F.col("xg") * 100).cast("int").alias("pct"))
    pct, player = F.col("pct"), F.col("player")
    headline = (
        F.when(F.col("scored") & player.isNotNull(), F.format_string(
            "%s scored the least likely goal of the match, at a chance of %d%%.", player, pct))
        .when(F.col("scored"), F.format_string("The least likely goal of the match came at a chance of %d%%.", pct))
        .when(player.isNotNull(), F.format_string(
            "%s missed the best chance of the match, a goal %d%% of the time.", player, pct))
        .otherwise(F.format_string("The best chance of the match, a goal %d%% of the time, was missed.", pct)))
    return story.join(match_label_view(story, matches), "match_id").select(
        "match_id", "label", "event_pos", "player", "minute", "scored", "pct", headline.alias("headline"))


def match_findings_job(events: DataFrame, matches: DataFrame, out: str) -> str:
    """Write every match's shot map to ``<out>/shots`` and its headline to ``<out>/headlines``."""
    shot_map_view(events).write.mode("overwrite").parquet(f"{out}/shots")
    stored = events.sparkSession.read.parquet(f"{out}/shots")
    match_headlines(stored, matches).write.mode("overwrite").parquet(f"{out}/headlines")
    return out


# ---------------------------------------------------------------------------
# Queries over a folder of input tables


def xg_race(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides' running xG and goals after each shot of every match."""
    return xg_race_view(Tables(spark, folder).match_events)


def results_against_xg(spark: SparkSession, folder: str) -> DataFrame:
    """Every match result against its xG, with the biggest surprise of each season flagged."""
    t = Tables(spark, folder)
    return results_against_xg_view(t.matches, t.match_events)


def match_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Shot maps and headlines of all matches, written; returns the headlines."""
    t = Tables(spark, folder)
    out = match_findings_job(t.match_events, t.matches, run_folder(spark, "match-findings"))
    return spark.read.parquet(f"{out}/headlines")
