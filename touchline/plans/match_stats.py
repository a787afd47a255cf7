"""Stat lines: what every player and team did in a match, counted from the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.shots import EVENT_KEY
from touchline.tables import Tables

# Column of the stat line, and the event type that it counts.
COUNTED = {
    "passes": "Pass", "carries": "Carry", "dribbles": "Dribble", "duels": "Duel", "pressures": "Pressure",
    "interceptions": "Interception", "clearances": "Clearance", "recoveries": "Ball Recovery", "fouls": "Foul Committed",
    "shots": "Shot",
}
XG = "decimal(28,18)"
TASK_EVENTS = 250_000  # delivered events counted by one task


def match_stat_lines_view(events: DataFrame) -> DataFrame:
    """One line per player and one per team of every match; a team's includes events without a player.

    Events are shuffled once, by match: removing repeated deliveries and both
    levels of counting then happen where the match already is.  A match holds a
    few thousand events, so no task depends on how busy a team or player is.  The
    number of tasks follows the number of events, so that each holds about as many.
    """
    kind = F.array_position(F.array(*[F.lit(name) for name in COUNTED.values()]), F.col("type.name"))
    is_shot = F.col("type.name") == "Shot"
    tasks = max(1, -(-events.count() // TASK_EVENTS))
    rows = events.select(
        *EVENT_KEY, F.col("team.id").alias("team_id"), F.col("player.id").alias("player_id"), kind.alias("kind"),
        F.when(is_shot & (F.col("shot.outcome.name") == "Goal"), 1).otherwise(0).alias("goal"),
        F.when(is_shot, F.col("shot.xg")).alias("xg")).repartition(tasks, "match_id").dropDuplicates(EVENT_KEY)
    counts = [F.count(F.when(F.col("kind") == i, 1)).alias(name) for i, name in enumerate(COUNTED, start=1)]
    lines = rows.groupBy("match_id", "team_id", "player_id").agg(
        F.count("*").alias("events"), *counts, F.sum("goal").alias("goals"),
        F.coalesce(F.sum(F.col("xg").cast(XG)), F.lit(0)).cast(XG).alias("xg"))
    sums = ["events", *COUNTED, "goals"]
    levels = F.inline(F.array(
        F.struct(F.lit("player").alias("level"), F.col("player_id").alias("player_id")),
        F.struct(F.lit("team").alias("level"), F.lit(None).cast("bigint").alias("player_id"))))
    key = ["level", "match_id", "team_id", "player_id"]
    return (lines.select("match_id", "team_id", *sums, "xg", levels).where("level = 'team' OR player_id IS NOT NULL")
            .groupBy(*key).agg(*[F.sum(c).alias(c) for c in sums], F.sum("xg").cast("double").alias("xg")))


def match_stat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stat lines of all players and teams of all matches."""
    return match_stat_lines_view(Tables(spark, folder).match_events)
