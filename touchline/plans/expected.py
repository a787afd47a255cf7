"""What chances were worth: expected points of a season, and finishing skill against luck.

Both follow one model, in which every shot scores independently with probability xG,
and both are exact for it instead of simulated (``touchline.functions.chances``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.chances import chances_up_to, goal_chances, points_expected
from touchline.operators.filters import filter_match_stage
from touchline.operators.ranking import flag_highlight_in_small_groups, position
from touchline.plans.shots import EVENT_KEY
from touchline.tables import Tables

SEASON = ["competition_id", "season_id"]
EXACT = "decimal(28,18)"


def shots_by_match(events: DataFrame) -> DataFrame:
    """One row per match with events, and the list of its distinct shots (team_id, xg).

    Events other than shots become null and collapse before the shuffle, so one
    read of the events tells both which matches were played and their shots.
    """
    shot = F.when(F.col("type.name") == "Shot", F.struct(
        "index", F.col("team.id").alias("team_id"), F.coalesce("shot.xg", F.lit(0.0)).alias("xg")))
    return events.select("match_id", shot.alias("shot")).distinct().groupBy("match_id").agg(
        F.collect_list("shot").alias("shots"))


def expected_points_view(matches: DataFrame, events: DataFrame, stage: str = "Regular Season") -> DataFrame:
    """The table of every competition season: points won beside the points the chances were worth.

    The story row of a season is the team with the most luck, good or bad.
    """
    header = filter_match_stage(matches, stage).select(
        *SEASON, "match_id", F.col("home_team.home_team_id").alias("home"), F.col("away_team.away_team_id").alias("away"),
        (F.col("home_score") - F.col("away_score")).cast("bigint").alias("diff"))

    def chances(team: str) -> Column:
        own = F.filter("shots", lambda s: s["team_id"] == F.col(team))
        return goal_chances(F.transform(own, lambda s: s["xg"]))

    def side(team: str, diff: Column, own: str, other: str) -> Column:
        won = F.when(diff > 0, 3).when(diff == 0, 1).otherwise(0)
        return F.struct(F.col(team).alias("team_id"), won.cast("bigint").alias("won"), diff.alias("goals"),
                        points_expected(F.col(own), F.col(other)).alias("worth"))

    played = header.join(shots_by_match(events), "match_id").select(
        *SEASON, "home", "away", "diff", chances("home").alias("home_goals"), chances("away").alias("away_goals"))
    sides = played.select(*SEASON, F.inline(F.array(
        side("home", F.col("diff"), "home_goals", "away_goals"), side("away", -F.col("diff"), "away_goals", "home_goals"))))
    table = sides.groupBy(*SEASON, "team_id").agg(
        F.count("*").alias("played"), F.sum("won").alias("points"), F.sum("goals").alias("goal_diff"),
        F.sum("worth").alias("xpoints"))
    placed = table.withColumn("luck", F.col("points") - F.col("xpoints")).withColumn(
        "position", position([F.desc("points"), F.desc("goal_diff"), F.asc("team_id")], SEASON))
    # Rounded, so that the order in which matches were added up can't decide a tie.
    flagged = flag_highlight_in_small_groups(placed, F.round("luck", 9), "team_id", SEASON, "abs")
    return flagged.select(*SEASON, "team_id", "position", "played", "points", "goal_diff", "xpoints", "luck", "highlight")


def finishing_skill_view(events: DataFrame, doubt: float = 0.05) -> DataFrame:
    """How likely average finishing scores at least, or at most, as many goals from each player's own shots.

    ``verdict`` is ``above`` or ``below`` where that chance is under ``doubt``, else ``open``.
    A player's shots meet in one row; the work grows with their number times the goals.
    """
    shots = events.where((F.col("type.name") == "Shot") & F.col("player.id").isNotNull() & F.col("shot.xg").isNotNull())
    scored = F.coalesce(F.col("shot.outcome.name") == "Goal", F.lit(False)).cast("bigint")
    players = (shots.select(*EVENT_KEY, F.col("player.id").alias("player_id"), F.col("shot.xg").alias("xg"), scored.alias("goal"))
               .dropDuplicates(EVENT_KEY).groupBy("player_id")
               .agg(F.count("*").alias("shots"), F.sum("goal").alias("goals"),
                    F.sum(F.col("xg").cast(EXACT)).cast("double").alias("xg"), F.collect_list("xg").alias("xgs")))
    judged = players.withColumn("chances", chances_up_to(F.col("xgs"), F.col("goals"))).select(
        "player_id", "shots", "goals", "xg",
        F.when(F.col("goals") == 0, 1.0).otherwise(F.element_at("chances", -1) + F.element_at("chances", -2)).alias("p_more"),
        F.least(F.lit(1.0), F.aggregate(F.slice("chances", F.lit(1), F.col("goals").cast("int") + 1), F.lit(0.0),
                                        lambda total, p: total + p)).alias("p_fewer"))
    verdict = F.when(F.col("p_more") < doubt, "above").when(F.col("p_fewer") < doubt, "below").otherwise("open")
    return judged.withColumn("verdict", verdict)


def expected_points_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every regular season's table with the points its chances were worth."""
    t = Tables(spark, folder)
    return expected_points_view(t.matches, t.match_events)


def finishing_skill_test(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's goals against what average finishing makes of the same shots."""
    return finishing_skill_view(Tables(spark, folder).match_events)
