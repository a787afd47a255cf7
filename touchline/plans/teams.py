"""Team views: league picture, xG differential, goals added, ranks, medians
and result ordering.  A scope holds one league's teams in one season, a
small, fixed-size group, so ranks use windows over the scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import strip_text
from touchline.operators.aggregates import exact_action_totals
from touchline.operators.aggregates import league_medians as scope_medians
from touchline.operators.aggregates import team_action_totals as action_totals
from touchline.operators.current import current_teams
from touchline.operators.joins import join_team_inner as join_teams
from touchline.operators.joins import team_abbreviations
from touchline.operators.ranking import average_rank, flag_highlight_in_small_groups, position
from touchline.tables import Tables

SCOPE = ["league", "season"]


def ordinal_ranks(team_rows: DataFrame, xgf: str = "xgoals_for", xga: str = "xgoals_against") -> DataFrame:
    """attack_rank (xG for, descending) and defence_rank (xG against,
    ascending), ties by team_id, and their sum."""
    return (team_rows
            .withColumn("attack_rank", position([F.col(xgf).desc(), F.col("team_id").asc()], SCOPE))
            .withColumn("defence_rank", position([F.col(xga).asc(), F.col("team_id").asc()], SCOPE))
            .withColumn("rank_sum", F.col("attack_rank") + F.col("defence_rank")))


def league_picture_view(team_xgoals: DataFrame, teams: DataFrame) -> DataFrame:
    cur = current_teams(team_xgoals).select(*SCOPE, "team_id", F.col("xgoals_for").alias("xgf"),
                                            F.col("xgoals_against").alias("xga"))
    ranked = ordinal_ranks(team_abbreviations(cur, teams), "xgf", "xga")
    whole_scope = Window.partitionBy(*SCOPE)
    with_medians = (ranked.withColumn("median_xgf", F.percentile("xgf", 0.5).over(whole_scope))
                    .withColumn("median_xga", F.percentile("xga", 0.5).over(whole_scope)))
    flagged = flag_highlight_in_small_groups(with_medians, "rank_sum", "team_id", SCOPE, "min")
    return flagged.select(*SCOPE, "team_id", "abbr", "xgf", "xga", "attack_rank", "defence_rank", "rank_sum",
                          "median_xgf", "median_xga", "highlight")


def team_xg_differential_view(team_xgoals: DataFrame, supplied: bool = False) -> DataFrame:
    """``diff`` is recomputed as xG for minus against unless ``supplied``."""
    cur = current_teams(team_xgoals)
    diff = F.col("xgoal_difference") if supplied else F.col("xgoals_for") - F.col("xgoals_against")
    rows = cur.select(*SCOPE, "team_id", diff.alias("diff"))
    rows = rows.withColumn("position", position([F.col("diff").desc(), F.col("team_id").asc()], SCOPE))
    flagged = flag_highlight_in_small_groups(rows, "diff", "team_id", SCOPE, "abs")
    direction = F.when(F.col("highlight"), F.when(F.col("diff") < 0, "deficit").otherwise("edge"))
    return flagged.select(*SCOPE, "team_id", "diff", "position", "highlight", direction.alias("direction"))


def team_goals_added_view(team_goals_added: DataFrame, teams: DataFrame) -> DataFrame:
    """Everything is worked out in decimals, where halves are exact, and returned as doubles."""
    totals = exact_action_totals(team_goals_added)
    net = totals.withColumn("net", F.col("ga_for") - F.col("ga_against"))
    net = team_abbreviations(net, teams).withColumn("net_r", F.bround("net", 2))
    flagged = flag_highlight_in_small_groups(net, "net", "team_id", SCOPE, "abs")
    direction = F.when(F.col("highlight"), F.when(F.col("net") >= 0, "positive").otherwise("negative"))
    doubles = [F.col(c).cast("double").alias(c) for c in ("ga_for", "ga_against", "net", "net_r")]
    return flagged.select(*SCOPE, "team_id", "abbr", *doubles, "highlight",
                          direction.alias("direction"))


def order_results_view(team_xgoals: DataFrame, teams: DataFrame) -> DataFrame:
    cur = current_teams(team_xgoals)
    dim = teams.select(F.col("team_id").alias("_tid"), strip_text("team_name").alias("_name"))
    named = cur.join(dim, cur["team_id"] == dim["_tid"], "left").withColumn(
        "name", F.coalesce(F.col("_name"), F.col("team_id")))
    value = F.col("xgoals_for") - F.col("xgoals_against")
    return named.select(
        *SCOPE, "team_id", "name",
        position([value.desc(), F.col("team_id").asc()], SCOPE).alias("by_value"),
        position([F.collate(F.col("name"), "UNICODE").asc(), F.col("team_id").asc()], SCOPE).alias("by_name"))


# ---------------------------------------------------------------------------
# Queries over a folder of input tables


def league_picture(spark: SparkSession, folder: str) -> DataFrame:
    """Team xG for and against, ordinal ranks, their sum and the scope medians."""
    t = Tables(spark, folder)
    return league_picture_view(t.team_xgoals, t.teams)


def team_xg_differential(spark: SparkSession, folder: str, supplied: bool = False) -> DataFrame:
    """Team xG differential; story: the largest magnitude, a deficit or an edge."""
    return team_xg_differential_view(Tables(spark, folder).team_xgoals, supplied)


def team_goals_added(spark: SparkSession, folder: str) -> DataFrame:
    """Team net goals added; story: the largest magnitude, worded by sign."""
    t = Tables(spark, folder)
    return team_goals_added_view(t.team_goals_added, t.teams)


def team_action_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Goals added for and against per team and season over every row and entry."""
    return action_totals(Tables(spark, folder).team_goals_added)


def rank_sum_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal attack and defence ranks and their sum."""
    cur = current_teams(Tables(spark, folder).team_xgoals)
    return ordinal_ranks(cur).select(*SCOPE, "team_id", "attack_rank", "defence_rank", "rank_sum")


def rank_sum_average(spark: SparkSession, folder: str) -> DataFrame:
    """Attack and defence ranks where ties share their mean rank, and their sum."""
    cur = current_teams(Tables(spark, folder).team_xgoals)
    ranked = cur.select(*SCOPE, "team_id", average_rank("xgoals_for", False, SCOPE).alias("attack_rank"),
                        average_rank("xgoals_against", True, SCOPE).alias("defence_rank"))
    return ranked.withColumn("rank_sum", F.col("attack_rank") + F.col("defence_rank"))


def league_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated and upper-middle medians of team xG for and against."""
    return scope_medians(current_teams(Tables(spark, folder).team_xgoals))


def order_results(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of each team-season by xG difference and by team name."""
    t = Tables(spark, folder)
    return order_results_view(t.team_xgoals, t.teams)


def join_team_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Current team xG rows with team name and abbreviation; unknown teams drop out."""
    t = Tables(spark, folder)
    joined = join_teams(current_teams(t.team_xgoals), t.teams)
    return joined.select(*SCOPE, "team_id", "team_name", "team_abbreviation", "xgoals_for", "xgoals_against",
                         "xgoal_difference")
