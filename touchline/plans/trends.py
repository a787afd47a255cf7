"""Trends: players from week to week and from season to season, and clubs' best and worst scoring years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import per96
from touchline.operators.ranking import flag_highlight
from touchline.plans.history import club_season_goals
from touchline.plans.pools import qualified_players
from touchline.tables import Tables

TREND_MINUTES = 500


def player_year_over_year_view(player_xgoals: DataFrame, floor: int = TREND_MINUTES) -> DataFrame:
    """xG and xA per 96 minutes and their change since the player's previous season in the pool.

    The story row of a league and season is the player whose xG rate rose most.
    """
    rows = player_xgoals.select("league", "season", "player_id", "minutes", "xgoals", "xassists", "fetched_at")
    rated = qualified_players(rows, floor).select(
        "league", "season", "player_id", per96("xgoals", "minutes").alias("xg96"),
        per96("xassists", "minutes").alias("xa96"))
    career = Window.partitionBy("player_id").orderBy("season")
    changed = rated.select(
        "*", F.lag("season").over(career).alias("prev_season"),
        (F.col("xg96") - F.lag("xg96").over(career)).alias("xg96_change"),
        (F.col("xa96") - F.lag("xa96").over(career)).alias("xa96_change"))
    return flag_highlight(changed, "xg96_change", "player_id", ["league", "season"], "max")


def weekly_form_view(player_xgoals: DataFrame) -> DataFrame:
    """What every player did between one fetch of the cumulative totals and the next.

    Totals are subtracted as decimals, which leaves no binary error.  The story row of
    a league's week has the largest gain in xG; equal gains go to the smallest
    player id, then to the latest fetch.
    """
    totals = ["minutes", "xgoals", "xassists", "goals", "shots"]
    fetches = player_xgoals.select("player_id", "season", "fetched_at", "league", *totals).dropDuplicates(
        ["player_id", "season", "fetched_at"])
    so_far = Window.partitionBy("player_id", "season").orderBy("fetched_at")

    def gained(total: str) -> Column:
        if total in ("xgoals", "xassists"):
            exact = F.col(total).cast("decimal(28,18)")
            return (exact - F.lag(exact).over(so_far)).cast("double").alias(total)
        return (F.col(total) - F.lag(total).over(so_far)).alias(total)

    day = F.to_date("fetched_at")
    weeks = fetches.select(
        "league", "season", "player_id", "fetched_at", F.lag("fetched_at").over(so_far).alias("since"),
        F.date_sub(day, F.weekday(day)).alias("week"), *[gained(t) for t in totals],
        F.struct("player_id", (-F.row_number().over(so_far)).alias("newest")).alias("fetch")).where("since IS NOT NULL")
    # One winner per league and week: bounded by the calendar, however many players there are.
    flagged = flag_highlight(weeks.withColumn("gain", F.when(F.col("xgoals") > 0, F.col("xgoals"))),
                             "gain", "fetch", ["league", "season", "week"], "max")
    return flagged.select("league", "season", "player_id", "fetched_at", "since", "week", *totals, "highlight")


def scoring_trend_findings_view(field_players: DataFrame, aliases: DataFrame) -> DataFrame:
    """The highest and lowest scoring season of the whole league and of every club, with a headline.

    Equal seasons go to the earliest.  Rows without a squad form one club without a name.
    """
    levels = F.inline(F.array(
        F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("club")),
        F.struct(F.lit("club").alias("level"), F.col("club").alias("club"))))
    seasons = (club_season_goals(field_players, aliases).select("season", "goals", levels)
               .groupBy("level", "club", "season").agg(F.sum("goals").cast("bigint").alias("goals")))
    row = F.struct("season", "goals")
    ends = seasons.groupBy("level", "club").agg(
        F.count("*").cast("int").alias("n_seasons"),
        F.min_by(row, F.struct(-F.col("goals"), "season")).alias("peak"),
        F.min_by(row, F.struct("goals", "season")).alias("trough"))
    who = F.when(F.col("level") == "all", "The league").otherwise(F.coalesce("club", F.lit("The group without a club")))
    headline = F.format_string("%s scored most in %d, with %d goals, and least in %d, with %d.", who, F.col("peak.season"),
                               F.col("peak.goals"), F.col("trough.season"), F.col("trough.goals"))
    return ends.select("level", "club", "n_seasons", F.col("peak.season").alias("peak_season"),
                       F.col("peak.goals").alias("peak_goals"), F.col("trough.season").alias("trough_season"),
                       F.col("trough.goals").alias("trough_goals"), headline.alias("headline"))


def player_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's rates and their change since the previous season."""
    return player_year_over_year_view(Tables(spark, folder).player_xgoals)


def weekly_form(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's gains between fetches, with each league's player of the week flagged."""
    return weekly_form_view(Tables(spark, folder).player_xgoals)


def scoring_trend_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Peak and trough seasons of the historical box scores, league-wide and by club."""
    t = Tables(spark, folder)
    return scoring_trend_findings_view(t.field_player_seasons, t.squad_aliases)
