"""Historical box-score views: season totals, canonical clubs and trends.

Squad names arrive as raw text (full name, first word or abbreviation, any
case, padded).  Clubs are resolved through an alias table that the caller
supplies as data; the alias table is a fixed-size dimension, so the join is
left to Spark's size-based broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import strip_text
from touchline.operators.aggregates import goal_totals
from touchline.operators.current import current_teams
from touchline.operators.ranking import flag_highlight
from touchline.tables import Tables


def canonical_clubs(rows: DataFrame, aliases: DataFrame, squad: str = "squad") -> DataFrame:
    """Add ``club_id``, ``club_name`` and ``matched`` for the raw squad text.

    The squad is stripped of surrounding white space and lower-cased for the
    alias lookup; a miss keeps the stripped text in its original case, and a
    null squad stays null.
    """
    stripped = strip_text(squad)
    keyed = rows.withColumn("_stripped", stripped).withColumn("_key", F.lower(F.col("_stripped")))
    dim = aliases.select(F.col("alias").alias("_key"), F.col("team_id").alias("_aid"),
                         F.col("display_name").alias("_aname"))
    joined = keyed.join(dim, "_key", "left")
    return (joined
            .withColumn("club_id", F.coalesce(F.col("_aid"), F.col("_stripped")))
            .withColumn("club_name", F.coalesce(F.col("_aname"), F.col("_stripped")))
            .withColumn("matched", F.col("_aid").isNotNull())
            .drop("_stripped", "_key", "_aid", "_aname"))


def season_goals_view(field_players: DataFrame) -> DataFrame:
    return goal_totals(field_players, ["season"])


def league_scoring_trend_view(field_players: DataFrame) -> DataFrame:
    totals = goal_totals(field_players, ["season"]).select("season", "goals")
    scope: list[str] = []
    peak = flag_highlight(totals, "goals", "season", scope, "max", out="is_peak")
    both = flag_highlight(peak, "goals", "season", scope, "min", out="is_trough")
    return both.select("season", "goals", "is_peak", "is_trough")


def club_season_goals(field_players: DataFrame, aliases: DataFrame) -> DataFrame:
    clubs = canonical_clubs(field_players.select("season", "squad", "gls"), aliases)
    return goal_totals(clubs.withColumnRenamed("club_id", "club"), ["season", "club"]).select(
        "season", "club", "goals")


def _leader_order():
    # Most goals first; a tie goes to the smallest club text, a null club last.
    return F.struct((-F.col("goals")).alias("g"), F.col("club").isNull().alias("n"), F.col("club").alias("c"))


def season_leaders(club_goals: DataFrame, known_first: bool = False) -> DataFrame:
    """The leading club of each season: (season, leader_team, leader_goals).

    With ``known_first``, rows without a club lead only a season without any club.
    """
    order = F.struct(F.col("club").isNull(), _leader_order()) if known_first else _leader_order()
    best = club_goals.groupBy("season").agg(F.min_by(F.struct("club", "goals"), order).alias("w"))
    return best.select("season", F.col("w.club").alias("leader_team"), F.col("w.goals").alias("leader_goals"))


def team_scoring_by_season_view(field_players: DataFrame, aliases: DataFrame) -> DataFrame:
    club_goals = club_season_goals(field_players, aliases)
    leaders = season_leaders(club_goals, known_first=True)
    # One row per season: bounded by the number of seasons.
    joined = club_goals.join(F.broadcast(leaders), "season", "left")
    is_leader = F.coalesce(F.col("club").eqNullSafe(F.col("leader_team")), F.lit(False))
    return joined.select("season", "club", "goals", is_leader.alias("is_leader"))


def historical_trend_report_view(field_players: DataFrame, aliases: DataFrame) -> DataFrame:
    trend = league_scoring_trend_view(field_players).withColumnRenamed("goals", "total_goals")
    leaders = season_leaders(club_season_goals(field_players, aliases))
    return trend.join(leaders, "season", "left").select(
        "season", "total_goals", "is_peak", "is_trough", "leader_team", "leader_goals")


def historical_club_record_view(field_players: DataFrame, keepers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Goals for and against and the share of shots saved, per season and club of either table.

    Both tables are stacked and added up in one pass, so a club that only one of
    them knows keeps its row, and clubs without a name meet each other.
    """
    known = F.col("saves").isNotNull() & F.col("sota").isNotNull()
    none = F.lit(None).cast("bigint")
    value = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    scored = field_players.select("season", "squad", value("gls").alias("scored"), none.alias("conceded"),
                                  none.alias("saved"), none.alias("faced"))
    conceded = keepers.select("season", "squad", none.alias("scored"), value("ga").alias("conceded"),
                              F.when(known, F.col("saves")).cast("bigint").alias("saved"),
                              F.when(known, F.col("sota")).cast("bigint").alias("faced"))
    totals = (canonical_clubs(scored.unionByName(conceded), aliases).groupBy("season", F.col("club_id").alias("club"))
              .agg(F.sum("scored").alias("goals_for"), F.sum("conceded").alias("goals_against"),
                   F.sum("saved").alias("saved"), F.sum("faced").alias("faced")))
    return totals.select("season", "club", "goals_for", "goals_against",
                         (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
                         (F.col("saved") / F.nullif("faced", F.lit(0))).alias("save_share"))


def club_goal_history_view(field_players: DataFrame, team_xgoals: DataFrame, teams: DataFrame,
                           aliases: DataFrame) -> DataFrame:
    """Goals per season and club from the box scores and the stats service, and the change between seasons.

    The service's total counts where both know a season.  A club's earlier season
    is the latest one before that either source has.
    """
    none = F.lit(None).cast("bigint")
    box = field_players.select("season", "squad", F.coalesce("gls", F.lit(0)).cast("bigint").alias("box"), none.alias("service"))
    current = current_teams(team_xgoals.select("team_id", "season", "goals_for", "fetched_at"))
    named = current.join(teams.select("team_id", "team_name"), "team_id", "left")
    service = named.select("season", F.coalesce("team_name", "team_id").alias("squad"), none.alias("box"),
                           F.col("goals_for").alias("service"))
    totals = (canonical_clubs(box.unionByName(service), aliases).groupBy("season", F.col("club_id").alias("club"))
              .agg(F.sum("box").alias("box_goals"), F.sum("service").alias("service_goals"))
              .withColumn("goals", F.coalesce("service_goals", "box_goals")))
    years = Window.partitionBy("club").orderBy("season")
    return totals.select("*", F.lag("season").over(years).alias("prev_season"),
                         (F.col("goals") - F.lag("goals").over(years)).alias("change"))


# ---------------------------------------------------------------------------
# Queries over a folder of input tables


def canonical_team(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct squad text and its canonical club id and display name."""
    t = Tables(spark, folder)
    squads = t.field_player_seasons.select("squad").distinct()
    resolved = canonical_clubs(squads, t.squad_aliases)
    return resolved.select("squad", F.col("club_id").alias("team_id"), F.col("club_name").alias("display_name"),
                           "matched")


def season_goal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Goals and rows per historical season, missing goals as 0."""
    return season_goals_view(Tables(spark, folder).field_player_seasons)


def team_season_goal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per season and canonical club."""
    t = Tables(spark, folder)
    return club_season_goals(t.field_player_seasons, t.squad_aliases)


def league_scoring_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per season with the peak and trough seasons."""
    return league_scoring_trend_view(Tables(spark, folder).field_player_seasons)


def team_scoring_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per canonical club and season, with each season's leader."""
    t = Tables(spark, folder)
    return team_scoring_by_season_view(t.field_player_seasons, t.squad_aliases)


def historical_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per season: total goals, peak and trough flags and the top-scoring club."""
    t = Tables(spark, folder)
    return historical_trend_report_view(t.field_player_seasons, t.squad_aliases)


def historical_club_record(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and club: goals scored and conceded, and the share of shots its keepers saved."""
    t = Tables(spark, folder)
    return historical_club_record_view(t.field_player_seasons, t.goalkeeper_seasons, t.squad_aliases)


def club_goal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every club's goals per season across both providers, with the change since its previous season."""
    t = Tables(spark, folder)
    return club_goal_history_view(t.field_player_seasons, t.team_xgoals, t.teams, t.squad_aliases)
