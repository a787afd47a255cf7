"""Event-feed views: shots, shot maps, match labels and listings, and the
clean event table.

Event rows may be delivered more than once; copies of an event (equal
match_id and index) are identical.  Shots are filtered before they are made
distinct, so only shot rows are shuffled, and the distinct step aggregates
partially before the shuffle, which collapses copies on the map side.
Per-match steps use windows over ``match_id``: after de-duplication a match
holds a bounded number of shots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import outcome_label
from touchline.operators.filters import filter_match_stage
from touchline.tables import Tables

PITCH_LENGTH = 120.0
PITCH_WIDTH = 80.0
EVENT_KEY = ["match_id", "index"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per (match_id, index)."""
    return events.dropDuplicates(EVENT_KEY)


def shot_events(events: DataFrame) -> DataFrame:
    """Distinct events whose type name is exactly ``Shot`` (no period filter)."""
    return distinct_events(events.filter(F.col("type.name") == F.lit("Shot")))


def flatten_shots_view(events: DataFrame) -> DataFrame:
    shots = shot_events(events)
    return shots.select(
        "match_id", F.col("index").alias("event_pos"), F.col("player.name").alias("player"),
        F.col("team.name").alias("team"), "minute", "second",
        F.get("location", 0).alias("x"), F.get("location", 1).alias("y"),
        F.col("shot.xg").alias("xg"), F.col("shot.outcome.name").alias("outcome"),
        F.col("shot.body_part.name").alias("body_part"), F.col("shot.technique.name").alias("technique"))


def mirrored(x: str = "x", y: str = "y", length: float = PITCH_LENGTH, width: float = PITCH_WIDTH):
    """(x, y) turned to attack one goal: x < length / 2 maps to
    (length - x, width - y).  Both tests read the original x."""
    other_end = F.col(x) < F.lit(length / 2)
    return (F.when(other_end, F.lit(length) - F.col(x)).otherwise(F.col(x)),
            F.when(other_end, F.lit(width) - F.col(y)).otherwise(F.col(y)))


def mirror_shots_view(events: DataFrame) -> DataFrame:
    flat = flatten_shots_view(events).filter(F.col("x").isNotNull())
    mx, my = mirrored()
    return flat.select("match_id", "event_pos", mx.alias("x"), my.alias("y"))


def shot_weight(xg: str = "xg", floor: float = 0.1):
    """sqrt(xg / m), m the match's largest xg (``floor`` when that is 0); a
    missing xg counts as 0."""
    v = F.coalesce(F.col(xg), F.lit(0.0))
    m = F.max(v).over(Window.partitionBy("match_id"))
    m = F.when(m == 0, F.lit(floor)).otherwise(m)
    return F.sqrt(v / m)


def relative_shot_weight_view(events: DataFrame) -> DataFrame:
    flat = flatten_shots_view(events)
    return flat.select("match_id", "event_pos", F.coalesce(F.col("xg"), F.lit(0.0)).alias("xg"),
                       shot_weight().alias("weight"))


def shot_map_view(events: DataFrame) -> DataFrame:
    """Mirrored, labelled, weighted shots of every match.  Story: the goal with
    the lowest xG, or with no goal the shot with the highest xG."""
    flat = flatten_shots_view(events)
    mx, my = mirrored()
    is_goal = F.col("outcome") == F.lit("Goal")
    scored = F.col("xg").isNotNull()
    goal_rank = F.when(is_goal & scored, 0).otherwise(1)
    priority = F.when(is_goal, F.col("xg")).otherwise(-F.col("xg"))
    w = Window.partitionBy("match_id").orderBy(
        F.when(scored, 0).otherwise(1), goal_rank, priority.asc_nulls_last(), F.col("event_pos"))
    return flat.select(
        "match_id", "event_pos", "player", "minute", mx.alias("x"), my.alias("y"), "xg", "outcome",
        outcome_label("outcome").alias("label"), shot_weight().alias("weight"),
        ((F.row_number().over(w) == 1) & scored).alias("highlight"))


def select_matches(matches: DataFrame, competition_id: int | None = None, season_id: int | None = None,
                   stage: str | None = None) -> DataFrame:
    m = matches
    if competition_id is not None:
        m = m.filter(F.col("competition_id") == F.lit(int(competition_id)))
    if season_id is not None:
        m = m.filter(F.col("season_id") == F.lit(int(season_id)))
    return filter_match_stage(m, stage)


def season_shots_view(events: DataFrame, matches: DataFrame, competition_id: int | None = None,
                      season_id: int | None = None, stage: str | None = None) -> DataFrame:
    chosen = select_matches(matches, competition_id, season_id, stage).select("match_id", "match_date")
    # Push the match choice below the distinct step: only chosen matches' shots are shuffled.
    shots = flatten_shots_view(events.join(chosen.select("match_id"), "match_id", "left_semi"))
    return shots.join(chosen, "match_id", "inner").select(
        "match_id", "match_date", "event_pos", "player", "team", "xg", "outcome")


def match_label_view(events: DataFrame, matches: DataFrame) -> DataFrame:
    ids = events.select("match_id").distinct()
    header = matches.select(
        "match_id",
        F.concat(F.col("home_team.home_team_name"), F.lit(" "), F.col("home_score").cast("string"), F.lit("-"),
                 F.col("away_score").cast("string"), F.lit(" "), F.col("away_team.away_team_name"), F.lit(" ("),
                 F.date_format("match_date", "yyyy-MM-dd"), F.lit(")")).alias("_label"),
        F.lit(True).alias("_known"))
    joined = ids.join(header, "match_id", "left")
    fallback = F.concat(F.lit("match "), F.col("match_id").cast("string"))
    return joined.select("match_id", F.when(F.col("_known"), F.col("_label")).otherwise(fallback).alias("label"))


def match_listing_view(matches: DataFrame) -> DataFrame:
    """Matches with their 1-based position within the competition season by
    date, then match id.

    A competition season may hold many matches, so no window sorts a whole
    season.  Matches are counted per day, a season's day counts (at most one
    row per calendar day) give each day's offset, and only the matches of
    one day are ordered by id.
    """
    season = ["competition_id", "season_id"]
    per_day = matches.groupBy(*season, "match_date").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*season).orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*season, "match_date",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within_day = F.row_number().over(Window.partitionBy(*season, "match_date").orderBy("match_id"))
    numbered = matches.withColumn("_k", within_day).join(offsets, [*season, "match_date"])
    return numbered.select(
        *season, (F.col("_offset") + F.col("_k")).cast("int").alias("position"), "match_id", "match_date",
        F.col("home_team.home_team_name").alias("home_team"), F.col("away_team.away_team_name").alias("away_team"),
        "home_score", "away_score", F.coalesce(F.col("competition_stage.name"), F.lit("")).alias("stage"))


def clean_events_view(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct events of known matches, flattened and tagged with the match's
    competition, season and date; sorted by these within each task.

    Events are shuffled once, into ranges of seasons, matches and events: copies
    of an event meet there, and the table can be written by season as it is.
    """
    header = matches.select("match_id", "competition_id", "season_id", "match_date")
    place = ["competition_id", "season_id", *EVENT_KEY]
    known = events.drop("loaded_at").join(header, "match_id", "inner").repartitionByRange(*place).dropDuplicates(place)
    return known.select(
        "match_id", F.col("index").alias("event_pos"), "period", "minute", "second",
        F.col("type.name").alias("type_name"), F.col("team.id").alias("team_id"),
        F.col("team.name").alias("team_name"), F.col("player.id").alias("player_id"),
        F.col("player.name").alias("player_name"), F.get("location", 0).alias("x"),
        F.get("location", 1).alias("y"), F.col("shot.xg").alias("xg"),
        F.col("shot.outcome.name").alias("outcome"), "competition_id", "season_id", "match_date")


def unknown_match_events(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Event rows, unchanged, whose match is not in the match headers."""
    return events.join(matches.select("match_id"), "match_id", "left_anti")


# ---------------------------------------------------------------------------
# Queries over a folder of input tables


def flatten_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct shot events flattened to who, when, where, xG and outcome."""
    return flatten_shots_view(Tables(spark, folder).match_events)


def mirror_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Shots with a location, turned to attack the same goal."""
    return mirror_shots_view(Tables(spark, folder).match_events)


def relative_shot_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Each shot's xG relative to its match's best chance."""
    return relative_shot_weight_view(Tables(spark, folder).match_events)


def shot_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every match's shots, mirrored, labelled, weighted, with one story shot."""
    return shot_map_view(Tables(spark, folder).match_events)


def season_shots(spark: SparkSession, folder: str, competition_id: int | None = None,
                 season_id: int | None = None, stage: str | None = None) -> DataFrame:
    """All shots of the chosen matches with match id and date."""
    t = Tables(spark, folder)
    return season_shots_view(t.match_events, t.matches, competition_id, season_id, stage)


def match_label(spark: SparkSession, folder: str) -> DataFrame:
    """A teams, score and date label for every match that has events."""
    t = Tables(spark, folder)
    return match_label_view(t.match_events, t.matches)


def match_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of each competition season by date with teams, score and stage."""
    return match_listing_view(Tables(spark, folder).matches)


def filter_match_stage_rows(spark: SparkSession, folder: str, stage: str | None = "Final") -> DataFrame:
    """Matches of one competition stage (all matches when stage is None)."""
    m = filter_match_stage(Tables(spark, folder).matches, stage)
    return m.select("match_id", "competition_id", "season_id", "match_date",
                    F.col("competition_stage.name").alias("stage_name"))


def outcome_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct shot outcome code and its display label."""
    shots = Tables(spark, folder).match_events.filter(F.col("type.name") == F.lit("Shot"))
    codes = shots.select(F.col("shot.outcome.name").alias("outcome")).distinct()
    return codes.select("outcome", outcome_label("outcome").alias("label"))


def scan_competitions(spark: SparkSession, folder: str,
                      competition_name: str = "MWL Premier Division") -> DataFrame:
    """Catalogue seasons of one competition, chosen by exact name."""
    from touchline.sources.event_feed import competition_seasons

    return competition_seasons(Tables(spark, folder).competitions, competition_name)


def scan_matches(spark: SparkSession, folder: str, competition_name: str = "MWL Premier Division",
                 season_name: str = "2022/2023") -> DataFrame:
    """The matches of one competition season resolved by name; unknown seasons raise."""
    from touchline.sources.event_feed import season_matches

    t = Tables(spark, folder)
    return season_matches(t.competitions, t.matches, competition_name, season_name)
