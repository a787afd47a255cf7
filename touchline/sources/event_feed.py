"""Event-feed files: the competition catalogue, match headers and per-match
event arrays.

Event files are JSON arrays, one file per match named by its id.  A file is
read whole (``wholetext``) so each event keeps its 1-based position in the
file; one match file is bounded in size, and files are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from touchline.operators.filters import filter_match_stage

EVENT_SCHEMA = ("period INT, minute INT, second INT, type STRUCT<id: INT, name: STRING>, "
                "team STRUCT<id: BIGINT, name: STRING>, player STRUCT<id: BIGINT, name: STRING>, "
                "location ARRAY<DOUBLE>, shot STRUCT<xg: DOUBLE, outcome: STRUCT<name: STRING>, "
                "body_part: STRUCT<name: STRING>, technique: STRUCT<name: STRING>>")
DEFAULT_COMPETITION = "MWL Premier Division"


def read_event_files(spark: SparkSession, path: str, schema: str = EVENT_SCHEMA) -> DataFrame:
    """One row per array element of every event file below ``path``.

    ``match_id`` is the number in the file name, ``event_pos`` the element's
    1-based position.  Fields absent from an object are null.
    """
    # The file name is searched once per file, before its events are unfolded.
    files = spark.read.option("wholetext", True).text(path).select(
        F.regexp_extract("_metadata.file_name", r"(\d+)(?:\.[A-Za-z]+)?$", 1).alias("_match"), "value")
    events = files.select(
        F.col("_match").cast("bigint").alias("match_id"),
        F.posexplode(F.from_json("value", ArrayType(StructType.fromDDL(schema)), {"mode": "FAILFAST"})))
    return events.select("match_id", (F.col("pos") + 1).cast("bigint").alias("event_pos"), "col.*")


def competition_seasons(competitions: DataFrame, competition_name: str = DEFAULT_COMPETITION) -> DataFrame:
    """Distinct catalogue rows of one competition, matched exactly by name."""
    return competitions.filter(F.col("competition_name") == F.lit(competition_name)).select(
        "competition_id", "season_id", "competition_name", "season_name", "country_name",
        "match_updated").distinct()


def resolve_season(competitions: DataFrame, competition_name: str, season_name: str) -> tuple[int, int]:
    """(competition_id, season_id) of a season name; an unknown or ambiguous name raises ValueError.

    Only the catalogue's matching rows reach the driver (at most a handful).
    """
    hits = (competition_seasons(competitions, competition_name)
            .filter(F.col("season_name") == F.lit(season_name))
            .select("competition_id", "season_id").distinct().limit(2).collect())
    if not hits:
        raise ValueError(f"season {season_name!r} is not listed for competition {competition_name!r}")
    if len(hits) > 1:
        raise ValueError(f"season {season_name!r} of {competition_name!r} has several ids: "
                         f"{sorted((h.competition_id, h.season_id) for h in hits)}")
    return int(hits[0]["competition_id"]), int(hits[0]["season_id"])


def season_matches(competitions: DataFrame, matches: DataFrame, competition_name: str = DEFAULT_COMPETITION,
                   season_name: str = "2022/2023", stage: str | None = None) -> DataFrame:
    """The matches of one competition season, flattened."""
    cid, sid = resolve_season(competitions, competition_name, season_name)
    chosen = filter_match_stage(
        matches.filter((F.col("competition_id") == F.lit(cid)) & (F.col("season_id") == F.lit(sid))), stage)
    return chosen.select("match_id", "match_date", F.col("home_team.home_team_name").alias("home_team_name"),
                         F.col("away_team.away_team_name").alias("away_team_name"), "home_score", "away_score",
                         F.col("competition_stage.name").alias("stage_name"))


def read_match_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Match header files (JSON arrays) with competition and season ids taken
    from a ``<competition_id>/<season_id>.json`` path."""
    df = (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
          .option("recursiveFileLookup", True).json(path))
    p = F.col("_metadata.file_path")
    return df.select(
        F.regexp_extract(p, r"/(\d+)/\d+\.json$", 1).cast("bigint").alias("competition_id"),
        F.regexp_extract(p, r"/(\d+)\.json$", 1).cast("bigint").alias("season_id"), "*")
