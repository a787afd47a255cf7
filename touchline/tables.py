"""Reading the input tables of a folder.

Every table is stored as ``<folder>/<name>.parquet``.  Parquet carries its own
schema, so the readers below only select columns by name; column pruning and
filters written later reach the scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column lists of the inputs the library reads, in delivered order.
COLUMNS: dict[str, list[str]] = {
    "teams": ["team_id", "team_name", "team_abbreviation", "league"],
    "squad_aliases": ["alias", "team_id", "display_name"],
    "competitions": ["competition_id", "season_id", "competition_name", "season_name",
                     "country_name", "match_updated"],
    "players": ["player_id", "player_name", "updated_at"],
    "player_xgoals": ["player_id", "team_id", "league", "season", "minutes", "xgoals",
                      "xassists", "goals", "shots", "fetched_at"],
    "player_goals_added": ["player_id", "team_id", "league", "season", "minutes_played",
                           "data", "fetched_at"],
    "goalkeeper_xgoals": ["player_id", "team_id", "league", "season", "minutes_played",
                          "shots_faced", "goals_conceded", "xgoals_gk_faced", "fetched_at"],
    "team_xgoals": ["team_id", "league", "season", "count_games", "shots_for",
                    "shots_against", "goals_for", "goals_against", "goal_difference",
                    "xgoals_for", "xgoals_against", "xgoal_difference", "points", "xpoints",
                    "fetched_at"],
    "team_goals_added": ["team_id", "league", "season", "minutes", "data"],
    "matches": ["match_id", "competition_id", "season_id", "match_date", "kick_off",
                "home_team", "away_team", "home_score", "away_score", "competition_stage",
                "last_updated"],
    "match_events": ["match_id", "index", "period", "minute", "second", "type", "team",
                     "player", "location", "shot", "loaded_at"],
    "field_player_seasons": ["season", "player", "nation", "pos", "squad", "age", "born",
                             "mp", "starts", "min", "gls", "ast", "pk", "pkatt", "crdy",
                             "crdr"],
    "goalkeeper_seasons": ["season", "player", "nation", "squad", "mp", "starts", "min", "sota", "ga", "saves"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its known columns."""
    df = spark.read.parquet(table_path(folder, name))
    wanted = COLUMNS.get(name)
    return df.select(*wanted) if wanted else df


class Tables:
    """The input tables of one folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in COLUMNS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
