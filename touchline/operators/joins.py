"""Dimension lookups.

No join here carries a broadcast hint.  Spark broadcasts a side whose size
estimate (file size, then the measured shuffle size under adaptive
execution) is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back
to a sort-merge join above it, so a dimension that grows stays safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.current import latest_player_names


def join_team_inner(current_team_rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Attach team name and abbreviation; teams unknown to the dimension drop out."""
    dim = teams.select("team_id", "team_name", "team_abbreviation")
    return current_team_rows.join(dim, "team_id", "inner")


def join_player_left(rows: DataFrame, players: DataFrame, id_col: str = "player_id") -> DataFrame:
    """Attach ``player_name`` of the newest dimension row; unknown ids keep a null name.

    The dimension is reduced to one row per id first, so repeated ids never
    multiply rows.
    """
    names = latest_player_names(players).select(F.col("player_id").alias(id_col), "player_name")
    return rows.join(names, id_col, "left")


def lookup_with_fallback(rows: DataFrame, players: DataFrame, teams: DataFrame,
                         id_col: str = "player_id", team_col: str = "team_ref") -> DataFrame:
    """Add ``name``, ``team`` and ``team_name`` with fallbacks to the raw ids.

    ``name`` is the newest player name, else the id; ``team`` the credited
    team's abbreviation, else its id; ``team_name`` the stored team name,
    else ``team``.
    """
    named = join_player_left(rows, players, id_col)
    dim = teams.select(F.col("team_id").alias("_tid"), F.col("team_name").alias("_tname"),
                       F.col("team_abbreviation").alias("_tabbr"))
    joined = named.join(dim, named[team_col] == dim["_tid"], "left")
    team = F.coalesce(F.col("_tabbr"), F.col(team_col))
    return (joined
            .withColumn("name", F.coalesce(F.col("player_name"), F.col(id_col)))
            .withColumn("team", team)
            .withColumn("team_name", F.when(F.col("_tid").isNull(), team).otherwise(F.col("_tname")))
            .drop("_tid", "_tname", "_tabbr", "player_name"))


def team_abbreviations(rows: DataFrame, teams: DataFrame, team_col: str = "team_id",
                       out: str = "abbr") -> DataFrame:
    """Add the team abbreviation, falling back to the team id."""
    dim = teams.select(F.col("team_id").alias("_tid"), F.col("team_abbreviation").alias("_tabbr"))
    joined = rows.join(dim, rows[team_col] == dim["_tid"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_tabbr"), F.col(team_col))).drop("_tid", "_tabbr")


def lookup_id_then_name(roster: DataFrame, pool: DataFrame, scope: list[str] | tuple[str, ...] = ("league", "season"),
                        value: str = "total", out: str = "ga") -> DataFrame:
    """Find each roster row's ``value`` by id, else by exact name in its scope, else 0.0.

    ``roster`` holds ``player_id``, ``name``, ``season`` and the scope
    columns; ``pool`` holds ``player_id``, ``name``, ``season``, the scope
    and ``value``.  Two equi-joins replace an OR join; when several pool rows
    share a name, the smallest player_id wins.  ``<out>_known`` tells whether
    a value was found.
    """
    scope = list(scope)
    by_id = pool.select("player_id", "season", F.col(value).alias("_by_id"))
    renamed = [F.col(c).alias(f"_s{i}") for i, c in enumerate(scope)]
    by_name = (pool.groupBy(*renamed, F.col("name").alias("_pname"))
               .agg(F.min_by(F.col(value), F.col("player_id")).alias("_by_name")))
    cond = [F.col(c) == F.col(f"_s{i}") for i, c in enumerate(scope)] + [F.col("name") == F.col("_pname")]
    joined = roster.join(by_id, ["player_id", "season"], "left").join(by_name, cond, "left")
    found = F.col("_by_id").isNotNull() | F.col("_pname").isNotNull()
    return (joined.withColumn(out, F.coalesce(F.col("_by_id"), F.col("_by_name"), F.lit(0.0)))
            .withColumn(f"{out}_known", found)
            .drop("_by_id", "_by_name", "_pname", *[f"_s{i}" for i in range(len(scope))]))
