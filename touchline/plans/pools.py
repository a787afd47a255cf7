"""Shared player and keeper pools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import distinct_action_total
from touchline.operators.current import current_players, latest_rows
from touchline.operators.filters import QUALIFYING_MINUTES, filter_qualified
from touchline.operators.joins import join_player_left


def qualified_players(player_xgoals: DataFrame, floor: int = QUALIFYING_MINUTES, seasons=None) -> DataFrame:
    """Current player xG rows reaching the minutes floor."""
    return filter_qualified(current_players(player_xgoals), floor, seasons)


def with_names(rows: DataFrame, players: DataFrame, id_col: str = "player_id", out: str = "name") -> DataFrame:
    """Add the newest player name, falling back to the id."""
    named = join_player_left(rows, players, id_col)
    return named.withColumn(out, F.coalesce(F.col("player_name"), F.col(id_col))).drop("player_name")


def goals_added_totals(player_goals_added: DataFrame, floor: int | None = QUALIFYING_MINUTES) -> DataFrame:
    """Current g+ rows with ``minutes_played >= floor`` (every row when floor
    is None) and their total over distinct action types (last listed value,
    nulls as 0)."""
    current = latest_rows(player_goals_added, ["player_id", "season"])
    pool = current if floor is None else filter_qualified(current, floor, minutes="minutes_played")
    total, n_actions = distinct_action_total("data")
    return pool.withColumn("total", total).withColumn("n_actions", n_actions)
