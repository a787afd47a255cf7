"""Current state of cumulative deliveries.

Season totals are fetched repeatedly and each fetch holds the full total so
far, so the newest fetch of a key is its current state.  The pick is a
grouped ``max_by``: Spark aggregates partially before the shuffle, so the
repeated fetches and exact copies of a key collapse on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAYER_KEY = ("player_id", "season")
TEAM_KEY = ("team_id", "season")


def latest_rows(df: DataFrame, keys: Sequence[str], order_by: str = "fetched_at") -> DataFrame:
    """One row per key: the row with the largest ``order_by``.

    Rows equal in the key and ``order_by`` must be copies, so the winner is
    unique.  Columns keep their order and types.  Each column is picked by
    itself, so Spark reads only those that the caller goes on to use.
    """
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max_by(c, order_by).alias(c) for c in rest]).select(*df.columns)


def current_players(player_xgoals: DataFrame) -> DataFrame:
    """Current player xG rows: newest fetch per (player_id, season)."""
    return latest_rows(player_xgoals, PLAYER_KEY)


def current_teams(team_xgoals: DataFrame) -> DataFrame:
    """Current team xG rows: newest fetch per (team_id, season)."""
    return latest_rows(team_xgoals, TEAM_KEY)


def latest_player_names(players: DataFrame) -> DataFrame:
    """The player dimension, one row per id with the newest delivered row.

    A newer null name wins over an older name.
    """
    return latest_rows(players.select("player_id", "player_name", "updated_at"),
                       ["player_id"], "updated_at")
