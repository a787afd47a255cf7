"""The player dimension kept current from streamed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.sinks.versions import read_parts
from touchline.streaming.schemas import PLAYER_ROW
from touchline.streaming.upsert import run_until_caught_up, start_upsert


def upsert_players(spark: SparkSession, landing: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Merge every landed player file into the dimension table, newest update winning."""
    q = start_upsert(spark, landing, PLAYER_ROW, table, checkpoint, ["player_id"], "updated_at",
                     max_files_per_trigger=max_files_per_trigger)
    run_until_caught_up(q)


def read_players_table(spark: SparkSession, table: str) -> DataFrame:
    return read_parts(spark, table, f"{PLAYER_ROW}, part STRING").select("player_id", "player_name", "updated_at")
