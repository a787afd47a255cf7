"""Appending the shots of newly landed event files to a shot table, once.

Each micro-batch is reduced to its different shots and compared with the stored
ones of the same matches; what the table lacks is appended.  The table itself is
the memory of what arrived, so the stream keeps no state that would grow with
it: late corrections count once however late they are, and a file delivered
again, a replayed batch or a stop while appending adds nothing twice.

Only the keys of stored shots are read.  A batch holds the matches of a few days,
and files that hold none of its range of matches are skipped by their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.sinks.versions import read_if_stored
from touchline.streaming.schemas import MATCH_EVENT_ROW

SHOT_KEY = ["match_id", "event_pos"]
SHOT_TABLE_COLUMNS = [*SHOT_KEY, "period", "minute", "second", "team_name", "player_name", "x", "y", "xg", "outcome",
                      "body_part", "technique", "loaded_at"]


def shot_rows(events: DataFrame) -> DataFrame:
    """Distinct shot events flattened to the shot table's columns."""
    shots = events.filter(F.col("type.name") == F.lit("Shot")).dropDuplicates(["match_id", "index"])
    return shots.select(
        "match_id", F.col("index").alias("event_pos"), "period", "minute", "second",
        F.col("team.name").alias("team_name"), F.col("player.name").alias("player_name"),
        F.get("location", 0).alias("x"), F.get("location", 1).alias("y"), F.col("shot.xg").alias("xg"),
        F.col("shot.outcome.name").alias("outcome"), F.col("shot.body_part.name").alias("body_part"),
        F.col("shot.technique.name").alias("technique"), "loaded_at")


def append_new_shots(events: DataFrame, table: str) -> None:
    """Append the shots among ``events`` that the table doesn't hold yet."""
    shots = shot_rows(events)
    stored = read_if_stored(events.sparkSession, table)
    if stored is not None:
        first, last = events.agg(F.min("match_id"), F.max("match_id")).first()
        known = stored.where(F.col("match_id").between(F.lit(first), F.lit(last))).select(*SHOT_KEY)
        shots = shots.join(known, SHOT_KEY, "left_anti")
    shots.select(*SHOT_TABLE_COLUMNS).write.mode("append").parquet(table)


def start_shot_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest from Parquet event files landing in ``landing``."""
    reader = spark.readStream.schema(MATCH_EVENT_ROW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = (reader.parquet(landing).writeStream.foreachBatch(lambda batch, _: append_new_shots(batch, table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available_shots(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Process every file landed so far, then stop."""
    q = start_shot_ingest(spark, landing, table, checkpoint)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_shot_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*SHOT_TABLE_COLUMNS)
