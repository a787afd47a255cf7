"""Loading every endpoint of the stats service as one job.

Each request is a row; Spark deals the requests to tasks, which ask the service
and keep the answers as text.  An answer is read and kept in pieces, so its size
doesn't matter to a task.  Spark parses the pieces into seven tables beside the
stored ones.  Only when all are complete does one small record make them
current, so the tables always stem from the same load: a failed request leaves
them as they were, and a rerun replaces them.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Callable, Iterator
from typing import TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from touchline.sinks.versions import current_parts, record_parts
from touchline.sources.http_transport import stream
from touchline.sources.stats_api import ENDPOINT_SCHEMAS, TIMESTAMP_FORMAT
from touchline.storage import run_folder
from touchline.tables import COLUMNS

# Stored table -> the service's endpoint.  Dimensions are asked for once, totals by league and season.
DIMENSIONS = {"teams": "teams", "players": "players"}
TOTALS = {"team_xgoals": "teams/xgoals", "team_goals_added": "teams/goals-added", "player_xgoals": "players/xgoals",
          "player_goals_added": "players/goals-added", "goalkeeper_xgoals": "goalkeepers/xgoals"}
DIMENSION_ROWS = {"teams": "team_id STRING, team_name STRING, team_abbreviation STRING, league STRING",
                  "players": "player_id STRING, player_name STRING, updated_at TIMESTAMP_NTZ"}
REQUESTS_AT_ONCE = 32
PIECE = 1_000_000  # characters of an answer that are read at a time

Transport = Callable[[str, str, str | None, dict], str | TextIO]
_SPACE = re.compile(r"[ \t\n\r]*")


def service_requests(scopes: DataFrame) -> DataFrame:
    """Requests (endpoint, league, season): both dimensions, and the ``scopes`` given as rows of these columns."""
    whole = scopes.sparkSession.createDataFrame([(name, None, None) for name in DIMENSIONS], "endpoint STRING, league STRING, season INT")
    return whole.unionByName(scopes.select("endpoint", "league", "season").distinct())


def array_pieces(body: TextIO, size: int = PIECE) -> Iterator[str]:
    """The text of a JSON array as shorter arrays of whole elements; an empty array gives one piece."""
    held = body.read(size).lstrip()
    if not held.startswith("["):
        raise ValueError("the answer isn't an array")
    element, held, start = json.JSONDecoder().raw_decode, held[1:], True
    while True:
        end = after = 0
        last = start and held[_SPACE.match(held).end():][:1] == "]"
        while not last:
            try:
                stop = _SPACE.match(held, element(held, _SPACE.match(held, after).end())[1]).end()
            except ValueError:  # cut off, unless nothing follows
                break
            if held[stop:stop + 1] not in (",", "]"):
                break
            end, after, last = stop, stop + 1, held[stop] == "]"
        if end or last:
            yield f"[{held[:end]}]"
            start = False
        if last:
            return
        held = held[after:]
        more = body.read(max(size, len(held)))
        if not more:
            raise ValueError("the answer isn't a complete array")
        held += more


def fetch_answers(requests: DataFrame, base: str, transport: Transport = stream, at_once: int = REQUESTS_AT_ONCE) -> DataFrame:
    """The service's answer to every request, in rows with ``piece``, from 0, and ``body``; an error names the request that failed."""
    paths = DIMENSIONS | TOTALS
    schema = "endpoint STRING, league STRING, season INT, piece INT, body STRING"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = pa.schema([*batch.schema, ("piece", pa.int32()), ("body", pa.string())])
            for row in batch.to_pylist():
                params = {} if row["season"] is None else {"season_name": str(row["season"])}
                try:
                    answer = transport(base, paths[row["endpoint"]], row["league"], params)
                    with io.StringIO(answer) if isinstance(answer, str) else answer as body:
                        for piece, text in enumerate(array_pieces(body)):
                            yield pa.RecordBatch.from_pylist([{**row, "piece": piece, "body": text}], kinds)
                except Exception as error:
                    asked = ", ".join(str(row[c]) for c in batch.schema.names if row[c] is not None)
                    raise RuntimeError(f"request for {asked} failed: {error}") from error

    return requests.select("endpoint", "league", "season").repartition(at_once).mapInArrow(ask, schema)


def answered_rows(answers: DataFrame, name: str) -> DataFrame:
    """The rows of one table in its own columns; an answer that isn't an array of its rows is an error."""
    rows_kind = ArrayType(StructType.fromDDL(DIMENSION_ROWS.get(name) or ENDPOINT_SCHEMAS[TOTALS[name]]))
    options = {"mode": "FAILFAST", "timestampNTZFormat": TIMESTAMP_FORMAT}
    asked = [] if name in DIMENSIONS else ["league", "season"]
    rows = answers.where(F.col("endpoint") == name).select(*asked, F.explode(F.from_json("body", rows_kind, options)).alias("row"))
    return rows.select(*asked, "row.*").select(*COLUMNS[name])


def load_stats_service(requests: DataFrame, store: str, base: str, transport: Transport = stream) -> DataFrame:
    """Store what the service answers, and return one row per request.

    The report holds ``n_rows`` stored for the request and ``n_ids``, its distinct
    teams or players; a request that was answered with no rows counts 0.
    """
    spark = requests.sparkSession
    path = run_folder(spark, "service-answers")
    fetch_answers(requests, base, transport).write.parquet(path)  # every request is made once
    answers = spark.read.parquet(path)
    version, _ = current_parts(spark, store)
    folder = run_folder(spark, "service-tables")
    counts = []
    for name in DIMENSIONS | TOTALS:
        answered_rows(answers, name).write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
        if name in DIMENSIONS:
            rows = rows.withColumn("league", F.lit(None).cast("string")).withColumn("season", F.lit(None).cast("int"))
        ids = "team_id" if name.startswith("team") else "player_id"
        counts.append(rows.groupBy("league", "season").agg(F.count("*").alias("n_rows"), F.countDistinct(ids).alias("n_ids"))
                      .withColumn("endpoint", F.lit(name)))
    record_parts(spark, store, version + 1, {name: f"{folder}/{name}" for name in DIMENSIONS | TOTALS})
    stored = counts[0]
    for more in counts[1:]:
        stored = stored.unionByName(more)
    asked = answers.where("piece = 0").select("endpoint", "league", "season")
    same = [asked[c].eqNullSafe(stored[c]) for c in ("endpoint", "league", "season")]
    return asked.join(stored, same, "left").select(
        asked["endpoint"], asked["league"], asked["season"], F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_ids", F.lit(0)).alias("n_ids"))


def read_loaded(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One of the tables of the last complete load."""
    return spark.read.parquet(current_parts(spark, store)[1][name])
