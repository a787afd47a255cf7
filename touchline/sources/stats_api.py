"""Stats-service responses.

The service answers one request per endpoint, league and season with a JSON
array of row objects; league and season are request parameters, not fields.
Saved responses are kept as ``<root>/league=<league>/season=<season>/*.json``.

``read_saved_responses`` reads them with a declared schema (no inference).
The season request becomes a partition filter, so Spark lists only the
requested seasons' folders, and the minutes request is a data filter that
the JSON reader applies while parsing.  A malformed file fails the read.

``StatsServiceSource`` is the same reader as a Python data source, for a
live service: one input partition per (league, season) request, and the
season and minutes filters that Spark pushes are sent as request
parameters.  The transport is a callable: ``http_transport.fetch`` for a
service reached by HTTP, or a deployment's own client.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Row schemas of the service endpoints (fields of each delivered object).
ENDPOINT_SCHEMAS = {
    "players/xgoals": "player_id STRING, team_id STRING, minutes BIGINT, xgoals DOUBLE, xassists DOUBLE, "
                      "goals BIGINT, shots BIGINT, fetched_at TIMESTAMP_NTZ",
    "players/goals-added": "player_id STRING, team_id STRING, minutes_played BIGINT, "
                           "data ARRAY<STRUCT<action_type: STRING, goals_added_above_avg: DOUBLE>>, "
                           "fetched_at TIMESTAMP_NTZ",
    "goalkeepers/xgoals": "player_id STRING, team_id STRING, minutes_played BIGINT, shots_faced BIGINT, "
                          "goals_conceded BIGINT, xgoals_gk_faced DOUBLE, fetched_at TIMESTAMP_NTZ",
    "teams/xgoals": "team_id STRING, count_games BIGINT, shots_for BIGINT, shots_against BIGINT, "
                    "goals_for BIGINT, goals_against BIGINT, goal_difference BIGINT, xgoals_for DOUBLE, "
                    "xgoals_against DOUBLE, xgoal_difference DOUBLE, points BIGINT, xpoints DOUBLE, "
                    "fetched_at TIMESTAMP_NTZ",
    "teams/goals-added": "team_id STRING, minutes BIGINT, data ARRAY<STRUCT<action_type: STRING, "
                         "num_actions_for: BIGINT, goals_added_for: DOUBLE, num_actions_against: BIGINT, "
                         "goals_added_against: DOUBLE>>",
    "teams": "team_id STRING, team_name STRING, team_abbreviation STRING",
    "players": "player_id STRING, player_name STRING",
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_saved_responses(spark: SparkSession, root: str, schema: str,
                         seasons: Iterable[int] | None = None, minimum_minutes: int = 0,
                         minutes: str = "minutes") -> DataFrame:
    """Read saved JSON-array responses below ``root`` with a declared row schema.

    Output: league, season, then the schema's fields, one row per delivered
    object.  With ``minimum_minutes`` above 0, rows below it or with null
    minutes are left out; at 0 every row passes.
    """
    row_schema = StructType.fromDDL(schema)
    full = StructType.fromDDL(f"league STRING, season INT, {schema}")
    df = (spark.read.schema(full)
          .option("multiLine", True).option("mode", "FAILFAST")
          .option("timestampNTZFormat", TIMESTAMP_FORMAT)
          .json(root))
    if seasons is not None:
        df = df.filter(F.col("season").isin([int(s) for s in seasons]))
    if minimum_minutes > 0:
        df = df.filter(F.col(minutes) >= F.lit(int(minimum_minutes)))
    return df.select("league", "season", *row_schema.fieldNames())


# ---------------------------------------------------------------------------
# Live-service reader as a Python data source

try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
    from pyspark.sql.datasource import EqualTo, GreaterThanOrEqual, In
except ImportError:  # older Spark without Python data sources
    DataSource = DataSourceReader = InputPartition = None


if DataSource is not None:

    class _Request(InputPartition):
        def __init__(self, league: str, season: int):
            self.league = league
            self.season = season

    class StatsServiceReader(DataSourceReader):
        def __init__(self, options: dict, schema: StructType):
            self.options = options
            self.schema = schema
            self.endpoint = options["endpoint"]
            self.leagues = [x for x in options.get("leagues", "").split(",") if x]
            self.seasons = [int(x) for x in options.get("seasons", "").split(",") if x]
            self.minimum_minutes = 0
            self.minutes_field = options.get("minutes_field", "minutes")

        def pushFilters(self, filters):
            for f in filters:
                col = ".".join(f.attribute)
                if isinstance(f, EqualTo) and col == "season":
                    self.seasons = [s for s in self.seasons if s == int(f.value)]
                elif isinstance(f, In) and col == "season":
                    wanted = {int(v) for v in f.value}
                    self.seasons = [s for s in self.seasons if s in wanted]
                elif isinstance(f, GreaterThanOrEqual) and col == self.minutes_field:
                    self.minimum_minutes = max(self.minimum_minutes, int(f.value))
                    # The service applies the floor; Spark keeps the filter too.
                    yield f
                else:
                    yield f

        def partitions(self):
            return [_Request(lg, s) for lg in self.leagues for s in self.seasons]

        def read(self, partition):
            transport = _load_transport(self.options["transport"])
            params = {"season_name": str(partition.season)}
            if self.minimum_minutes > 0:
                params["minimum_minutes"] = str(self.minimum_minutes)
            body = transport(self.options.get("base", ""), self.endpoint, partition.league, params)
            rows = json.loads(body)
            asked = {"league": partition.league, "season": partition.season}
            kinds = to_arrow_schema(self.schema)
            columns = [_column([asked[kind.name]] * len(rows) if kind.name in asked else [row.get(kind.name) for row in rows],
                               kind.type) for kind in kinds]
            yield pa.RecordBatch.from_arrays(columns, schema=kinds)

    class StatsServiceSource(DataSource):
        """``spark.read.format("stats_service")`` with options endpoint,
        leagues, seasons (comma lists), base (the service address) and
        transport (``module:function`` taking (base, endpoint, league,
        params) and returning the response text)."""

        @classmethod
        def name(cls):
            return "stats_service"

        def schema(self):
            return f"league STRING, season INT, {ENDPOINT_SCHEMAS[self.options['endpoint']]}"

        def reader(self, schema):
            return StatsServiceReader(self.options, schema)


def _load_transport(spec: str):
    import importlib

    module, _, func = spec.partition(":")
    return getattr(importlib.import_module(module), func)


def _column(values: list, kind: pa.DataType) -> pa.Array:
    """One field of all delivered objects; moments are delivered as text."""
    if pa.types.is_timestamp(kind):
        return pa.array(values, pa.string()).cast(kind)
    return pa.array(values, kind)


def register_stats_service(spark: SparkSession) -> None:
    """Register the ``stats_service`` data source and enable filter pushdown."""
    if DataSource is None:
        raise RuntimeError("this Spark version has no Python data source API")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(StatsServiceSource)


def read_stats_service(spark: SparkSession, endpoint: str, leagues: Iterable[str], seasons: Iterable[int],
                       transport: str, base: str = "", minimum_minutes: int = 0,
                       minutes: str = "minutes") -> DataFrame:
    """Read an endpoint for every league and season through the data source."""
    register_stats_service(spark)
    df = (spark.read.format("stats_service").option("endpoint", endpoint).option("base", base)
          .option("leagues", ",".join(leagues)).option("seasons", ",".join(str(s) for s in seasons))
          .option("transport", transport).option("minutes_field", minutes).load())
    if minimum_minutes > 0:
        df = df.filter(F.col(minutes) >= F.lit(int(minimum_minutes)))
    return df
