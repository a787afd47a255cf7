"""Current season totals from streamed player xG fetches, and the refresh of
the results of the leagues and seasons each batch touched.

The totals are stored by player and season.  A batch touches the scopes
(league and season) of its rows and of the rows they replace, so a player who
changed league leaves the old scope's results too.  The player views are
recomputed for those scopes alone and take the place of their former results
and of that date's snapshot, also where a scope has no rows left.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans import players as P
from touchline.sinks.versions import PART, read_parts, replace_parts
from touchline.streaming.schemas import PLAYER_XG_ROW
from touchline.streaming.upsert import run_until_caught_up, start_upsert

TOTALS_COLUMNS = ["player_id", "season", "league", "team_id", "minutes", "xgoals", "xassists", "goals", "shots",
                  "fetched_at"]


def refreshed_views(current: DataFrame) -> dict[str, DataFrame]:
    """Player results over current totals (views that read player xG only)."""
    return {
        "player_finishing": P.player_finishing_view(current),
        "player_creation": P.player_creation_view(current),
        "shot_quality": P.shot_quality_view(current),
    }


def _scope(*before) -> Column:
    return F.concat_ws("|", *before, F.coalesce("league", F.lit("")), F.coalesce(F.col("season").cast("string"), F.lit("")))


def refresh_scopes(spark: SparkSession, totals: str, results: str, history: str, touched: list[tuple],
                   snapshot_date: dt.date) -> None:
    """Recompute the results and snapshot of the touched scopes, given as rows (league, season)."""
    if not touched:
        return
    scopes = spark.createDataFrame(touched, "league STRING, season INT").select(_scope().alias(PART))
    parts = {r.part for r in scopes.collect()}
    current = read_totals(spark, totals).withColumn(PART, _scope()).join(F.broadcast(scopes), PART, "left_semi").checkpoint()
    day = snapshot_date.isoformat()

    def store(name: str, view: DataFrame) -> None:
        view = view.checkpoint()  # written twice, computed once
        replace_parts(view.withColumn(PART, _scope()), f"{results}/{name}", parts)
        dated = view.withColumn("snapshot_date", F.lit(snapshot_date)).withColumn(PART, _scope(F.lit(day)))
        replace_parts(dated, f"{history}/{name}", {f"{day}|{p}" for p in parts})

    # The views are small and independent, so their jobs run side by side.
    views = refreshed_views(current.drop(PART))
    with ThreadPoolExecutor(len(views)) as pool:
        list(pool.map(store, views.keys(), views.values()))


def read_result(spark: SparkSession, results: str, name: str) -> DataFrame:
    """The current rows of one refreshed result."""
    schema = refreshed_views(spark.createDataFrame([], PLAYER_XG_ROW))[name].withColumn(PART, F.lit("")).schema
    return read_parts(spark, f"{results}/{name}", schema).drop(PART)


def refresh_player_totals(spark: SparkSession, landing: str, totals: str, checkpoint: str, results: str,
                          history: str, snapshot_date: dt.date | None = None,
                          max_files_per_trigger: int | None = None) -> None:
    """Merge every landed fetch file into the totals and refresh touched scopes."""
    day = snapshot_date or dt.datetime.now(dt.timezone.utc).date()

    def after(touched: list[tuple]) -> None:
        refresh_scopes(spark, totals, results, history, touched, day)

    q = start_upsert(spark, landing, PLAYER_XG_ROW, totals, checkpoint, ["player_id", "season"], "fetched_at",
                     scope=["league", "season"], after_merge=after, max_files_per_trigger=max_files_per_trigger)
    run_until_caught_up(q)


def read_totals(spark: SparkSession, totals: str) -> DataFrame:
    return read_parts(spark, totals, f"{PLAYER_XG_ROW}, part STRING").select(*TOTALS_COLUMNS)
