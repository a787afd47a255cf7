"""Jobs that write: exports, validation, the clean event table, snapshots,
the season dashboard and the weekly publish.

Each ``*_job`` function takes explicit output folders.  The functions named
after a result take ``(spark, folder)``, write below a new folder of the
session's shared root (``touchline.storage.run_folder``) and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.aggregates import collect_groups
from touchline.operators.current import current_players, current_teams
from touchline.operators.filters import filter_qualified
from touchline.operators.joins import join_player_left, join_team_inner
from touchline.plans import findings as FI
from touchline.plans import players as P
from touchline.plans import shots as S
from touchline.sinks.files import read_csv, read_json, write_csv, write_json
from touchline.sinks.history import (
    as_of_snapshots, read_history, retain_newest, snapshot_changes as changes_between, write_snapshot,
    write_version,
)
from touchline.sinks.versions import read_if_stored
from touchline.storage import run_folder, shared_root
from touchline.tables import Tables

PLAYER_XG_SCHEMA = ("player_id STRING, team_id STRING, league STRING, season INT, minutes BIGINT, "
                    "xgoals DOUBLE, xassists DOUBLE, goals BIGINT, shots BIGINT, fetched_at TIMESTAMP_NTZ")
TEAM_SNAPSHOT_COLUMNS = ["team_id", "season", "league", "xgoals_for", "xgoals_against", "goals_for",
                         "goals_against", "fetched_at"]

# ---------------------------------------------------------------------------
# Exports


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Current player totals written as CSV, one folder per season, and read back."""
    out = run_folder(spark, "player-csv")
    cur = current_players(Tables(spark, folder).player_xgoals)
    write_csv(cur, out, ["season"])
    back = read_csv(spark, out, PLAYER_XG_SCHEMA)
    return back.select("player_id", "season", "league", "team_id", "minutes", "xgoals", "xassists", "goals",
                       "shots", "fetched_at")


VIEW_JSON_SCHEMA = ("league STRING, season INT, team_id STRING, "
                    "players ARRAY<STRUCT<player_id: STRING, minutes: BIGINT, xgoals: DOUBLE>>")


def sink_view_json(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows grouped by league, season and team text, written as JSON and read back."""
    out = run_folder(spark, "team-groups-json")
    cur = current_players(Tables(spark, folder).player_xgoals)
    grouped = collect_groups(cur, ["league", "season", "team_id"], ["player_id", "minutes", "xgoals"],
                             [("minutes", True), ("player_id", False)], out="players")
    write_json(grouped, out)
    return read_json(spark, out, VIEW_JSON_SCHEMA)


def tabular_export_job(t: Tables, out: str, floor: int = P.TOTALS_FLOOR) -> tuple[str, str]:
    """Write the player and team tables as CSV per league and season; return both paths."""
    players_path, teams_path = f"{out}/players", f"{out}/teams"
    pool = filter_qualified(current_players(t.player_xgoals), floor)
    named = join_player_left(pool, t.players).select(
        "league", "season", "player_id", "player_name", "team_id", "minutes", "xgoals", "xassists", "goals", "shots")
    write_csv(named, players_path, ["league", "season"])
    team_rows = join_team_inner(current_teams(t.team_xgoals), t.teams).drop("fetched_at")
    write_csv(team_rows, teams_path, ["league", "season"])
    return players_path, teams_path


def tabular_export(spark: SparkSession, folder: str) -> DataFrame:
    """Player and team CSV files per league and season; returns the player file read back."""
    out = run_folder(spark, "tabular-export")
    players_path, _ = tabular_export_job(Tables(spark, folder), out)
    schema = ("player_id STRING, player_name STRING, team_id STRING, minutes BIGINT, xgoals DOUBLE, "
              "xassists DOUBLE, goals BIGINT, shots BIGINT, league STRING, season INT")
    return read_csv(spark, players_path, schema).select(
        "league", "season", "player_id", "player_name", "team_id", "minutes", "xgoals", "xassists", "goals", "shots")


# ---------------------------------------------------------------------------
# Validation and the clean event table

REQUIRED_PLAYER_FIELDS = ["player_id", "team_id", "minutes", "xgoals", "xassists", "goals"]


def validate_player_rows(rows: DataFrame, required=REQUIRED_PLAYER_FIELDS) -> DataFrame:
    """Every delivered row with ``valid`` and the first missing required field as ``reason``.

    A missing shot count becomes 0.
    """
    reason = F.lit(None).cast("string")
    for name in reversed(required):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return (rows.withColumn("shots", F.coalesce(F.col("shots"), F.lit(0).cast("bigint")))
            .withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
            .select("player_id", "team_id", "league", "season", "minutes", "xgoals", "xassists", "goals", "shots",
                    "fetched_at", "valid", "reason"))


def validate_stats_job(rows: DataFrame, quarantine_path: str) -> DataFrame:
    """Write invalid delivered rows, unchanged, to the quarantine table; return all rows flagged."""
    checked = validate_player_rows(rows)
    invalid_cond = None
    for name in REQUIRED_PLAYER_FIELDS:
        c = F.col(name).isNull()
        invalid_cond = c if invalid_cond is None else invalid_cond | c
    rows.filter(invalid_cond).write.mode("overwrite").parquet(quarantine_path)
    return checked


def validate_stats_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered player xG rows flagged valid or not; invalid ones quarantined."""
    out = run_folder(spark, "player-xg-quarantine")
    return validate_stats_job(Tables(spark, folder).player_xgoals, out)


def match_event_load_job(events: DataFrame, matches: DataFrame, table_path: str, quarantine_path: str) -> str:
    """Write the clean event table partitioned by competition and season, and
    the unknown-match rows to the quarantine.  A full load: a rerun
    replaces the whole table, also where matches have moved to another season."""
    clean = S.clean_events_view(events, matches)
    clean.write.mode("overwrite").partitionBy("competition_id", "season_id").parquet(table_path)
    S.unknown_match_events(events, matches).write.mode("overwrite").parquet(quarantine_path)
    return table_path


def match_event_load(spark: SparkSession, folder: str) -> DataFrame:
    """The clean event table, written and read back."""
    t = Tables(spark, folder)
    out = run_folder(spark, "events")
    path = match_event_load_job(t.match_events, t.matches, f"{out}/table", f"{out}/quarantine")
    return spark.read.parquet(path).select(
        "match_id", "event_pos", "period", "minute", "second", "type_name", "team_id", "team_name", "player_id",
        "player_name", "x", "y", "xg", "outcome", "competition_id", "season_id", "match_date")


# ---------------------------------------------------------------------------
# Snapshots


def team_snapshots(team_xgoals: DataFrame) -> DataFrame:
    """Daily as-of snapshots of team totals for every date with a fetch."""
    rows = team_xgoals.select(*TEAM_SNAPSHOT_COLUMNS)
    return as_of_snapshots(rows, ["team_id", "season"])


def _team_history(spark: SparkSession, folder: str, name: str) -> tuple[str, DataFrame]:
    path = f"{run_folder(spark, name)}/history"
    snaps = team_snapshots(Tables(spark, folder).team_xgoals)
    write_snapshot(snaps, path)
    return path, snaps


def sink_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Team snapshots per date written to the history; the newest date is
    written a second time to show a rewrite replaces only its partitions."""
    path, snaps = _team_history(spark, folder, "team-history")
    newest = snaps.agg(F.max("snapshot_date")).first()[0]
    if newest is not None:
        write_snapshot(snaps.filter(F.col("snapshot_date") == F.lit(newest)), path)
    return read_history(spark, path).select("snapshot_date", *TEAM_SNAPSHOT_COLUMNS)


def snapshot_retention(spark: SparkSession, folder: str, keep: int = 12) -> DataFrame:
    """The team history compacted to its ``keep`` newest snapshot dates."""
    path, _ = _team_history(spark, folder, "team-history")
    kept = retain_newest(spark, path, f"{path}-retained", keep)
    return read_history(spark, kept).select("snapshot_date", "team_id", "season", "league", "xgoals_for",
                                            "xgoals_against", "fetched_at")


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows added and removed between the two newest team snapshots."""
    path, _ = _team_history(spark, folder, "team-history")
    return changes_between(read_history(spark, path), TEAM_SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------------------
# Season dashboard and weekly publish


def season_dashboard_job(t: Tables, out: str) -> str:
    """Write each view as a JSON dataset, one folder per league, then the
    findings and ledes.

    The findings are built from the views as written, read back, so no view
    is computed twice and the findings do not carry the views' lineage.
    Result views are small (a row per team or player and season), so one
    folder per league keeps files few; season is a column.
    """
    spark = t.spark
    stored = {}
    for name, view in FI.dashboard_views(t).items():
        path = write_json(view, f"{out}/views/{name}", ["league"])
        stored[name] = read_json(spark, path, view.schema)
    findings_path = write_json(FI.findings_of(stored, t.players, t.teams), f"{out}/findings", ["league"])
    written = read_json(spark, findings_path, FINDINGS_SCHEMA)
    write_json(FI.story_lede_view(written), f"{out}/ledes", ["league"])
    return out


FINDINGS_SCHEMA = ("league STRING, season INT, position INT, view STRING, subject STRING, value DOUBLE, "
                   "headline STRING")
FINDINGS_COLUMNS = ["league", "season", "position", "view", "subject", "value", "headline"]


def season_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The whole dashboard job for every league and season; returns the findings written."""
    out = season_dashboard_job(Tables(spark, folder), run_folder(spark, "dashboard"))
    return read_json(spark, f"{out}/findings", FINDINGS_SCHEMA).select(*FINDINGS_COLUMNS)


def dashboard_rows(t: Tables) -> DataFrame:
    """Every row of every dashboard view and of the findings, as (league, season, view, row)."""
    parts = {**FI.dashboard_views(t), "findings": FI.findings_view(t)}
    rows = [df.select("league", "season", F.lit(name).alias("view"),
                      F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")) for name, df in parts.items()]
    return reduce(DataFrame.unionByName, rows)


def weekly_publish_job(t: Tables, root: str, snapshot_date: dt.date, keep: int = 12) -> DataFrame:
    """Rebuild all results, store them as the dated snapshot, and publish them if they changed.

    The history at ``<root>/results`` holds the newest ``keep`` dates.  The
    rows are compared with those published last, whatever their date, so a
    correction on the same day is published and an unchanged week is not.
    Each publication is a new numbered folder below ``<root>/published``; the
    highest number is the current one.  Returns one status row.
    """
    spark = t.spark
    columns = ["league", "season", "view", "row"]
    shared_root(spark)
    # Read several times below, computed once.
    dated = dashboard_rows(t).withColumn("snapshot_date", F.lit(snapshot_date)).checkpoint()
    version = write_version(spark, f"{root}/results", dated, snapshot_date, keep)
    today = version.filter(F.col("snapshot_date") == F.lit(snapshot_date)).select(*columns)
    published = read_if_stored(spark, f"{root}/published")
    number = 0 if published is None else published.agg(F.max("number")).first()[0]
    last = today.limit(0) if published is None else published.filter(F.col("number") == F.lit(number)).select(*columns)
    added, removed = today.exceptAll(last).count(), last.exceptAll(today).count()
    if added or removed:
        today.withColumn("number", F.lit(number + 1)).write.mode("append").partitionBy("number", "view").parquet(
            f"{root}/published")
    return spark.createDataFrame([(snapshot_date, added, removed, bool(added or removed))],
                                 "snapshot_date DATE, added BIGINT, removed BIGINT, published BOOLEAN")


def weekly_publish(spark: SparkSession, folder: str, snapshot_date: dt.date | None = None,
                   root: str | None = None) -> DataFrame:
    """One scheduled run of the weekly publish, dated today unless given,
    keeping its history at ``root`` (a new folder unless given)."""
    day = snapshot_date or dt.datetime.now(dt.timezone.utc).date()
    return weekly_publish_job(Tables(spark, folder), root or run_folder(spark, "weekly"), day)
