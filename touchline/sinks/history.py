"""The dated snapshot history.

Results are stored as Parquet partitioned by ``snapshot_date`` and scope
(league, season).  Writes use dynamic partition overwrite, so writing a
snapshot again replaces exactly its date and scopes and leaves every other
partition alone; a replayed write is idempotent.

Retention never deletes in place: it writes the kept dates to a new
location, which becomes the history.  Whole-result snapshots (the weekly
publish) are kept as versions: each run appends a version holding the
newest dates, and readers take the newest version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.sinks.layout import write_partitions
from touchline.sinks.versions import read_if_stored
from touchline.storage import shared_root

SNAPSHOT_PARTITIONS = ("snapshot_date", "league", "season")
KEEP_SNAPSHOTS = 12


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = SNAPSHOT_PARTITIONS) -> str:
    """Store rows carrying ``snapshot_date`` and scope columns in the history at ``path``."""
    return write_partitions(df, path, partition_by)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def snapshot_dates(history: DataFrame) -> DataFrame:
    return history.select("snapshot_date").distinct()


def newest_dates(history: DataFrame, keep: int = KEEP_SNAPSHOTS) -> DataFrame:
    """The ``keep`` newest snapshot dates (one small row each)."""
    return snapshot_dates(history).orderBy(F.col("snapshot_date").desc()).limit(int(keep))


def retain_newest(spark: SparkSession, history_path: str, out_path: str, keep: int = KEEP_SNAPSHOTS,
                  partition_by: Sequence[str] = SNAPSHOT_PARTITIONS) -> str:
    """Write the history rows of the ``keep`` newest dates to ``out_path``.

    The stored history holds each (date, scope) partition once, since a
    rewrite replaces it, so no row is doubled.
    """
    history = read_history(spark, history_path)
    kept = history.join(F.broadcast(newest_dates(history, keep)), "snapshot_date", "left_semi")
    return write_partitions(kept, out_path, partition_by, dynamic=False, mode="errorifexists")


def snapshot_changes(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows added and removed between the newest snapshot and the one before,
    compared as multisets on ``columns``.  No rows means nothing changed."""
    # At most two dates reach the driver; they become partition filters.
    dates = [r["snapshot_date"] for r in newest_dates(history, 2).collect()]
    if not dates:
        return history.limit(0).select(F.lit("added").alias("change"), *columns)
    new = history.filter(F.col("snapshot_date") == F.lit(dates[0])).select(*columns)
    old = (history.filter(F.col("snapshot_date") == F.lit(dates[1])) if len(dates) > 1
           else history.limit(0)).select(*columns)
    return (new.exceptAll(old).select(F.lit("added").alias("change"), *columns)
            .unionByName(old.exceptAll(new).select(F.lit("removed").alias("change"), *columns)))


def as_of_snapshots(rows: DataFrame, keys: Sequence[str], ts: str = "fetched_at") -> DataFrame:
    """Every daily snapshot of cumulative deliveries.

    For each calendar date D on which some row was fetched, and each key,
    the row with the latest ``ts`` on or before the end of D (keys not yet
    fetched are absent).

    The snapshot dates are numbered in order.  A key's newest row of a
    fetch day is valid from that day's number up to the number before the
    key's next fetch day (or the last number), so exploding that range of
    numbers yields exactly the output rows; the date comes back through an
    equi-join.  The numbered dates hold one row per calendar day with a
    fetch, a size set by the length of the history rather than by the
    volume of data, so they are broadcast.
    """
    keys = list(keys)
    rest = [c for c in rows.columns if c not in keys]
    day = F.to_date(F.col(ts))
    daily = (rows.withColumn("_day", day)
             .groupBy(*keys, "_day").agg(F.max_by(F.struct(*rest), F.col(ts)).alias("_row")))
    dates = rows.select(day.alias("snapshot_date")).distinct()
    everything = Window.partitionBy()
    numbered = dates.select(
        "snapshot_date",
        F.row_number().over(everything.orderBy("snapshot_date")).alias("_n"),
        F.count(F.lit(1)).over(everything).alias("_last"))
    by_day = numbered.select(F.col("snapshot_date").alias("_day"), "_n", "_last")
    spans = daily.join(F.broadcast(by_day), "_day")
    # A key's fetch days are few (one per delivery), so this window is small per key.
    nxt = F.lead("_n").over(Window.partitionBy(*keys).orderBy("_n"))
    spans = spans.withColumn("_to", F.coalesce(nxt - 1, F.col("_last")))
    expanded = spans.select(*keys, "_row", F.explode(F.sequence(F.col("_n"), F.col("_to"))).alias("_n"))
    dated = expanded.join(F.broadcast(numbered.select("_n", "snapshot_date")), "_n")
    return dated.select("snapshot_date", *keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


# ---------------------------------------------------------------------------
# Versioned history of whole-result snapshots

VERSION = "as_of"


def previous_version(spark: SparkSession, root: str, before: dt.date) -> DataFrame | None:
    """The newest stored version of the history at ``root`` older than ``before``."""
    stored = read_if_stored(spark, root)
    if stored is None:
        return None
    older = stored.filter(F.col(VERSION) < F.lit(before))
    # One value reaches the driver: the newest version date.
    newest = older.agg(F.max(VERSION)).first()[0]
    if newest is None:
        return None
    return older.filter(F.col(VERSION) == F.lit(newest)).drop(VERSION)


def write_version(spark: SparkSession, root: str, today: DataFrame, snapshot_date: dt.date,
                  keep: int = KEEP_SNAPSHOTS) -> DataFrame:
    """Store a new version of the history: the previous version's dates plus
    ``today`` (rows carrying ``snapshot_date``), cut to the ``keep`` newest
    dates.

    Versions are appended under ``<root>/as_of=<date>/snapshot_date=<date>``
    and never deleted, so retention needs no delete; readers take the newest
    version.  Writing the same date again replaces only that version, so a
    rerun on the same day is idempotent.  Returns the new version.
    """
    shared_root(spark)
    prev = previous_version(spark, root, snapshot_date)
    rows = today if prev is None else prev.filter(F.col("snapshot_date") != F.lit(snapshot_date)).unionByName(today)
    kept = rows.join(F.broadcast(newest_dates(rows, keep)), "snapshot_date", "left_semi")
    # Cut the lineage to the stored versions before writing next to them.
    kept = kept.withColumn(VERSION, F.lit(snapshot_date)).checkpoint()
    write_partitions(kept, root, [VERSION, "snapshot_date"])
    return spark.read.parquet(root).filter(F.col(VERSION) == F.lit(snapshot_date)).drop(VERSION)
