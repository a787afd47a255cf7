"""Tables whose parts are replaced by writing new files and then naming them.

A table is a folder of written versions and a record of which version holds
each part.  Replacing parts writes their rows to a new folder first and
appends one small record in the last step; readers follow the newest record.
A stop before that step leaves the old table as it was, a part without rows
is no longer named, and no file is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from touchline.sinks.layout import spread_for_write

PART = "part"
RECORD = "version BIGINT, part STRING, folder STRING, note STRING"


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_parts(spark: SparkSession, table: str) -> tuple[int, dict[str, str]]:
    """The newest version number and the folder of each part that has rows."""
    rows = _newest_record(spark, table)
    return (rows[0].version if rows else 0), {r.part: r.folder for r in rows if r.part is not None}


def current_note(spark: SparkSession, table: str) -> str | None:
    """What the last change of the table noted about itself."""
    rows = _newest_record(spark, table)
    return rows[0].note if rows else None


def _newest_record(spark: SparkSession, table: str) -> list[Row]:
    if read_if_stored(spark, f"{table}/record") is None:
        return []
    record = spark.read.schema(RECORD).parquet(f"{table}/record")
    newest = record.agg(F.max("version")).first()[0]
    return record.filter(F.col("version") == F.lit(newest)).collect()


def record_parts(spark: SparkSession, table: str, version: int, parts: dict[str, str], note: str | None = None) -> None:
    """Name the folder of every part in one step; from then on, readers see this version."""
    # A table without any part keeps a record too, so that readers don't fall back to an older one.
    rows = [(version, p, f, note) for p, f in sorted(parts.items())] or [(version, None, None, note)]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(f"{table}/record")


def replace_parts(df: DataFrame, table: str, touched: set[str], note: str | None = None) -> None:
    """Make ``df`` (with a text column ``part``) the content of the ``touched`` parts.

    Touched parts without rows end up empty; all others stay as they are.  The
    ``note`` is stored in the same step.
    """
    spark = df.sparkSession
    version, parts = current_parts(spark, table)
    folder = f"{table}/rows/{version + 1}-{uuid.uuid4().hex[:8]}"
    # Sorted into ranges of parts rather than a folder each: parts can be many and small.
    spread_for_write(df, [PART]).write.parquet(folder)
    written = {r.part for r in spark.read.schema(df.schema).parquet(folder).select(PART).distinct().collect()}
    parts = {p: f for p, f in parts.items() if p not in touched} | {p: folder for p in written}
    record_parts(spark, table, version + 1, parts, note)


def read_parts(spark: SparkSession, table: str, schema, wanted: set[str] | None = None) -> DataFrame:
    """The table's current rows, or those of the ``wanted`` parts alone; empty if there are none."""
    _, parts = current_parts(spark, table)
    folders: dict[str, list[str]] = {}
    for part, folder in parts.items():
        if wanted is None or part in wanted:
            folders.setdefault(folder, []).append(part)
    rows = spark.createDataFrame([], schema)
    for folder, own in folders.items():
        stored = spark.read.schema(schema).parquet(folder).filter(F.col(PART).isin(*own))
        rows = rows.unionByName(stored)
    return rows
