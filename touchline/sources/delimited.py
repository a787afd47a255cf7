"""CSV inputs with a header row: team identities and venue tables.

Columns are chosen by header name and typed after reading, so a file's
column order and extra columns do not matter.  Text is kept as delivered:
leading and trailing spaces survive, quotes are doubled inside quoted
fields, and an empty unquoted field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_READ_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
}
FRANCHISE_COLUMNS = "team_id STRING, team_name STRING, team_abbreviation STRING, league STRING"


def read_header_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of header CSV files, as text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def select_typed(df: DataFrame, columns: str) -> DataFrame:
    """Columns of a DDL list picked by name and cast to their types."""
    wanted = StructType.fromDDL(columns)
    missing = [f.name for f in wanted.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the header: {missing}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in wanted.fields])


def read_franchises(spark: SparkSession, path: str, columns: str = FRANCHISE_COLUMNS) -> DataFrame:
    """A team identity CSV, columns selected and typed by header name."""
    return select_typed(read_header_csv(spark, path), columns)


def strip_header(df: DataFrame) -> DataFrame:
    """Rename columns to their names without surrounding white space."""
    return df.toDF(*[c.strip(" \t\r\n") for c in df.columns])


def read_stadiums(spark: SparkSession, path: str) -> DataFrame:
    """A venue-style CSV whose header cells may carry stray white space."""
    return strip_header(read_header_csv(spark, path))
