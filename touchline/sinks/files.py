"""CSV and JSON exports.

CSV files carry a header row and no index column; fields are quoted as
needed with doubled quotes inside, padding is kept, and null is an empty
unquoted field (an empty string is written as ``""``).  Timestamps keep
microseconds.  JSON output writes null fields explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from touchline.sinks.layout import spread_for_write
from touchline.sources.delimited import CSV_READ_OPTIONS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ("season",), mode: str = "overwrite") -> str:
    """Write ``df`` as header CSV files, one folder per partition value.

    Each task writes a contiguous range of partition values, so a folder
    gets a few files rather than one per task.
    """
    if partition_by:
        w = spread_for_write(df, partition_by).write.mode(mode).options(**CSV_WRITE_OPTIONS)
        w = w.partitionBy(*partition_by)
    else:
        w = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    w.csv(path)
    return path


# Stands for a quoted empty field while reading, so it is not taken for null.
_EMPTY_MARK = "\ue000empty\ue000"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by ``write_csv`` with a declared schema.

    An unquoted empty field is null and a quoted one (``""``) the empty
    string.  Partition columns named in ``schema`` come from the folder names.
    """
    opts = dict(CSV_READ_OPTIONS, timestampFormat=TIMESTAMP_FORMAT, timestampNTZFormat=TIMESTAMP_FORMAT,
                emptyValue=_EMPTY_MARK)
    df = spark.read.schema(schema).options(**opts).csv(path)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c)
                       if c in text else F.col(c) for c in df.columns])


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Write ``df`` as JSON lines with null fields written out."""
    if partition_by:
        df = spread_for_write(df, partition_by)
    w = (df.write.mode(mode).option("ignoreNullFields", "false")
         .option("timestampFormat", TIMESTAMP_FORMAT).option("timestampNTZFormat", TIMESTAMP_FORMAT))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read JSON lines written by ``write_json`` with a declared schema."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("timestampFormat", TIMESTAMP_FORMAT).option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path))
