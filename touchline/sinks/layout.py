"""Task layout of partitioned writes.

``repartition(*partition_columns)`` would send every row of one partition
value to one task, so a partition holding a large share of the data (the
biggest league, the busiest season) would be written by a single task.
Range partitioning on the partition columns, then on a hash of the whole
row, keeps each task's rows within a few partition folders while cutting a
large partition value into several tasks' ranges.  The hash is
deterministic, so a task that is run again after a lost executor writes the
same rows.

Range partitioning samples its input once to place the range bounds.  The
writers here follow a shuffle (de-duplication, aggregation or a merge), so
the sample reads that shuffle's output rather than recomputing the inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` range-partitioned by ``partition_by`` and a row hash."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartitionByRange(*[F.col(c) for c in partition_by], row_hash)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], dynamic: bool = True,
                     mode: str = "overwrite") -> str:
    """Write Parquet partitioned by ``partition_by``.

    With ``dynamic`` an overwrite replaces only the partitions present in
    ``df`` and leaves the others alone, so writing the same rows again is
    idempotent.
    """
    w = spread_for_write(df, partition_by).write.mode(mode)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy(*partition_by).parquet(path)
    return path
