"""Set operations."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping repeats; absent columns are null."""
    frames = list(frames)
    if not frames:
        raise ValueError("no tables to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def added_and_removed(new: DataFrame, old: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``new`` not in ``old`` and rows of ``old`` not in ``new``, as multisets."""
    return new.exceptAll(old), old.exceptAll(new)
