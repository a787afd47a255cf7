"""Pool filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUALIFYING_MINUTES = 500
ROSTER_MINUTES = 90
MIN_SHOTS = 10


def filter_qualified(df: DataFrame, floor: int = QUALIFYING_MINUTES,
                     seasons: Iterable[int] | None = None, minutes: str = "minutes") -> DataFrame:
    """Rows of the chosen seasons (default all) whose minutes reach ``floor``.

    Null minutes never qualify.
    """
    cond = F.col(minutes) >= F.lit(floor)
    if seasons is not None:
        cond = cond & F.col("season").isin([int(s) for s in seasons])
    return df.filter(cond)


def roster_floor(floor: int = QUALIFYING_MINUTES, cap: int = ROSTER_MINUTES) -> int:
    """The wider roster floor ``max(1, min(floor, 90))``."""
    return max(1, min(int(floor), cap))


def filter_roster_floor(df: DataFrame, floor: int = QUALIFYING_MINUTES, minutes: str = "minutes") -> DataFrame:
    """Rows whose minutes reach ``max(1, min(floor, 90))``."""
    return df.filter(F.col(minutes) >= F.lit(roster_floor(floor)))


def filter_min_shots(df: DataFrame, min_shots: int = MIN_SHOTS, shots: str = "shots") -> DataFrame:
    """Rows with at least ``min_shots`` shots; a missing count is 0."""
    return df.filter(F.coalesce(F.col(shots), F.lit(0)) >= F.lit(min_shots))


def filter_match_stage(matches: DataFrame, stage: str | None) -> DataFrame:
    """Matches of one competition stage, or all when ``stage`` is None.

    The comparison is exact; matches without a stage drop out when a stage is given.
    """
    if stage is None:
        return matches
    return matches.filter(F.col("competition_stage.name") == F.lit(stage))
