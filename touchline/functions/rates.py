"""Per-96-minute rates and display rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions._util import as_col

MATCH_MINUTES = 96


def per96(value: Column | str, minutes: Column | str, match_minutes: int = MATCH_MINUTES) -> Column:
    """``value / minutes * 96`` in double, in that order.

    Zero or missing minutes give 0.0; a missing value with positive minutes
    stays null.
    """
    v, m = as_col(value), as_col(minutes)
    return F.when(m != 0, v / m * F.lit(float(match_minutes))).otherwise(F.lit(0.0))


def round_half_even(value: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, half to even, on ``value * 10**places``.

    Adding 0.0 turns a negative zero into 0.0.
    """
    scale = float(10 ** places)
    return F.rint(as_col(value) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
