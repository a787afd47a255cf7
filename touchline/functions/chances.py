"""How many goals a set of shots brings when each scores by its own xG.

Every shot scores independently with probability xG.  The chances of each number
of goals are built up shot by shot, as sums of positive terms, so they are exact
even far from the mean.  Shots are sorted first: their order never shows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _at(chances: Column, goals: Column) -> Column:
    return F.coalesce(F.get(chances, goals), F.lit(0.0))


def goal_chances(xgs: Column) -> Column:
    """Array of the chances of 0, 1, 2, ... goals from an array of xG values without nulls."""
    return F.aggregate(F.array_sort(xgs), F.array(F.lit(1.0)), lambda chances, xg: F.transform(
        F.sequence(F.lit(0), F.size(chances)),
        lambda k: _at(chances, k) * (1 - xg) + _at(chances, k - 1) * xg))


def points_expected(own: Column, other: Column) -> Column:
    """3 points times the chance of a win plus the chance of a draw, from both sides' ``goal_chances``."""
    win = _total(F.transform(own, lambda p, k: p * _total(F.slice(other, F.lit(1), k))))
    draw = _total(F.zip_with(own, other, lambda p, q: F.coalesce(p * q, F.lit(0.0))))
    return 3 * win + draw


def chances_up_to(xgs: Column, goals: Column) -> Column:
    """The chances of 0 to ``goals`` goals, followed by the chance of more than that."""
    start = F.transform(F.sequence(F.lit(0), goals.cast("int") + 1), lambda k: F.when(k == 0, 1.0).otherwise(0.0))
    return F.aggregate(F.array_sort(xgs), start, lambda chances, xg: F.transform(
        chances, lambda p, k: F.when(k > goals, p).otherwise(p * (1 - xg)) + _at(chances, k - 1) * xg))
