"""Reading goals-added action lists.

A player's list may repeat an action type; the last entry of a type is the
one that counts.  A team's rows are parts that add up, so every entry counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions._util import as_col


def last_action_value(data: Column | str, action: str, field: str = "goals_added_above_avg") -> Column:
    """Value of the last entry whose ``action_type`` equals ``action`` exactly.

    Absent actions, null values and null or empty lists give 0.0.
    """
    matching = F.filter(as_col(data), lambda e: e["action_type"] == F.lit(action))
    return F.coalesce(F.try_element_at(matching, F.lit(-1))[field], F.lit(0.0))


def action_values(data: Column | str, actions: list[str], field: str = "goals_added_above_avg") -> list[Column]:
    """``last_action_value`` for several actions, aliased by lower-case name."""
    return [last_action_value(data, a, field).alias(a.lower()) for a in actions]


def _last_of_each_type(data: Column) -> Column:
    # Keep an entry only when no later entry carries the same action type.
    return F.filter(
        data,
        lambda e, i: ~F.exists(
            F.slice(data, i + 2, F.greatest(F.size(data), F.lit(1))),
            lambda later: later["action_type"].eqNullSafe(e["action_type"]),
        ),
    )


def distinct_action_total(data: Column | str, field: str = "goals_added_above_avg") -> tuple[Column, Column]:
    """Sum over distinct action types of the last listed value, and the type count.

    Null values count as 0; a null or empty list gives (0.0, 0).
    """
    kept = _last_of_each_type(as_col(data))
    total = F.aggregate(kept, F.lit(0.0), lambda acc, e: acc + F.coalesce(e[field], F.lit(0.0)))
    return F.coalesce(total, F.lit(0.0)), F.when(kept.isNull(), 0).otherwise(F.size(kept)).cast("int")


def entry_sum(data: Column | str, field: str) -> Column:
    """Sum of ``field`` over every entry of a list as decimal(38, 18).

    Decimal keeps team totals independent of the order in which rows meet.
    Null values and null lists count 0.
    """
    zero = F.lit(0).cast("decimal(38,18)")
    summed = F.aggregate(
        as_col(data), zero,
        lambda acc, e: (acc + F.coalesce(e[field].cast("decimal(38,18)"), zero)).cast("decimal(38,18)"),
    )
    return F.coalesce(summed, zero)
