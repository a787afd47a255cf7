"""Grouped totals and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import entry_sum, first_team_id

SCOPE = ("league", "season")


def team_action_totals(team_goals_added: DataFrame) -> DataFrame:
    """Goals added for and against per (league, season, credited team), as doubles of the exact sums."""
    return exact_action_totals(team_goals_added).withColumns(
        {c: F.col(c).cast("double") for c in ("ga_for", "ga_against")})


def exact_action_totals(team_goals_added: DataFrame) -> DataFrame:
    """Decimal sums of goals added for and against per (league, season, credited team).

    Every row and every list entry counts, repeated actions included; null
    values and null or empty lists count 0.
    """
    parts = team_goals_added.select(
        "league", "season", first_team_id("team_id").alias("team_id"),
        entry_sum("data", "goals_added_for").alias("f"),
        entry_sum("data", "goals_added_against").alias("a"))
    return (parts.groupBy("league", "season", "team_id")
            .agg(F.sum("f").alias("ga_for"), F.sum("a").alias("ga_against")))


def goal_totals(df: DataFrame, keys: Sequence[str], goals: str = "gls", out: str = "goals") -> DataFrame:
    """Sum of goals per key, a group of only missing goals totalling 0."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(goals), F.lit(0)).cast("bigint").alias(out),
                                 F.count(F.lit(1)).alias("players"))


def league_medians(team_rows: DataFrame, xgf: str = "xgoals_for", xga: str = "xgoals_against",
                   scope: Sequence[str] = SCOPE) -> DataFrame:
    """Interpolated and upper-middle medians of team xG for and against."""
    def upper(c: str):
        return F.expr(f"percentile_disc(0.5) within group (order by {c} desc)")

    return team_rows.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("n_teams"),
        F.percentile(xgf, 0.5).alias("median_xgf"), F.percentile(xga, 0.5).alias("median_xga"),
        upper(xgf).cast("double").alias("upper_xgf"), upper(xga).cast("double").alias("upper_xga"))


def pool_summary(pool: DataFrame, measure: str, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Pool size and the measure's minimum, maximum and largest magnitude."""
    m = F.col(measure)
    return pool.groupBy(*scope).agg(F.count(F.lit(1)).alias("n"), F.min(m).alias("min_value"),
                                    F.max(m).alias("max_value"), F.max(F.abs(m)).alias("max_abs"))


def collect_groups(df: DataFrame, keys: Sequence[str], fields: Sequence[str],
                   order: Sequence[tuple[str, bool]], out: str = "items") -> DataFrame:
    """Nest rows into one ordered list per key.

    ``order`` is a list of (field, descending) pairs; the list is sorted by
    them in that order.  Use on bounded groups only (a roster, a season).
    """
    sort_fields = []
    for i, (f, desc) in enumerate(order):
        c = F.col(f)
        if desc:
            # Descending with nulls last: null flag first, then the negated value.
            sort_fields += [c.isNull().alias(f"_n{i}"), (-c).alias(f"_o{i}")]
        else:
            sort_fields.append(c.alias(f"_o{i}"))
    packed = F.struct(*sort_fields, F.struct(*fields).alias("_v"))
    listed = df.groupBy(*keys).agg(F.sort_array(F.collect_list(packed)).alias("_l"))
    return listed.select(*keys, F.transform("_l", lambda e: e["_v"]).alias(out))
