"""Ranks, positions, top-k and story-row picks.

Picks never use a window over a whole scope: a scope (league and season) may
hold a large share of all rows.  ``pick_winners`` is a grouped ``min_by``,
which Spark aggregates partially before the shuffle, and ``flag_highlight``
joins the one-row-per-scope winners back to the view as a broadcast.  The
winners table has one row per scope, so its size is bounded by the number of
(league, season) pairs, not by the number of players.

Windows are used where the partition is a naturally small entity (a team in
a season, a roster, a match) or where a top-k filter lets Spark apply a
partial per-partition limit before the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = ("league", "season")


def _order_key(score: Column, key: Column, mode: str) -> Column:
    if mode == "max":
        return F.struct((-score).alias("s"), key.alias("k"))
    if mode == "min":
        return F.struct(score.alias("s"), key.alias("k"))
    if mode == "abs":
        return F.struct((-F.abs(score)).alias("s"), key.alias("k"))
    raise ValueError(f"unknown pick mode {mode!r}; use 'max', 'min' or 'abs'")


def pick_winners(df: DataFrame, score: str | Column, key: str = "player_id",
                 scope: Sequence[str] = SCOPE, mode: str = "max") -> DataFrame:
    """One row per scope holding the row with the largest, smallest or
    largest-magnitude score; ties go to the smallest key.

    Null scores are dropped first (a null field would win the ordering).
    Output: scope columns, ``key`` and ``score``.
    """
    s = F.col(score) if isinstance(score, str) else score
    k = F.col(key)
    scored = df.filter(s.isNotNull())
    best = F.min_by(F.struct(k.alias(key), s.alias("score")), _order_key(s, k, mode))
    return scored.groupBy(*scope).agg(best.alias("_w")).select(*scope, F.col(f"_w.{key}"), F.col("_w.score"))


def pick_extreme(df: DataFrame, score: str | Column, key: str = "player_id",
                 scope: Sequence[str] = SCOPE) -> DataFrame:
    """The max, min and abs winners of each scope in one pass: rows of
    (scope, mode, key, score)."""
    s = F.col(score) if isinstance(score, str) else score
    k = F.col(key)
    pair = F.struct(k.alias("k"), s.alias("v"))
    picked = (df.filter(s.isNotNull()).groupBy(*scope)
              .agg(*[F.min_by(pair, _order_key(s, k, m)).alias(m) for m in ("max", "min", "abs")]))
    modes = F.array(*[F.struct(F.lit(m).alias("mode"), F.col(m).alias("w")) for m in ("max", "min", "abs")])
    return (picked.select(*scope, F.inline(modes))
            .select(*scope, "mode", F.col("w.k").alias(key), F.col("w.v").alias("score")))


def flag_highlight(view: DataFrame, score: str | Column, key: str = "player_id",
                   scope: Sequence[str] = SCOPE, mode: str = "max",
                   annotation: str | Column | None = None, out: str = "highlight") -> DataFrame:
    """Keep every row and flag exactly one story row per scope that has a scored row.

    With ``annotation``, an ``annotation`` column holds it on the story row
    and null elsewhere.
    """
    scope = list(scope)
    if not scope:
        # A single scope over the whole view: join on a constant key.
        view = view.withColumn("_all", F.lit(0))
        scope = ["_all"]
    winners = pick_winners(view, score, key, scope, mode).select(
        *[F.col(c).alias(f"_scope{i}") for i, c in enumerate(scope)], F.col(key).alias("_win"))
    # Null-safe equality adds no filter to one side alone, so both read the same shuffle.
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_scope{i}")) for i, c in enumerate(scope)])
    joined = view.join(F.broadcast(winners), same, "left").drop(*[f"_scope{i}" for i in range(len(scope))])
    flagged = joined.withColumn(out, F.coalesce(F.col(key) == F.col("_win"), F.lit(False))).drop("_win")
    if annotation is not None:
        text = F.lit(annotation) if isinstance(annotation, str) else annotation
        flagged = flagged.withColumn("annotation", F.when(F.col(out), text))
    return flagged.drop("_all")


def flag_highlight_in_small_groups(view: DataFrame, score: str | Column, key: str = "team_id",
                                   scope: Sequence[str] = SCOPE, mode: str = "max",
                                   out: str = "highlight") -> DataFrame:
    """``flag_highlight`` for views whose scopes are small, fixed-size groups
    (a league's teams in a season): the story row is the first of a window
    over the scope, which saves the separate aggregation and join.  Do not use
    it on player-sized scopes."""
    s = F.col(score) if isinstance(score, str) else score
    order = _order_key(s, F.col(key), mode)
    first = F.row_number().over(Window.partitionBy(*scope).orderBy(s.isNull(), order)) == 1
    return view.withColumn(out, first & s.isNotNull())


def position(order: Sequence[Column], scope: Sequence[str] = SCOPE) -> Column:
    """1-based ordinal position within the scope; ``order`` must end in a unique key."""
    return F.row_number().over(Window.partitionBy(*scope).orderBy(*order))


def top_n(df: DataFrame, order: Sequence[Column], n: int | None, scope: Sequence[str] = SCOPE,
          out: str = "position") -> DataFrame:
    """Rows at positions <= n per scope, with their position.

    ``n`` of None or 0 keeps the whole pool.  With a positive n the filter on
    ``row_number`` lets Spark limit each input partition before the shuffle.
    """
    ranked = df.withColumn(out, position(order, scope))
    if n:
        ranked = ranked.filter(F.col(out) <= F.lit(int(n)))
    return ranked


def average_rank(value: str, ascending: bool, scope: Sequence[str] = SCOPE) -> Column:
    """1-based rank where tied values share the mean of their positions."""
    v = F.col(value)
    w = Window.partitionBy(*scope).orderBy(v.asc() if ascending else v.desc())
    ties = Window.partitionBy(*scope, value)
    return (F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0).cast("double")
