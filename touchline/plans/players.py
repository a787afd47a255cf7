"""Player views: finishing, creation, shot quality, goals added, keepers,
rosters and the player-level operator results they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import (
    first_team_id, label_name, last_action_value, last_word, per96, player_label,
    round_half_even,
)
from touchline.operators.aggregates import collect_groups
from touchline.operators.aggregates import pool_summary as summarize_pool
from touchline.operators.current import current_players, latest_player_names, latest_rows
from touchline.operators.filters import (
    MIN_SHOTS, QUALIFYING_MINUTES, filter_min_shots, filter_qualified, filter_roster_floor,
)
from touchline.operators.joins import join_player_left, lookup_id_then_name, lookup_with_fallback as lookup_names
from touchline.operators.ranking import flag_highlight, pick_extreme as pick_extremes, top_n
from touchline.plans.pools import goals_added_totals, qualified_players, with_names
from touchline.tables import Tables

SCOPE = ["league", "season"]
LEADERBOARD_N = 20
ROSTER_CAP = 18
TOTALS_FLOOR = 900

# ---------------------------------------------------------------------------
# Pools and conformed rows


def player_pool_view(player_xgoals: DataFrame, players: DataFrame, teams: DataFrame,
                     floor: int = QUALIFYING_MINUTES) -> DataFrame:
    """Qualified rows conformed to id, name, team, minutes, xg, xa, goals, shots."""
    pool = qualified_players(player_xgoals, floor).withColumn("team_ref", first_team_id("team_id"))
    named = lookup_names(pool, players, teams)
    return named.select("league", "season", F.col("player_id").alias("id"), "name", "team", "minutes",
                        F.col("xgoals").alias("xg"), F.col("xassists").alias("xa"), "goals",
                        F.coalesce(F.col("shots"), F.lit(0)).alias("shots"))


def cut_top_n(pool: DataFrame, top_n: int | None) -> DataFrame:
    """Keep the top_n rows per scope by raw xgoals + xassists (None or 0: all)."""
    if not top_n:
        return pool
    score = F.col("xgoals") + F.col("xassists")
    return top_n_rows(pool, score, top_n).drop("position")


def top_n_rows(pool: DataFrame, score, n: int | None, key: str = "player_id") -> DataFrame:
    return top_n(pool, [score.desc_nulls_last(), F.col(key).asc()], n, SCOPE)


# ---------------------------------------------------------------------------
# Views over DataFrames


def player_finishing_view(player_xgoals: DataFrame, top_n: int | None = None,
                          floor: int = QUALIFYING_MINUTES) -> DataFrame:
    pool = cut_top_n(qualified_players(player_xgoals, floor), top_n)
    rated = pool.select(*SCOPE, "player_id", "minutes",
                        per96("goals", "minutes").alias("g96"), per96("xgoals", "minutes").alias("xg96"))
    rated = rated.withColumn("skill", F.col("g96") - F.col("xg96"))
    return flag_highlight(rated, "skill", "player_id", SCOPE, "max").select(
        *SCOPE, "player_id", "minutes", "g96", "xg96", "skill", "highlight")


def player_finishing_totals_view(player_xgoals: DataFrame, players: DataFrame, n: int = LEADERBOARD_N,
                                 floor: int = TOTALS_FLOOR) -> DataFrame:
    pool = qualified_players(player_xgoals, floor).filter(F.col("xgoals").isNotNull())
    top = top_n_rows(pool, F.col("xgoals"), n)
    named = join_player_left(top, players).withColumnRenamed("player_name", "name")
    diffed = named.withColumn("diff", F.col("goals") - F.col("xgoals"))
    flagged = flag_highlight(diffed, "diff", "player_id", SCOPE, "abs")
    verdict = F.when(F.col("highlight"), F.when(F.col("diff") > 0, "over").otherwise("under"))
    return flagged.select(*SCOPE, "position", "player_id", "name", "xgoals", "goals", "diff", "highlight",
                          verdict.alias("verdict"))


def player_creation_view(player_xgoals: DataFrame, top_n: int | None = None,
                         floor: int = QUALIFYING_MINUTES) -> DataFrame:
    pool = cut_top_n(qualified_players(player_xgoals, floor), top_n)
    rated = pool.select(*SCOPE, "player_id", per96("xgoals", "minutes").alias("xg96"),
                        per96("xassists", "minutes").alias("xa96"))
    # least() skips nulls, so a missing rate must make the balance null explicitly.
    balance = F.when(F.col("xg96").isNull() | F.col("xa96").isNull(), F.lit(None).cast("double")) \
        .otherwise(F.least("xg96", "xa96"))
    rated = rated.withColumn("balance", balance)
    return flag_highlight(rated, "balance", "player_id", SCOPE, "max").select(
        *SCOPE, "player_id", "xg96", "xa96", "balance", "highlight")


def shot_quality_view(player_xgoals: DataFrame, top_n: int | None = None, floor: int = QUALIFYING_MINUTES,
                      min_shots: int = MIN_SHOTS) -> DataFrame:
    pool = filter_min_shots(cut_top_n(qualified_players(player_xgoals, floor), top_n), min_shots)
    rated = pool.select(*SCOPE, "player_id", "shots", per96("shots", "minutes").alias("shots96"),
                        F.try_divide(F.col("xgoals"), F.col("shots")).alias("xg_per_shot"))
    return flag_highlight(rated, "xg_per_shot", "player_id", SCOPE, "max").select(
        *SCOPE, "player_id", "shots", "shots96", "xg_per_shot", "highlight")


def goals_added_leaderboard_view(player_goals_added: DataFrame, n: int = LEADERBOARD_N,
                                 floor: int = QUALIFYING_MINUTES) -> DataFrame:
    pool = goals_added_totals(player_goals_added, floor)
    counts = pool.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("n_qualified"))
    top = top_n_rows(pool, F.col("total"), n)
    # One row per scope: bounded by the number of (league, season) pairs.
    joined = top.join(F.broadcast(counts), SCOPE, "left")
    return joined.select(*SCOPE, "position", "player_id", "total", "n_qualified",
                         (F.col("position") == 1).alias("highlight"))


def playmaking_style_view(player_goals_added: DataFrame, floor: int = QUALIFYING_MINUTES) -> DataFrame:
    current = latest_rows(player_goals_added, ["player_id", "season"])
    pool = filter_qualified(current, floor, minutes="minutes_played")
    rated = pool.select(*SCOPE, "player_id", "minutes_played",
                        per96(last_action_value("data", "Dribbling"), "minutes_played").alias("drib96"),
                        per96(last_action_value("data", "Passing"), "minutes_played").alias("passing96"))
    rated = rated.withColumn("skew", F.col("passing96") - F.col("drib96"))
    return flag_highlight(rated, "skew", "player_id", SCOPE, "max").select(
        *SCOPE, "player_id", "minutes_played", "drib96", "passing96", "skew", "highlight")


def goalkeeper_performance_view(goalkeeper_xgoals: DataFrame, players: DataFrame,
                                floor: int = QUALIFYING_MINUTES) -> DataFrame:
    current = latest_rows(goalkeeper_xgoals, ["player_id", "season"])
    pool = filter_qualified(current, floor, minutes="minutes_played")
    rated = pool.select(*SCOPE, "player_id", per96("shots_faced", "minutes_played").alias("shots96"),
                        (F.col("xgoals_gk_faced") - F.col("goals_conceded")).alias("gsae"))
    named = with_names(rated, players)
    return flag_highlight(named, "gsae", "player_id", SCOPE, "max").select(
        *SCOPE, "player_id", "name", "shots96", "gsae", "highlight")


def roster_pool(player_xgoals: DataFrame, floor: int = QUALIFYING_MINUTES) -> DataFrame:
    """Current rows reaching the roster floor, with the credited team."""
    return (filter_roster_floor(current_players(player_xgoals), floor)
            .withColumn("team", first_team_id("team_id")))


def capped_rosters(player_xgoals: DataFrame, cap: int = ROSTER_CAP, floor: int = QUALIFYING_MINUTES) -> DataFrame:
    pool = roster_pool(player_xgoals, floor)
    return top_n(pool, [F.col("minutes").desc(), F.col("player_id").asc()], cap,
                 ["league", "season", "team"], out="slot")


def roster_goals_added(roster: DataFrame, player_goals_added: DataFrame, players: DataFrame,
                       floor: int = QUALIFYING_MINUTES) -> DataFrame:
    """Attach ``ga`` and ``ga_known`` to roster rows that carry ``name``."""
    pool = with_names(goals_added_totals(player_goals_added, floor).select(*SCOPE, "player_id", "total"), players)
    return lookup_id_then_name(roster, pool, SCOPE, "total", "ga")


def team_rosters_view(player_xgoals: DataFrame, player_goals_added: DataFrame, players: DataFrame,
                      cap: int = ROSTER_CAP, floor: int = QUALIFYING_MINUTES) -> DataFrame:
    capped = with_names(capped_rosters(player_xgoals, cap, floor), players)
    with_ga = roster_goals_added(capped, player_goals_added, players, floor)
    shots = F.coalesce(F.col("shots"), F.lit(0))
    return with_ga.select(
        *SCOPE, F.col("team").alias("team_id"), "player_id", "name", "minutes",
        round_half_even(per96("xgoals", "minutes"), 4).alias("xg96"),
        round_half_even(per96("xassists", "minutes"), 4).alias("xa96"),
        round_half_even(per96("goals", "minutes"), 4).alias("goals96"),
        round_half_even(per96(shots, "minutes"), 4).alias("shots96"),
        round_half_even("ga", 3).alias("ga"), "ga_known")


ROSTER_METRICS = ["xg96", "xa96", "goals96", "shots96", "minutes", "ga"]


def teammate_leaders_view(rosters: DataFrame) -> DataFrame:
    """The leading teammate of every team on each roster metric; ties go to
    more minutes, then the smallest player_id."""
    keys = ["league", "season", "team_id"]
    long = rosters.select(*keys, "player_id", "minutes", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ROSTER_METRICS])))
    scored = long.filter(F.col("value").isNotNull())
    order = F.struct((-F.col("value")).alias("v"), (-F.col("minutes")).alias("m"), F.col("player_id").alias("p"))
    best = scored.groupBy(*keys, "metric").agg(
        F.min_by(F.struct("player_id", "value"), order).alias("w"))
    return best.select(*keys, "metric", "w.player_id", "w.value")


# ---------------------------------------------------------------------------
# Queries over a folder of input tables


def player_pool(spark: SparkSession, folder: str, floor: int = QUALIFYING_MINUTES) -> DataFrame:
    """Qualified player rows conformed to id, name, team, minutes, xg, xa, goals, shots."""
    t = Tables(spark, folder)
    return player_pool_view(t.player_xgoals, t.players, t.teams, floor)


def player_finishing(spark: SparkSession, folder: str, top_n: int | None = None) -> DataFrame:
    """Goals and xG per 96 for qualified players; story: largest signed g96 - xg96."""
    return player_finishing_view(Tables(spark, folder).player_xgoals, top_n)


def player_finishing_totals(spark: SparkSession, folder: str, n: int = LEADERBOARD_N) -> DataFrame:
    """Top players by raw xG with goals minus xG; story: largest magnitude."""
    t = Tables(spark, folder)
    return player_finishing_totals_view(t.player_xgoals, t.players, n)


def player_creation(spark: SparkSession, folder: str, top_n: int | None = None) -> DataFrame:
    """xG and xA per 96; story: the largest smaller-of-the-two rate."""
    return player_creation_view(Tables(spark, folder).player_xgoals, top_n)


def shot_quality(spark: SparkSession, folder: str, top_n: int | None = None) -> DataFrame:
    """Shots per 96 and xG per shot for players with ten or more shots."""
    return shot_quality_view(Tables(spark, folder).player_xgoals, top_n)


def goals_added_leaderboard(spark: SparkSession, folder: str, n: int = LEADERBOARD_N) -> DataFrame:
    """Top players by total goals added, with the qualified pool size."""
    return goals_added_leaderboard_view(Tables(spark, folder).player_goals_added, n)


def playmaking_style(spark: SparkSession, folder: str) -> DataFrame:
    """Dribbling and passing goals added per 96; story: leans most to passing."""
    return playmaking_style_view(Tables(spark, folder).player_goals_added)


def goalkeeper_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Keepers' shots faced per 96 and goals saved above expected."""
    t = Tables(spark, folder)
    return goalkeeper_performance_view(t.goalkeeper_xgoals, t.players)


def team_rosters(spark: SparkSession, folder: str, cap: int = ROSTER_CAP) -> DataFrame:
    """Up to eighteen players per team with rounded per-96 rates and goals added."""
    t = Tables(spark, folder)
    return team_rosters_view(t.player_xgoals, t.player_goals_added, t.players, cap)


def teammate_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The leading teammate per team and roster metric."""
    return teammate_leaders_view(team_rosters(spark, folder))


def per96_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Current player totals scaled to a 96-minute match."""
    cur = current_players(Tables(spark, folder).player_xgoals)
    return cur.select("player_id", "season", "minutes",
                      *[per96(c, "minutes").alias(a) for c, a in
                        [("xgoals", "xg96"), ("xassists", "xa96"), ("goals", "goals96"), ("shots", "shots96")]])


def first_team_id_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct team reference text of the player tables and its credited team."""
    t = Tables(spark, folder)
    refs = (t.player_xgoals.select("team_id").union(t.player_goals_added.select("team_id"))
            .union(t.goalkeeper_xgoals.select("team_id")).distinct())
    return refs.select("team_id", first_team_id("team_id").alias("team"))


def pivot_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Named action values of each current g+ row (last entry wins, absent is 0.0)."""
    cur = latest_rows(Tables(spark, folder).player_goals_added, ["player_id", "season"])
    return cur.select("player_id", "season", "minutes_played",
                      *[last_action_value("data", a).alias(a.lower()) for a in ("Dribbling", "Passing", "Shooting")])


def player_action_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total above-average goals added of each current g+ row over distinct action types."""
    pool = goals_added_totals(Tables(spark, folder).player_goals_added, floor=None)
    return pool.select("player_id", "season", "league", "total", "n_actions")


def round_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Display rounding of player rates and xG and of keeper GSAE."""
    t = Tables(spark, folder)
    p = current_players(t.player_xgoals).select(
        "player_id", "season", F.lit("player").alias("kind"),
        round_half_even(per96("xgoals", "minutes"), 4).alias("xg96_r"),
        round_half_even("xgoals", 3).alias("xg_r"), F.lit(None).cast("double").alias("gsae_r"))
    k = latest_rows(t.goalkeeper_xgoals, ["player_id", "season"]).select(
        "player_id", "season", F.lit("keeper").alias("kind"), F.lit(None).cast("double").alias("xg96_r"),
        F.lit(None).cast("double").alias("xg_r"),
        round_half_even(F.col("xgoals_gk_faced") - F.col("goals_conceded"), 3).alias("gsae_r"))
    return p.unionByName(k)


def player_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Short and long player labels and the name recovered from the long one."""
    t = Tables(spark, folder)
    cur = current_players(t.player_xgoals).withColumn("team_ref", first_team_id("team_id"))
    named = lookup_names(cur, t.players, t.teams)
    team = F.coalesce(F.col("team"), F.lit("None"))
    labelled = named.select("player_id", "season", "name", last_word("name").alias("last_word"),
                            player_label("name", team).alias("label"))
    return labelled.withColumn("recovered", label_name("label"))


def filter_qualified_rows(spark: SparkSession, folder: str, floor: int = QUALIFYING_MINUTES,
                          seasons=None) -> DataFrame:
    """Current player rows of the chosen seasons reaching the minutes floor."""
    return qualified_players(Tables(spark, folder).player_xgoals, floor, seasons).select(
        "player_id", "season", "league", "team_id", "minutes", "xgoals", "xassists", "goals", "shots")


def filter_roster_rows(spark: SparkSession, folder: str, floor: int = QUALIFYING_MINUTES) -> DataFrame:
    """Current player rows reaching the roster floor max(1, min(floor, 90))."""
    return filter_roster_floor(current_players(Tables(spark, folder).player_xgoals), floor).select(
        "player_id", "season", "league", "team_id", "minutes", "xgoals", "xassists", "goals", "shots")


def filter_min_shots_rows(spark: SparkSession, folder: str, floor: int = QUALIFYING_MINUTES,
                          min_shots: int = MIN_SHOTS) -> DataFrame:
    """Qualified current rows with at least ``min_shots`` shots."""
    pool = filter_min_shots(qualified_players(Tables(spark, folder).player_xgoals, floor), min_shots)
    return pool.select("player_id", "season", "league", "minutes", "xgoals", "goals", "shots")


def join_player_names(spark: SparkSession, folder: str) -> DataFrame:
    """Current player xG rows with the newest player name (null when unknown)."""
    t = Tables(spark, folder)
    joined = join_player_left(current_players(t.player_xgoals), t.players)
    return joined.select("player_id", "season", "league", "player_name", "minutes", "xgoals", "goals")


def lookup_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Player and team display names with fallbacks to the raw ids."""
    t = Tables(spark, folder)
    cur = current_players(t.player_xgoals).withColumn("team_ref", first_team_id("team_id"))
    return lookup_names(cur, t.players, t.teams).select("player_id", "season", "name", "team_ref", "team",
                                                         "team_name")


def roster_goals_added_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each roster player's total goals added by id, else by name, else 0.0."""
    t = Tables(spark, folder)
    roster = with_names(filter_roster_floor(current_players(t.player_xgoals)), t.players)
    found = roster_goals_added(roster, t.player_goals_added, t.players)
    return found.select("player_id", "season", "league", "name", "ga", "ga_known")


def pick_extreme(spark: SparkSession, folder: str) -> DataFrame:
    """Largest, smallest and largest-magnitude goals minus xG per scope."""
    pool = qualified_players(Tables(spark, folder).player_xgoals)
    scored = pool.withColumn("score", F.col("goals") - F.col("xgoals"))
    return pick_extremes(scored, "score", "player_id", SCOPE)


def pool_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pool size and the min, max and largest magnitude of goals minus xG."""
    pool = qualified_players(Tables(spark, folder).player_xgoals)
    return summarize_pool(pool.withColumn("m", F.col("goals") - F.col("xgoals")), "m", SCOPE)


def collect_roster_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's roster players nested as one list ordered by minutes."""
    pool = roster_pool(Tables(spark, folder).player_xgoals).withColumnRenamed("team", "credited")
    grouped = collect_groups(pool, ["league", "season", "credited"], ["player_id", "minutes"],
                             [("minutes", True), ("player_id", False)], out="players")
    return grouped.select("league", "season", F.col("credited").alias("team_id"),
                          F.size("players").alias("n"), "players")


def flag_most_xg(spark: SparkSession, folder: str) -> DataFrame:
    """Every qualified row, with the most-xG row of each scope flagged and annotated."""
    pool = qualified_players(Tables(spark, folder).player_xgoals).select(*SCOPE, "player_id",
                                                                         F.col("xgoals").alias("score"))
    return flag_highlight(pool, "score", "player_id", SCOPE, "max", annotation="most xG").select(
        *SCOPE, "player_id", "score", "highlight", "annotation")


def top_n_by_score(spark: SparkSession, folder: str, n: int | None = LEADERBOARD_N) -> DataFrame:
    """Top N qualified players per scope by raw xG plus xA."""
    pool = qualified_players(Tables(spark, folder).player_xgoals)
    scored = pool.withColumn("score", F.col("xgoals") + F.col("xassists")).filter(F.col("score").isNotNull())
    return top_n_rows(scored, F.col("score"), n).select(*SCOPE, "position", "player_id", "score")


def roster_cap(spark: SparkSession, folder: str, cap: int = ROSTER_CAP) -> DataFrame:
    """Each team's ``cap`` players with the most minutes."""
    capped = capped_rosters(Tables(spark, folder).player_xgoals, cap)
    return capped.select(*SCOPE, F.col("team").alias("team_id"), "slot", "player_id", "minutes")


def scan_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The player dimension with one row per id, the newest delivered row winning."""
    return latest_player_names(Tables(spark, folder).players)

