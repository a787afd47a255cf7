"""Findings: one headline per view and scope, and the two-sentence lede.

Story rows are few (one per view and scope), so the steps here work on
small tables; the views they read are computed over the whole inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import round_half_even
from touchline.operators.current import current_teams, latest_player_names
from touchline.operators.joins import team_abbreviations
from touchline.plans import players as P
from touchline.plans import teams as T
from touchline.tables import Tables

SCOPE = ["league", "season"]

# Dashboard order of the views that carry a finding.
VIEW_ORDER = [
    "league_picture", "team_xg_differential", "team_goals_added", "shot_quality", "playmaking_style",
    "player_finishing", "player_creation", "goals_added_leaderboard", "goalkeeper_performance", "team_rosters",
]
# Player views a lede may add as its second sentence, in order of preference.
LEDE_SECOND = ["player_finishing", "playmaking_style", "player_creation", "shot_quality",
               "goalkeeper_performance"]
ROSTER_HEADLINE = "Compare every team's roster by minutes, per-96 rates and goals added."


def _num(c: Column | str, places: int, signed: bool = False) -> Column:
    fmt = f"%{'+' if signed else ''}.{places}f"
    return F.format_string(fmt, round_half_even(c, places))


def dashboard_views(t: Tables) -> dict[str, DataFrame]:
    """Every dashboard view over all leagues and seasons, in dashboard order."""
    return {
        "league_picture": T.league_picture_view(t.team_xgoals, t.teams),
        "team_xg_differential": T.team_xg_differential_view(t.team_xgoals),
        "team_goals_added": T.team_goals_added_view(t.team_goals_added, t.teams),
        "shot_quality": P.shot_quality_view(t.player_xgoals),
        "playmaking_style": P.playmaking_style_view(t.player_goals_added),
        "player_finishing": P.player_finishing_view(t.player_xgoals),
        "player_creation": P.player_creation_view(t.player_xgoals),
        "goals_added_leaderboard": P.goals_added_leaderboard_view(t.player_goals_added),
        "goalkeeper_performance": P.goalkeeper_performance_view(t.goalkeeper_xgoals, t.players),
        "team_rosters": P.team_rosters_view(t.player_xgoals, t.player_goals_added, t.players),
    }


def _story(view: DataFrame, name: str, subject: str, value: str, headline: Column) -> DataFrame:
    return view.select(*SCOPE, F.lit(name).alias("view"), F.col(subject).alias("subject"),
                       F.col(value).cast("double").alias("value"), headline.alias("headline"))


def _player_story(view: DataFrame, name: str, value: str, x1: str | None = None, x2: str | None = None,
                  n: str | None = None) -> DataFrame:
    """A player view's story row with the fields its headline needs."""
    no_double, no_count = F.lit(None).cast("double"), F.lit(None).cast("bigint")
    return view.select(*SCOPE, F.lit(name).alias("view"), F.col("player_id").alias("subject"),
                       F.col(value).cast("double").alias("value"),
                       (F.col(x1) if x1 else no_double).alias("x1"), (F.col(x2) if x2 else no_double).alias("x2"),
                       (F.col(n) if n else no_count).alias("n"))


def _named(stories: DataFrame, players: DataFrame) -> DataFrame:
    """Player story rows with the newest name of their player, else the id.

    The dimension is reduced to one row per id once, alongside the views, and
    joined to the story rows of all player views together.  The reduction
    leaves the names partitioned by id, so the join moves only the few story
    rows (one per view and scope).
    """
    names = latest_player_names(players).select(F.col("player_id").alias("subject"), "player_name")
    joined = stories.join(names, "subject", "left")
    return joined.withColumn("name", F.coalesce(F.col("player_name"), F.col("subject"))).drop("player_name")


def story_rows_of(views: dict[str, DataFrame], players: DataFrame, teams: DataFrame) -> DataFrame:
    """Headlines of the story rows of ``views`` (as built by ``dashboard_views``):
    (league, season, view, subject, value, headline)."""
    told = {name: view.filter(F.col("highlight")) for name, view in views.items() if name != "team_rosters"}
    parts: list[DataFrame] = []

    parts.append(_story(told["league_picture"], "league_picture", "team_id", "rank_sum", F.format_string(
        "%s has the best balance of attack and defence: rank %d for xG created and %d for xG allowed.",
        F.col("abbr"), F.col("attack_rank"), F.col("defence_rank"))))

    diff = team_abbreviations(told["team_xg_differential"], teams)
    parts.append(_story(diff, "team_xg_differential", "team_id", "diff", F.format_string(
        "%s has the season's largest xG %s at %s.", F.col("abbr"), F.col("direction"),
        _num("diff", 2, signed=True))))

    parts.append(_story(told["team_goals_added"], "team_goals_added", "team_id", "net", F.format_string(
        "%s has the %s net goals added at %s.", F.col("abbr"),
        F.when(F.col("net") >= 0, "best").otherwise("weakest"), _num("net_r", 2, signed=True))))

    parts.append(_story(told["goalkeeper_performance"], "goalkeeper_performance", "player_id", "gsae",
                        F.format_string("%s saves the most goals above expected, at %s for the season.",
                                        F.col("name"), _num("gsae", 3, signed=True))))

    stories = (_player_story(told["shot_quality"], "shot_quality", "xg_per_shot")
               .unionByName(_player_story(told["playmaking_style"], "playmaking_style", "skew"))
               .unionByName(_player_story(told["player_finishing"], "player_finishing", "skill"))
               .unionByName(_player_story(told["player_creation"], "player_creation", "balance", "xg96", "xa96"))
               .unionByName(_player_story(told["goals_added_leaderboard"], "goals_added_leaderboard", "total",
                                          n="n_qualified")))
    named = _named(stories, players)
    view, name = F.col("view"), F.col("name")
    headline = (
        F.when(view == "shot_quality", F.format_string(
            "%s takes the best chances, at %s xG per shot.", name, _num("value", 3)))
        .when(view == "playmaking_style", F.format_string(
            "%s leans most towards passing, at %s goals added per 96 over dribbling.", name,
            _num("value", 4, signed=True)))
        .when(view == "player_finishing", F.format_string(
            "%s finishes best against expectation, at %s goals per 96 over xG.", name,
            _num("value", 4, signed=True)))
        .when(view == "player_creation", F.format_string(
            "%s creates best both ways, with %s xG and %s xA per 96.", name, _num("x1", 4), _num("x2", 4)))
        .when(view == "goals_added_leaderboard", F.format_string(
            "%s tops goals added with %s, of %d qualified players.", name, _num("value", 3), F.col("n"))))
    parts.append(named.select(*SCOPE, "view", "subject", "value", headline.alias("headline")))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def story_rows(t: Tables) -> DataFrame:
    """Headlines of every view's story row: (league, season, view, subject, value, headline)."""
    return story_rows_of(dashboard_views(t), t.players, t.teams)


def findings_of(views: dict[str, DataFrame], players: DataFrame, teams: DataFrame,
                scopes: DataFrame | None = None) -> DataFrame:
    """One headline per view for each scope with current team rows, in view order.

    ``scopes`` holds the (league, season) pairs with current team rows; by
    default they are read off the league picture, which holds every current
    team row.
    """
    if scopes is None:
        scopes = views["league_picture"].select(*SCOPE).distinct()
    rosters = scopes.select(*SCOPE, F.lit("team_rosters").alias("view"), F.lit(None).cast("string").alias("subject"),
                            F.lit(None).cast("double").alias("value"), F.lit(ROSTER_HEADLINE).alias("headline"))
    stories = story_rows_of(views, players, teams).join(scopes, SCOPE, "left_semi").unionByName(rosters)
    order = F.create_map(*[x for i, v in enumerate(VIEW_ORDER) for x in (F.lit(v), F.lit(i))])
    # At most one row per view in a scope, so this window sorts a handful of rows.
    pos = F.row_number().over(Window.partitionBy(*SCOPE).orderBy(order[F.col("view")]))
    return stories.select(*SCOPE, pos.alias("position"), "view", "subject", "value", "headline")


def findings_view(t: Tables) -> DataFrame:
    """One headline per view for each scope with current team rows, in view order."""
    scopes = current_teams(t.team_xgoals).select(*SCOPE).distinct()
    return findings_of(dashboard_views(t), t.players, t.teams, scopes)


def _sentence(c: Column) -> Column:
    return F.concat(F.regexp_replace(c, r"\.+$", ""), F.lit("."))


def story_lede_view(findings: DataFrame) -> DataFrame:
    """Lead headline (league picture, else the first view) joined to the first
    present player headline that is a different view.

    A scope holds at most one row per view, so its rows are gathered into one
    short list and both picks are made on that list in a single pass.
    """
    pref = F.create_map(*[x for i, v in enumerate(LEDE_SECOND) for x in (F.lit(v), F.lit(i))])
    lead_rank = F.when(F.col("view") == "league_picture", F.lit(0)).otherwise(F.col("position"))
    ranked = findings.select(*SCOPE, F.struct(lead_rank.alias("lead_rank"),
                                               F.coalesce(pref[F.col("view")], F.lit(len(LEDE_SECOND))).alias("pref"),
                                               "view", "headline").alias("f"))
    per_scope = ranked.groupBy(*SCOPE).agg(F.collect_list("f").alias("fs"))
    lead = F.array_min(F.transform("fs", lambda f: F.struct(f["lead_rank"], f["view"], f["headline"])))
    with_lead = per_scope.select(*SCOPE, "fs", lead.alias("lead"))
    seconds = F.filter("fs", lambda f: (f["pref"] < len(LEDE_SECOND)) & (f["view"] != F.col("lead.view")))
    second = F.array_min(F.transform(seconds, lambda f: F.struct(f["pref"], f["view"], f["headline"])))
    picked = with_lead.select(*SCOPE, "lead", second.alias("second"))
    lede = F.when(F.col("second").isNull(), _sentence(F.col("lead.headline"))).otherwise(
        F.concat(_sentence(F.col("lead.headline")), F.lit(" "), _sentence(F.col("second.headline"))))
    return picked.select(*SCOPE, F.col("lead.view").alias("lead_view"), F.col("second.view").alias("second_view"),
                         lede.alias("lede"))


# ---------------------------------------------------------------------------
# Queries over a folder of input tables


def format_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every view's story row turned into a one-sentence headline."""
    return story_rows(Tables(spark, folder))


def findings_report(spark: SparkSession, folder: str) -> DataFrame:
    """One headline per view for each league and season, in dashboard order."""
    return findings_view(Tables(spark, folder))


def story_lede(spark: SparkSession, folder: str) -> DataFrame:
    """A two-sentence lede per league and season."""
    return story_lede_view(findings_view(Tables(spark, folder)))
