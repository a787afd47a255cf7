"""Links between the players of two providers, who share nothing but names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import strip_text
from touchline.operators.ranking import top_n
from touchline.tables import Tables

# Characters of a name that spelling keys look at; longer beginnings give rarer keys, but more of them.
KEY_LENGTH = 20

def name_key(name: Column | str) -> Column:
    """A name without case and surplus white space; null for a blank one.  Accents count."""
    key = F.lower(F.regexp_replace(strip_text(name), r"\s+", " "))
    return F.when(key != "", key)


def player_bridge_view(box_scores: DataFrame, players: DataFrame, player_xgoals: DataFrame) -> DataFrame:
    """Every historical season and name with the one player id it can mean.

    Candidates are the players with totals in that season who ever had the name.
    ``player_id`` is null when there is none or more than one of them.
    """
    named = players.select("player_id", name_key("player_name").alias("key")).where("key is not null").distinct()
    seasons = player_xgoals.select("player_id", "season").distinct()
    candidates = (named.join(seasons, "player_id").groupBy("season", "key")
                  .agg(F.count("*").alias("n_candidates"), F.min("player_id").alias("player_id")))
    asked = box_scores.select("season", "player").distinct().withColumn("key", name_key("player"))
    return asked.join(candidates, ["season", "key"], "left").select(
        "season", "player", F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.when(F.col("n_candidates") == 1, F.col("player_id")).alias("player_id"))


def spelling_keys(name: Column, edits: int) -> Column:
    """What is left of a name's beginning after leaving out up to ``edits`` characters, as distinct hashes.

    Two names within ``edits`` insertions, deletions and substitutions share a
    key: leaving out the edited characters on both sides leaves the same text,
    and where one beginning lost fewer, its last characters make up for it.
    So comparing names that share a key misses none.  Only the number of keys
    depends on the length of the beginning.
    """
    shorter = F.array(F.substring(name, 1, KEY_LENGTH))
    keys = shorter
    for _ in range(edits):
        shorter = F.array_distinct(F.flatten(F.transform(shorter, lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))))
        keys = F.concat(keys, shorter)
    return F.array_distinct(F.transform(keys, lambda text: F.xxhash64(text)))


def similar_names(searched: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """All pairs (name, other, distance) within ``edits`` of two tables of distinct names in column ``name``."""
    left = searched.select("name", F.explode(spelling_keys(F.col("name"), edits)).alias("key"))
    right = known.select(F.col("name").alias("other"), F.explode(spelling_keys(F.col("name"), edits)).alias("key"))
    # A name has up to 211 keys, which Spark's size estimate doesn't know: unasked, it would broadcast them all.
    pairs = left.join(right.hint("merge"), "key").select("name", "other").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "other", edits)).where("distance >= 0")


def player_name_search_view(names: DataFrame, players: DataFrame, edits: int = 2, hits: int = 5) -> DataFrame:
    """For every name in column ``player``, the ``hits`` players spelled most alike, at most ``edits`` edits away.

    A player with several delivered names counts with the nearest.  Of the players
    who share a name, only the ``hits`` smallest ids can be among the nearest, so
    a very common name brings no more than those.
    """
    searched = names.select(name_key("player").alias("name")).where("name IS NOT NULL").distinct()
    named = players.select(name_key("player_name").alias("name"), "player_id").where("name IS NOT NULL").distinct()
    first = top_n(named, [F.asc("player_id")], hits, ["name"]).select(F.col("name").alias("other"), "player_id")
    found = similar_names(searched, named.select("name").distinct(), edits).join(first, "other")
    nearest = found.groupBy("name", "player_id").agg(F.min("distance").alias("distance"))
    return top_n(nearest, [F.asc("distance"), F.asc("player_id")], hits, ["name"], "rank").select(
        "name", "rank", "player_id", "distance")


def player_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """The stats-service player behind every historical box-score name."""
    t = Tables(spark, folder)
    return player_bridge_view(t.field_player_seasons, t.players, t.player_xgoals)


def player_name_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five stats-service players spelled most like each historical box-score name."""
    t = Tables(spark, folder)
    names = t.field_player_seasons.select("player").union(t.goalkeeper_seasons.select("player"))
    return player_name_search_view(names, t.players)
