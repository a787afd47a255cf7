"""URL filtering: listed rules first, a logistic regression for every other URL.

The regression reads hashed character n-grams of host and path and is trained
on a small table of labelled URLs.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.url_labels import labelled_urls

GRAMS = (3, 4)
FEATURES = 1 << 14
TRAINING_ROWS = 4_000  # of the labelled table


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, where paths begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"),
         Rule("org", "/fr/", "allow"))


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(host: str, path: str) -> Column:
    """Character n-grams of host and path, each marked with where it is from; numbers count as one sign."""
    def of(column: Column, mark: str) -> Column:
        text = F.concat(F.lit("^"), F.regexp_replace(column, "[0-9]+", "0"), F.lit("$"))
        return F.flatten(F.array(*[F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
            lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(n)))) for n in GRAMS]))
    return F.concat(of(F.col(host), "h"), of(F.col(path), "p"))


def _hashed(df: DataFrame) -> DataFrame:
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    return hashing.transform(df.withColumn("_grams", _grams("host", "path")))


def fit_url_model(labelled: DataFrame):
    """Fit on rows (host, path, verdict), at most ``TRAINING_ROWS`` chosen by hash; None without rows."""
    rows = (labelled.orderBy(F.xxhash64("host", "path"), "host", "path").limit(TRAINING_ROWS)
            .withColumn("_label", (F.col("verdict") == "block").cast("double")))
    rows = _hashed(rows).select("_features", "_label").cache()
    try:
        if rows.isEmpty():
            return None
        return LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=30, regParam=0.01,
                                  probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_class").fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
               url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` (0 to 1) and ``verdict`` (allow or block) to every row.

    A fitting rule decides; every other URL is blocked if the regression gives
    at least one half.  ``labelled`` holds rows (url, verdict) to learn from; without it,
    the regression learns from ``labelled_urls``.  A null URL or one
    without ``://`` has an empty host and path and is judged by the regression
    like any other.  Without any labelled row, all other URLs are allowed.
    Existing columns of the added names are replaced.
    """
    added = ("host", "path", "rule", "block_score", "verdict")
    names = [F.col(f"_row.`{c}`") for c in pages.columns if c not in added]
    rows = (pages.select(F.struct("*").alias("_row"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
            .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)))
    if labelled is None:
        labelled = labelled_urls(pages.sparkSession)
    examples = labelled.select(url_host("url").alias("host"), url_path("url").alias("path"), "verdict")
    model = fit_url_model(examples.distinct())
    if model is None:
        scored = rows.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(_hashed(rows)).withColumn("block_score", vector_to_array("_probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(*names, "host", "path", "_rule.rule", "block_score",
                         F.coalesce("_rule.verdict", learned).alias("verdict"))
