"""From raw documents to training pieces: the stages of the corpus job, in order.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the
last return the columns of ``documents``.  ``run`` writes every stage's result
to the session's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from touchline.llm.line_dedup import drop_boilerplate
from touchline.llm.mixing import mixing_plan, mixing_sizes, with_times
from touchline.llm.ngram_join import near_duplicate_groups
from touchline.llm.piece_codec import encode_pieces
from touchline.llm.tables import saved, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their language: those without text or without any letter go.

    Where no document has a language to learn from, all keep their own.
    """
    judged = identify_languages(docs.select(*COLUMNS), fit_language_model(docs)).where(F.col("text").rlike(r"\p{L}"))
    known = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred")).otherwise(F.col("lang"))
    return judged.withColumn("lang", known).select(*COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their source's boilerplate lines; those with nothing else go."""
    cleaned = drop_boilerplate(docs).where(F.trim("text") != "")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of its source takes it."""
    sources = F.array("source")
    plan = mixing_plan(saved(mixing_sizes(docs, sources), "mixing-sizes"))
    taken = with_times(mixing_sizes(docs, sources, keep=tuple(COLUMNS)), plan)
    return taken.where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select(*COLUMNS)


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training rows: every document as vocabulary pieces."""
    return encode_pieces(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", remove_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
