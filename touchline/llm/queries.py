"""Each operator over its whole table: functions of (spark, folder) that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.byte_codec import encode_tokens
from touchline.llm.fill_middle import fill_in_middle, restored_text
from touchline.llm.fingerprints import edited_likeness
from touchline.llm.language_id import fit_language_model, identify_languages
from touchline.llm.license_scan import scan_licenses
from touchline.llm.line_dedup import drop_boilerplate
from touchline.llm.mixing import mixing_plan, mixing_sizes, with_times
from touchline.llm.ngram_join import near_duplicate_groups
from touchline.llm.piece_codec import encode_pieces
from touchline.llm.sharding import ring_shards
from touchline.llm.tables import saved, table
from touchline.llm.url_filter import judge_urls
from touchline.llm.vector_dedup import near_duplicate_vectors
from touchline.llm.whitening import whiten_vectors


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                    F.crc32(text).alias("text_crc32"))
    return ring_shards(docs, F.col("doc_id"), [F.col("doc_id"), F.col("text_crc32"), F.col("size")]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, with the likeness to a half-rewritten copy and to the next document."""
    return edited_likeness(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of every document: where known phrases stand, and all labels found."""
    scanned = scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    words = F.transform("licenses.places", lambda p: p["word"])
    labels = F.array_sort(F.array_distinct(F.transform("licenses.places", lambda p: p["label"])))
    return scanned.select("doc_id", "licenses.n_words", F.size("licenses.places").cast("long").alias("n_base"),
                          F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
                          F.array_join(labels, ",").alias("base_labels"),
                          F.array_join("licenses.labels", ",").alias("labels"), "licenses.score")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that are boilerplate on their source."""
    return drop_boilerplate(table(spark, folder, "documents").select("doc_id", "source", "text"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, and decoded again."""
    return encode_pieces(table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings, within each label."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    sized = saved(mixing_sizes(table(spark, folder, "documents"), F.array("source"), keep=("doc_id",)), "mixing-sizes")
    return with_times(sized, mixing_plan(sized)).select(
        "doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"),
        (F.col("size") * F.col("times")).alias("taken"))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-middle text, with digests of it and of the text restored from it."""
    output, form = F.col("output"), F.col("form")
    return fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored_text(output, form), 256).alias("restored_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every embedding; a deviation beyond a long is null."""
    return whiten_vectors(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as byte-level tokens, with digests of the ids and of the text decoded from them."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return encode_tokens(docs).select("doc_id", "n_tokens", F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                                      F.sha2("decoded", 256).alias("decoded_sha256"))
