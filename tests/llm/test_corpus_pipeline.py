"""Stages of the corpus job on small rows made up for the tests."""

import random
import string

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None, "a", 10), (2, "12 34", None, "a", 5), (3, None, None, "a", 0)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert [(r.doc_id, r.lang) for r in kept] == [(1, None)]


def _words(seed, n=60):
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))) for _ in range(n)]


def test_all_stages_keep_clean_documents_and_drop_copies(spark, tmp_path):
    text = {seed: _words(seed) for seed in (1, 3, 7)}
    near = [*text[1][:30], "changed", *text[1][31:]]
    rows = [(1, " ".join(text[1]), "en", "a"), (2, " ".join(near), "en", "b"), (3, " ".join(text[3]), None, None),
            (3, " ".join(text[3]), None, None), (None, " ".join(text[7]), "en", "a"), (4, None, "en", "a"), (5, "12 34", "en", "a"),
            (6, "", None, "b")]
    docs = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], DOCS)
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert {row.doc_id for row in pieces} == {1, 3, None}


def test_stages_take_an_empty_table(spark):
    none = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "").count() == 0
