"""Fill-in-middle texts and the boundary sets behind them, against plain lists of tokens."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm.fill_middle import (SPAN, ArrayContainer, BitmapContainer, BoundarySet, RunContainer, fill_in_middle,
                                       rearranged, restored_text, token_boundaries)

TEXTS = [None, "", " ", "a", "one two  three", "日本 and é\n\n1234", "has <P> inside", "<", "x<S", "word, " * 30_000,
         "7" * 200_000, "\x00end"]


@pytest.mark.parametrize("share, kind", [(0.01, ArrayContainer), (0.5, BitmapContainer), (1.0, RunContainer)])
def test_every_kind_of_container_selects_all_members(share, kind):
    mask = np.random.default_rng(1).random(2 * SPAN + 777) < share
    mask[SPAN - 40:SPAN + 40] = True
    found = BoundarySet(mask)
    assert isinstance(found.containers[1], kind)
    positions = np.flatnonzero(mask)
    assert len(found) == len(positions)
    ranks = random.Random(2).sample(range(len(positions)), 500) + [0, len(positions) - 1]
    assert [found.select(r) for r in ranks] == positions[ranks].tolist()


@pytest.mark.parametrize("text", [t for t in TEXTS if t is not None])
def test_boundaries_are_those_of_the_token_list(text):
    found = token_boundaries(text)
    ends = [0] + [m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)]
    assert len(found) == len(ends)
    for rank in {0, len(ends) // 3, len(ends) // 2, len(ends) - 1}:
        assert found.select(rank) == ends[rank]


def test_cuts_follow_the_draws():
    text = "ab cd ef"  # tokens: ab, space, cd, space, ef
    assert rearranged(text, [3, 1, 0, 50]) == (5, "psm", 2, 3, "<P>ab<S> ef<M> cd")
    assert rearranged(text, [3, 1, 0, 19]) == (5, "spm", 2, 3, "<S> ef<P>ab<M> cd")
    assert rearranged(text, [6, 5, 0, 50]) == (5, "psm", 0, 8, "<P><S><M>ab cd ef")
    assert rearranged(text, [3, 1, 90, 50]) == (5, "plain", None, None, text)


def test_every_text_is_restored(spark):
    rows = [(i, t) for i in range(12) for t in TEXTS] + [(None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("clash"))
    made = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted((r.doc_id or -1, r.restored) for r in made) == sorted((i or -1, t or "") for i, t in rows)
    assert {r.form for r in made} == {"psm", "spm", "plain"}
    assert all(r.form == "plain" for r in made if not r.restored or "<P>" in r.restored)
    assert len({r.output for r in made if r.doc_id is None}) == 1
    assert fill_in_middle(docs.limit(0)).count() == 0
