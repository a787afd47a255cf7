"""The n-gram join against all pairs compared one by one, on texts made up for the test."""

import tracemalloc
import numpy as np
import pyarrow as pa
import random
import re

from touchline.llm.components import connected_components
from touchline.llm import ngram_join
from touchline.llm.ngram_join import near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(i, len(sets[i]), find(i)) for i in ids}


def made_up_texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for family in range(24):
        base = rng.choices(vocabulary, k=rng.choice([4, 5, 9, 30, 80, 200]))
        if family % 3 == 0:
            base += passage
        for _ in range(rng.choice([1, 2, 5, 30])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += ["", None, "  \n ", "One", "one", "É a b c d e", "é a b c d e", texts[0].upper(), texts[5] * 40]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 20)
    monkeypatch.setattr(ngram_join, "COMMON_AT_ONCE", 500)
    for seed in (1, 2):
        rows = made_up_texts(seed)
        docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
        got = near_duplicate_groups(docs)
        assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "other words"), (None, "alone"),
                                  (3, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == [(3, 0, 3), (7, 1, 7), (7, 2, 7), (None, 1, None), (None, 2, 7)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_repeats(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (50, 50), (None, 3)]
    links = spark.createDataFrame(chain, "a long, b long")
    roots = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    assert roots == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_comparing_many_near_copies_takes_little_memory():
    """Texts made up for the test: 600 near copies with 300 shingles each."""
    copies, size = 600, 300
    tokens = np.tile(np.arange(size), (copies, 1))
    tokens[:, 0] = 1_000_000 + np.arange(copies)
    table = pa.table({"node": pa.array(range(copies), pa.int64()), "n_shingles": pa.array([size] * copies, pa.int64()),
                      "tokens": pa.array(tokens.tolist(), pa.list_(pa.int64())), "side": pa.array([0] * copies, pa.int32())})
    tracemalloc.start()
    links = ngram_join._compared(75)(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(links.column("a").to_pylist()) | set(links.column("b").to_pylist()) == set(range(copies))
    assert peak < 60_000_000


def test_links_of_near_copies_do_not_repeat_with_every_step(monkeypatch):
    """Texts made up for the test: two families of near copies, counted a few texts at a time."""
    monkeypatch.setattr(ngram_join, "COMMON_AT_ONCE", 5_000)
    copies, size = 200, 50
    tokens = np.arange(size) + 1_000 * (np.arange(copies) % 2)[:, None]
    tokens[:, 0] = 1_000_000 + np.arange(copies)
    table = pa.table({"node": pa.array(range(copies), pa.int64()), "n_shingles": pa.array([size] * copies, pa.int64()),
                      "tokens": pa.array(tokens.tolist(), pa.list_(pa.int64())), "side": pa.array([0] * copies, pa.int32())})
    links = ngram_join._compared(75)(table)
    assert len(links) <= 2 * copies
    root = list(range(copies))
    for _ in range(copies):
        for a, b in zip(links.column("a").to_pylist(), links.column("b").to_pylist()):
            root[a] = root[b] = min(root[a], root[b])
    assert root == [i % 2 for i in range(copies)]
