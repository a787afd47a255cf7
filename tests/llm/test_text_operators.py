"""Text operators on small rows made up for the tests, odd ones included."""

import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from touchline.llm.fingerprints import edited_likeness, fingerprint, likeness
from touchline.llm.language_id import fit_language_model, identify_languages
from touchline.llm.license_scan import PASSAGES, STATEMENTS, Template, may_match, scan_licenses
from touchline.llm.line_dedup import drop_boilerplate
from touchline.llm.mixing import mixing_plan, mixing_sizes, pattern_flow, source_targets, with_times
from touchline.llm.piece_codec import PieceTransducer, encode_pieces, load_pieces
from touchline.llm.sharding import ring_shards
from touchline.llm.shingles import shingle_hashes
from touchline.llm.url_filter import judge_urls
from touchline.llm.url_labels import ORDINARY, UNWANTED

DOCS = "doc_id long, text string, source string"
ODD = [(1, None, None), (2, "", "a"), (3, " \n\t", "a"), (None, "no id here", "b"), (4, "twice", "b"), (4, "twice", "b"),
       (5, "é ▁ 日本 🎉 \x00 end ", None), (6, "word " * 3000, "a")]


def odd_docs(spark):
    return spark.createDataFrame(ODD, DOCS).withColumn("lines", F.lit("clash")).withColumn("size", F.lit("clash"))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    syllables = {"xx": ["ba", "do", "ki", "la"], "yy": ["schn", "ert", "ung", "ieß"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(df.where("doc_id < 80"))
    judged = identify_languages(df.where("doc_id >= 80"), model).collect()
    assert sum(r.lang_pred == r.lang for r in judged) >= 38 and all(0 <= r.score <= 1 for r in judged)
    odd = identify_languages(odd_docs(spark), model).collect()
    assert len(odd) == len(ODD)
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in odd)
    none = fit_language_model(df.limit(0))
    assert {r.lang_pred for r in identify_languages(df.limit(3), none).collect()} == {"und"}


def test_shards_differ_by_one_row_and_few_rows_move(spark):
    rows = spark.range(1000).withColumn("shard", F.lit("clash"))
    key = lambda n, **more: {r.id: (r.shard, r.slot) for r in ring_shards(rows, F.col("id"), [F.col("id")], n, **more).collect()}
    seven = key(7)
    for shard in range(7):
        slots = sorted(slot for s, slot in seven.values() if s == shard)
        assert slots == list(range(len(slots))) and len(slots) in (142, 143)
    loose, grown = key(7, slack=0.3), key(8, slack=0.3)
    assert sum(loose[i][0] != grown[i][0] for i in loose) < 500
    assert ring_shards(rows.limit(0), F.col("id"), [F.col("id")]).count() == 0
    docs = odd_docs(spark)
    assert ring_shards(docs, F.col("doc_id"), [F.col("text")], 3).count() == len(ODD)


def test_longest_url_rule_wins_and_the_rest_is_learned(spark):
    urls = ["http://A.example.NET/en/1", "http://example.net/de/1", "x://example.com/de/?q", "https://sub.org/fr/a#b",
            "http://notexample.com/fr/", "http://a.net", None, "no scheme", "", "http://example.com/fr/9"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: r for r in judge_urls(df).collect()}
    assert [got[i].rule for i in range(10)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/"] + [None] * 6
    assert [got[i].verdict for i in range(4)] == ["allow", "block", "block", "allow"]
    assert got[0].host == "a.example.net" and got[3].path == "/fr/a" and (got[7].host, got[7].path) == ("", "")
    assert all(r.verdict in ("allow", "block") for r in got.values())
    assert judge_urls(df.limit(0)).count() == 0


def test_unwanted_hosts_are_told_from_ordinary_ones_everywhere(spark):
    # Made-up hosts, none of them among the labelled ones.
    hosts = {"www.casino-palace": "block", "poker-bets": "block", "m.discount-pills": "block", "adult-movies": "block",
             "spam-central": "block", "blog.oakfield": "allow", "www.history-museum": "allow", "m.riverside-school": "allow",
             "tholmeth": "allow", "garden-recipes": "allow"}
    rows = [(f"http://{host}.example.{end}/{folder}/77.html", verdict) for host, verdict in hosts.items()
            for end in ("com", "net", "org") for folder in ("en", "de", "fr", "es")]
    assert not {re.sub(r"^(www|m|blog)\.", "", host) for host in hosts} & {*UNWANTED, *ORDINARY}
    judged = judge_urls(spark.createDataFrame(rows, "url string, expected string"), rules=())
    assert [r.url for r in judged.where("verdict != expected").collect()] == []


def test_fingerprints_estimate_jaccard():
    rng = random.Random(2)
    for _ in range(20):
        words = [str(rng.random()) for _ in range(rng.choice([6, 40, 900]))]
        other = words[:len(words) // 2] + [str(rng.random()) for _ in range(len(words) // 2)]
        a, b = (" ".join(w).encode() for w in (words, other))
        x, y = set(shingle_hashes(a).tolist()), set(shingle_hashes(b).tolist())
        assert abs(likeness(fingerprint(a), fingerprint(b)) - len(x & y) / len(x | y)) < 0.16
    assert fingerprint(None) == fingerprint(b" ") == "" and likeness("", "") == 1 and likeness("", fingerprint(b"a")) == 0


def test_edited_texts_take_the_next_document(spark, monkeypatch):
    monkeypatch.setattr("touchline.llm.fingerprints.BUCKET_CHARS", 40)
    rows = [(i, f"text number {i} " * (i % 4)) for i in range(0, 60, 3)]
    got = edited_likeness(spark.createDataFrame(rows, "doc_id long, text string")).withColumn("t", F.lit(1)).collect()
    order = sorted(rows, reverse=True)
    expected = {}
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        expected[i] = __import__("hashlib").sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
    assert {r.doc_id: r.edited_sha256 for r in got} == expected
    assert edited_likeness(odd_docs(spark)).count() == len(ODD)
    assert edited_likeness(odd_docs(spark).limit(0)).count() == 0


def test_license_phrases_and_statements(spark):
    filler = "lorem ipsum " * 40
    texts = [filler + "Released under the MIT\nLicense. " + filler, "the license of mit", "GNU General Public License " * 3,
             "general gnu public license", None, "", "cc by", "accc by"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("places", F.lit("clash"))
    got = {r.doc_id: r.licenses for r in scan_licenses(df).collect()}
    assert [(p.label, p.word) for p in got[0].places] == [("mit", 83)] and "mit-notice" in got[0].labels
    assert [[p.word for p in got[i].places] for i in range(1, 8)] == [[], [0, 4, 8], [], [], [], [0], []]
    assert got[4].n_words == got[5].n_words == 0 and scan_licenses(df.limit(0)).count() == 0


def test_license_texts_are_known_without_their_headings(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal in the Software"""
    boost = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license (the "Software") to use"""
    bsd = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer."""
    texts = {"All rights reserved.": ["rights-reserved"], "rights of all, reserved": [], mit: ["mit-text"], boost: [],
             "word " * 95 + bsd: ["bsd-text"]}
    df = spark.createDataFrame(list(texts.items()), "text string, expected array<string>")
    assert all(r.licenses.labels == r.expected for r in scan_licenses(df).collect())


def test_license_labels_equal_brute_force(spark):
    templates = tuple(t for t in STATEMENTS + PASSAGES if not t.phrase)
    half, rng, texts = max(len(t.words) for t in templates), random.Random(9), []
    for _ in range(150):  # made-up texts: clauses with words left out, in any order, between other words
        words = [f"w{rng.randrange(50)}" for _ in range(rng.randrange(120))]
        for t in rng.sample(templates, 2):
            part = rng.sample(t.words, round(len(t.words) * rng.choice([0.7, 0.85, 0.95, 1])))
            at = rng.randrange(len(words) + 1)
            words[at:at] = part
        texts.append(words)
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: r.licenses.labels for r in scan_licenses(df, phrases=(), statements=templates).collect()}
    for i, words in enumerate(texts):
        blocks = [set(words[n:n + 2 * half]) for n in range(0, len(words), half)]
        assert got[i] == sorted(t.label for t in templates if any(len(b & set(t.words)) >= t.needed for b in blocks))


def test_blocks_with_too_few_words_after_the_first_common_one_are_left_out(spark):
    template, rank = Template("x", "c d e f", part=0.75), {w: i for i, w in enumerate("abcdefg")}
    blocks = [("all", "cdef"), ("enough", "adef"), ("late", "abdf"), ("no prefix", "abef"), ("short", "cd"), ("none", "")]
    df = spark.createDataFrame([(name, [rank[w] for w in words]) for name, words in blocks], "name string, ranks array<int>")
    assert [r.name for r in df.where(may_match(F.col("ranks"), template, rank)).collect()] == ["all", "enough"]


def test_boilerplate_goes_only_where_it_is_common(spark):
    rows = [(i, f"own {i}\nmenu\nshared\n", "a") for i in range(20)] + [(i, f"own {i}\nother {i}", "b") for i in range(20, 60)]
    rows += [(90, "menu\nown", "b"), (91, None, "a"), (92, "menu", None)] + [(100 + i, "mirrored page", "b") for i in range(30)]
    got = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[3].text == "own 3\n" and got[3].lines_dropped == 2
    assert got[90].text == "menu\nown" and got[91].text is None and got[92].text == "menu" and got[101].text == "mirrored page"
    assert drop_boilerplate(odd_docs(spark)).count() == len(ODD)
    assert drop_boilerplate(odd_docs(spark).limit(0)).count() == 0


def test_pieces_round_trip_and_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), PieceTransducer(load_pieces(path))
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choices("abcdeinorst  \nAB.,éß日🎉", k=rng.randrange(60)))
        assert memoryview(own.encode(text)).cast("i").tolist() == library.encode(text)
    rows = encode_pieces(odd_docs(spark)).collect()
    assert sorted((str(r.decoded) for r in rows)) == sorted(str(t) for _, t, _ in ODD)
    assert encode_pieces(odd_docs(spark).limit(0)).count() == 0


def _targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    return {r.source: r.target for r in source_targets(rows).collect()}


def test_targets_are_capped_and_reshared(spark):
    assert _targets(spark, {"a": 100, "b": 100, None: 100}) == {"a": 200.0, "b": 250 / 3, None: 500 / 3}
    assert _targets(spark, {}) == {}
    rng = random.Random(8)
    sizes = {name: int(rng.paretovariate(0.7)) for name in [None, "", "é", "日本", "🎉", "Z", *map(str, range(300))]}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    wanted, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while full := [s for s in open_ if left * weight[s] / sum(map(weight.get, open_)) > 2 * sizes[s]]:
        wanted |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= set(full)
    wanted |= {s: left * weight[s] / sum(map(weight.get, open_)) for s in open_}
    assert _targets(spark, sizes) == pytest.approx(wanted)


def test_flow_repeats_only_when_fresh_words_are_used_up():
    given = pattern_flow({("a",): 10, ("b",): 10, ("a", "b"): 10}, {"a": 15, "b": 15})
    assert given == {("a",): 10, ("b",): 10, ("a", "b"): 10}
    assert pattern_flow({("a",): 10}, {"a": 15}) == {("a",): 15}


def test_flow_is_as_cheap_as_the_best_of_all_choices():
    rng = random.Random(6)
    for _ in range(60):
        patterns = {p: rng.randrange(1, 4) for p in [("a",), ("b",), ("a", "b"), ("b", "c")]}
        quotas = {s: rng.randrange(6) for s in "abc"}
        given = pattern_flow(patterns, quotas)
        best = None
        for words in itertools.product(*[range(2 * size + 1) for size in patterns.values()]):
            a, b, ab, bc = words
            met = max(min(quotas["a"], a + x) + min(quotas["b"], b + ab - x + y) + min(quotas["c"], bc - y)
                      for x in range(ab + 1) for y in range(bc + 1))
            if met == sum(words):  # every word counts towards a quota
                rank = (-met, sum(max(0, w - size) for w, size in zip(words, patterns.values())))
                best = min(best or rank, rank)
        assert best == (-sum(given.values()), sum(max(0, given[p] - size) for p, size in patterns.items()))


def test_overlapping_sources_meet_their_targets_together(spark):
    rng = random.Random(5)
    sets = [["a"], ["b"], ["a", "b"], ["b", "c"], ["d"], ["d", None], [None], []]
    rows = [(i, "w " * rng.randrange(1, 9), rng.choice(sets)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>")
    sized = mixing_sizes(docs, F.col("sources"), keep=("doc_id",)).cache()
    got = with_times(sized, mixing_plan(sized)).collect()
    assert len(got) == 2000 and all(r.times == 0 for r in got if not r.sources) and max(r.times for r in got) <= 2
    for group in ({"a", "b", "c"}, {"d", None}):
        own = [r for r in got if r.sources and set(r.sources) <= group]
        targets = {s: t for r in own for s, t in zip(r.sources, r.targets)}
        size = sum(r["size"] for r in own)
        assert abs(sum(r["size"] * r.times for r in own) - min(2 * size, sum(targets.values()))) <= 10


def test_a_source_for_every_host(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"),
                                      F.concat(F.lit("host"), "id").alias("source"))
    sized = mixing_sizes(docs, F.array("source"), keep=("doc_id",))
    off = F.abs(F.col("size") * F.col("times") - F.col("targets")[0])
    rows, furthest = with_times(sized, mixing_plan(sized)).agg(F.count("*"), F.max(off)).first()
    assert rows == 60_000 and furthest < 1.5  # targets of 4, 5/3 and 10/3 words, in documents of two


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice("abc")) for i in range(600)]
    sized = mixing_sizes(spark.createDataFrame(rows, DOCS), F.array("source"), keep=("doc_id",)).cache()
    got = with_times(sized, mixing_plan(sized)).collect()
    for name in "abc":
        own = [r for r in got if r.sources == [name]]
        assert abs(sum(r["size"] * r.times for r in own) - own[0].targets[0]) <= 5 and max(r.times for r in own) <= 2
    odd = mixing_sizes(odd_docs(spark), F.array("source"), keep=("doc_id",))
    assert with_times(odd, mixing_plan(odd)).count() == len(ODD)
    assert with_times(odd.limit(0), mixing_plan(odd.limit(0))).count() == 0
