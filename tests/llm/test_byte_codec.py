"""Byte-level tokens against the tiktoken library, which reads the same rank file in its own way."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from touchline.llm.byte_codec import RANKS_FILE, ByteCodec, build_tokenizer, decode_tokens, encode_tokens, load_ranks

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TEXTS = ["", " ", "Hello  world's end", "日本語のテキスト 🎉🎉 é́", "\x00\x85　 x", "<|endoftext|>", "a" * 3000,
         "   \n\n\t  indented  ", "we'll they'RE", "word " * 60_000]


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@pytest.fixture(scope="module")
def other(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_other_library(ranks, other):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "a", "an", "na", "the", "'s", "1", "日", "é", "-", "--", "🎉", "ا", "THE", "\t"]
    texts = TEXTS + ["".join(rng.choices(parts[:k], k=rng.randint(1, 40))) for k in (2, 6, 17) for _ in range(3000)]
    texts += [sign * n for sign in " -=\n0a" for n in range(1, 120)]
    codec = ByteCodec(build_tokenizer(ranks).to_str())
    ids, counts = codec.encode(texts)
    end = 0
    for text, count in zip(texts, counts):
        end += count
        assert ids[end - count:end].tolist() == other.encode_ordinary(text), text[:80]


def test_texts_come_back_with_offsets_in_characters(spark, other):
    rows = [*enumerate(TEXTS), (None, None), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    made = encode_tokens(docs).collect()
    assert sorted((r.doc_id or -1, r.decoded or "") for r in made) == sorted((i or -1, t or "") for i, t in rows)
    for row in made:
        if row.doc_id is None:
            assert row.ids is None and row.n_tokens is None and row.decoded is None
            continue
        assert len(row.ids) == len(row.starts) == len(row.ends) == row.n_tokens
        whole = row.decoded
        for number, start, end in zip(row.ids[:200], row.starts, row.ends):
            piece = other.decode_single_token_bytes(number)
            assert piece in whole[start:end].encode() and len(whole[start:end].encode()) < len(piece) + 6
        assert not row.ids or (row.starts[0], row.ends[-1]) == (0, len(whole))
    assert encode_tokens(docs.limit(0)).count() == 0


def test_a_split_character_is_joined_again(spark, other):
    ids = other.encode_ordinary("🦩")
    assert len(ids) > 1
    df = spark.createDataFrame([(0, ids), (1, ids[:1]), (2, []), (3, None)], "id int, ids array<int>")
    got = {r.id: r.decoded for r in decode_tokens(df).collect()}
    assert bytes(got[0]).decode() == "🦩" and bytes(got[0]).startswith(bytes(got[1])) and len(got[1]) < 4
    assert bytes(got[2]) == b"" and got[3] is None
