"""Byte-level BPE encoding and decoding with the tokenizers library.

The vocabulary is a rank file: byte strings in the order in which they are
merged.  The library works on characters, so every byte is written as a
printable character of its own, and decoding reverses that table.  A character
of several bytes may be split over tokens; bytes are therefore joined before
they are read as UTF-8, and both tokens' offsets cover the whole character.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import text_slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# A single space between two other characters always begins a word, so what stands between such places is
# encoded by itself: mostly a word with its space.
_CHUNKS = re.compile(r" ?\S++(?= \S)|[\s\S]+?(?:(?<=\S)(?= \S)|\Z)")
MEMO_CHARS = 4_000_000  # remembered with their ids by a Python worker


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def load_ranks(path: str) -> dict[bytes, int]:
    """Byte string -> rank, which is also its token id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """All pairs of tokens that form a token, by its rank.

    Several pairs can form the same token.  Where two of them overlap in a text,
    the left one is merged first: if a text of ``a b a'`` has ``a b`` = ``b a'``,
    the pair that begins with ``a`` comes first.
    """
    pairs = []
    for token in sorted(ranks, key=ranks.get):
        cuts = [i for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        overlapping = lambda i: token[i:] == token[:-i]
        pairs += [(token[:i], token[i:]) for i in sorted(cuts, key=lambda i: (not overlapping(i), i))]
    return pairs


def build_tokenizer(ranks: dict[bytes, int]):
    """A tokenizer without special tokens that gives the ranks' own ids.

    It encodes contractions, words, numbers and signs, each with a space before
    it, and other white space separately: the library's byte-level pattern.
    """
    from tokenizers import Tokenizer, models, pre_tokenizers
    shown = byte_characters()
    written = {token: "".join(shown[b] for b in token) for token in ranks}
    model = models.BPE({written[token]: rank for token, rank in ranks.items()},
                       [(written[a], written[b]) for a, b in merge_pairs(ranks)],
                       ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class ByteCodec:
    """Encodes texts to token ids and decodes ids to bytes; made from a tokenizer's serialised form."""

    def __init__(self, serialised: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(serialised)
        meant = {character: byte for byte, character in enumerate(byte_characters())}
        vocabulary = self.tokenizer.get_vocab()
        tokens = [b""] * (1 + max(vocabulary.values()))
        for token, number in vocabulary.items():
            tokens[number] = bytes(meant[c] for c in token)
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.written = np.frombuffer(b"".join(tokens), np.uint8)
        self.known: dict[str, bytes] = {}  # chunk of text -> its token ids
        self.remembered = 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and the number of each text's."""
        if self.remembered > MEMO_CHARS:
            self.known.clear()
            self.remembered = 0
        chunks = [_CHUNKS.findall(text) for text in texts]
        new = list({chunk for own in chunks for chunk in own} - self.known.keys())
        for chunk, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[chunk] = np.array(found.ids, np.int32).tobytes()
        self.remembered += sum(map(len, new))
        encoded = [b"".join(map(self.known.__getitem__, own)) for own in chunks]
        return np.frombuffer(b"".join(encoded), np.int32), np.array([len(e) // 4 for e in encoded], np.int64)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes behind token ids."""
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        return self.written[np.repeat(self.starts[ids] - before, lengths) + np.arange(lengths.sum())]

    def offsets(self, ids: np.ndarray, written: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character and end of each token, counted in characters from the start of ``written``."""
        character = np.cumsum((written & 0xC0) != 0x80) - 1  # of every byte
        ends = np.cumsum(self.lengths[ids])
        return character[ends - self.lengths[ids]], character[ends - 1] + 1


_codecs: dict[int, ByteCodec] = {}


def _codec(serialised: str) -> ByteCodec:
    """Built once per Python process; the tasks that follow share it."""
    key = hash(serialised)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = ByteCodec(serialised)
    return _codecs[key]


def _vocabulary(spark, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return spark.sparkContext.broadcast(build_tokenizer(load_ranks(path)).to_str())


def encode_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the id, ``n_tokens``, the token ``ids``, the characters at which
    tokens begin (``starts``) and end (``ends``), and ``decoded``, which equals
    the text.  An empty text has no tokens; a null text has null results.
    Special tokens in a text are ordinary text.  ``ranks`` is the path of a rank
    file, read once where the job is planned; by default ``RANKS_FILE`` in the
    folder that ``TOKENIZER_DIR`` names.  Other columns are ignored.
    """
    shared = _vocabulary(docs.sparkSession, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in text_slices(batch, 1):
                texts = part.column(1)
                numbers, counts = codec.encode([t or "" for t in texts.to_pylist()])
                written = codec.decode(numbers)
                ends = np.r_[0, np.cumsum(counts)]
                through = np.r_[0, np.cumsum(codec.lengths[numbers])][ends]  # bytes after each text
                begins, finishes = codec.offsets(numbers, written)
                first = np.repeat(begins[np.minimum(ends[:-1], max(0, len(begins) - 1))] if len(begins) else 0, counts)
                edges = pa.array(ends, pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(values.astype(np.int32)))
                         for values in (numbers, begins - first, finishes - first)]
                decoded = pa.Array.from_buffers(pa.large_string(), len(texts),
                                                [None, pa.py_buffer(through.astype(np.int64)), pa.py_buffer(written)])
                none = lambda values: pc.if_else(texts.is_valid(), values, pa.scalar(None, values.type))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(none(c) for c in (pa.array(counts), *lists, decoded.cast(pa.string())))],
                    names=["id", "n_tokens", "ids", "starts", "ends", "decoded"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {id_type}, n_tokens long, ids array<int>, starts array<int>, ends array<int>, "
                             "decoded string").withColumnRenamed("id", id_col))


def decode_tokens(tokens: DataFrame, ids_col: str = "ids", ranks: str | None = None) -> DataFrame:
    """Add ``decoded``: the bytes behind each row's token ids.

    They are binary because any stretch of ids is allowed, and one that begins or
    ends within a character isn't valid text.  A null list gives null, an empty
    one no bytes.  An existing column ``decoded`` is replaced.
    """
    shared = _vocabulary(tokens.sparkSession, ranks)

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return pa.array([None if row is None else codec.decode(np.array(row, np.int64)).tobytes()
                         for row in lists.to_pylist()], pa.binary())

    return tokens.withColumn("decoded", decoded(F.col(ids_col)))
