"""SentencePiece encoding and decoding as a shortest path through weighted transducers.

Three transducers are compiled from a vocabulary and composed with each input:

- the *normaliser* puts a space before the text and writes spaces as the
  vocabulary does;
- the *pieces* read characters and write piece numbers, following a trie; a
  character without a piece goes through *byte fallback*, one piece per byte;
- the *agreement* weighs each two neighbouring pieces: nothing if merging their
  characters by the vocabulary's ranks gives exactly these two pieces, infinity
  if it doesn't.

In the tropical semiring (smallest sum of weights) the best path is then the
segmentation that the vocabulary's merges give.  No merge joins a character
other than a space to a space after it, so a text is composed word by word and
the paths of known words are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMO_WORDS = 150_000
_MEMO_CHARS = 40
_SPACE = "▁"  # how vocabularies write a space
_CHUNKS = re.compile(" [ ]*[^ ]*")
_INFINITE = float("inf")


def load_pieces(path: str) -> list[tuple[str, float, str]]:
    """(piece, score, kind) by piece number; kind is ``piece``, ``byte`` or ``control``."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kind = lambda i: ("byte" if model.is_byte(i) else
                      "control" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else "piece")
    return [(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size())]


class PieceTransducer(dict):
    """Also the memo of composed words: word after its first space -> piece numbers as int32 bytes."""

    def __init__(self, pieces: list[tuple[str, float, str]]):
        super().__init__()
        self.texts = [piece.replace(_SPACE, " ") for piece, _, _ in pieces]
        self.characters = [len(t) for t in self.texts]
        self.scores: dict[str, float] = {}
        self.arcs: dict[str, int] = {}  # the trie: every beginning of a piece, with the number of a whole one or -1
        self.bytes: dict[int, int] = {}
        self.output = [b""] * len(pieces)
        for number, (piece, score, kind) in enumerate(pieces):
            if kind == "byte":
                value = int(piece[3:5], 16)
                self.bytes[value], self.output[number] = number, bytes([value])
            elif kind == "piece":
                text = self.texts[number]
                self.scores[text], self.output[number] = score, text.encode()
                for end in range(1, len(text)):
                    self.arcs.setdefault(text[:end], -1)
                self.arcs[text] = number
        self.weights: dict[int, float] = {}
        self.edges: dict = {}
        self.lengths = np.array([len(o) for o in self.output])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.written = np.frombuffer(b"".join(self.output), np.uint8)

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """What stands first and last in a piece while its characters are merged, each with the rank that ends it.

        None for a piece that its own characters don't merge to.
        """
        if piece in self.edges:
            return self.edges[piece]
        parts = [(c, 0.0, [(c, _INFINITE)], [(c, _INFINITE)]) for c in piece]
        while len(parts) > 1:
            rank, i = min((-self.scores.get(a[0] + b[0], -_INFINITE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _INFINITE:
                break
            (a, worst_a, first, _), (b, worst_b, _, last) = parts[i:i + 2]
            worst = max(rank, worst_a, worst_b)
            parts[i:i + 2] = [(a + b, worst, [*first[:-1], (a, worst), (a + b, _INFINITE)],
                               [*last[:-1], (b, worst), (a + b, _INFINITE)])]
        found = self.edges[piece] = parts[0][2:] if len(parts) == 1 else None
        return found

    def _weight(self, before: int, piece: int) -> float:
        """Weight of ``piece`` after ``before``; a ``before`` of -1 is the start or a byte-fallback character.

        Infinite if, while both form, the last part of one and the first part of
        the other would be merged before either is joined to its own piece.
        """
        texts = self.texts
        return self._agreement(self._edges(texts[before]) if before >= 0 else None, self._edges(texts[piece]))

    def _agreement(self, before, piece) -> float:
        if piece is None:
            return _INFINITE
        if before is None:
            return 0.0
        last, first = before[1], piece[0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = last[i], first[j]
            across = -self.scores.get(a + b, -_INFINITE)
            if across < a_ends and across <= b_ends and across < _INFINITE:
                return _INFINITE
            if a_ends == b_ends == _INFINITE:
                return 0.0
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def shortest_path(self, text: str) -> list[int]:
        """Piece numbers of normalised text.

        Weights are nothing or infinity, so the first complete path without an
        infinite weight is a shortest one.  Arcs are tried longest first; a
        position from which no path leads on is never entered again.
        """
        arcs, lengths, weights, size = self.arcs, self.characters, self.weights, len(text)
        path: list[int] = []
        left: list[list[int]] = []
        closed: set[int] = set()
        position, before, fresh = 0, -1, True
        while position < size:
            if fresh:
                options, end = [], position + 1
                while end <= size and (number := arcs.get(text[position:end])) is not None:
                    if number >= 0:
                        options.append(number)
                    end += 1
                left.append(options or [-1])
            options = left[-1]
            fresh = False
            while options:
                piece = options.pop()
                if piece < 0:  # no piece begins here
                    fresh = True
                    break
                if position + lengths[piece] in closed:
                    continue
                key = before << 32 | piece
                if (weight := weights.get(key)) is None:
                    weight = weights[key] = self._weight(before, piece)
                if weight == 0:
                    fresh = True
                    break
            if fresh:
                path.append(piece)
                position += 1 if piece < 0 else lengths[piece]
                before = piece
            else:
                closed.add(position)
                left.pop()
                piece = path.pop()
                position -= 1 if piece < 0 else lengths[piece]
                before = path[-1] if path else -1
        if len(weights) > 2 * MEMO_WORDS:
            weights.clear()
        if -1 not in path:
            return path
        out, position = [], 0
        for piece in path:
            if piece < 0:
                out += [self.bytes[b] for b in text[position].encode()]
            else:
                out.append(piece)
            position += 1 if piece < 0 else lengths[piece]
        return out

    def __missing__(self, word: str) -> bytes:
        value = np.array(self.shortest_path(" " + word), np.int32).tobytes()
        if len(word) <= _MEMO_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = value
        return value

    def encode(self, text: str) -> bytes:
        """Piece numbers of a whole text as int32 bytes; none for an empty text."""
        if not text:
            return b""
        words = [c[1:] for c in _CHUNKS.findall(" " + text)] if "  " in text or text[0] == " " else text.split(" ")
        return b"".join(map(self.__getitem__, words))

    def decode(self, numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts behind piece numbers that follow each other, without the space that the normaliser put first."""
        lengths, starts = self.lengths[numbers], self.starts[numbers]
        counts = np.diff(ends, prepend=0)
        firsts = (ends - counts)[counts > 0]
        lengths[firsts] -= 1
        starts[firsts] += 1
        after = np.cumsum(lengths)
        places = np.repeat(starts - after + lengths, lengths) + np.arange(after[-1] if len(after) else 0)
        offsets = np.r_[0, np.r_[0, after][ends]].astype(np.int64)
        texts = pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets),
                                                                     pa.py_buffer(self.written[places])])
        return texts.cast(pa.string())


_compiled: dict[int, PieceTransducer] = {}


def _transducer(pieces: list[tuple[str, float, str]]) -> PieceTransducer:
    """Compiled once per Python process, so tasks that follow each other share the memo."""
    key = hash(tuple(pieces))
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = PieceTransducer(pieces)
    return _compiled[key]


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """Encode every whole text and decode it again: id, ``n_pieces``, ``pieces`` and ``decoded``.

    ``decoded`` equals the text exactly.  An empty text has no pieces; a null
    text has null results.  A character that the vocabulary uses for spaces is
    written as bytes when it stands in a text itself.  ``model`` is the path of a
    vocabulary file, read once where the job is planned; by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _transducer(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(1).to_pylist()
                encoded = [codec.encode(t or "") for t in texts]
                numbers = np.frombuffer(b"".join(encoded), np.int32)
                counts = np.array([len(e) // 4 for e in encoded])
                ends = np.cumsum(counts)
                pieces = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(numbers))
                known = part.column(1).is_valid()
                none = lambda values: pc.if_else(known, values, pa.scalar(None, values.type))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), none(pa.array(counts, pa.int64())), none(pieces), none(codec.decode(numbers, ends))],
                    names=["id", "n_pieces", "pieces", "decoded"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {id_type}, n_pieces long, pieces array<int>, decoded string")
            .withColumnRenamed("id", id_col))
