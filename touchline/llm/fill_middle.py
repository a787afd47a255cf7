"""Fill-in-middle training texts: a text's middle moves to its end, so a model learns to insert.

A text is cut at two token boundaries.  Tokens are runs of ASCII letters and
single other characters.  All boundaries of a text form a *boundary set* in
containers of 65,536 positions, each stored in the smallest of three ways: a
sorted array, a bitmap, or runs of neighbouring positions.  The cumulative
numbers of boundaries lead to the container that holds the k-th one, and the
container selects it locally, so a cut needs no list of a long text's tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # texts left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those whose suffix comes before their prefix
SPAN = 1 << 16  # positions of a container


class ArrayContainer:
    """Few positions, sorted, in two bytes each."""

    def __init__(self, mask: np.ndarray):
        self.positions = np.flatnonzero(mask).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.positions[rank])


class BitmapContainer:
    """One bit for each position, with the number of set bits before each word of 64."""

    def __init__(self, mask: np.ndarray):
        bits = np.packbits(mask, bitorder="little")
        self.words = np.r_[bits, np.zeros(-len(bits) % 8, np.uint8)].view(np.uint64)
        self.through = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.through, rank, "right"))
        before = int(self.through[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank - before])


class RunContainer:
    """Runs of neighbouring positions: where each starts, and how many positions end with it."""

    def __init__(self, mask: np.ndarray):
        edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
        self.starts = edges[::2].astype(np.uint16)
        self.through = np.cumsum(edges[1::2] - edges[::2])

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.through, rank, "right"))
        return int(self.starts[run]) + rank - (int(self.through[run - 1]) if run else 0)


def _container(mask: np.ndarray, held: int) -> ArrayContainer | BitmapContainer | RunContainer:
    runs = int(mask[0]) + int(np.count_nonzero(mask[1:] & ~mask[:-1]))
    size, kind = min((2 * held, 0), (SPAN // 8, 1), (4 * runs, 2))
    return (ArrayContainer, BitmapContainer, RunContainer)[kind](mask)


class BoundarySet:
    """A set of positions, given as a mask, that finds its k-th member."""

    def __init__(self, mask: np.ndarray):
        self.containers = []
        held = []
        for start in range(0, len(mask), SPAN):
            part = mask[start:start + SPAN]
            held.append(int(np.count_nonzero(part)))
            self.containers.append(_container(part, held[-1]))
        self.through = np.cumsum(held, dtype=np.int64)

    def __len__(self) -> int:
        return int(self.through[-1]) if len(self.through) else 0

    def select(self, rank: int) -> int:
        """The position of the member with ``rank`` smaller ones."""
        at = int(np.searchsorted(self.through, rank, "right"))
        return SPAN * at + self.containers[at].select(rank - (int(self.through[at - 1]) if at else 0))


def token_boundaries(text: str) -> BoundarySet:
    """Offsets in code points between the tokens of a text, its start and end included."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letters = (codes | np.uint32(32)) - np.uint32(97) < 26
    mask = np.ones(len(codes) + 1, bool)
    mask[1:-1] = ~(letters[:-1] & letters[1:])
    return BoundarySet(mask)


def _draws(seed: int, key) -> list[int]:
    """Four 32-bit numbers that depend on the seed and a row's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearranged(text: str, draws: list[int], plain_percent: int = PLAIN_PERCENT,
               suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> tuple[int, str, int | None, int | None, str]:
    """(tokens, form, characters of the prefix, of the middle, output) for one text."""
    boundaries = token_boundaries(text)
    n = len(boundaries) - 1
    if not text or draws[2] % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = (boundaries.select(rank) for rank in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first_percent:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per text: its id, ``n`` tokens, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``.  Texts that are empty or hold one of the marks themselves stay
    plain, with null cuts.  A null text counts as an empty one.  The cuts depend
    on the seed and the id alone, so reruns agree and rows with equal ids and
    texts are cut alike; null ids count as one id.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                rows = [rearranged(text or "", _draws(seed, key), plain_percent, suffix_first_percent)
                        for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                    names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")
            .withColumnRenamed("id", id_col))


def restored_text(output: Column, form: Column) -> Column:
    """The text behind an output of ``fill_in_middle``, in its own order again."""
    part = "(.*?)"
    return (F.when(form == "psm", F.regexp_replace(output, f"(?s)^{PREFIX}{part}{SUFFIX}{part}{MIDDLE}(.*)$", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, f"(?s)^{SUFFIX}{part}{PREFIX}{part}{MIDDLE}(.*)$", "$2$3$1"))
            .otherwise(output))
