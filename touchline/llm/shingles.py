"""Word shingles of whole texts as 64-bit hashes.

Words are runs of anything but ASCII white space, with A-Z lower-cased and
every other character left as it is.  A text's shingles are its distinct runs
of five words; a shorter text has one shingle, all its words; a text without
words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)
_MEMO_LIMIT = 200_000


class _WordHashes(dict):
    """Remembers the hash of each word; emptied at a fixed size so memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MEMO_LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingle_hashes(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a UTF-8 text; empty for null and for texts without words."""
    found = text.lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(found))
    n = len(found) - width + 1
    value = hashes[:n] + np.uint64(width)
    for i in range(1, width):
        value = value * _MULTIPLY + hashes[i:i + n]
    value ^= value >> np.uint64(32)
    value *= _FINISH
    value ^= value >> np.uint64(29)
    return np.unique(value)
