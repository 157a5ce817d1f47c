"""Words of a text as 64-bit hashes, for code that runs inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; only A-Z are lower-cased.  Both rules are what
``bytes.split`` and ``bytes.lower`` do, so texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import xxhash

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """Hash of each word, remembered; it starts afresh at ``limit`` words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * STEP
    return x ^ (x >> np.uint64(31))


def ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = mix(out * GOLDEN + hashes[k : k + count])
    return out


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct word runs, sorted; a text shorter than ``width`` is one run."""
    if not len(hashes):
        return hashes
    return np.unique(ngrams(hashes, min(width, len(hashes))))
