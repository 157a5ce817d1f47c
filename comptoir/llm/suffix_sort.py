"""Sort suffixes of a text by comparing hashes instead of bytes.

With the polynomial hashes of all prefixes, the hash of any substring takes
one subtraction.  Two suffixes are compared by a binary search for the length
they have in common, so a comparison takes logarithmic time.
"""

from __future__ import annotations

import numpy as np

from comptoir.llm.words import GOLDEN, mix


class Powers:
    """Powers of the hash's base and of its inverse, for texts up to ``size``."""

    def __init__(self, size: int):
        base = int(GOLDEN)
        self.size, self.code = size, mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
        one = np.ones(1, np.uint64)
        self.up, self.down = (np.concatenate([one, np.cumprod(np.full(size, x, np.uint64))]) for x in (base, pow(base, -1, 1 << 64)))


class PrefixHashes:
    """Substring hashes of one text; equal substrings have equal hashes."""

    def __init__(self, text: np.ndarray, powers: Powers):
        self.text, self.down = text, powers.down
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers.code[text] * powers.up[: len(text)])])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.down[start]

    def common(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Length that the suffixes at ``a`` and ``b`` share, up to ``length``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), length, np.int64)
        for _ in range(length.bit_length()):
            middle = (low + high + 1) // 2
            same = self.of(a, middle) == self.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def sort_suffixes(hashes: PrefixHashes, start: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Order of suffixes by group, then by their first ``length`` bytes.

    A stable merge sort: sorted runs double in width, and each suffix finds
    its place in the run beside its own by binary search.  All suffixes take
    a step at once.  Every suffix must have ``length`` bytes.
    """
    order = np.argsort(group, kind="stable")
    change = np.flatnonzero(np.diff(group[order])) + 1
    first = np.repeat(np.concatenate([[0], change]), np.diff(np.concatenate([[0], change, [len(order)]])))
    end = np.repeat(np.concatenate([change, [len(order)]]), np.diff(np.concatenate([[0], change, [len(order)]])))
    width, place = 1, np.arange(len(order))
    while True:
        # Only suffixes whose run has another one beside it move.
        run = (place - first) // width
        beside = first + (run ^ 1) * width
        moving = np.flatnonzero(beside < end)
        if not (end - first > width).any():
            return order
        left = (run[moving] & 1).astype(bool)
        low, high = beside[moving].copy(), np.minimum(beside[moving] + width, end[moving])
        own = start[order[moving]]
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = np.flatnonzero(open_)
            other = start[order[middle[at]]]
            same = hashes.common(other, own[at], length)
            ended = same == length
            x, y = hashes.text[other + np.where(ended, 0, same)], hashes.text[own[at] + np.where(ended, 0, same)]
            # Equal suffixes keep their order: those of the left run come first.
            before = np.where(ended, left[at], x < y)
            low[at], high[at] = np.where(before, middle[at] + 1, low[at]), np.where(before, high[at], middle[at])
        ahead = low - beside[moving]
        base = first[moving] + (run[moving] // 2) * 2 * width
        target = base + (moving - first[moving] - run[moving] * width) + ahead
        merged = order.copy()
        merged[target] = order[moving]
        order, width = merged, 2 * width


def same_bytes(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at ``a`` and ``b`` are equal, byte by byte."""
    out, step = np.zeros(len(a), bool), np.arange(length)
    for k in range(0, len(a), 1 << 14):
        part = slice(k, k + (1 << 14))
        out[part] = (text[a[part, None] + step] == text[b[part, None] + step]).all(axis=1)
    return out
