"""A minimal acyclic transducer that numbers sorted terms in their order."""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix

import numpy as np


class Transducer:
    """Maps each of its terms to its place in byte order, and back.

    Terms that end alike share their last nodes.  An edge carries the number
    of terms that come before those behind it, so the place of a term is the
    sum along its path and no term is stored by itself.
    """

    def __init__(self, terms: Iterable[bytes]):
        """Build from distinct terms in byte order; one path is open at a time."""
        nodes: dict[tuple, int] = {}
        below, path, last = [], [[False, []]], b""

        def close(final: bool, edges: list[tuple[int, int]]) -> int:
            shape = (final, *edges)
            if shape not in nodes:
                nodes[shape] = len(nodes)
                below.append(final + sum(below[node] for _, node in edges))
            return nodes[shape]

        def shorten(length: int) -> None:
            while len(path) > length + 1:
                node = close(*path.pop())
                path[-1][1].append((last[len(path) - 1], node))

        for term in terms:
            same = len(commonprefix((last, term)))
            shorten(same)
            path.extend([False, []] for _ in term[same:])
            path[-1][0], last = True, term
        shorten(0)
        self.root = close(*path[0])
        key, target, skip, final = [], [], [], np.zeros(len(nodes), bool)
        for node, (ends, *edges) in enumerate(nodes):
            final[node], before = ends, int(ends)
            for label, to in edges:
                key.append(node << 8 | label)
                target.append(to)
                skip.append(before)
                before += below[to]
        self.final, self.key = final, np.array(key, np.int64)
        self.target, self.skip = np.array(target, np.int32), np.array(skip, np.int32)

    def places(self, words: list[bytes]) -> np.ndarray:
        """Place of each word, or -1; all words advance by one byte at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text, start = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        node, place = np.full(len(words), self.root, np.int64), np.zeros(len(words), np.int64)
        found, moving, depth = np.full(len(words), -1, np.int64), np.arange(len(words)), 0
        while len(moving):
            ended = sizes[moving] == depth
            here = moving[ended]
            found[here] = np.where(self.final[node[here]], place[here], -1)
            moving = moving[~ended]
            if not len(moving) or not len(self.key):
                break
            key = node[moving] << 8 | text[start[moving] + depth]
            edge = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            known = self.key[edge] == key
            moving, edge = moving[known], edge[known]
            place[moving] += self.skip[edge]
            node[moving] = self.target[edge]
            depth += 1
        return found

    def term(self, place: int) -> bytes:
        """The term at a place."""
        node, out = self.root, bytearray()
        while not (self.final[node] and place == 0):
            first, end = np.searchsorted(self.key, (node << 8, (node + 1) << 8))
            edge = first + np.searchsorted(self.skip[first:end], place, side="right") - 1
            place -= int(self.skip[edge])
            out.append(int(self.key[edge]) & 255)
            node = int(self.target[edge])
        return bytes(out)
