"""Find licence notices and licence texts by their likeness to templates."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notices by which texts commonly state their licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
]
# The Creative Commons licences that ask for attribution, by short and full
# name; version 3.0 says NoDerivs for NoDerivatives.
for short, full in (("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", "-NoDerivatives"), ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives")):
    for version, scope, long in (("4.0", "International", full), ("3.0", "Unported", full.replace("Derivatives", "Derivs"))):
        NOTICES += [
            (f"CC-BY{short}-{version}", f"Licensed under CC BY{short} {version}."),
            (f"CC-BY{short}-{version}", f"This work is licensed under a Creative Commons Attribution{long} {version} {scope} License."),
        ]
# The header that the GNU licences ask for in each file.
NOTICES += [
    (name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
    for name, kind, version in (
        ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"),
    )
]
# Marks by which source files name their licence, and whole licence texts.
NOTICES += [
    (name.removesuffix("-only").removesuffix("-or-later"), f"SPDX-License-Identifier: {name}")
    for name in (
        "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib", "0BSD", "BSL-1.0", "Unlicense", "MPL-1.1", "MPL-2.0", "EPL-1.0", "EPL-2.0", "CC0-1.0",
        *(f"{x}{y}" for x in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for y in ("", "-only", "-or-later")),
        *(f"CC-BY{x}-4.0" for x in ("", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND")),
    )
]
NOTICES += [(x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in sorted(files("comptoir.llm").joinpath("licences").iterdir(), key=lambda x: x.name)]

# Words that tell a licence from its siblings, and what they stand for.
CLAUSES = {
    b"noncommercial": "nc", b"nc": "nc", b"sharealike": "sa", b"sa": "sa",
    b"noderivatives": "nd", b"noderivs": "nd", b"nd": "nd",
}
KINDS = CLAUSES | {
    b"commercial": "nc", b"alike": "sa", b"derivatives": "nd", b"derivs": "nd", b"affero": "affero", b"lesser": "lesser",
    b"library": "library", b"mit": "mit", b"bsd": "bsd", b"apache": "apache", b"mozilla": "mozilla",
}
# Templates of at most so many words are notices: each telling word counts.
NOTICE_WORDS = 120

# Letters in lower case; every other ASCII character but digits parts words.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 or c == 10 else 32 for c in range(256))


class Templates:
    """Licence templates as counts of their pairs of neighbouring words."""

    def __init__(self, notices: list[tuple[str, str]], threshold: float):
        self.threshold, split = threshold, [(name, text.encode().translate(PLAIN).split()) for name, text in notices]
        split = [(name, words) for name, words in split if len(words) > 1]
        self.words = [words for _, words in split]
        self.names, self.sizes = [name for name, _ in split], np.array([len(words) - 1 for _, words in split], np.int64)
        self.number = {w: n for n, w in enumerate(dict.fromkeys(w for _, words in split for w in words), 1)}
        pairs = [self._pairs(words) for _, words in split]
        self.pairs = np.unique(np.concatenate([[0], *pairs]))
        # How often each template holds each pair; pair 0 is in none.
        self.times = np.zeros((len(self.pairs), len(split)), np.int16)
        for k, own in enumerate(pairs):
            np.add.at(self.times[:, k], np.searchsorted(self.pairs, own), 1)

    def _pairs(self, words: list[bytes]) -> np.ndarray:
        numbers = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        return numbers[:-1] * (len(self.number) + 1) + numbers[1:]

    def _same_kind(self, k: int, passage: list[bytes]) -> bool:
        """Whether a passage has the clauses, and a notice the version, of a template."""
        own = self.words[k]
        if len(own) > NOTICE_WORDS:
            return {CLAUSES[w] for w in passage if w in CLAUSES} <= {CLAUSES[w] for w in own if w in CLAUSES}
        versions = {w for w in own if w.isdigit()} - {b"0"}
        return versions <= set(passage) and {KINDS[w] for w in passage if w in KINDS} == {KINDS[w] for w in own if w in KINDS}

    def find(self, words: list[bytes], passages: np.ndarray) -> list[tuple[int, int, str, float]]:
        """Licences in a text: first and last word, name and Dice coefficient.

        Compared are the given passages (first word, word after the last) and,
        for each template, every window of its size, less the words at either
        end that the template lacks.  A passage whose version or clauses are
        those of a sibling licence doesn't count.  Where finds overlap, the one
        with the most pairs in common stays, then the most similar, then by name.
        """
        pairs = self._pairs(words)
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        place[self.pairs[place] != pairs] = 0
        at = np.flatnonzero(place)
        # Dice is at most 2 common / (common + size).
        most = np.count_nonzero(self.times[place[at]], axis=0)
        found = []
        for k in np.flatnonzero((most > 0) & (most * (2 - self.threshold) >= self.threshold * self.sizes)).tolist():
            found += self._finds(k, place, at[self.times[place[at], k] > 0], passages)
        taken, out = np.zeros(len(words), bool), []
        for _, dice, name, first, last, k in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
            if not taken[first : last + 1].any() and self._same_kind(k, words[first : last + 1]):
                taken[first : last + 1] = True
                out.append((first, last, name, dice))
        return sorted(out)

    def _finds(self, k: int, place: np.ndarray, at: np.ndarray, passages: np.ndarray) -> Iterator[tuple[int, float, str, int, int, int]]:
        size, times = int(self.sizes[k]), self.times[place[at], k]
        # A pair counts where fewer than ``times`` equal ones lie before it:
        # in stretches that start at ``since`` or later.
        order = np.argsort(place[at], kind="stable")
        back = np.arange(len(at)) - times[order]
        same = (back >= 0) & (place[at][order[back]] == place[at][order])
        since = np.zeros(len(at), np.int64)
        since[order] = np.where(same, at[order[back]] + 1, 0)
        steps = np.zeros(len(place) + 1, np.int64)
        np.add.at(steps, np.minimum(np.maximum(since, at - size + 1).clip(0), at + 1), 1)
        np.add.at(steps, at + 1, -1)
        common = np.cumsum(steps)[:-1]
        start = np.flatnonzero((common > 0) & (common * (2 - self.threshold) >= self.threshold * size))
        first, last = at[np.searchsorted(at, start)], at[np.searchsorted(at, start + size) - 1]
        dice = 2 * common[start] / (last - first + 1 + size)
        for i in np.flatnonzero(dice >= self.threshold).tolist():
            yield int(common[start[i]]), float(dice[i]), self.names[k], int(first[i]), int(last[i]) + 1, k
        length = passages[:, 1] - passages[:, 0] - 1
        for begin, end in passages[(length > 0) & (2 * np.minimum(length, size) >= self.threshold * (length + size))].tolist():
            inside = slice(*np.searchsorted(at, (begin, end - 1)))
            both = int(np.count_nonzero(since[inside] <= begin))
            if (likeness := 2 * both / (end - begin - 1 + size)) >= self.threshold:
                yield both, likeness, self.names[k], begin, end - 1, k


def scan_licences(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Every passage that states a licence: one row per document and passage.

    Texts are normalised (A-Z lower-cased, punctuation dropped) and compared
    with ``notices`` by the Dice coefficient over word pairs: their lines,
    their paragraphs, and windows of each template's size anywhere in them, so
    notices inside longer lines and paragraphs and whole licence texts are
    found.  Returns ``doc_id``, ``line`` (first line, from 0), ``n_lines``,
    ``licence`` and ``dice``; passages of one document do not overlap.  Texts
    of fewer than two words, NULL texts and empty tables give no row; repeated
    rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices, threshold)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                lines = [x.split() for x in (text.as_py() or b"").translate(PLAIN).split(b"\n")]
                ends = np.cumsum([len(x) for x in lines])
                if ends[-1] < 2:
                    continue
                blank = np.flatnonzero(np.diff(ends, prepend=0) == 0)
                breaks = np.unique(np.r_[0, ends[blank], ends[-1]])
                passages = np.r_[np.c_[np.r_[0, ends[:-1]], ends], np.c_[breaks[:-1], breaks[1:]]]
                for first, last, *hit in templates.find([w for x in lines for w in x], passages):
                    start, end = np.searchsorted(ends, (first, last), side="right").tolist()
                    rows.append((doc, start, end - start + 1, *hit))
            cols = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)], names=["doc_id", "line", "n_lines", "licence", "dice"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, line int, n_lines int, licence string, dice double")
