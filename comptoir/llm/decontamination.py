"""Find test-set passages in training texts, also edited or paraphrased ones.

A Smith-Waterman alignment of item and document gives the score.  An upper
bound on it, from the words and word pairs that both hold, tells which of the
alignments can be left out without losing a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.loads import keep

# Items that go to every task at once, and words of these at most.
BLOCK_ITEMS, BLOCK_WORDS = 5_000, 1_000_000
LEAK = "doc_id long, item_id long, score double, last_word long"


class Passages:
    """Test items as word numbers; 0 stands for every word of no item."""

    def __init__(self, texts: list[bytes], whole: int, threshold: float):
        split = [x.lower().split() for x in texts]
        self.number = {w: n for n, w in enumerate(dict.fromkeys(w for x in split for w in x), 1)}
        self.items = [np.array([self.number[w] for w in x], np.int64) for x in split]
        sizes = np.array([len(x) for x in split])
        share = np.where(sizes <= whole, 1.0, threshold)
        self.least = share * 2 * sizes
        # Words of a text that an alignment with the least score can span.
        self.span = int(np.ceil(sizes * (3 - 2 * share)).max())
        self.words, self.starts = np.concatenate(self.items), np.cumsum(sizes) - sizes
        pairs = np.r_[0, self.words[:-1]] * (len(self.number) + 1) + self.words
        pairs[self.starts] = 0
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)

    def read(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        return np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))

    def possible(self, text: np.ndarray) -> set[int]:
        """Items that may reach their least score somewhere in ``text``.

        Of an item's words, those that the text holds earn 2 and the others
        lose 1; two neighbours that are no pair in the text lose 1 for the gap
        between them.  No alignment beats the best stretch by more than the
        gap before its first word.
        """
        found: set[int] = set()
        pairs = text[:-1] * (len(self.number) + 1) + text[1:]
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        place[self.pairs[place] != pairs] = 0
        for start in range(0, max(len(text) - self.span, 1), self.span):
            end = start + 2 * self.span
            word, pair = np.zeros(len(self.number) + 1, np.int8), np.zeros(len(self.pairs), np.int8)
            word[text[start:end]], pair[place[start : end - 1]] = 1, 1
            word[0] = pair[0] = 0
            held, joined = word[self.words], pair[self.pair]
            most = np.add.reduceat(held + joined, self.starts, dtype=np.int64) + 1
            for i in np.flatnonzero(most >= self.least).tolist():
                if i not in found:
                    own = slice(self.starts[i], self.starts[i] + len(self.items[i]))
                    gain = 3 * held[own].astype(np.int64) - 1
                    gain[1:] -= held[own][1:] & held[own][:-1] & (1 - joined[own][1:])
                    total = np.r_[0, np.cumsum(gain)]
                    if (total - np.minimum.accumulate(total)).max() + 1 >= self.least[i]:
                        found.add(i)
        return found


def align(item: np.ndarray, text: np.ndarray, match: int = 2, other: int = -1, gap: int = -1) -> tuple[int, int]:
    """Best local alignment of two word sequences: its score and its end.

    One row of the Smith-Waterman table per word of ``item``.  Gaps along the
    text are a running maximum of the row, tilted by the cost of a gap.
    """
    tilt = gap * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(text == word, match, other), row[1:] + gap)
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new - tilt) + tilt
        if (top := row.max()) > best:
            best, end = int(top), int(row.argmax())
    return best, end


def _leaks_of(texts: DataFrame, items: list[tuple[int, bytes]], whole: int, threshold: float) -> DataFrame:
    """Leaks of one block of test items, over all texts."""
    sent = texts.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, passages = [i for i, _ in sent.value], Passages([x for _, x in sent.value], whole, threshold)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = passages.read(text.as_py())
                for i in passages.possible(words):
                    score, end = align(passages.items[i], words)
                    if score >= passages.least[i]:
                        rows.append((doc, ids[i], score / 2 / len(passages.items[i]), end - 1))
            cols = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)], names=["doc_id", "item_id", "score", "last_word"])

    return texts.mapInArrow(search, LEAK)


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 4, threshold: float = 0.5) -> DataFrame:
    """Documents that hold a test item, or most of one in edited form.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text`` of the test
    set; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``score`` (1 for a whole copy) and ``last_word``, where in the document
    the passage ends.  An alignment earns 2 for an equal word and loses 1 for
    a changed, added or missing one; ``score`` is its share of the most that
    the item can earn, and all that reach ``threshold`` are found.  Items of up
    to ``width`` words are looked for as a whole.  Test items go to the tasks in blocks of bounded size and each
    block meets all documents.  NULL or blank texts on either side match
    nothing; repeated rows give repeated results.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).where("text is not null")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    found, block, size = [], [], 0
    for row in items.toLocalIterator():
        if not (words := len(row["text"].split())):
            continue
        block.append((row["item_id"], bytes(row["text"])))
        size += words
        if len(block) == BLOCK_ITEMS or size >= BLOCK_WORDS:
            found.append(_leaks_of(texts, block, width, threshold))
            block, size = [], 0
    if block:
        found.append(_leaks_of(texts, block, width, threshold))
    return keep(reduce(DataFrame.union, found, texts.sparkSession.createDataFrame([], LEAK)), "leaks")
