"""A log-bilinear language model, trained by noise-contrastive estimation.

The model predicts the class of the next word from the word before it.  The
most frequent words are classes of their own; the others share classes by
their last two bytes, and a word's share within such a class is its smoothed
frequency.  So after any word the model spreads one unit of probability over
all known words and, for each ending class, one word not seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.words import WordHashes
from comptoir.operators.loads import keep

# Words with a class of their own, and classes of word endings.
HEAD, ENDINGS = 768, 256
CLASSES = HEAD + ENDINGS
# At most so many frequent words have their counts sent to every task; the
# others are joined.
COMMON = 1 << 17
END = b"\n"  # no word holds a line feed
SMOOTH = 0.1


def _ending(word: bytes) -> int:
    return HEAD + xxhash.xxh32_intdigest(word[-2:]) % ENDINGS


class Tokens(WordHashes):
    """Hashes of words, with the ending class of each beside its hash."""

    def __init__(self):
        super().__init__()
        self.classes = {}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.classes.clear()
        self.classes[word] = _ending(word)
        return super().__missing__(word)

    def read(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Signed hash and ending class of each token of a text."""
        words = (text or b"").lower().split()
        words.append(END)
        if len(self) + len(words) > self.limit:
            self.clear()
            self.classes.clear()
            self.limit = max(self.limit, len(words))
        hashes = self.of(words).view(np.int64)
        return hashes, np.fromiter(map(self.classes.__getitem__, words), np.int64, len(words))


def _look_up(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted table, and whether it is there."""
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, class, n)`` over all ``text``: hash, ending class and count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens()
        for batch in batches:
            read = [tokens.read(x.as_py()) for x in batch.column(0)]
            if not read:
                continue
            words, first, times = np.unique(np.concatenate([x[0] for x in read]), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.concatenate([x[1] for x in read])[first]), pa.array(times.astype(np.int64))], names=["word", "class", "n"])

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(run, "word long, class long, n long")
    return parts.groupBy("word", "class").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Sorted hashes of the words that have a class of their own."""

    words: np.ndarray
    classes: np.ndarray

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        place, own = _look_up(self.words, hashes)
        return np.where(own, self.classes[place], endings)


def count_pairs(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(pair, n)``: how often a class follows another, over all ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = Tokens(), np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                classes = vocabulary.of(*tokens.read(text.as_py()))
                np.add.at(total, np.concatenate([classes[-1:], classes[:-1]]) * CLASSES + classes, 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["pair", "n"])

    return texts.select(F.col("text").cast("binary")).mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def train(pairs: np.ndarray, counts: np.ndarray, size: int = 32, steps: int = 250, noise: int = 16, rate: float = 0.05, seed: int = 7) -> np.ndarray:
    """Fit the model on class pairs; returns log10 P(next class | class).

    A pair's score is the product of a context vector and a word vector plus
    the word's bias.  Training tells true next classes from ``noise`` times as
    many drawn by frequency, and needs no normalised scores for that.  There
    are few classes, so a step takes the expectation over all pairs and all
    noise instead of a sample.  The table returned is normalised, by one
    matrix product over all contexts.
    """
    draw = np.random.default_rng(seed)
    true = np.zeros(CLASSES * CLASSES, np.float32)
    true[pairs] = counts / counts.sum()
    true = true.reshape(CLASSES, CLASSES)
    frequency = true.sum(axis=0) + 1e-7
    frequency /= frequency.sum()
    both = true + noise * true.sum(axis=1)[:, None] * frequency
    base = np.log(noise * frequency)
    context, word = (draw.normal(0, 0.1, (CLASSES, size)).astype(np.float32) for _ in range(2))
    values = [context, word, np.log(frequency)]
    mean, square = ([np.zeros_like(x) for x in values] for _ in range(2))
    for step in range(1, steps + 1):
        score = context @ word.T + (values[2] - base)
        error = both / (1 + np.exp(-score)) - true
        for k, slope in enumerate((error @ word, error.T @ context, error.sum(axis=0))):
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope**2 - square[k])
            scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-9
            values[k] -= rate * (1 - step / (steps + 1)) * mean[k] / (1 - 0.9**step) / scale
    logits = (context @ word.T + values[2]).astype(np.float64)
    logits -= logits.max(axis=1, keepdims=True)
    return ((logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def score_texts(docs: DataFrame, learn: str = "true") -> DataFrame:
    """log10 probability of every text, by the model and by word counts.

    Takes ``doc_id`` and ``text``; the model learns from the rows that meet
    the SQL condition ``learn``.  Returns per row ``doc_id``, ``n_tokens``
    (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score``
    (the model).  All counts cover all learning rows.  A NULL or empty text is
    a lone end token.  With no learning row nothing is known, and both scores
    give each token an equal share.  An empty table gives an empty result.
    """
    texts = docs.where(learn).select("text")
    counted = keep(count_words(texts), "word-counts")
    distinct, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # The most frequent words, cut at a count so that no global sort is needed.
    rank = F.floor(16 * F.log2("n"))
    ranks = counted.groupBy(rank.alias("rank")).agg(F.count("*").alias("words")).toPandas().sort_values("rank", ascending=False)
    lowest = ranks["rank"][ranks["words"].cumsum() <= COMMON].min()
    common = counted.where(rank >= (int(lowest) if lowest == lowest else 1 << 20)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    mass = total + SMOOTH * (distinct + 1)
    by_count = common["word"].to_numpy(np.int64)
    head = by_count[:HEAD]
    order = np.argsort(head)
    vocabulary = Vocabulary(head[order], order) if len(head) else Vocabulary(np.zeros(1, np.int64), np.zeros(1, np.int64))
    # Probability mass inside each class; unseen words share SMOOTH, which is
    # counted in full in every ending class so that each sums to one.
    own = common["n"].to_numpy(np.float64)[:HEAD] + SMOOTH
    shared = counted.join(F.broadcast(counted.sparkSession.createDataFrame([(int(x),) for x in head], "word long")), "word", "left_anti").groupBy("class").agg((F.sum("n") + SMOOTH * F.count("*")).alias("m")).toPandas()
    weights = np.full(CLASSES, SMOOTH)
    weights[: len(own)] = own
    weights[shared["class"].to_numpy(np.int64)] += shared["m"].to_numpy(np.float64)
    weights = np.log10(weights)
    found = count_pairs(texts, vocabulary).orderBy("pair").toPandas()
    if len(found):
        table = train(found["pair"].to_numpy(np.int64), found["n"].to_numpy(np.float64))
    else:
        table = np.full((CLASSES, CLASSES), -np.log10(CLASSES), np.float32)
    places = np.argsort(by_count)
    known, times = by_count[places], common["n"].to_numpy(np.int64)[places]
    sent = docs.sparkSession.sparkContext.broadcast((known if len(known) else np.zeros(1, np.int64), times if len(known) else np.zeros(1, np.int64), table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, (known, times, table) = Tokens(), sent.value
        for batch in batches:
            rows, rare, rare_times = [], [], []
            for text in batch.column(1):
                hashes, endings = tokens.read(text.as_py())
                classes = vocabulary.of(hashes, endings)
                score = table[np.concatenate([classes[-1:], classes[:-1]]), classes].sum(dtype=np.float64)
                inside = classes >= HEAD
                place, common = _look_up(known, hashes)
                seen = times[place[common]]
                common_log = np.log10(seen + SMOOTH)
                # Frequency of each word within its class; a head word is alone in it.
                score += np.log10(times[place[common & inside]] + SMOOTH).sum() - weights[classes[inside]].sum()
                left, n = np.unique(hashes[~common], return_counts=True)
                rare.append(left)
                rare_times.append(n)
                rows.append((len(hashes), int((seen > 0).sum()), common_log.sum(), score))
            cols = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int64()), pa.array(cols[2], pa.float64()), pa.array(cols[3], pa.float64()),
                pa.array(rare, pa.list_(pa.int64())), pa.array(rare_times, pa.list_(pa.int64())),
            ], names=["doc_id", "n_tokens", "n_common", "common_log", "model_log", "rare", "times"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_tokens long, n_common long, common_log double, model_log double, rare array<long>, times array<long>"
    )
    scored = keep(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    # Rare words count the same in both scores: their class has been charged above.
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("word"), "w.times")
    looked = rare.join(counted.select("word", "n"), "word", "left")
    logs = looked.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("rare_log"),
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(logs, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("common_log") + rare_log - F.col("n_tokens") * float(np.log10(mass))).alias("base_score"), (F.col("model_log") + rare_log).alias("score"),
    )
