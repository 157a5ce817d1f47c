"""Text quality by ordinal regression on graded ratings.

One latent quality per text is the sum of the weights of its hashed words;
ordered thresholds cut it into grades (a cumulative-link model).  All
thresholds share the weights, so every rating informs every grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.words import WordHashes, mix

BITS = 18
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"


class TextFeatures:
    """Hashed features of a text: its words, word endings and repetition."""

    def __init__(self):
        self.words, self.endings = WordHashes(), WordHashes()

    def of(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        hashes = self.words.of([w.strip(MARKS) for w in words])
        repeats = int((hashes[1:] == hashes[:-1]).sum())
        ends = self.endings.of([b"\n" + w[-2:] for w in set(words)])
        again = self.endings.of([b"\n\n%d" % repeats.bit_length()])
        return np.unique(mix(np.concatenate([hashes, ends, again])) >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class GradeModel:
    """Weights of hashed features, and thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade above the lowest."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[features].sum(), -30, 30)))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, levels: int, steps: int = 800, batch: int = 256, rate: float = 0.05, decay: float = 1e-3, least: int = 5, seed: int = 3) -> GradeModel:
    """Fit by Adam on small batches; features in under ``least`` texts get no weight."""
    draw = np.random.default_rng(seed)
    used = np.bincount(np.concatenate(features), minlength=1 << BITS) >= least
    column = np.cumsum(used) - 1
    rows = [column[x[used[x]]] for x in features]
    n = int(used.sum())
    above = grades[:, None] > np.arange(levels - 1)
    # A feature counts by how unevenly it is spread over the sides of a threshold.
    scale = np.zeros(n)
    for side in above.T:
        has = [np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(part)] or [np.empty(0, np.int64)]).astype(np.int64), minlength=n) + 1.0 for part in (side, ~side)]
        scale = np.maximum(scale, np.abs(np.log(has[0] / (side.sum() + 2) / has[1] * ((~side).sum() + 2))))
    # The gaps between thresholds are kept positive through their logarithms.
    share = np.array([(grades > k).mean() for k in range(levels - 1)]).clip(0.01, 0.99)
    start = -np.log(share / (1 - share))
    gaps = np.log(np.maximum(np.diff(start), 0.1))
    value = np.concatenate([np.zeros(int(used.sum())), start[:1], gaps])
    mean, square, step = np.zeros_like(value), np.zeros_like(value), 0
    passes = -(-steps * batch // len(rows))
    for turn in range(passes):
        order = draw.permutation(len(rows))
        for first in range(0, len(order), batch):
            some = order[first : first + batch]
            ids = np.concatenate([rows[i] for i in some])
            of = np.repeat(np.arange(len(some)), [len(rows[i]) for i in some])
            latent = np.bincount(of, scale[ids] * value[ids], minlength=len(some))
            widths = np.exp(value[n + 1 :])
            thresholds = value[n] + np.concatenate([[0.0], np.cumsum(widths)])
            edges = np.concatenate([np.full((len(some), 1), 1.0), 1 / (1 + np.exp(np.clip(thresholds - latent[:, None], -30, 30))), np.zeros((len(some), 1))], axis=1)
            own = grades[some]
            at = np.arange(len(some))
            inside = np.maximum(edges[at, own] - edges[at, own + 1], 1e-9)
            density = edges * (1 - edges)
            # Slope of the loss by each threshold that bounds the text's grade.
            by_edge = np.zeros_like(edges)
            by_edge[at, own] = density[at, own] / inside
            by_edge[at, own + 1] -= density[at, own + 1] / inside
            by_edge = by_edge[:, 1:-1] / len(some)
            slope = np.concatenate([-scale * np.bincount(ids, by_edge.sum(axis=1)[of], minlength=n) + decay * value[:n], [by_edge.sum()], widths * by_edge.sum(axis=0)[::-1].cumsum()[::-1][1:]])
            step += 1
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= rate * (1 - turn / passes) * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(1 << BITS)
    weights[used] = scale * value[:n]
    return GradeModel(weights, value[n] + np.concatenate([[0.0], np.cumsum(np.exp(value[n + 1 :]))]))


def _features(df: DataFrame, name: str) -> DataFrame:
    """``name`` and the hashed features of ``text``, as int32 bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = TextFeatures()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([read.of(x.as_py()).tobytes() for x in batch.column(1)], pa.binary())], names=[name, "features"])

    return df.select(F.col(name).cast("int"), F.col("text").cast("binary")).mapInArrow(run, f"{name} int, features binary")


def train_grades(docs: DataFrame, ratings: DataFrame, levels: int, most: int = 20_000) -> GradeModel:
    """Fit on rated documents: ``ratings`` has ``doc_id`` and ``grade``.

    At most ``most`` of them are used, those with the lowest hash of their id.
    """
    chosen = ratings.where(f"grade between 0 and {levels - 1} and doc_id is not null").select("doc_id", "grade").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most)
    rated = _features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "grade").toPandas()
    if not len(rated):
        return GradeModel(np.zeros(1 << BITS), np.full(levels - 1, -30.0))
    return fit_grades([np.frombuffer(x, np.int32) for x in rated["features"]], rated["grade"].to_numpy(np.int64), levels)


def grade_texts(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Add ``tails`` and ``expected_grade``, from the whole ``text`` of each row.

    ``tails`` holds the probability of each grade above the lowest or better.
    A NULL or empty text is graded as a text without words; repeated rows get
    the same grades.  Columns of these two names are replaced.  Without
    ratings every text has the highest grade.  An empty table gives an empty
    result.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read, model = TextFeatures(), GradeModel(*sent.value)
        for part in texts:
            yield pa.array([model.tails(read.of(x.as_py())) for x in part], pa.list_(pa.float64()))

    tails = F.arrow_udf(run, "array<double>")(F.col("text").cast("binary"))
    return docs.withColumn("tails", tails).withColumn("expected_grade", F.aggregate("tails", F.lit(0.0), lambda a, p: a + p))
