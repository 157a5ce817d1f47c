"""Whiten embeddings along the principal directions of their covariance.

Spark sums the rows to one scatter matrix of ``dims * dims`` numbers.  A
pivoted Cholesky factor of it is rotated by one-sided Jacobi steps until its
columns are orthogonal: their lengths then give the eigenvalues and their
directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

# Entries become whole numbers, so that sums are exact in any order.
GRID, ORIGIN, LARGEST = 1024, 100_000, float(1 << 30)


@dataclass(frozen=True)
class Whitening:
    """Fitted directions: ``components`` has one row per component."""

    rows: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, one column per rank."""
    left, columns = matrix.astype(float), []
    least = len(matrix) * np.finfo(float).eps * max(left.diagonal().max(initial=0.0), 0.0)
    for _ in range(len(matrix)):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left = left - np.outer(column, column)
        # What is eliminated is exactly zero from here on.
        left[pivot, :] = left[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi).

    A sweep meets every pair once, in rounds of pairs that share no column.
    """
    columns = factor.copy()
    seats = np.arange(columns.shape[1] + columns.shape[1] % 2)
    for _ in range(sweeps):
        turned = False
        for _ in range(len(seats) - 1):
            p, q = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            real = np.maximum(p, q) < columns.shape[1]
            p, q = p[real], q[real]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(ab) > 4 * np.finfo(float).eps * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                tau = (bb - aa)[turn] / (2 * ab[turn])
                tan = np.where(tau < 0, -1.0, 1.0) / (np.abs(tau) + np.hypot(1.0, tau))
                cos = 1 / np.hypot(1.0, tan)
                a, b = a[:, turn], b[:, turn]
                columns[:, p[turn]], columns[:, q[turn]] = cos * (a - tan * b), cos * (b + tan * a)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if not turned:
            break
    return columns


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is whole: not NULL or empty, with finite entries.

    Vectors must have one length; where several occur, the commonest (of
    these the longest) is kept.  Entries of 2**30 or more count as not finite.
    """
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST)
    whole = rows.where(F.col(f"`{vector}`").isNotNull() & (F.size(f"`{vector}`") > 0) & ~F.exists(f"`{vector}`", bad))
    common = whole.groupBy(F.size(f"`{vector}`").alias("length")).count().agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return whole.where(F.size(f"`{vector}`") == F.lit(common))


def _grid(column: pa.Array) -> np.ndarray:
    """Vectors of a batch as whole numbers, one row each."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(GRID * flat).astype(np.int64).reshape(len(column), -1) + ORIGIN


def _totals(rows: DataFrame, vector: str, of_batch) -> list[int | float]:
    """Sums over all rows of the numbers that ``of_batch`` gives per batch.

    Each task sends one number per place; Spark adds them as decimals (parts
    that are not whole keep ten places), so the order of tasks is no matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of_batch(_grid(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(total)), pa.int32()), "part": pa.array([str(x) for x in total.tolist()])})

    parts = rows.select(f"`{vector}`").mapInArrow(run, "place int, part string")
    added = parts.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,10)")).alias("total")).collect()
    return [x["total"] for x in sorted(added, key=lambda x: x["place"])]


def fit_whitening(rows: DataFrame, vector: str = "embedding", top: int = 8) -> Whitening | None:
    """Fit at most ``top`` components to all rows of ``usable_vectors``.

    None for a table without rows.  Directions without any variance give no
    component, so fewer than ``top`` may come back.
    """
    sums = _totals(rows, vector, lambda x: np.append(x.sum(axis=0), len(x)))
    if not sums:
        return None
    *sums, n = map(int, sums)
    near = np.array([round(s / n) for s in sums], np.int64)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = (x - near).astype(float)
        return (centred.T @ centred).ravel()

    about = np.array(_totals(rows, vector, scatter), float).reshape(len(sums), -1)
    rest = np.array([(s - n * int(c)) / n for s, c in zip(sums, near, strict=True)])
    covariance = about / n - np.outer(rest, rest)
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (columns * columns).sum(axis=0)
    order = [k for k in np.argsort(-eigenvalues, kind="stable")[:top] if eigenvalues[k] > 0]
    values = eigenvalues[order]
    return Whitening(n, sums, (columns[:, order] / np.sqrt(values)).T, values, values / covariance.trace() if len(order) else values)


def whiten(rows: DataFrame, fitted: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``whitened`` (one number per component) and ``deviation`` to rows.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum)**2``.
    All columns of ``rows`` are kept, but for two of these names, which are
    replaced.
    """
    n, sums = fitted.rows, fitted.sums
    near = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums])
    squares = sum(int(r) ** 2 for r in rest)
    onto = (fitted.components / np.sqrt(fitted.eigenvalues)[:, None]).T
    kept = [c for c in rows.columns if c not in ("whitened", "deviation")]
    place = kept.index(vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _grid(batch.column(place)) - near
            white = (x - rest / n) @ onto
            x = x.astype(object) if np.abs(x).max(initial=0) >= 1 << 24 else x
            own, cross = (x * x).sum(axis=1).tolist(), (x.astype(object) @ rest.astype(object)).tolist()
            exact = pa.array([str(n * n * a - 2 * n * b + squares) for a, b in zip(own, cross, strict=True)])
            lists = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, exact], names=[*kept, "whitened", "deviation"])

    schema = StructType([*[rows.schema[c] for c in kept]]).add("whitened", ArrayType(DoubleType())).add("deviation", "string")
    out = rows.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema)
    return out.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(rows: DataFrame, fitted: Whitening, vector: str = "embedding") -> float:
    """Largest distance of the whitened rows' covariance from the identity."""
    near = np.array([s // fitted.rows for s in fitted.sums], np.int64)
    rest = np.array([s % fitted.rows for s in fitted.sums]) / fitted.rows
    onto = (fitted.components / np.sqrt(fitted.eigenvalues)[:, None]).T

    def products(x: np.ndarray) -> np.ndarray:
        white = ((x - near) - rest) @ onto
        return (white.T @ white).ravel()

    found = np.array(_totals(rows, vector, products), float).reshape(onto.shape[1], -1) / fitted.rows
    return float(np.abs(found - np.eye(len(found))).max(initial=0.0))


def whitened_rows(rows: DataFrame, vector: str = "embedding", top: int = 8) -> DataFrame:
    """Whiten a table by its own rows, one output row per row and component.

    Rows with a NULL, empty or not finite vector are left out of the fit and
    of the result; repeated rows count each time.  An empty table, or rows
    that are all alike (no variance, so no component), give an empty result.
    Adds ``component`` (from 1), ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error`` to the columns of ``rows``, in place
    of columns of these names; the vector itself is not repeated.
    """
    rows = usable_vectors(rows, vector)
    fitted = fit_whitening(rows, vector, top)
    added = ("component", "n", "deviation", "whitened", "explained", "identity_error")
    kept = [f"`{c}`" for c in rows.columns if c not in (*added, vector)]
    if fitted is None or not len(fitted.eigenvalues):
        zero = ["0 as component", "0L as n", "cast(0 as decimal(38,0)) as deviation", *[f"0D as {c}" for c in added[3:]]]
        return rows.selectExpr(*kept, *zero).where("false")
    share = F.array(*[F.lit(float(x)) for x in fitted.explained])
    white = whiten(rows, fitted, vector).select(*kept, "deviation", F.posexplode("whitened").alias("component", "whitened"))
    return white.select(
        *kept, (F.col("component") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("component")).alias("explained"), F.lit(identity_error(rows, fitted, vector)).alias("identity_error"),
    )
