"""Whitened embeddings against numpy's eigenvectors, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from comptoir.llm.whitening import orthogonal_columns, pivoted_cholesky, whitened_rows

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def _vectors(n, dims, seed=3):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(n, dims)) @ draw.normal(size=(dims, dims)) / 9).astype(np.float32)


def _frame(spark, vectors):
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], "mine") for k, v in enumerate(vectors)], SCHEMA)


def test_equals_eigenvectors(spark):
    vectors = _vectors(300, 12)
    # Odd rows: no vector, an empty one, a NULL or not finite entry, another length, a repeated row.
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5, vectors[0]]
    got = whitened_rows(_frame(spark, [*vectors, *odd])).toPandas()
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]]).astype(float)) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    white = ((x - x.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1]))[:, :8]
    ids = [*range(300), 306]
    assert sorted(set(got.vec_id)) == ids and len(got) == 8 * len(ids)
    found = got.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    sign = np.sign((found * white).sum(axis=0))
    assert np.allclose(found, white * sign, atol=1e-9)
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:8] / values.sum(), rtol=1e-9)
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*whole, strict=True)]
    exact = {i: sum((301 * v - s) ** 2 for v, s in zip(row, sums, strict=True)) for i, row in zip(ids, whole, strict=True)}
    assert {r.vec_id: int(r.deviation) for r in got.itertuples()} == exact
    assert set(got.n) == {301} and got.identity_error.max() < 1e-9


def test_directions_without_variance_have_no_component(spark):
    flat = _vectors(50, 4)
    flat[:, 1], flat[:, 3] = 0.5, flat[:, 0]
    assert sorted({r.component for r in whitened_rows(_frame(spark, flat)).collect()}) == [1, 2]
    assert whitened_rows(_frame(spark, [flat[0]] * 3)).collect() == []
    assert whitened_rows(_frame(spark, [None])).collect() == []
    assert whitened_rows(_frame(spark, flat).where(F.lit(False))).collect() == []


@pytest.mark.parametrize("dims, rank", [(1, 1), (7, 7), (9, 4)])
def test_factor_and_rotation(dims, rank):
    half = np.random.default_rng(dims).normal(size=(dims, rank))
    factor = pivoted_cholesky(half @ half.T)
    assert factor.shape == (dims, rank) and np.allclose(factor @ factor.T, half @ half.T)
    columns = orthogonal_columns(factor)
    assert np.allclose(columns @ columns.T, half @ half.T)
    assert np.allclose(columns.T @ columns, np.diag((columns**2).sum(axis=0)), atol=1e-12 * (half**2).sum())
