"""Whitening against a direct eigendecomposition, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from scalelab.llm.spectrum import eigenvalues_above, leading_eigenpairs
from scalelab.llm.whitening import finite, in_steps, squared_deviation, whiten


def covariances(rng):
    for size in (1, 2, 3, 7, 30, 64):
        for missing in (0, 1, 3):
            factors = rng.standard_normal((size, max(1, size - missing))) * np.exp(2 * rng.standard_normal(size))[:, None]
            yield factors @ factors.T
    yield np.eye(6)
    yield np.diag([3.0, 3, 3, 2, 2, 2, 0])


def test_leading_eigenpairs_equal_a_direct_decomposition():
    for matrix in covariances(np.random.default_rng(1)):
        every = np.linalg.eigvalsh(matrix)[::-1]
        for shift in np.geomspace(every[0] * 1e-9, every[0] * 1.1, 7) * 1.00001:
            assert eigenvalues_above(matrix, shift) == (every > shift).sum()
        values, vectors = leading_eigenpairs(matrix, 4)
        assert len(values) == min(4, (every > 1e-11 * every[0]).sum())
        assert np.allclose(values, every[: len(values)], rtol=1e-9)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-11 * every[0]


def test_whitened_vectors_equal_direct_ones(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    rows = [(i, v.tolist(), 3) for i, v in enumerate(vectors)] + [(None, vectors[0].tolist(), 3), (5, vectors[5].tolist(), 3)]
    unusable = [(900, None, 3), (901, [1.0, None] * 3, 3), (902, [float("nan")] * 6, 3), (903, [float("inf")] * 6, 3), (904, [], 3), (905, [1.0], 3)]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<float>, component int").repartition(3)
    got = whiten(table.where(finite("embedding")).select("vec_id", in_steps("embedding").alias("x"), "component")).toPandas()
    assert len(got) == 4 * len(rows) and (got.n == 300).all() and (got.identity_error < 1e-10).all()

    x = np.floor(vectors.astype(float) * 256)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    direct = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    once = got.dropna(subset="vec_id").drop_duplicates(["vec_id", "component"])
    assert np.allclose(np.abs(once.pivot(index="vec_id", columns="component", values="whitened")), np.abs(direct), atol=1e-9)
    assert np.allclose(once.explained[once.vec_id == 0], values[::-1][:4] / values.sum())
    exact = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert (once[once.component == 1].sort_values("vec_id").deviation.to_numpy() == exact).all()


def test_deviation_is_exact_up_to_64_bits():
    x = np.array([[3_000_000_000, 1], [5, 1], [4_000_000_000, 1]])
    assert squared_deviation(x, [0, 0], 1) == [9 * 10**18 + 1, 26, None]


@pytest.mark.parametrize("vectors", [[], [[1, 2]], [[4, 4]] * 5])
def test_without_variance_there_are_no_components(spark, vectors):
    assert whiten(spark.createDataFrame([(1, v) for v in vectors], "vec_id long, x array<long>")).count() == 0
