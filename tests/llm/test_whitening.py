"""Whitening against numpy's eigenvectors, also of vectors that vary in few directions."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from vaultline.llm import whitening

SCHEMA = "vec_id long, vector array<long>"


def table(spark, rows: np.ndarray):
    return spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], SCHEMA)


def test_components_match_numpy(spark):
    rng = np.random.default_rng(4)
    rows = (rng.standard_normal((500, 12)) * 2.0 ** np.arange(12)).round().astype(int) + 1_000_000
    rows = np.vstack([rows, np.repeat(rows[:1], 400, axis=0)])  # copies must not count
    fit = np.unique(rows, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (rows - fit.mean(0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = whitening.whiten(table(spark, rows), 5).toPandas().sort_values(["vec_id", "component"])
    held = got.whitened.to_numpy().reshape(-1, 5)
    assert np.abs(held - want * np.sign((held * want).sum(0))).max() < 1e-9
    assert np.allclose(got.explained[:5], values[::-1][:5] / values.sum(), rtol=1e-10)
    exact = ((len(fit) * rows.astype(object) - fit.sum(0)) ** 2).sum(1)
    assert got.deviation[::5].to_list() == [Decimal(int(e)) for e in exact]
    assert got.identity_error.max() < 1e-9 and set(got.n) == {len(fit)}


@pytest.mark.parametrize("values", [[5, 5, 5, 5], [9, 9, 1, 1], [4, 2, 0], [1, 0, 0, 0], [3], [1e12, 1, 1e-6], [7, 5, 3]])
def test_matrices_with_repeated_and_zero_eigenvalues(values):
    rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    a = rotation @ np.diag(values) @ rotation.T
    basis = whitening.leading_components(a, len(values))
    assert np.allclose(basis.T @ basis, np.eye(len(values)), atol=1e-12)
    assert np.allclose(basis.T @ a @ basis, np.diag(sorted(values, reverse=True)), atol=1e-12 * max(values))


def test_odd_rows(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA), 3).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], SCHEMA), 3).count() == 0
    rows = [(1, [0, 0]), (1, [0, 0]), (None, [2, 2]), (3, None), (4, []), (5, [1, 2, 3])]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, r.deviation, round(abs(r.whitened), 9)) for r in got) == [
        (0, 1, 2, 8, 1.0), (1, 1, 2, 8, 1.0), (1, 1, 2, 8, 1.0)
    ]


def test_large_numbers_stay_exact(spark):
    rows = [(1, [0, 3]), (2, [1 << 61, 0]), (3, [1 << 40, 1])]
    got = {r.vec_id: r.deviation for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA), 1).where("vec_id != 2").collect()}
    total = (1 << 61) + (1 << 40)
    assert got[3] == (3 * (1 << 40) - total) ** 2 + (3 - 4) ** 2
