"""Whitening against numpy on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from dirloom.llm import whitening


def test_coordinates_equal_a_local_calculation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    draw = np.random.default_rng(6)
    vectors = (draw.normal(size=(90, 6)) * [5, 3, 2, 1, 1, 0.5] + 2).tolist()
    rows = [(n, v) for n, v in enumerate(vectors + vectors[:30] * 2)]
    odd = [(500, None), (501, []), (502, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (503, [float("nan")] * 6), (504, [float("inf")] + [0.0] * 5)]
    df = spark.createDataFrame([(*row, 1, 2) for row in rows + odd], "vec_id long, embedding array<double>, x int, index int")
    got = whitening.whitened(df, count=3).toPandas().sort_values("vec_id")

    whole = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    fit = np.unique(whole, axis=0)
    n, total = len(fit), fit.sum(0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 3 * len(rows) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for c in range(3):
        part = got[got.component == c + 1]
        expected = (whole - total / n) @ axes[:, -1 - c] / np.sqrt(variances[-1 - c])
        sign = np.sign(expected[0] * part.whitened.iloc[0])
        np.testing.assert_allclose(part.whitened, sign * expected, atol=1e-9)
        np.testing.assert_allclose(part.explained, variances[-1 - c] / variances.sum())
        assert part.deviation.tolist() == ((n * whole - total) ** 2).sum(1).tolist()


def test_vectors_without_variance_or_of_different_length(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitening.whitened(frame([])).count() == 0
    assert whitening.whitened(frame([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitening.whitened(frame([(1, [1.0, 2.0]), (2, [1.0, 3.0])])).select("component").distinct().count() == 1
    with pytest.raises(ValueError):
        whitening.whitened(frame([(1, [1.0, 2.0]), (2, [1.0])]))
