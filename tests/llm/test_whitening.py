"""Whitened vectors against numpy on the whole table."""

from __future__ import annotations

import numpy as np
import pytest

from barsmith.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x int, at string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, i, "a", None) for i, v in vectors], SCHEMA)


def test_equals_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    known = (rng.normal(size=(9000, 6)) @ rng.normal(size=(6, 6)) / 4).astype(np.float32)
    vectors = [(i, v.tolist()) for i, v in enumerate(known)] + [(10_000 + i, known[0].tolist()) for i in range(3000)]
    odd = [(-1, None), (-2, []), (-3, [1.0] * 5 + [float("nan")]), (-4, [1.0] * 5 + [None]), (-5, [float("-inf")] * 6), (None, known[1].tolist())]
    rows = whiten(table(spark, vectors + odd), components=4).collect()
    assert len(rows) == 4 * (len(vectors) + 1)

    x = np.floor(known.astype(float) * 256)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.zeros((len(known), 4))
    for r in rows:
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())
        place = 1 if r.vec_id is None else 0 if r.vec_id >= 10_000 else r.vec_id
        assert r.deviation == int(((n * x[place] - total) ** 2).sum())
        if r.vec_id is not None and r.vec_id < 10_000:
            got[r.vec_id, r.component - 1] = r.whitened
    signs = np.sign((got * expected).sum(axis=0))
    np.testing.assert_allclose(got * signs, expected, atol=1e-9)


def test_too_few_vectors_and_no_variance(spark):
    assert whiten(table(spark, [])).collect() == []
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    assert {r.component for r in whiten(table(spark, [(1, [1.0, 2.0]), (2, [2.0, 2.0])])).collect()} == {1}
    with pytest.raises(ValueError, match="length"):
        whiten(table(spark, [(1, [1.0, 2.0]), (2, [2.0])]))
