"""Grouped Gaussian mixtures: planted clusters, degenerate groups and the report's laws."""

import numpy as np
import pytest

from tablelearn.operators import gmm


def test_planted_clusters(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(200):
        c = (0.0, 0.0) if i % 2 == 0 else (30.0, 5.0)
        rows.append(("a", i, [c[0] + rng.normal(), c[1] + 2 * rng.normal()]))
    pts = spark.createDataFrame(rows, "g string, id long, features array<double>")
    got = sorted(gmm.fit(pts, ["g"], "id", 2, max_iter=100, tol=1e-9).collect(), key=lambda r: r.component)
    x = np.array([r[2] for r in rows])
    for r, idx in zip(got, [slice(0, None, 2), slice(1, None, 2)]):
        np.testing.assert_allclose(r.mean, x[idx].mean(axis=0), rtol=1e-6, atol=1e-6)
        np.testing.assert_allclose(np.array(r.cov), np.cov(x[idx].T, bias=True), rtol=1e-5, atol=1e-6)
        assert r.weight == pytest.approx(0.5, abs=1e-9)


def test_repeated_points(spark):
    pts = spark.createDataFrame([("a", 1, [1.0, 1.0]), ("a", 2, [1.0, 1.0]), ("a", 3, [5.0, 2.0])],
                                "g string, id long, features array<double>")
    got = sorted(gmm.fit(pts, ["g"], "id", 3).collect(), key=lambda r: r.component)
    assert len(got) == 2
    assert sum(r.weight for r in got) == pytest.approx(1.0, abs=1e-9)
    np.testing.assert_allclose([r.mean for r in got], [[1.0, 1.0], [5.0, 2.0]], atol=1e-6)
