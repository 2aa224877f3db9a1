"""Whitening against numpy's own eigenvectors."""

import numpy as np
import pytest

from lakeshore.llm.whitening import above, fit, fixed_point, inside_circle, lower_bound, whitened

SCHEMA = "vec_id long, embedding array<float>, x string, deviation string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "kept aside", None) for i, v in enumerate(vectors)], SCHEMA)


def test_components_match_a_dense_solver(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.standard_normal((400, 12)) @ draw.standard_normal((12, 12)) / 9).astype(np.float32)
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [float("inf")] + [1.0] * 11]
    points = fixed_point(table(spark, [*vectors.tolist(), vectors[0].tolist(), *odd]))
    x = np.floor(np.vstack([vectors, vectors[:1]]).astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    model = fit(points, 8)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    assert (model.n, model.sums) == (n, sums.tolist())
    assert model.explained == pytest.approx(values[::-1][:8] / values.sum(), rel=1e-9)
    assert model.identity_error < 1e-9
    rows = {r.vec_id: r for r in whitened(points, ["vec_id"], model).collect()}
    assert sorted(rows) == list(range(n))
    expected = (x - sums / n) @ components[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    for i, row in rows.items():
        assert row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert np.abs(row.whitened) == pytest.approx(np.abs(expected[i]), abs=1e-8)
    got = np.array([rows[i].whitened for i in range(n)])
    assert np.abs(np.cov(got.T, bias=True) - np.eye(8)).max() < 1e-8


@pytest.mark.parametrize("values", [[9, 9, 9, 4, 1, 0], [5, 4, 3, 2, 1, 1], [1] * 6, [7, 1e-3, 1e-3, 0, 0, 0],
                                    [3, 3 - 1e-9, 1, 1, 1, 0]])
def test_equal_and_close_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((6, 6)))
    matrix = turn @ np.diag(values) @ turn.T
    for wanted in range(1, 1 + sum(v > 0 for v in values)):
        low = lower_bound(matrix, wanted, 10.0)
        count = above(matrix, low)
        assert count >= wanted and count == sum(v > low for v in values)
        found, vectors = inside_circle(matrix, low, 10.0, count)
        assert found == pytest.approx(values[:count], abs=1e-12)
        assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12


def test_nothing_to_whiten(spark):
    assert fit(fixed_point(table(spark, [])), 8).n == 0
    same = fixed_point(table(spark, [[1.0, 2.0]] * 3))
    model = fit(same, 8)
    assert len(model.values) == 0
    assert [(r.deviation, r.whitened) for r in whitened(same, ["vec_id"], model).collect()] == [(0, [])] * 3
    line = fit(fixed_point(table(spark, [[1.0, 2.0], [2.0, 4.0], [4.0, 8.0]])), 8)
    assert len(line.values) == 1 and line.explained[0] == pytest.approx(1)
    with pytest.raises(ValueError):
        fit(fixed_point(table(spark, [[1.0, 2.0], [2.0]])), 8)
