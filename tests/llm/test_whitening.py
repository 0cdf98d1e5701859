"""Whitened components against NumPy's own eigenvalues, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from scorebook.llm.whitening import count_above, leading_components, tridiagonal, whiten


def plain(rows):
    """Deviation and components of each usable row, from all distinct vectors at once."""
    usable = [(k, tuple(math.floor(256 * float(np.float32(c))) for c in v)) for k, v in rows
              if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({x for _, x in usable}), float)
    n, mean = len(fit), fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    sums = [sum(int(v) for v in column) for column in fit.T]
    deviation = [(k, sum((n * a - s) ** 2 for a, s in zip(x, sums))) for k, x in usable]
    places = [(k, (np.array(x) - mean) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
              for k, x in usable]
    return n, deviation, places, values[::-1][:4] / values.sum()


def test_components_equal_numpy(spark):
    random = np.random.default_rng(2)
    spread = np.array([1.0, 0.7, 0.5, 0.3, 0.2, 0.2, 0.1, 0.1, 0.05, 0.01])
    rows = [(i, (random.standard_normal(10) * spread + 3).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]
    rows += [(5, None), (6, [None] * 10), (7, [math.nan] * 10), (8, [1.0] * 9 + [math.inf]),
             (9, [1.0] * 9), (10, []), (None, rows[3][1])]
    table = spark.createDataFrame([(k, v, 1) for k, v in rows],
                                  "vec_id long, embedding array<float>, n int").repartition(5)
    got = whiten(table).collect()
    n, deviation, places, explained = plain([r for r in rows if r[1] is None or len(r[1]) == 10])
    assert len(got) == 4 * len(deviation) and {r.n for r in got} == {n}
    assert sorted((str(r.vec_id), r.deviation) for r in got if r.component == 1) == \
        sorted((str(k), d) for k, d in deviation)
    assert max(r.identity_error for r in got) < 1e-9
    for c in range(4):
        ours = {r.vec_id: r.whitened for r in got if r.component == c + 1}
        theirs = {k: p[c] for k, p in places}
        sign = np.sign(ours[0] * theirs[0])
        assert all(abs(ours[k] - sign * theirs[k]) < 1e-8 for k in theirs)
        assert all(r.explained == pytest.approx(explained[c], rel=1e-9)
                   for r in got if r.component == c + 1)


def test_hard_spectra():
    """Equal eigenvalues, tiny ones and few dimensions."""
    random = np.random.default_rng(4)
    for spectrum in ([5, 5, 5, 5, 5, 1], [1] * 30, [1e6, 1, 1e-3, 1e-5, 1e-5], [3.0], [2, 0, 0],
                     [9, 8, 7.999999, 7.999998, 7.99, 7.98] + [1] * 50, list(range(1, 200)),
                     [1000] + [1 + i / 1e4 for i in range(60)]):
        dims = len(spectrum)
        q = np.linalg.qr(random.standard_normal((dims, dims)))[0]
        matrix = (q * spectrum) @ q.T
        matrix = (matrix + matrix.T) / 2
        want = np.sort([v for v in spectrum if v > 0])[::-1][:4]
        values, axes = leading_components(matrix)
        assert np.allclose(values, want, rtol=1e-9, atol=1e-12 * max(spectrum))
        assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
        assert np.abs(matrix @ axes - axes * values).max() < 1e-10 * max(spectrum)


def test_eigenvalues_are_counted():
    random = np.random.default_rng(1)
    for dims in (1, 2, 3, 20):
        a = random.standard_normal((dims, dims))
        a = a + a.T - np.diag(np.diag(a))
        for shift in (-2, -0.1, 0, 0.3, 4):
            assert count_above(tridiagonal(a), shift) == (np.linalg.eigvalsh(a) > shift).sum()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []


def test_very_large_entries(spark):
    """The second direction is nothing beside the first; deviations don't fit 64 bits."""
    table = spark.createDataFrame([(i, [1e12 * i, float(i % 3)]) for i in range(6)],
                                  "vec_id long, embedding array<double>")
    rows = whiten(table).collect()
    assert len(rows) == 6 and all(r.deviation is None for r in rows)
