"""Whitening against a plain eigenvalue decomposition, on small made-up vectors."""

import numpy as np
import pytest

from twinlake.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, id int, x string"


def vectors(spark, rows):
    """Vectors in a table whose other columns have names that the operator uses itself."""
    return whitening.on_grid(spark.createDataFrame([(i, v, 0, "") for i, v in rows], SCHEMA), "vec_id", "embedding")


def test_components_match_plain_decomposition(spark):
    rng = np.random.default_rng(5)
    v = rng.normal(size=(300, 9)) @ rng.normal(size=(9, 9)) + 3
    v[200:] = v[7]
    odd = [(900, None), (901, [None] * 9), (902, [float("nan")] * 9), (903, [1.0] * 8 + [float("inf")]), (904, []), (905, [1.0, 2.0])]
    grid = vectors(spark, [*enumerate(v.tolist()), *odd, (7, v[7].tolist())])
    w = whitening.fit(grid)
    x = np.floor(v * 256)
    once = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(once.T, bias=True))
    assert (w.n, w.sums) == (len(once), once.sum(axis=0).tolist())
    assert w.eigenvalues == pytest.approx(values[::-1][:4], rel=1e-12)
    assert w.explained == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-12)
    assert np.abs((w.components * axes.T[::-1][:4]).sum(axis=1)) == pytest.approx(np.ones(4), abs=1e-12)
    assert w.identity_error < 1e-10
    got = whitening.whiten(grid, w).orderBy("id").collect()
    assert [r.id for r in got] == sorted([*range(300), 7])
    want = (x - once.mean(axis=0)) @ w.components.T / np.sqrt(w.eigenvalues)
    assert np.array([r.whitened for r in got if r.id < 7]) == pytest.approx(want[:7], abs=1e-9)
    assert [r.deviation for r in got[:7]] == [int(((len(once) * r - once.sum(axis=0)) ** 2).sum()) for r in x[:7]]


def test_small_eigenvalues_keep_their_digits():
    rng = np.random.default_rng(2)
    turn, _ = np.linalg.qr(rng.normal(size=(7, 7)))
    scale = np.array([1e4, 1e2, 1.0, 1e-1, 1e-2, 1e-3, 1e-4])
    a = (turn * scale) @ turn.T
    columns = whitening.orthogonal_columns(whitening.triangular_factor((a + a.T) / 2))
    assert (columns**2).sum(axis=0) == pytest.approx(scale, rel=1e-7)
    assert columns @ columns.T == pytest.approx(a, abs=1e-10)


def test_few_directions_and_no_rows(spark):
    line = vectors(spark, [(i, [float(i), 2.0 * i, 5.0]) for i in range(6)])
    w = whitening.fit(line)
    assert len(w.eigenvalues) == 1 and w.explained[0] == pytest.approx(1)
    same = vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[], []]
    none = vectors(spark, [(1, None)])
    assert whitening.fit(none) is None and whitening.whiten(none, None).count() == 0


def test_entries_beyond_a_long(spark):
    # Sums stay exact where products exceed 64 bits; only the distance itself has no value then.
    grid = vectors(spark, [(1, [3e16, 0.0]), (2, [3e16, 1.0]), (3, [-3e16, 0.0])])
    w = whitening.fit(grid)
    assert w.sums == [int(3e16) * 256, 256]
    assert {r.deviation for r in whitening.whiten(grid, w).collect()} == {None}
    assert whitening.distances(np.array([[2**31], [2]]), 1, [0]) == [2**62, 4]
