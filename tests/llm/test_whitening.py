from __future__ import annotations

import math

import numpy as np
import pytest

from keyflow.llm.whitening import count_above, fit_whitening, leading_eigenpairs, whiten, whitened_components


def test_counts_equal_those_of_all_eigenvalues():
    own = np.random.default_rng(0)
    for _ in range(300):
        a = own.integers(-2, 3, (own.integers(1, 9),) * 2).astype(float)
        for shift in (0.5, -0.3, 1.7):
            assert count_above(a + a.T, shift) == (np.linalg.eigvalsh(a + a.T) > shift).sum()


def test_leading_pairs_also_where_eigenvalues_are_equal_or_zero():
    own = np.random.default_rng(1)
    x = own.standard_normal((300, 40))
    turned = np.linalg.qr(own.standard_normal((7, 7)))[0]
    for a, most in ((x.T @ x / 300, 8), (np.diag([3.0, 3, 3, 1, 1, 0, 0]), 8), (turned @ np.diag([2.0, 2, 2, 1, 1, 1, 0]) @ turned.T, 5), (np.zeros((3, 3)), 2)):
        values, vectors = leading_eigenpairs((a + a.T) / 2, most)
        want = np.linalg.eigvalsh(a)[::-1]
        assert len(values) == min(most, (want > 1e-9).sum())
        assert np.allclose(values, want[:len(values)], rtol=1e-13, atol=0)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
        assert np.allclose(a @ vectors.T, vectors.T * values, atol=1e-12)


@pytest.fixture()
def vectors(spark):
    own = np.random.default_rng(2)
    rows = [(i, (own.standard_normal(12) * np.arange(12, 0, -1) / 10).tolist()) for i in range(200)]
    odd = [(900, None), (901, []), (902, [0.5] * 11 + [None]), (903, [0.5] * 11 + [math.inf]), (904, [math.nan] * 12), (905, [0.5] * 5), (None, rows[0][1]), (0, rows[0][1])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)


def test_components_equal_those_of_the_whole_matrix(vectors):
    rows = [r for r in vectors.collect() if r["embedding"] and len(r["embedding"]) == 12 and all(v is not None and math.isfinite(v) for v in r["embedding"])]
    x = np.floor(1024 * np.array([r["embedding"] for r in rows], float)).astype(int) + 100_000
    n, values = len(x), np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert n == 202
    got = whitened_components(vectors).toPandas()
    assert len(got) == 8 * n and (got["n"] == n).all() and got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9
    for k, own in got.groupby("component"):
        assert np.allclose(own["explained"], values[k - 1] / values.sum(), rtol=1e-12)
        assert abs(own["whitened"].mean()) < 1e-9 and abs(own["whitened"].var(ddof=0) - 1) < 1e-9
    far = {r["vec_id"]: int(((n * v - x.sum(0)) ** 2).sum()) for r, v in zip(rows, x)}
    assert all(far[None if np.isnan(i) else int(i)] == d for i, d in zip(got["vec_id"], got["deviation"]))
    first = got[(got["component"] == 1)].set_index("vec_id")["whitened"]
    axis = np.linalg.eigh(np.cov(x.T, bias=True))[1][:, -1]
    want = {r["vec_id"]: (v - x.mean(0)) @ axis / math.sqrt(values[0]) for r, v in zip(rows, x)}
    assert np.allclose(abs(first[5]), abs(want[5])) and np.sign(first[5] * want[5]) == np.sign(first[6] * want[6])


def test_tables_without_spread_or_rows(vectors, spark):
    assert whitened_components(vectors.limit(0)).collect() == []
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitened_components(same).collect() == []
    two = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    model = fit_whitening(two)
    assert len(model.values) == 1
    assert sorted(abs(round(r["whitened"][0], 9)) for r in whiten(two, model).collect()) == [1.0, 1.0]
    wide = spark.createDataFrame([(1, [0.0]), (2, [4e6])], "vec_id long, embedding array<double>")
    assert [r["deviation"] for r in whiten(wide, fit_whitening(wide)).collect()] == [None, None]  # beyond 64 bits
