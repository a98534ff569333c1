"""Whitened components against a direct eigenvalue solver over the same rows."""

import math
import os

import numpy as np
import pytest

from salesmesh.llm import whitening


def steps(vector):
    if vector and all(c is not None and math.isfinite(c) for c in vector):
        return tuple(math.floor(64 * c) + 1_000_000 for c in vector)


def expected(rows):
    """Count, sums, eigenvalue shares and whitened rows by numpy's symmetric solver."""
    kept = [(i, steps(v)) for i, v in rows if steps(v)]
    fit = sorted({x for _, x in kept})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[c - s / n for c, s in zip(x, sums)] for x in fit])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    return kept, n, sums, values[::-1], vectors[:, ::-1], np.trace(covariance)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_eigenvalue_solver(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding").collect()
    kept, n, sums, values, vectors, trace = expected(rows)
    found = whitening.whitened_embeddings(spark, base).toPandas()
    assert len(found) == 16 * len(kept)
    assert set(found["n"]) == {n} and found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9
    deviation = sorted((i, sum((n * c - s) ** 2 for c, s in zip(x, sums))) for i, x in kept)
    first = found[found["component"] == 1]
    assert sorted(zip(first["vec_id"], first["deviation"])) == deviation
    by_id = {}
    for i, x in kept:
        by_id.setdefault(i, []).append([c - s / n for c, s in zip(x, sums)])
    for k in range(1, 17):
        part = found[found["component"] == k]
        assert np.allclose(part["explained"], values[k - 1] / trace, rtol=1e-9)
        whitened = {i: (np.array(v) @ vectors[:, k - 1] / math.sqrt(values[k - 1])).tolist() for i, v in by_id.items()}
        got = sorted(zip(part["vec_id"], part["whitened"]))
        want = sorted((i, w) for i, ws in whitened.items() for w in ws)
        flipped = sorted((i, -w) for i, w in want)
        assert any(np.allclose([w for _, w in got], [w for _, w in side], atol=1e-6) for side in (want, flipped))


def test_factor_and_rotations():
    rng = np.random.default_rng(5)
    for rank, size in ((7, 7), (3, 8), (1, 5), (0, 4)):
        root = rng.normal(size=(size, rank)) * 10.0 ** -np.arange(rank)
        v = root @ root.T
        g = whitening.pivoted_cholesky(v)
        assert g.shape[1] == rank and np.allclose(g @ g.T, v, rtol=1e-12, atol=1e-13)
        values, directions = whitening.principal_components(v)
        assert np.allclose(directions @ directions.T, np.eye(rank), atol=1e-12)
        assert np.allclose(values, np.linalg.svd(root, compute_uv=False)[:rank] ** 2, rtol=1e-6)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0]), (1, [1.0, 0.0]), (None, [0.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, []), (6, [1.0, None])]
    rows += [(7, [nan, 1.0]), (8, [1.0, -inf]), (9, [2.0]), (10, [3.0, 2.0])]
    vectors = spark.createDataFrame([(*r, 0.5) for r in rows], "vec_id long, embedding array<double>, x double")
    found = whitening.whiten(vectors).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in found) == sorted((i, c) for i in (0, 1, 1, 3, 10) for c in (1, 2))
    assert {r["n"] for r in found} == {4}
    assert {r["deviation"] for r in found if r["vec_id"] == 10} == {(4 * 192 - 256) ** 2 + (4 * 128 - 192) ** 2}
    huge = spark.createDataFrame([(1, [1e300]), (2, [-1e300])], "vec_id long, embedding array<double>")
    assert {(r["deviation"], round(abs(r["whitened"]), 6)) for r in whitening.whiten(huge).collect()} == {(None, 1.0)}
    assert whitening.whiten(vectors.where("vec_id = 10")).count() == 0  # one vector has no spread
    assert whitening.whiten(vectors.limit(0)).columns == whitening.whiten(vectors).columns
