"""Tiled search against scoring every pair."""

import math
import os

import pytest
from pyspark.sql import functions as F

from salesmesh.llm import vector_search


def brute_force(rows, step, k):
    good = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in good if i % step == 0):
        scored = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("tile", [2048, 7])
def test_matches_all_pairs(spark, monkeypatch, folder, tile):
    monkeypatch.setattr(vector_search, "TILE_ROWS", tile)
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert {tuple(r) for r in vector_search.nearest_vectors(spark, base).collect()} == brute_force(rows, 20, 20)


def test_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.5]) for i in range(40)]
    rows += [(100, None), (101, []), (102, [1.0, None]), (103, [nan, 1.0]), (104, [1.0, -inf]), (105, [2.0]), (106, [0.01, -0.01])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    found = vector_search.top_matches(vectors, F.col("vec_id") % 5 == 0, k=3).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 5, 3)
    assert vector_search.top_matches(vectors.limit(0), F.lit(True)).count() == 0
