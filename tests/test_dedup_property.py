"""Keyed deduplication agrees with a brute-force survivor pick on generated
rows with NULLs, NaN, ties and repeated keys."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmesh.operators.quality import dedup_by_key

SCHEMA = "k string, t timestamp_ntz, s string, x double, n int"

KEYS = st.sampled_from(["a", "b", None])
TIMES = st.sampled_from([dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), None])
TEXT = st.sampled_from(["", "A", "a", "b", "é", None])
NUMS = st.sampled_from([0.0, -1.0, 2.5, float("nan"), None])
INTS = st.sampled_from([0, 1, -3, None])


def _asc(v):
    if v is None:
        return (2, 0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0)
    return (0, v)


def _expected(rows):
    best = {}
    for r in rows:
        k, t = r[0], r[1]
        rank = ((1, 0) if t is None else (0, -t.timestamp()),) + tuple(_asc(v) for v in r[2:])
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def _same(a, b):
    return all(
        (x is None and y is None)
        or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
        or x == y
        for x, y in zip(a, b)
    )


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(KEYS, TIMES, TEXT, NUMS, INTS), min_size=1, max_size=30))
def test_survivor_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r[0]: tuple(r) for r in dedup_by_key(df, ["k"], latest="t").collect()}
    want = _expected(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert _same(got[k], want[k]), (got[k], want[k])
