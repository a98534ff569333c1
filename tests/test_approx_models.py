"""Approximate aggregates within their stated bounds of the exact answers,
and sanity checks of the learned views."""

import math
import os

from pyspark.sql import functions as F

from salesmesh.operators import approx as A
from salesmesh.plans.silver import cleaned_rows, silver_rows
from salesmesh.sources.landed import read_order_lines


def _silver(spark, d):
    return silver_rows(read_order_lines(spark, d))


def _key(r, n):
    return tuple(r[:n])


def test_distinct_estimates_within_five_percent(spark, data_dir):
    silver = _silver(spark, data_dir)
    est = {_key(r, 2): r[2] for r in A.approx_active_customers_by_month(silver).collect()}
    exact = {
        _key(r, 2): r[2]
        for r in silver.groupBy("year", "month").agg(F.countDistinct("customer_id")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    cleaned = cleaned_rows(read_order_lines(spark, data_dir))
    est = {r[0]: r[1] for r in A.approx_distinct_orders_by_category(cleaned).collect()}
    exact = {r[0]: r[1] for r in cleaned.groupBy("category").agg(F.countDistinct("order_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, small_dir):
    silver = _silver(spark, small_dir)
    values = {}
    for region, v in silver.select("region", "net_revenue").collect():
        if v is not None and not math.isnan(v):
            values.setdefault(region, []).append(v)
    for row in A.approx_order_value_quantiles(silver).collect():
        vals = sorted(values[row["region"]])
        n = len(vals)
        assert row["n"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert got in vals
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_products_bounds(spark, data_dir):
    silver = _silver(spark, data_dir)
    units = {r[0]: r[1] for r in silver.groupBy("product_id").agg(F.sum("quantity")).collect()}
    total = sum(units.values())
    est = {r[0]: r[1] for r in A.approx_heavy_products(silver).collect()}
    for p, u in units.items():
        if u >= 0.01 * total:
            assert p in est
        if u < 0.009 * total:
            assert p not in est
    for p, e in est.items():
        assert abs(e - units[p]) <= 0.001 * total


def test_misra_gries_summary_is_bounded_and_low(spark):
    # Made-up skewed stream: one product holds a third of all units.
    rows = [("hot", 5)] * 300 + [(f"p{i}", 1) for i in range(3000)] + [("warm", 2)] * 200
    df = spark.createDataFrame(rows, "product_id string, quantity int").repartition(4)
    out = {r[0]: r[1] for r in A.approx_heavy_products(df, share=0.05, error=0.01).collect()}
    total = 300 * 5 + 3000 + 400
    assert set(out) == {"hot", "warm"}
    assert 1500 - 0.01 * total <= out["hot"] <= 1500
    assert 400 - 0.01 * total <= out["warm"] <= 400
