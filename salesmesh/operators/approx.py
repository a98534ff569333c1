"""Approximate aggregates: cheaper than exact answers on the full history,
with stated error bounds.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation;
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``)
  with rank error 1/10000;
* heavy products use mergeable Misra-Gries summaries: every task keeps at
  most ``k`` counters however many products it sees, so memory is bounded,
  and each estimate is low by at most ``N / (k + 1)`` units.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmesh.session import shared_root, ship_package


def approx_active_customers_by_month(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per calendar month."""
    return silver.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers")
    )


def approx_distinct_orders_by_category(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct order ids per category among cleaned, undeduplicated lines."""
    return cleaned.groupBy("category").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("est_orders")
    )


def approx_order_value_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of line net revenue per region.

    NaN and NULL revenues are left out; a region with nothing else has n = 0
    and NULL quantiles.
    """
    value = F.when(~F.isnan("net_revenue"), F.col("net_revenue"))
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (
        silver.groupBy("region")
        .agg(F.count(value).alias("n"), q.alias("q"))
        .select("region", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def _compress(counters: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count, drop non-positive counters."""
    if len(counters) <= k:
        return counters
    cut = counters.nlargest(k + 1).iloc[-1]
    counters = counters - cut
    return counters[counters > 0]


def _heavy_summary(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="float64")
        total = 0.0
        for pdf in batches:
            total += float(pdf["quantity"].sum())
            counts = pdf.groupby("product_id")["quantity"].sum().astype("float64")
            counters = _compress(counters.add(counts, fill_value=0.0), k)
        out = pd.DataFrame({"product_id": counters.index.astype(object), "units": counters.values})
        totals = pd.DataFrame({"product_id": [None], "units": [total]})
        yield pd.concat([out, totals], ignore_index=True)

    return summarize


def approx_heavy_products(silver: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Products selling at least ``share`` of all units, with estimated units.

    One pass: each task summarises its rows into at most ``k = 2 / error``
    counters plus its unit total; the small summaries are summed per product
    (estimates low by at most ``N / (k + 1)``, half the allowed error), and a
    product is reported when its estimate reaches ``share - error / 2`` of
    ``N``, so every product at ``share`` or more appears and none below
    ``share - error`` does.
    """
    spark = silver.sparkSession
    ship_package(spark)
    shared_root(spark)
    k = int(round(2 / error))
    summaries = silver.select("product_id", "quantity").where(F.col("product_id").isNotNull())
    summaries = summaries.mapInPandas(_heavy_summary(k), "product_id string, units double")
    merged = summaries.groupBy("product_id").agg(F.sum("units").alias("units")).checkpoint()
    total = merged.where(F.col("product_id").isNull()).agg(F.sum("units")).scalar()
    return merged.where(
        F.col("product_id").isNotNull() & (F.col("units") >= F.lit(share - error / 2) * total)
    ).select("product_id", F.col("units").alias("est_units"))
