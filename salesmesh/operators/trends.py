"""Reports over days and levels: buying episodes, trailing revenue and subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchase_episodes(silver: DataFrame, quiet_days: int = 30) -> DataFrame:
    """Split each customer's orders into episodes: a gap of more than ``quiet_days`` starts a new one.

    Orders are first reduced to one row per customer and day, so a customer
    with a large share of all orders brings no more rows than there are days.
    """
    dated = silver.where("order_date is not null")
    days = dated.groupBy("customer_id", "order_date").agg(F.count("*").alias("orders"), F.sum("net_revenue").alias("net_revenue"))
    in_order = Window.partitionBy("customer_id").orderBy("order_date")
    starts = F.coalesce(F.datediff("order_date", F.lag("order_date").over(in_order)) > quiet_days, F.lit(True))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("episode", F.sum("starts").over(in_order))
    return numbered.groupBy("customer_id", "episode").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("orders").alias("orders"),
        F.sum("net_revenue").alias("net_revenue"),
    ).drop("episode")


def trailing_revenue(silver: DataFrame, days: int = 28) -> DataFrame:
    """Net revenue of the last ``days`` days per region and day, beside the same days a year before.

    Listed are the days whose window holds an order.  Each day's total is added
    to the windows it belongs to, so nothing is subtracted again and a NaN
    stays in the windows that hold it.  Few rows move: one per region and day.
    """
    daily = silver.where("order_date is not null").groupBy("region", "order_date").agg(F.sum("net_revenue").alias("revenue"))
    holding = F.explode(F.sequence("order_date", F.date_add("order_date", days - 1))).alias("day")
    windows = daily.select("region", holding, "revenue").groupBy("region", "day").agg(F.sum("revenue").alias("revenue"))
    before = windows.select(F.col("region").alias("same_region"), F.col("day").alias("day_before"), F.col("revenue").alias("revenue_before"))
    same = F.col("region").eqNullSafe(F.col("same_region")) & (F.add_months("day", -12) == F.col("day_before"))
    return windows.join(before, same, "left").select(
        "region",
        "day",
        F.col("revenue").alias(f"net_revenue_{days}d"),
        F.coalesce("revenue_before", F.lit(0.0)).alias(f"net_revenue_{days}d_year_before"),
    )


def revenue_subtotals(silver: DataFrame) -> DataFrame:
    """Net revenue and orders by region, category and year, with every subtotal and the grand total.

    ``all_regions``, ``all_categories`` and ``all_years`` mark totalled columns,
    which tells them apart from a NULL in the data.  Orders are summed to full
    detail first; only those sums are repeated for the eight levels.
    """
    detail = silver.groupBy("region", "category", "year").agg(F.sum("net_revenue").alias("revenue"), F.count("*").alias("orders"))
    totalled = {"region": "all_regions", "category": "all_categories", "year": "all_years"}
    flags = [(F.grouping(column) == 1).alias(flag) for column, flag in totalled.items()]
    sums = detail.cube(*totalled).agg(*flags, F.sum("revenue").alias("net_revenue"), F.sum("orders").alias("total_orders"))
    return sums.select(*totalled, *totalled.values(), "net_revenue", "total_orders")
