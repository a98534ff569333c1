"""Report jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)``, reads ``order_lines`` there, builds the
silver rows and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmesh.operators import approx as A
from salesmesh.operators import models as M
from salesmesh.operators import reports as R
from salesmesh.operators import trends as T
from salesmesh.operators.baskets import products_bought_together as products_in_same_orders
from salesmesh.operators.similar_names import product_names
from salesmesh.operators.similar_names import similar_product_names as similar_names
from salesmesh.plans.silver import cleaned_rows, silver_rows
from salesmesh.session import new_run_dir
from salesmesh.sources.landed import read_order_lines
from salesmesh.sources.tables import overwrite_table, read_table


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_rows(read_order_lines(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, order count and average per year, month and category."""
    return R.sales_by_category(_silver(spark, data_dir))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, order count and average per region over all time."""
    return R.sales_by_region(_silver(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, net revenue, average order value, first and last order date."""
    return R.customer_summary(_silver(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per calendar month, summed from the category aggregate."""
    return R.monthly_revenue(R.sales_by_category(_silver(spark, data_dir)))


def monthly_revenue_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trend in chronological order, with positions."""
    return R.monthly_revenue_ordered(monthly_revenue(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in the top ten by net revenue, keeping every tie."""
    return R.top_products(_silver(spark, data_dir), 10)


def top_products_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-product list ordered by rank for display."""
    return R.top_products_ordered(top_products(spark, data_dir))


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region by net revenue, highest first."""
    return R.region_ranking(sales_by_region(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly the twenty customers with the highest net revenue."""
    return R.top_customers(customer_summary(spark, data_dir), 20)


def region_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue and order count per region and calendar month."""
    return R.region_monthly_revenue(_silver(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and net revenue and order count per order day."""
    return R.daily_revenue(_silver(spark, data_dir))


def discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """What discounts cost per category and year."""
    return R.discount_by_category(_silver(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top five products by net revenue in each category, keeping ties."""
    return R.top_products_per_category(_silver(spark, data_dir), 5)


def top_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest net revenue in each region."""
    return R.top_customers_per_region(_silver(spark, data_dir), 10)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by the month of their first order, with lifetime revenue."""
    return R.customer_cohorts(_silver(spark, data_dir))


def active_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buying customers, lines and revenue per month."""
    return R.active_customers_by_month(_silver(spark, data_dir))


def product_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, net revenue and orders per product id and month."""
    return R.product_monthly_revenue(_silver(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all net revenue taken by the largest 1, 10, 100 and 1000 customers."""
    return R.customer_concentration(_silver(spark, data_dir))


def approx_active_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog)."""
    return A.approx_active_customers_by_month(_silver(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of line net revenue per region."""
    return A.approx_order_value_quantiles(_silver(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products selling at least one percent of all units, estimated in one pass."""
    return A.approx_heavy_products(_silver(spark, data_dir))


def approx_distinct_orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders per category among cleaned lines."""
    return A.approx_distinct_orders_by_category(cleaned_rows(read_order_lines(spark, data_dir)))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered into segments by recency, frequency and spend."""
    path = new_run_dir(spark, "customer-features")
    overwrite_table(M.customer_features(_silver(spark, data_dir)), path)
    return M.segments_by_features(read_table(spark, path))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next three months of net revenue per region from a fitted trend."""
    return M.monthly_revenue_forecast(_silver(spark, data_dir))


def category_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's net revenue and share of its region's total."""
    return R.category_share_by_region(_silver(spark, data_dir))


def returning_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: active, first-time and returning customers."""
    return R.returning_customers_by_month(_silver(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return products_in_same_orders(cleaned_rows(read_order_lines(spark, data_dir)))


def purchase_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's buying episodes, thirty quiet days apart."""
    return T.purchase_episodes(_silver(spark, data_dir))


def trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the last 28 days per region and day, beside a year before."""
    return T.trailing_revenue(_silver(spark, data_dir))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by region, category and year with all subtotals."""
    return T.revenue_subtotals(_silver(spark, data_dir))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of product ids whose names are nearly the same."""
    path = new_run_dir(spark, "product-names")
    overwrite_table(product_names(read_order_lines(spark, data_dir)), path)
    return similar_names(read_table(spark, path))
