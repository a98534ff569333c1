"""Quality and diagnostic jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame, except
those that store a table (the quarantine), which write it under the
session's shared folder and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmesh.operators import diagnostics as D
from salesmesh.operators import quality as Q
from salesmesh.operators.enrich import add_date_parts, add_revenue_columns
from salesmesh.plans.silver import cleaned_rows, silver_rows
from salesmesh.schema import REQUIRED_COLUMNS
from salesmesh.session import new_run_dir
from salesmesh.sources.landed import read_order_lines
from salesmesh.sources.tables import overwrite_table, read_table

# The ordered rename mapping shown by the rename job.
RENAMES = {
    "order_id": "sale_ref",
    "sale_ref": "order_key",
    "quantity": "units",
    "region": "sales_area",
    "no_such_column": "ignored",
}


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines carrying all six required fields."""
    return Q.require_not_null(read_order_lines(spark, data_dir), REQUIRED_COLUMNS)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with parsed dates and default discounts, positive quantity and price only."""
    return Q.clean_sales(read_order_lines(spark, data_dir))


def revenue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines with gross and net revenue."""
    return add_revenue_columns(clean_sales(spark, data_dir))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines with year, month and day of the order date."""
    return add_date_parts(clean_sales(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct order line."""
    return Q.dedup_rows(read_order_lines(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One order line per order id: the latest landed, ties by smallest values."""
    return Q.dedup_by_key(read_order_lines(spark, data_dir), ["order_id"], latest="landed_at")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with columns renamed by the ordered mapping above."""
    return Q.rename_columns(read_order_lines(spark, data_dir), RENAMES)


def ingestion_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines stamped with the run's load instant."""
    return Q.add_ingestion_timestamp(read_order_lines(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of order lines."""
    return Q.row_count(read_order_lines(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the order lines with its type and the row count."""
    return Q.table_profile(read_order_lines(spark, data_dir), "order_lines")


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected landed line, with its reason, to a quarantine table."""
    target = new_run_dir(spark, "quarantine")
    overwrite_table(Q.reject_quarantine(read_order_lines(spark, data_dir)), target)
    return read_table(spark, target)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the silver build."""
    lines = read_order_lines(spark, data_dir)
    return D.stage_row_counts(lines, silver_rows(lines))


def quality_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows and counts of each defect."""
    return D.quality_counts_by_file(read_order_lines(spark, data_dir))


def conflicting_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids delivered in several differing versions."""
    return D.conflicting_order_ids(cleaned_rows(read_order_lines(spark, data_dir)))


def multi_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with several products, of which dedup keeps one line."""
    return D.multi_product_orders(cleaned_rows(read_order_lines(spark, data_dir)))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids sold under more than one spelling."""
    return D.product_name_variants(read_order_lines(spark, data_dir))


def bad_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct unparseable order-date texts with their counts."""
    return D.bad_date_values(read_order_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines landed over a week after their order date."""
    return D.late_arrivals(read_order_lines(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lines priced over ten times their product's median price."""
    return D.price_outliers(silver_rows(read_order_lines(spark, data_dir)))
