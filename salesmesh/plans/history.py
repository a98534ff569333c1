"""Every version of each order, and what was known at any earlier time.

An order is re-sent when it changes.  Each landing time of an order is one
version, valid until the next one lands, so silver as of any instant is a
filter over the stored versions instead of another build from landed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmesh.operators.enrich import add_date_parts, add_revenue_columns
from salesmesh.operators.quality import dedup_by_key
from salesmesh.plans.silver import cleaned_rows
from salesmesh.schema import SILVER_COLUMNS
from salesmesh.session import new_run_dir
from salesmesh.sources.landed import read_order_lines
from salesmesh.sources.tables import overwrite_table, read_table


def order_versions(order_lines: DataFrame) -> DataFrame:
    """One row per order id and landing time, in silver's columns plus ``replaced_at``.

    Of rows that landed together the silver build's tie rule picks one.
    ``replaced_at`` is when the order's next version landed, NULL for the
    current one.  Rows are shuffled once, by order id.
    """
    cleaned = cleaned_rows(order_lines).repartition("order_id")
    versions = dedup_by_key(cleaned, ["order_id", "landed_at"])
    later = F.lead("landed_at").over(Window.partitionBy("order_id").orderBy("landed_at"))
    versions = add_date_parts(add_revenue_columns(versions)).withColumn("replaced_at", later)
    return versions.select(*SILVER_COLUMNS, "replaced_at")


def valid_before(instant: Column) -> Column:
    """Whether a version was the latest one when only rows landed before ``instant`` were known."""
    replaced_later = F.col("replaced_at").isNull() | (F.col("replaced_at") >= instant)
    return F.coalesce((F.col("landed_at") < instant) & replaced_later, F.lit(False))


def silver_before(versions: DataFrame, instant: Column) -> DataFrame:
    """The silver rows as a build just before ``instant`` would have stored them."""
    return versions.where(valid_before(instant)).drop("replaced_at")


def month_close_restatements(versions: DataFrame) -> DataFrame:
    """Per calendar month of order: revenue and orders as booked at its close, and as known now.

    A month closes with its last day.  A version counts as booked if it was the
    latest at the close of its own month, so one pass covers all months.
    Months with a booked or a current row are listed; rows without a date are not.
    """
    close = F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp_ntz")
    rows = versions.where("order_date is not null").select(
        "year", "month", "net_revenue", valid_before(close).alias("booked"), F.col("replaced_at").isNull().alias("current")
    )
    revenue = lambda flag: F.coalesce(F.sum(F.when(F.col(flag), F.col("net_revenue"))), F.lit(0.0)).alias(f"{flag}_net_revenue")
    orders = lambda flag: F.count_if(F.col(flag)).alias(f"{flag}_orders")
    return rows.where("booked or current").groupBy("year", "month").agg(revenue("booked"), revenue("current"), orders("booked"), orders("current"))


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of the landed orders, by year and month, and return the stored rows."""
    path = new_run_dir(spark, "silver-history")
    overwrite_table(order_versions(read_order_lines(spark, data_dir)), path, partition_by=["year", "month"])
    return read_table(spark, path)


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and corrected orders changed the revenue of closed months."""
    return month_close_restatements(order_versions(read_order_lines(spark, data_dir)))
