"""Diagnostics over landed order lines: the defects that change reported
numbers, per order, product, date text and landed file.

Every diagnostic is a grouped aggregate that Spark combines map-side, so a
hot order id, product or file is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmesh.functions.dates import is_bad_date_text, parse_iso_date
from salesmesh.operators.quality import all_present
from salesmesh.schema import ORDER_LINES_COLUMNS, REQUIRED_COLUMNS, SALES_COLUMNS


def conflicting_order_ids(cleaned: DataFrame) -> DataFrame:
    """Order ids delivered in several differing versions of the ten sales columns.

    ``versions`` counts distinct combinations (NULL equal to NULL), so exact
    copies are not conflicts.
    """
    return (
        cleaned.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*SALES_COLUMNS)).alias("versions"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("versions") > 1)
    )


def multi_product_orders(cleaned: DataFrame) -> DataFrame:
    """Orders carrying several distinct products, of which dedup by order id keeps one."""
    return (
        cleaned.groupBy("order_id")
        .agg(F.count_distinct("product_id").alias("products"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("products") > 1)
    )


def product_name_variants(order_lines: DataFrame) -> DataFrame:
    """Product ids sold under more than one exact spelling, with the sorted spellings."""
    return (
        order_lines.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_id")
        .agg(F.array_sort(F.collect_set("product_name")).alias("name_list"))
        .withColumn("names", F.size("name_list").cast("long"))
        .where(F.col("names") > 1)
        .select("product_id", "names", "name_list")
    )


def bad_date_values(order_lines: DataFrame) -> DataFrame:
    """Distinct order-date texts that do not parse, with row and file counts."""
    return (
        order_lines.where(is_bad_date_text("order_date"))
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"))
    )


def late_arrivals(order_lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per landed file: rows that landed more than ``late_after_days`` after
    their order date, and the longest delay in days."""
    dated = order_lines.withColumn("_date", parse_iso_date("order_date")).where(
        F.col("_date").isNotNull()
    )
    delay = F.datediff(F.to_date("landed_at"), F.col("_date"))
    late = delay > late_after_days
    return (
        dated.groupBy("source_file")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count_if(late).alias("late_rows"),
            F.max(F.when(late, delay)).cast("int").alias("max_delay_days"),
        )
        .where(F.col("late_rows") > 0)
    )


def price_outliers(silver: DataFrame, factor: float = 10.0) -> DataFrame:
    """Silver lines priced above ``factor`` times their product's median price.

    The exact median per product combines value counts map-side; the join
    back to the lines is planned by AQE, which broadcasts the per-product
    medians only when their measured size allows and splits a skewed product.
    """
    medians = (
        silver.where(~F.isnan("unit_price"))
        .groupBy("product_id")
        .agg(F.median("unit_price").alias("median_price"))
    )
    return (
        silver.select("order_id", "product_id", "unit_price")
        .join(medians, "product_id")
        .where(F.col("unit_price") > F.lit(factor) * F.col("median_price"))
        .select("order_id", "product_id", "unit_price", "median_price")
    )


def quality_counts_by_file(order_lines: DataFrame) -> DataFrame:
    """Per landed file: rows, each defect counted on its own, and exact duplicates.

    Identical rows are first collapsed with their copy count (one shuffle on
    the full row), so the per-file step works on distinct rows only.
    """
    distinct = order_lines.groupBy(*ORDER_LINES_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")

    def count(rule):
        return F.sum(F.when(rule, copies).otherwise(0)).cast("long")

    return distinct.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum(copies).cast("long").alias("rows"),
        count(~all_present(REQUIRED_COLUMNS)).alias("missing_required"),
        count(is_bad_date_text("order_date")).alias("bad_date"),
        count(F.col("quantity") <= 0).alias("bad_quantity"),
        count(F.col("unit_price") <= 0).alias("bad_price"),
        count((F.col("discount") < 0) | (F.col("discount") > 1)).alias("discount_out_of_range"),
        (F.sum(copies) - F.count(F.lit(1))).cast("long").alias("exact_duplicates"),
    )


def stage_row_counts(order_lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Row counts at each stage of the silver build, one row per stage."""
    required = all_present(REQUIRED_COLUMNS)
    cleaned = required & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    raw = order_lines.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(required).alias("required"),
        F.count_if(cleaned).alias("cleaned"),
    )
    built = silver.agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col("order_date").isNull()).alias("null_date"),
    )
    first = raw.selectExpr("stack(3, 'raw', raw, 'required', required, 'cleaned', cleaned) as (stage, rows)")
    second = built.selectExpr(
        "stack(2, 'deduplicated', deduplicated, 'null_date', null_date) as (stage, rows)"
    )
    return first.unionByName(second)
