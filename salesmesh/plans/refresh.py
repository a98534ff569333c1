"""The batch refresh: bronze load, silver build, stored aggregates and reports.

The silver rows are evaluated once: they are written partitioned by year and
month, and both stored aggregates are computed from the stored table, so
the three tables always agree.  Each stage starts only after the previous
one committed; a failed stage leaves the earlier tables as they were, since
every table is replaced all or nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmesh.operators import reports as R
from salesmesh.plans.bronze import load_bronze
from salesmesh.plans.silver import silver_rows
from salesmesh.schema import SILVER_COLUMNS
from salesmesh.session import new_run_dir
from salesmesh.sources.csv_text import csv_scan, read_csv_exports
from salesmesh.sources.landed import read_csv_lines, read_order_lines
from salesmesh.sources.tables import overwrite_table, read_table

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ["year", "month"]


@dataclass
class SilverPaths:
    """Locations of the three silver tables under one root folder."""

    root: str

    @property
    def sales(self) -> str:
        return f"{self.root}/sales"

    @property
    def by_category(self) -> str:
        return f"{self.root}/sales_by_category"

    @property
    def by_region(self) -> str:
        return f"{self.root}/sales_by_region"


def stored_columns(source_columns: list[str]) -> list[str]:
    """Silver's columns, with a load instant before the revenue columns if the source has one."""
    at = SILVER_COLUMNS.index("gross_revenue")
    return SILVER_COLUMNS[:at] + [c for c in source_columns if c == "ingestion_timestamp"] + SILVER_COLUMNS[at:]


def refine_silver(
    source: DataFrame, silver_root: str, latest: str | None = "landed_at", format: str = "parquet"
) -> dict[str, int]:
    """Build and store silver sales and its two aggregates from ``source`` rows, in the table format asked for.

    Other columns than silver's, such as a load instant, follow the source's values.
    Returns the input and output row counts, observed on the silver write.
    """
    spark = source.sparkSession
    paths = SilverPaths(silver_root)
    counted_in = Observation("silver_input")
    counted_out = Observation("silver_output")
    src = source.observe(counted_in, F.count(F.lit(1)).alias("rows"))
    built = silver_rows(src, latest=latest)
    built = built.select(*[c for c in stored_columns(source.columns) if c in built.columns])
    built = built.observe(counted_out, F.count(F.lit(1)).alias("rows"))
    overwrite_table(built, paths.sales, format, partition_by=PARTITION_COLUMNS)
    stored = read_table(spark, paths.sales, format)
    overwrite_table(R.sales_by_category(stored), paths.by_category, format)
    overwrite_table(R.sales_by_region(stored), paths.by_region, format)
    counts = {"input": counted_in.get["rows"], "output": counted_out.get["rows"]}
    log.info("silver build into %s: %s", silver_root, counts)
    return counts


def silver_reports(spark: SparkSession, silver_root: str, format: str = "parquet") -> dict[str, DataFrame]:
    """The four business reports, read from the stored silver tables."""
    paths = SilverPaths(silver_root)
    sales = read_table(spark, paths.sales, format)
    by_category = read_table(spark, paths.by_category, format)
    by_region = read_table(spark, paths.by_region, format)
    return {
        "monthly_revenue": R.monthly_revenue_ordered(R.monthly_revenue(by_category)),
        "top_products": R.top_products_ordered(R.top_products(sales, 10)),
        "region_ranking": R.region_ranking(by_region),
        "top_customers": R.top_customers(R.customer_summary(sales), 20),
    }


def report_digest(reports: dict[str, DataFrame]) -> DataFrame:
    """The reports stacked into one display table: report, position, label, net revenue."""
    labels = {
        "monthly_revenue": (
            F.concat_ws("-", F.col("year").cast("string"), F.lpad(F.col("month").cast("string"), 2, "0")),
            "monthly_net_revenue",
        ),
        "top_products": (F.concat_ws(" | ", "product_id", "product_name"), "total_net_revenue"),
        "region_ranking": (F.col("region"), "total_net_revenue"),
        "top_customers": (F.col("customer_id"), "total_net_revenue"),
    }
    parts = [
        df.select(
            F.lit(name).alias("report"),
            F.col("position").cast("long").alias("position"),
            labels[name][0].alias("label"),
            F.col(labels[name][1]).alias("net_revenue"),
        )
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_reports(spark: SparkSession, silver_root: str) -> DataFrame:
    """One row per stored report: its revenue and order totals against silver's."""
    paths = SilverPaths(silver_root)
    sales = read_table(spark, paths.sales)
    by_category = read_table(spark, paths.by_category)
    reports = {
        "sales_by_category": (by_category, "total_net_revenue", "total_orders"),
        "sales_by_region": (read_table(spark, paths.by_region), "total_net_revenue", "total_orders"),
        "customer_summary": (R.customer_summary(sales), "total_net_revenue", "total_orders"),
        "monthly_revenue": (R.monthly_revenue(by_category), "monthly_net_revenue", None),
    }
    silver = sales.agg(
        F.sum("net_revenue").alias("silver_total"), F.count(F.lit(1)).alias("silver_orders")
    )
    totals = silver.first()
    rows = None
    for name, (df, revenue, orders) in reports.items():
        part = df.agg(
            F.sum(revenue).alias("report_total"),
            (F.sum(orders) if orders else F.lit(None)).cast("long").alias("report_orders"),
        ).select(
            F.lit(name).alias("report"),
            "report_total",
            F.lit(totals["silver_total"]).cast("double").alias("silver_total"),
            "report_orders",
            F.lit(totals["silver_orders"]).cast("long").alias("silver_orders"),
        )
        rows = part if rows is None else rows.unionByName(part)
    # NaN compares as equal to itself and above every number, so it is ruled out by name
    known = ~F.isnan("report_total") & ~F.isnan("silver_total")
    close = known & (F.abs(F.col("report_total") - F.col("silver_total")) <= F.lit(1e-9) * F.abs(F.col("silver_total")))
    orders_ok = F.col("report_orders").isNull() | (F.col("report_orders") == F.col("silver_orders"))
    return rows.withColumn("agrees", F.coalesce(close & orders_ok, F.lit(False)))


def check_reconciliation(reconciliation: DataFrame) -> list:
    """Fail the run when any stored report disagrees with silver."""
    rows = reconciliation.collect()
    bad = [r["report"] for r in rows if not r["agrees"]]
    if bad:
        raise RuntimeError(f"reports disagree with silver: {bad}")
    return rows


def refresh_tables(spark: SparkSession, parsed: DataFrame, root: str, format: str = "parquet") -> dict[str, int]:
    """Bronze from parsed sales rows, silver from bronze, stored aggregates and reports, each replacing its earlier contents.

    Every layer is stored in the table format asked for.  If the session lacks
    it, the first write fails and nothing is stored.  Returns the rows
    before and after validation and after the silver build.
    """
    bronze, silver_root = f"{root}/bronze/sales", f"{root}/silver"
    counts = load_bronze(parsed, bronze, format=format)
    refined = refine_silver(read_table(spark, bronze, format), silver_root, latest=None, format=format)
    for name, df in silver_reports(spark, silver_root, format).items():
        overwrite_table(df, f"{root}/reports/{name}", format)
    return counts | {"silver": refined["output"]}


def refresh_csv_folder(spark: SparkSession, folder: str, root: str, format: str = "parquet") -> dict[str, int]:
    """The whole refresh from a folder of CSV exports; repeating it stores the same rows with a new load instant.

    Exports are small and many, so their rows are gathered first: bronze then gets a few large files, not one per task.
    """
    return refresh_tables(spark, read_csv_exports(spark, folder).hint("rebalance"), root, format)


def full_refresh_run(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """The whole refresh from landed CSV lines; returns each stored table's row count after the run."""
    refresh_tables(spark, csv_scan(lines), root)
    bronze, silver_root = f"{root}/bronze/sales", f"{root}/silver"
    paths = SilverPaths(silver_root)
    tables = {
        "bronze": bronze,
        "silver_sales": paths.sales,
        "sales_by_category": paths.by_category,
        "sales_by_region": paths.by_region,
    }
    counts = [
        read_table(spark, p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n, p in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store silver from landed order lines; return the stored rows."""
    root = new_run_dir(spark, "silver")
    refine_silver(read_order_lines(spark, data_dir), root)
    return read_table(spark, SilverPaths(root).sales)


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then the four business reports, stacked for display."""
    root = new_run_dir(spark, "silver")
    refine_silver(read_order_lines(spark, data_dir), root)
    return report_digest(silver_reports(spark, root))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and its reports, and check every report adds up to silver."""
    root = new_run_dir(spark, "silver")
    refine_silver(read_order_lines(spark, data_dir), root)
    result = reconcile_reports(spark, root)
    check_reconciliation(result)
    return result


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh from landed CSV lines; one row per stored table."""
    return full_refresh_run(spark, read_csv_lines(spark, data_dir), new_run_dir(spark, "refresh"))
