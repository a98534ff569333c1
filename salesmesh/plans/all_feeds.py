"""One silver table from all landed feeds: typed order lines, CSV exports and JSON exports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.plans.refresh import SilverPaths, refine_silver
from salesmesh.schema import ORDER_LINES_COLUMNS
from salesmesh.session import new_run_dir
from salesmesh.sources.csv_text import csv_scan
from salesmesh.sources.json_text import json_orders_scan
from salesmesh.sources.landed import read_csv_lines, read_json_files, read_order_lines
from salesmesh.sources.tables import overwrite_table, read_table


def refine_all_feeds(order_lines: DataFrame, csv_lines: DataFrame, json_files: DataFrame, root: str) -> dict[str, int]:
    """Store silver and its aggregates from the rows of all feeds together, under ``root``.

    An order found in several feeds is one order; the latest-landed clean
    version stays, whichever feed it came from.  Unreadable JSON files go to the
    quarantine table with their names.  JSON bodies are parsed once and kept
    (memory, then disk) for both writes.
    """
    records = json_orders_scan(json_files, keep=["landed_at"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        unreadable = records.where("corrupt_record is not null").select("file_name", "landed_at", F.col("corrupt_record").alias("body"))
        overwrite_table(unreadable, f"{root}/quarantine/json_files")
        exports = [csv_scan(csv_lines, keep=["file_name", "landed_at"]), records.where("corrupt_record is null")]
        rows = order_lines.select(*ORDER_LINES_COLUMNS)
        for export in exports:
            rows = rows.unionByName(export.withColumnRenamed("file_name", "source_file").select(*ORDER_LINES_COLUMNS))
        return refine_silver(rows, f"{root}/silver")
    finally:
        records.unpersist()


def silver_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from every landed feed and return the stored rows."""
    root = new_run_dir(spark, "all-feeds")
    refine_all_feeds(read_order_lines(spark, data_dir), read_csv_lines(spark, data_dir), read_json_files(spark, data_dir), root)
    return read_table(spark, SilverPaths(f"{root}/silver").sales)
