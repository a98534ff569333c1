"""Jobs showing the stored-table operations on landed order lines.

Each stores its tables in a fresh folder under the session's shared folder
and returns what a reader sees afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.plans.refresh import PARTITION_COLUMNS
from salesmesh.plans.silver import silver_rows
from salesmesh.schema import SILVER_COLUMNS
from salesmesh.session import new_run_dir
from salesmesh.sources.landed import read_order_lines
from salesmesh.sources.tables import list_partitions, overwrite_table, read_table

RECENT_FROM = "2025-01-01 00:00:00"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store order lines as a table and read it back."""
    path = new_run_dir(spark, "table")
    overwrite_table(read_order_lines(spark, data_dir), path)
    return read_table(spark, path)


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all order lines, then replace them with the lines landed since 2025."""
    path = new_run_dir(spark, "table")
    lines = read_order_lines(spark, data_dir)
    overwrite_table(lines, path)
    recent = lines.where(F.col("landed_at") >= F.lit(RECENT_FROM).cast("timestamp_ntz"))
    overwrite_table(recent, path)
    return read_table(spark, path)


def table_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver rows laid out by year then month; list the partitions with their rows."""
    path = new_run_dir(spark, "silver-sales")
    silver = silver_rows(read_order_lines(spark, data_dir)).select(*SILVER_COLUMNS)
    overwrite_table(silver, path, partition_by=PARTITION_COLUMNS)
    return list_partitions(spark, path)
