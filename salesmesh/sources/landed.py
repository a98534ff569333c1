"""Readers for the three landed feeds of the order system.

* ``order_lines``: typed order lines as landed, with ``source_file`` and
  ``landed_at``;
* ``order_csv_lines``: raw text lines of CSV exports (``file_name``,
  ``line_no``, ``line``, ``landed_at``);
* ``order_json_files``: raw bodies of JSON exports (``file_name``,
  ``landed_at``, ``body``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmesh.schema import table_path


#: Order lines repeat most values, so a packed file unfolds to some twenty times its size in memory.
ORDER_LINES_SPLIT = 16 * 1024 * 1024


def read_in_small_parts(spark: SparkSession) -> None:
    """Let no task read more than ``ORDER_LINES_SPLIT`` bytes of a file; a lower session setting stays."""
    setting = "spark.sql.files.maxPartitionBytes"
    now = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(setting))
    if now > ORDER_LINES_SPLIT:
        spark.conf.set(setting, ORDER_LINES_SPLIT)


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    read_in_small_parts(spark)
    return spark.read.parquet(table_path(data_dir, "order_lines"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "order_csv_lines"))


def read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "order_json_files"))
