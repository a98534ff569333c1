"""Jobs reading the landed CSV lines and JSON bodies of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmesh.session import new_run_dir
from salesmesh.sources import csv_text, json_text
from salesmesh.sources.landed import read_csv_lines, read_json_files
from salesmesh.sources.tables import overwrite_table, read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV data lines in the sales schema, bound by position."""
    return csv_text.csv_scan(read_csv_lines(spark, data_dir))


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV lines that lose information when read to a quarantine table."""
    path = new_run_dir(spark, "csv-quarantine")
    overwrite_table(csv_text.csv_bad_lines(read_csv_lines(spark, data_dir)), path)
    return read_table(spark, path)


def csv_header_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV exports whose first line is not the expected header."""
    return csv_text.csv_header_mismatch(read_csv_lines(spark, data_dir))


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON export bodies read with a schema inferred from the data."""
    return json_text.json_scan(read_json_files(spark, data_dir))


def json_orders_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order object of the JSON exports, in the sales schema."""
    return json_text.json_orders_scan(read_json_files(spark, data_dir))


def json_corrupt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON exports whose body cannot be read as JSON."""
    return json_text.json_corrupt_files(read_json_files(spark, data_dir))
