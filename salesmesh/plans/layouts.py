"""Repairing bronze rows of CSV exports whose columns came in another order or without a header.

The bronze load binds fields by position and skips each file's first line
unread.  A file with its columns in another order is then stored with its
values misplaced, and a file without a header loses its first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.operators.quality import require_not_null
from salesmesh.schema import REQUIRED_COLUMNS, SALES_COLUMNS
from salesmesh.session import new_run_dir
from salesmesh.sources.csv_text import csv_scan, parse_data_lines, split_fields, strip_line_end, unquote
from salesmesh.sources.landed import read_csv_lines
from salesmesh.sources.tables import in_partitions, overwrite_table, partition_values, read_table, replace_partitions

BYTE_ORDER_MARK = "^\ufeff"
#: Bronze is laid out by the month in which a line landed, so a repair rewrites few folders.
MONTH = ["landed_month"]
STORED = [*SALES_COLUMNS, "file_name", "line_no", *MONTH]


def with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("landed_month", F.date_format("landed_at", "yyyy-MM"))


def misread_files(lines: DataFrame) -> DataFrame:
    """Files that do not open with the expected header: file_name and layout.

    ``layout`` lists the sales columns in the file's order, or is NULL if the
    first line is no header but data.  Case, outer spaces, a byte-order mark
    and spaces in place of underscores make no difference to a header.
    """
    first = lines.where("line_no = 1").groupBy("file_name").agg(F.min("line").alias("line"))
    text = F.regexp_replace(strip_line_end(F.col("line")), BYTE_ORDER_MARK, "")
    names = F.transform(split_fields(text), lambda x: F.coalesce(F.replace(F.lower(F.trim(unquote(x))), F.lit(" "), F.lit("_")), F.lit("")))
    found = first.select("file_name", names.alias("names"))
    expected = lambda columns: F.array(*map(F.lit, columns))
    header = F.array_sort("names") == expected(sorted(SALES_COLUMNS))
    return found.where(F.col("names") != expected(SALES_COLUMNS)).select("file_name", F.when(header, F.col("names")).alias("layout"))


def reread_rows(lines: DataFrame, misread: DataFrame) -> DataFrame:
    """The rows of misread files bound by their own layout, those without a required field left out."""
    text = strip_line_end(F.col("line"))
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, BYTE_ORDER_MARK, "")).otherwise(text)
    data = lines.join(misread, "file_name").where("line_no > 1 or layout is null").withColumn("_text", text).where("_text <> ''")
    return require_not_null(parse_data_lines(data, ["file_name", "line_no", *MONTH], F.col("layout")), REQUIRED_COLUMNS)


def load_bronze_by_month(lines: DataFrame, path: str) -> None:
    """Store the parsed lines with their file and line number, laid out by landing month."""
    rows = require_not_null(csv_scan(with_month(lines), ["file_name", "line_no", *MONTH]), REQUIRED_COLUMNS)
    overwrite_table(rows.select(*STORED), path, partition_by=MONTH)


def repair_layouts(lines: DataFrame, path: str) -> None:
    """Replace the rows of misread files in the bronze table at ``path``, all or nothing.

    ``lines`` are the landed lines that the table was loaded from.  Only months
    in which a misread file landed are written again, and there the rows of
    other files are copied as they are.  A second repair changes nothing.
    """
    misread = misread_files(lines)
    dated = with_month(lines)
    months = partition_values(dated.join(misread, "file_name", "left_semi"), MONTH)
    if not months:
        return
    bronze = read_table(lines.sparkSession, path)
    others = bronze.where(in_partitions(bronze, MONTH, months)).join(misread, "file_name", "left_anti")
    repaired = reread_rows(dated, misread)
    replace_partitions(others.select(*STORED).union(repaired.select(*STORED)), path, months)


def bronze_repair_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze from the landed CSV lines, repair misread files, and return all of its rows."""
    path = new_run_dir(spark, "bronze-repaired")
    lines = read_csv_lines(spark, data_dir)
    load_bronze_by_month(lines, path)
    repair_layouts(lines, path)
    return read_table(spark, path).drop(*MONTH)
