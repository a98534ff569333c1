"""Stateless streaming jobs: CSV lines into bronze, rejected lines into quarantine.

Both append each micro-batch to a Parquet file sink.  The sink's own log and
the checkpoint together make delivery exactly-once: after a stop, the query
resumes with the first unfinished batch, and a batch that was half written
is written again under the same batch id, never twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmesh.operators.quality import reject_quarantine, require_not_null
from salesmesh.schema import REQUIRED_COLUMNS, SALES_COLUMNS
from salesmesh.sources.csv_text import csv_scan


def bronze_rows_stream(lines: DataFrame) -> DataFrame:
    """Parsed CSV data lines with every required field, stamped with the
    processing instant of their micro-batch."""
    parsed = require_not_null(csv_scan(lines), REQUIRED_COLUMNS)
    return parsed.select(
        *SALES_COLUMNS, "file_name", "line_no", F.current_timestamp().alias("ingestion_timestamp")
    )


def start_file_sink(df: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    """Append a stream to a Parquet file sink with a checkpoint; returns the query."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_bronze_stream(lines: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    """Stream landed CSV lines into the bronze sink."""
    return start_file_sink(bronze_rows_stream(lines), sink_path, checkpoint, available_now)


def start_quarantine_stream(lines: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    """Stream rejected order lines, with their reason, into the quarantine sink."""
    return start_file_sink(reject_quarantine(lines), sink_path, checkpoint, available_now)
