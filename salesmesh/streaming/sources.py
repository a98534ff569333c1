"""Streaming reads of landing folders.

A landing folder receives Parquet files as exports arrive; the file source
processes them oldest first, a bounded number per micro-batch if asked, and
records which files it has read in the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def landed_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = 1
) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing in ``path``.

    With ``files_per_batch=None`` a micro-batch takes every file that has landed since the last one.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for a query started with an available-now trigger, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
