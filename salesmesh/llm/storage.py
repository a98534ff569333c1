"""Intermediate tables of corpus jobs, and joins whose broadcasts are checked for size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmesh.session import new_run_dir

#: Rows of (at most) a few numbers each that may be broadcast: some tens of MB.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_enough(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcasting if it has at most ``limit`` rows.

    Beyond that it is returned as it is, and Spark joins it by shuffling.
    ``df`` should be cheap to count: a stored table.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
