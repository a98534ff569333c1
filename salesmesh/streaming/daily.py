"""Daily net revenue by order date from the landing stream, with a watermark.

The order date is the event time.  Spark's watermark trails the latest order
date seen by the lateness allowance; a day's window is emitted once the
watermark passes its end, and lines whose order date is already behind the
watermark when they land are dropped.  Lines without a parseable date
cannot be placed on a day and are left out.

An order dated after the day it landed has a mistyped date.  Such a line would
carry the watermark years ahead and close every day before it, so it never
reaches the watermark; ``future_dated_lines`` returns these lines for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmesh.operators.enrich import add_revenue_columns
from salesmesh.plans.silver import cleaned_rows
from salesmesh.streaming.ingest import start_file_sink

#: The state is one row per open day, and every micro-batch loads and saves each partition of it.
STATE_PARTITIONS = 8


def _lands_early() -> Column:
    return F.col("order_date") > F.to_date("landed_at")


def future_dated_lines(order_lines: DataFrame) -> DataFrame:
    """Clean order lines dated after the day they landed."""
    return cleaned_rows(order_lines).where(_lands_early())


def daily_revenue_stream(order_lines: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Append-mode stream of closed days: order_date, net_revenue and lines."""
    dated = (
        add_revenue_columns(cleaned_rows(order_lines))
        .where(F.col("order_date").isNotNull() & ~_lands_early())
        .withColumn("event_time", F.col("order_date").cast("timestamp"))
    )
    # Each event time is a day's midnight in the session time zone, so grouping
    # by it keeps whole calendar days whatever that zone is.
    return (
        dated.withWatermark("event_time", lateness)
        .groupBy("event_time")
        .agg(F.sum("net_revenue").alias("net_revenue"), F.count(F.lit(1)).alias("lines"))
        .select(F.to_date("event_time").alias("order_date"), "net_revenue", "lines")
    )


def start_daily_stream(
    order_lines: DataFrame, sink_path: str, checkpoint: str, lateness: str = "30 days", available_now: bool = True
):
    """Append closed days to a Parquet file sink; returns the query.

    The first start fixes the number of state partitions: a checkpoint keeps the one it has.
    """
    conf, setting = order_lines.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(setting)
    # a query copies the session's settings when it starts
    conf.set(setting, min(int(before), STATE_PARTITIONS))
    try:
        return start_file_sink(daily_revenue_stream(order_lines, lateness), sink_path, checkpoint, available_now)
    finally:
        conf.set(setting, before)
