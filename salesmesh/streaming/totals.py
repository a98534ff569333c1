"""Running revenue totals from the landing stream, counting each order once
in its latest-landed clean version.

Every micro-batch takes two steps:

1. **Per-order state** (table ``orders``): the batch's lines are reduced to one
   version per order and compared with the version that counted so far, by the
   silver rule (latest ``landed_at``, ties by the smallest remaining values,
   NULLs last).  Versions that win are added to the table under their batch id,
   beside what they replace, so an order can move between regions or months.
   Of an order's rows in that table the newest batch's one counts.
2. **Totals table**: what the winners add and what they take back is summed
   per group and added to the previous totals, written as a new table version
   named after the batch id.

A replayed batch finds its own winners stored already and rewrites the same
totals version from the same predecessor, so restarts never count anything twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmesh.plans.silver import silver_rows
from salesmesh.schema import ORDER_LINES_COLUMNS, SILVER_SCHEMA
from salesmesh.sources.tables import (
    append_table,
    create_empty_table,
    list_children,
    overwrite_table,
    read_table,
    table_state,
)

# What an order's counting version adds to the totals.
CONTRIBUTION = ["net_revenue", "region", "year", "month", "category"]
TIE_BREAK = [c for c in ORDER_LINES_COLUMNS if c not in ("order_id", "landed_at")]
VERSION_SCHEMA = T.StructType(
    [SILVER_SCHEMA[c] for c in [*ORDER_LINES_COLUMNS, "net_revenue", "year", "month"]]
    + [
        T.StructField("replaced", T.StructType([SILVER_SCHEMA[c] for c in CONTRIBUTION])),
        T.StructField("batch_id", T.LongType()),
    ]
)

DIMENSIONS = {
    "region": [T.StructField("region", T.StringType())],
    "category": [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("category", T.StringType()),
    ],
}


def _remaining_values() -> Column:
    """The columns that break ties, as one value that sorts ascending with NULLs last."""
    return F.struct(*[part for c in TIE_BREAK for part in (F.col(c).isNull(), F.col(c))])


def winning_versions(lines: DataFrame, versions: DataFrame, batch_id: int) -> DataFrame:
    """The orders whose counting version comes from ``lines``, each beside what it replaces.

    ``versions`` holds the winners of earlier batches, at most one per order and batch.
    """
    newest_first = Window.partitionBy("order_id").orderBy(F.desc("batch_id"))
    counting = (
        versions.join(lines.select("order_id"), "order_id", "left_semi")
        .withColumn("_age", F.row_number().over(newest_first))
        .where(F.col("_age") == 1)
        .select(
            "order_id",
            F.col("landed_at").alias("_landed_at"),
            _remaining_values().alias("_remaining"),
            F.struct(*CONTRIBUTION).alias("replaced"),
        )
    )
    new, old = F.col("landed_at"), F.col("_landed_at")
    later = F.coalesce(new > old, new.isNotNull() & old.isNull())
    smaller = new.eqNullSafe(old) & (_remaining_values() < F.col("_remaining"))
    return (
        silver_rows(lines)
        .join(counting, "order_id", "left")
        .where(F.col("replaced").isNull() | later | smaller)
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .select(*VERSION_SCHEMA.fieldNames())
    )


def revenue_deltas(winners: DataFrame, dims: list[str]) -> DataFrame:
    """What ``winners`` add to each group's revenue and orders, less what they replace.

    NaN orders are counted beside the sum, which taking them back could not mend.
    """
    added = winners.select(F.lit(1).alias("sign"), *CONTRIBUTION)
    taken = winners.where(F.col("replaced").isNotNull()).select(F.lit(-1).alias("sign"), "replaced.*")
    nan = F.col("net_revenue").isNull() | F.isnan("net_revenue")
    return (
        added.unionByName(taken)
        .groupBy(*dims)
        .agg(
            F.sum(F.when(~nan, F.col("sign") * F.col("net_revenue"))).alias("revenue"),
            F.sum("sign").alias("orders"),
            F.sum(F.col("sign") * nan.cast("int")).alias("nans"),
        )
    )


def _version_path(root: str, batch_id: int) -> str:
    return f"{root}/totals-{batch_id:012d}"


def latest_totals_path(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The newest committed totals version (older than batch ``before``, if given)."""
    names = sorted(n for n in list_children(spark, root) if n.startswith("totals-"))
    for name in reversed(names):
        batch = int(name.split("-", 1)[1])
        path = f"{root}/{name}"
        if (before is None or batch < before) and table_state(spark, path) is not None:
            return path
    return None


def _fold_batch(root: str, dims: list[str]):
    orders = f"{root}/orders"

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # a stream's own session plans without regard to sizes, for the sake of stores that this job does not use
        spark.conf.set("spark.sql.adaptive.enabled", True)
        if table_state(spark, orders) is None:
            create_empty_table(spark, orders, VERSION_SCHEMA)
        versions = read_table(spark, orders)
        if versions.where(F.col("batch_id") == batch_id).isEmpty():
            append_table(winning_versions(batch, versions, batch_id), orders)
        winners = read_table(spark, orders).where(F.col("batch_id") == batch_id)
        delta = revenue_deltas(winners, dims)
        previous = latest_totals_path(spark, root, before=batch_id)
        if previous is not None:
            delta = read_table(spark, previous).unionByName(delta)
        merged = delta.groupBy(*dims).agg(
            F.sum("revenue").alias("revenue"),
            F.sum("orders").cast("long").alias("orders"),
            F.sum("nans").cast("long").alias("nans"),
        )
        overwrite_table(merged, _version_path(root, batch_id))

    return fold


def start_totals_stream(
    order_lines: DataFrame, grain: str, root: str, checkpoint: str, available_now: bool = True
):
    """Keep revenue totals per ``grain`` ('region' or 'category') current under ``root`` as lines land."""
    dims = [f.name for f in DIMENSIONS[grain]]
    writer = (
        order_lines.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_fold_batch(root, dims))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_totals(spark: SparkSession, root: str, grain: str) -> DataFrame:
    """The latest totals: net revenue, order count and average per group."""
    dims = [f.name for f in DIMENSIONS[grain]]
    path = latest_totals_path(spark, root)
    if path is None:
        schema = T.StructType(
            DIMENSIONS[grain]
            + [
                T.StructField("revenue", T.DoubleType()),
                T.StructField("orders", T.LongType()),
                T.StructField("nans", T.LongType()),
            ]
        )
        totals = spark.createDataFrame([], schema)
    else:
        totals = read_table(spark, path)
    revenue = F.when(F.col("nans") > 0, float("nan")).otherwise(F.col("revenue"))
    return totals.where(F.col("orders") > 0).select(
        *dims,
        revenue.alias("total_net_revenue"),
        F.col("orders").alias("total_orders"),
        (revenue / F.col("orders")).alias("avg_net_revenue"),
    )
