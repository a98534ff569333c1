"""The gold layer: silver sales with one agreed spelling of product names, categories and regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.plans.refresh import PARTITION_COLUMNS, SilverPaths, refine_silver
from salesmesh.session import new_run_dir
from salesmesh.sources.landed import read_order_lines
from salesmesh.sources.tables import overwrite_table, read_table


def commonest(silver: DataFrame, key: Column, column: str) -> DataFrame:
    """For each ``key`` the value that most rows have in ``column``, ties going to the smallest by code point.

    Returns key and label.  Rows are counted by value before anything else moves, so a hot
    key costs no more than it has spellings.
    """
    counts = silver.where(F.col(column).isNotNull()).groupBy(key.alias("key"), F.col(column).alias("label")).count()
    best = F.min(F.struct((-F.col("count")).alias("rarity"), "label"))
    return counts.groupBy("key").agg(best["label"].alias("label"))


def spelling_keys() -> dict[str, Column]:
    """For each column, what its rows with one agreed spelling have in common."""
    return {"product_name": F.col("product_id"), "category": F.col("product_id"), "region": F.lower(F.trim("region"))}


def agreed_spellings(silver: DataFrame, labels: dict[str, DataFrame] | None = None) -> DataFrame:
    """Give every product one name and category, and every region one spelling.

    Regions that differ only in case or outer spaces are one region.  A product
    without any name or category keeps NULL, and so does a missing region.
    Applying this again changes nothing.

    ``labels`` holds the result of ``commonest`` for each column, if it is stored
    already.  Spark then knows how small it is and need not gather a region's rows.
    """
    gold = silver
    for column, key in spelling_keys().items():
        found = labels[column] if labels else commonest(silver, key, column)
        found = found.select(F.col("key").alias("_key"), F.col("label").alias("_label"))
        gold = gold.join(found, key == F.col("_key"), "left").withColumn(column, F.col("_label")).drop("_key", "_label")
    return gold.select(*silver.columns)


def gold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, store gold from it by year and month, and return the stored rows."""
    root = new_run_dir(spark, "gold")
    refine_silver(read_order_lines(spark, data_dir), f"{root}/silver")
    silver = read_table(spark, SilverPaths(f"{root}/silver").sales)
    labels = {}
    for column, key in spelling_keys().items():
        overwrite_table(commonest(silver, key, column), f"{root}/labels/{column}")
        labels[column] = read_table(spark, f"{root}/labels/{column}")
    overwrite_table(agreed_spellings(silver, labels), f"{root}/gold/sales", partition_by=PARTITION_COLUMNS)
    return read_table(spark, f"{root}/gold/sales")
