"""Taking the ids of long-inactive customers out of the stored sales tables.

Stored files keep whatever was once written to them, so the ids are not removed
from existing tables.  Both tables are written anew, without the ids, to a
folder of their own; a run that stopped halfway leaves no id there either and
is simply run again.  Once it is through, point readers to the new folder and
delete the old one with the storage's own tools.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.plans.refresh import PARTITION_COLUMNS, SilverPaths
from salesmesh.plans.silver import silver_rows
from salesmesh.schema import SILVER_COLUMNS
from salesmesh.session import new_run_dir
from salesmesh.sources.landed import read_order_lines
from salesmesh.sources.tables import overwrite_table, read_table

#: Customers without any row landed since then are inactive.
INACTIVE_SINCE = dt.datetime(2023, 1, 1)
#: So many ids fit into every executor, and the sales tables need not be shuffled to find them.
FEW_CUSTOMERS = 2_000_000


def inactive_customers(order_lines: DataFrame, since: dt.datetime = INACTIVE_SINCE) -> DataFrame:
    """Ids of the customers whose every order line, valid or not, landed before ``since``."""
    last = order_lines.where("customer_id is not null").groupBy("customer_id").agg(F.max("landed_at").alias("last"))
    return last.where(F.col("last") < F.lit(since).cast("timestamp_ntz")).select("customer_id")


def without_ids(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """``sales`` with a NULL customer_id on the rows of ``customers``; nothing else changes."""
    gone = customers.select(F.col("customer_id").alias("_gone"))
    marked = sales.join(gone, F.col("customer_id") == F.col("_gone"), "left")
    return marked.withColumn("customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id"))).select(*sales.columns)


def forget_customers(bronze: DataFrame, silver: DataFrame, root: str, since: dt.datetime = INACTIVE_SINCE) -> None:
    """Write ``bronze`` and ``silver`` below ``root`` without the ids of inactive customers.

    ``bronze`` holds all order lines and decides who is inactive.  Silver is
    taken as it is, not built again: bronze rows without a customer would fail
    the required-field rule and their revenue would vanish.  Tables that lie
    below ``root`` already are refused as input, since their files hold the ids.
    """
    # found once and kept by the session only: no stored file may list these ids
    found = inactive_customers(bronze, since).persist()
    try:
        customers = F.broadcast(found) if found.count() <= FEW_CUSTOMERS else found
        overwrite_table(without_ids(bronze, customers), f"{root}/bronze")
        overwrite_table(without_ids(silver, customers), SilverPaths(f"{root}/silver").sales, partition_by=PARTITION_COLUMNS)
    finally:
        found.unpersist()


def forget_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze and silver of the landed orders without inactive customers' ids, and return silver."""
    root = new_run_dir(spark, "forgotten")
    lines = read_order_lines(spark, data_dir)
    forget_customers(lines, silver_rows(lines).select(*SILVER_COLUMNS), root)
    return read_table(spark, SilverPaths(f"{root}/silver").sales)
