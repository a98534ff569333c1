"""How likely each customer is to order again soon.

A logistic model learns from the past: customers as they were known one
horizon before the scoring day, and whether they ordered in between.  Orders of
or after the scoring day, and rows that landed later, never enter a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.plans.history import order_versions, valid_before
from salesmesh.session import new_run_dir
from salesmesh.sources.landed import read_order_lines
from salesmesh.sources.tables import overwrite_table, read_table

#: Days back over which recent orders are counted.
RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ["orders", "idle_days", "known_days", *(f"orders_{d}d" for d in RECENT_DAYS)]


def _activity(day: dt.date, prefix: str) -> list[Column]:
    """Aggregates of a customer's orders before ``day``, as known at its start."""
    known = valid_before(F.lit(day).cast("timestamp_ntz")) & F.coalesce(F.col("order_date") < F.lit(day), F.lit(False))
    when_known = F.when(known, F.col("order_date"))
    counts = [F.count_if(known & (F.col("order_date") >= F.lit(day - dt.timedelta(d)))).alias(f"{prefix}orders_{d}d") for d in RECENT_DAYS]
    return [
        F.count_if(known).alias(f"{prefix}orders"),
        F.datediff(F.lit(day), F.max(when_known)).alias(f"{prefix}idle_days"),
        F.datediff(F.lit(day), F.min(when_known)).alias(f"{prefix}known_days"),
        *counts,
    ]


def _ordered_between(first: dt.date, end: dt.date, valid: Column) -> Column:
    inside = valid & (F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(end))
    return F.count_if(F.coalesce(inside, F.lit(False))) > 0


def customer_return_scores(versions: DataFrame, day: dt.date, table: str, horizon: int = 90) -> DataFrame:
    """Score every customer known on ``day`` by the chance of an order within ``horizon`` days.

    ``versions`` holds every version of each order (see ``order_versions``).
    All features and outcomes of a customer come from one aggregate over them,
    stored at ``table``.  Returns customer_id, orders (known before ``day``),
    returned (whether an order followed, as known today) and score (0 to 1).  Without
    earlier customers, or if all of them or none returned, every score is the same.
    """
    past = day - dt.timedelta(horizon)
    then_known = valid_before(F.lit(day).cast("timestamp_ntz"))
    customers = versions.groupBy("customer_id").agg(
        *_activity(day, "now_"),
        *_activity(past, "past_"),
        _ordered_between(day, day + dt.timedelta(horizon), F.col("replaced_at").isNull()).alias("returned"),
        _ordered_between(past, day, then_known).alias("past_returned"),
    )
    overwrite_table(customers, table)
    customers = read_table(versions.sparkSession, table)

    def features(prefix: str) -> list[Column]:
        return [F.log1p(F.col(prefix + name).cast("double")).alias(name) for name in FEATURES]

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = customers.where("now_orders > 0").select("customer_id", F.col("now_orders").alias("known_orders"), "returned", *features("now_"))
    lessons = customers.where("past_orders > 0").select(F.col("past_returned").cast("double").alias("label"), *features("past_"))
    share = lessons.agg(F.avg("label")).first()[0]
    columns = ["customer_id", F.col("known_orders").alias("orders"), "returned"]
    if share in (None, 0.0, 1.0):
        return known.select(*columns, F.lit(0.5 if share is None else share).alias("score"))
    model = LogisticRegression(regParam=0.001).fit(vectors.transform(lessons))
    odds = F.lit(model.intercept)  # a few weights: an expression scores customers without leaving SQL
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist()):
        odds = odds + F.col(name) * weight
    return known.select(*columns, (1 / (1 + F.exp(-odds))).alias("score"))


def return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers known on 1 October 2024 by their chance to order within 90 days."""
    versions = order_versions(read_order_lines(spark, data_dir))
    return customer_return_scores(versions, dt.date(2024, 10, 1), new_run_dir(spark, "customer-activity"))
