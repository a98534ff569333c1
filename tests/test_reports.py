"""Each revenue report equals its reference SQL on the small and odd tables."""

import pytest

from pyspark.sql import Window

from salesmesh.operators import reports as R
from salesmesh.operators import reports_sql as S
from salesmesh.plans import report_jobs as J
from salesmesh.plans.silver import silver_rows
from salesmesh.plans.silver_sql import SILVER_ROWS_SQL
from salesmesh.sources.landed import read_order_lines
from tests.conftest import assert_matches_sql

REPORTS = [
    "sales_by_category",
    "sales_by_region",
    "customer_summary",
    "monthly_revenue",
    "top_products",
    "region_monthly_revenue",
    "daily_revenue",
    "discount_by_category",
    "top_products_per_category",
    "top_customers_per_region",
    "customer_cohorts",
    "active_customers_by_month",
    "product_monthly_revenue",
    "customer_concentration",
    "category_share_by_region",
    "returning_customers_by_month",
]
ORDERED = ["monthly_revenue_ordered", "top_products_ordered", "region_ranking", "top_customers"]


def test_silver_rows_match_sql(spark, data_dir):
    assert_matches_sql(silver_rows(read_order_lines(spark, data_dir)), SILVER_ROWS_SQL, data_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, data_dir, name):
    df = getattr(J, name)(spark, data_dir)
    assert_matches_sql(df, getattr(S, name.upper() + "_SQL"), data_dir)


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_report_matches_sql(spark, data_dir, name):
    df = getattr(J, name)(spark, data_dir)
    sql = getattr(S, name.upper() + "_SQL") + " ORDER BY position"
    assert_matches_sql(df, sql, data_dir, ordered=True)


def test_rank_keeps_ties_and_large_cuts(spark):
    from pyspark.sql import functions as F

    # Made-up product totals: revenues 9, 7, 7, 1 and a long tail.
    base = [("a", 9.0), ("b", 7.0), ("c", 7.0), ("d", 1.0)]
    totals = spark.createDataFrame(base, "product_id string, total_net_revenue double")
    got = sorted((r["product_id"], r["rank"]) for r in R.rank_top(totals, 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]
    tail = spark.range(3000).select(
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_id"),
        (F.col("id") % 1200).cast("double").alias("total_net_revenue"),
    )
    big = {r["product_id"]: r["rank"] for r in R.rank_top(tail, 1500).collect()}
    exact = {
        r["product_id"]: r["rank"]
        for r in tail.withColumn(
            "rank", F.rank().over(Window.orderBy(F.col("total_net_revenue").desc()))
        ).where("rank <= 1500").collect()
    }
    assert big == exact
    assert R.rank_top(totals, 0).count() == 0


def test_top_customers_cut_ties_by_id(spark):
    # Made-up customer summaries with a tie at the cut.
    rows = [(f"c{i:02d}", 1, float(100 - i), 1.0, None, None) for i in range(19)]
    rows += [("c98", 1, 5.0, 1.0, None, None), ("c97", 1, 5.0, 1.0, None, None)]
    df = spark.createDataFrame(
        rows,
        "customer_id string, total_orders long, total_net_revenue double, avg_order_value double, "
        "first_order_date date, last_order_date date",
    )
    out = R.top_customers(df, 20).collect()
    assert len(out) == 20 and out[-1]["customer_id"] == "c97"


def test_decimal_money_sums_are_order_free(spark, small_dir):
    silver = J._silver(spark, small_dir)
    a = {r["region"]: r["total_net_revenue"] for r in R.sales_by_region(silver, money_scale=4).collect()}
    b = {
        r["region"]: r["total_net_revenue"]
        for r in R.sales_by_region(silver.repartition(7, "order_id"), money_scale=4).collect()
    }
    assert a == b
    plain = {r["region"]: r["total_net_revenue"] for r in R.sales_by_region(silver).collect()}
    assert all(abs(a[k] - plain[k]) <= 1e-3 * len(plain) + 1e-6 * abs(plain[k]) for k in plain)


def test_other_date_layouts(spark):
    from salesmesh.functions.dates import parse_iso_date

    # Made-up date texts.
    df = spark.createDataFrame([("07/03/2023",), ("2023-03-07",)], "d string")
    out = [r[0] for r in df.select(parse_iso_date("d", date_format="dd/MM/yyyy")).collect()]
    assert str(out[0]) == "2023-03-07" and out[1] is None


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_ranked_lists_trim_each_task_before_the_global_exchange(spark, small_dir):
    silver = J._silver(spark, small_dir)
    top = _plan(R.top_products(silver, 10))
    assert "WindowGroupLimit" in top and "Partial" in top
    per_region = _plan(R.top_customers_per_region(silver, 10))
    assert per_region.count("WindowGroupLimit") >= 2
    assert "TakeOrderedAndProject" in _plan(R.top_customers(R.customer_summary(silver), 20))


def test_hot_customer_is_combined_map_side(spark):
    from pyspark.sql import functions as F

    # Made-up silver rows: one reseller account holds a third of all lines.
    base = spark.range(30000).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("CU-hot"))
        .otherwise(F.concat(F.lit("CU-"), (F.col("id") % 500).cast("string")))
        .alias("customer_id"),
        F.lit(2.0).alias("net_revenue"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 90).cast("int")).alias("order_date"),
    ).repartition(6)
    summary = R.customer_summary(base)
    assert "partial_sum" in _plan(summary)
    hot = summary.where("customer_id = 'CU-hot'").first()
    assert hot["total_orders"] == 10000 and hot["total_net_revenue"] == 20000.0
