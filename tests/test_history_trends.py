"""Order versions, restated months, baskets and trend reports against their reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmesh.operators import trends
from salesmesh.operators import trends_sql as S
from salesmesh.operators.baskets import products_bought_together
from salesmesh.plans import history, history_sql, report_jobs
from salesmesh.plans.silver import cleaned_rows, silver_rows
from salesmesh.schema import SILVER_COLUMNS
from salesmesh.sources.landed import read_order_lines
from tests.conftest import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize("name", ["products_bought_together", "purchase_episodes", "trailing_revenue", "revenue_subtotals"])
def test_report_matches_sql(spark, data_dir, name):
    assert_matches_sql(getattr(report_jobs, name)(spark, data_dir), getattr(S, name.upper() + "_SQL"), data_dir)


def test_history_matches_sql(spark, data_dir):
    assert_matches_sql(history.silver_history(spark, data_dir), history_sql.SILVER_HISTORY_SQL, data_dir)


def test_restated_months_equal_one_build_per_month(spark, data_dir):
    assert_matches_sql(history.restated_months(spark, data_dir), history_sql.RESTATED_MONTHS_SQL, data_dir)


def test_silver_before_any_instant_equals_a_build(spark, small_dir):
    lines = read_order_lines(spark, small_dir)
    versions = history.order_versions(lines)
    for day in (dt.datetime(2021, 3, 1), dt.datetime(2024, 7, 1), dt.datetime(2100, 1, 1)):
        instant = F.lit(day).cast("timestamp_ntz")
        built = silver_rows(lines.where(F.col("landed_at") < instant)).select(*SILVER_COLUMNS)
        found = history.silver_before(versions, instant)
        assert_rows_equal([tuple(r) for r in found.collect()], [tuple(r) for r in built.collect()])


def test_repeated_rows_change_no_pair(spark, small_dir):
    cleaned = cleaned_rows(read_order_lines(spark, small_dir))
    once, twice = (products_bought_together(c).collect() for c in (cleaned, cleaned.union(cleaned)))
    assert_rows_equal([tuple(r) for r in twice], [tuple(r) for r in once])


def test_gaps_nan_and_missing_keys(spark):
    # made-up orders: gaps of exactly 30 and 31 days, a leap day, a NaN and a missing region
    rows = [("a", "2024-01-30", None, 1.0), ("a", "2024-02-29", None, 2.0), ("a", "2024-03-31", "n", float("nan")), ("a", None, "n", 8.0)]
    silver = spark.createDataFrame(rows, "customer_id string, order_date string, region string, net_revenue double")
    silver = silver.withColumn("order_date", F.col("order_date").cast("date")).withColumn("category", F.lit(None).cast("string"))
    episodes = sorted(map(tuple, trends.purchase_episodes(silver).collect()))
    assert [(e[1].isoformat(), e[2].isoformat(), e[3]) for e in episodes] == [("2024-01-30", "2024-02-29", 2), ("2024-03-31", "2024-03-31", 1)]
    days = {(r["region"], r["day"].isoformat()): r["net_revenue_28d"] for r in trends.trailing_revenue(silver).collect()}
    assert len(days) == 3 * 28 and (None, "2024-02-28") not in days and days[None, "2024-03-27"] == 2.0
    totals = trends.revenue_subtotals(silver.withColumn("year", F.year("order_date"))).collect()
    by_region = {(r["region"], r["all_regions"]): r["total_orders"] for r in totals if r["all_categories"] and r["all_years"]}
    assert by_region == {(None, False): 2, ("n", False): 2, (None, True): 4}
