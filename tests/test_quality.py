"""Quality and diagnostic jobs against reference SQL, plus hand-built edge cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from salesmesh.operators import quality as Q
from salesmesh.operators import quality_sql as S
from salesmesh.plans import quality_jobs as J
from salesmesh.schema import ORDER_LINES_SCHEMA
from salesmesh.sources.landed import read_order_lines
from tests.conftest import assert_matches_sql

CASES = {
    "require_not_null": S.REQUIRED_ROWS_SQL,
    "clean_sales": S.CLEAN_SALES_SQL,
    "revenue_columns": S.REVENUE_COLUMNS_SQL,
    "date_parts": S.DATE_PARTS_SQL,
    "dedup_rows": S.DISTINCT_ROWS_SQL,
    "dedup_by_key": S.LATEST_ROW_PER_ORDER_SQL,
    "rename_columns": S.RENAMED_COLUMNS_SQL,
    "row_count": S.ROW_COUNT_SQL,
    "table_profile": S.TABLE_PROFILE_SQL,
    "reject_quarantine": S.REJECTED_ROWS_SQL,
    "stage_row_counts": S.STAGE_ROW_COUNTS_SQL,
    "quality_counts_by_file": S.QUALITY_COUNTS_BY_FILE_SQL,
    "conflicting_order_ids": S.CONFLICTING_ORDER_IDS_SQL,
    "multi_product_orders": S.MULTI_PRODUCT_ORDERS_SQL,
    "product_name_variants": S.PRODUCT_NAME_VARIANTS_SQL,
    "bad_date_values": S.BAD_DATE_VALUES_SQL,
    "late_arrivals": S.LATE_ARRIVALS_SQL,
    "price_outliers": S.PRICE_OUTLIERS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name):
    assert_matches_sql(getattr(J, name)(spark, data_dir), CASES[name], data_dir)


def _lines(spark, rows):
    t = dt.datetime(2024, 1, 1, 10, 0)
    full = [r + (None,) * (10 - len(r)) + ("f1", t) if len(r) < 12 else r for r in rows]
    return spark.createDataFrame(full, ORDER_LINES_SCHEMA)


def test_clean_dates_and_values(spark):
    rows = [
        ("a", "2023-02-30", "c", "p", None, None, 1, 1.0, None),
        ("b", "2023-3-7", "c", "p", None, None, 1, float("nan"), 1.5),
        ("c", "2023-03-07 10:00:00", "c", "p", None, None, 1, 2.0, 0.1),
        ("d", " 2023-03-07", "c", "p", None, None, None, 2.0, 0.1),
        ("e", "2023-03-07", "c", "p", None, None, 2, 10.0, 1.5),
        ("f", "2023-03-07", "c", "p", None, None, 0, 10.0, 0.0),
    ]
    out = {r["order_id"]: r for r in Q.clean_sales(_lines(spark, rows)).collect()}
    assert sorted(out) == ["a", "b", "c", "e"]
    assert out["a"]["order_date"] is None and out["a"]["discount"] == 0.0
    assert math.isnan(out["b"]["unit_price"])
    assert out["e"]["order_date"] == dt.date(2023, 3, 7)
    strict = Q.clean_sales(_lines(spark, rows[:1]), strict_dates=True)
    with pytest.raises(Exception):
        strict.collect()


def test_required_fields_keep_nan_and_empty_text(spark):
    rows = [("", "x", "c", "p", None, None, 1, float("nan")), ("a", None, "c", "p", None, None, 1, 1.0)]
    kept = Q.require_not_null(_lines(spark, rows)).collect()
    assert [r["order_id"] for r in kept] == [""]
    assert Q.require_not_null(_lines(spark, rows), []).count() == 2


def test_dedup_by_key_is_repeatable_under_any_partitioning(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        ("o1", "d", "c", "p", "n", "k", 1, 1.0, 0.0, "r", "f1", t1),
        ("o1", "d", "c", "p", "n", "k", 5, 1.0, 0.0, "r", "f2", t2),
        ("o1", "d", "c", "p", "n", "k", 3, 1.0, 0.0, "r", "f3", t2),
        ("o1", "d", "c", "p", "n", None, 2, 1.0, 0.0, "r", "f4", t2),
        (None, "d", "c", "p", "n", "k", 1, 1.0, 0.0, "r", "f1", t1),
        (None, "d", "c", "p", "n", "k", 1, float("nan"), 0.0, "r", "f1", t1),
    ]
    df = spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    results = []
    for parts in (1, 3, 6):
        out = Q.dedup_by_key(df.repartition(parts), ["order_id"], latest="landed_at")
        results.append(sorted((tuple(r) for r in out.collect()), key=repr))
    assert results[0] == results[1] == results[2]
    by_id = {r[0]: r for r in results[0]}
    assert by_id["o1"][6] == 3 and by_id["o1"][10] == "f3"
    assert by_id[None][7] == 1.0
    again = Q.dedup_by_key(Q.dedup_by_key(df, ["order_id"], "landed_at"), ["order_id"], "landed_at")
    assert sorted((tuple(r) for r in again.collect()), key=repr) == results[0]
    with pytest.raises(ValueError):
        Q.dedup_by_key(df, [])


def test_rename_chains_and_ignores_unknown(spark):
    df = spark.createDataFrame([("x", "y")], "a string, b string")
    out = Q.rename_columns(df, {"a": "b2", "b2": "c", "zzz": "q"})
    assert out.columns == ["c", "b"]


def test_ingestion_timestamp_is_one_instant(spark):
    df = spark.range(50).withColumn("x", F.lit(1))
    stamped = Q.add_ingestion_timestamp(df)
    assert stamped.select("ingestion_timestamp").distinct().count() == 1
    fixed = dt.datetime(2024, 5, 1, 12, 0)
    assert Q.add_ingestion_timestamp(df, fixed).first()["ingestion_timestamp"] == fixed


def test_row_count_counts_null_rows(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",)], "a string")
    assert Q.get_row_count(df) == 3


def test_quarantine_plus_survivors_is_the_input(spark, small_dir):
    lines = read_order_lines(spark, small_dir)
    rejected = Q.reject_quarantine(lines).drop("reason")
    kept = lines.where(Q.reject_reason().isNull())
    assert rejected.count() + kept.count() == lines.count()
    assert rejected.unionAll(kept).exceptAll(lines).count() == 0


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_dedup_limits_each_key_before_the_shuffle(spark, small_dir):
    lines = read_order_lines(spark, small_dir)
    plan = _plan(Q.dedup_by_key(lines, ["order_id"], latest="landed_at"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(spark, small_dir):
    from salesmesh.plans.silver import cleaned_rows

    plan = _plan(cleaned_rows(read_order_lines(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(order_id)" in plan
    assert "GreaterThan(quantity,0)" in plan


def test_landing_time_results_do_not_depend_on_session_time_zone(spark, small_dir):
    lines = read_order_lines(spark, small_dir)
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            late = sorted((tuple(r) for r in J.late_arrivals(spark, small_dir).collect()), key=repr)
            kept = Q.dedup_by_key(lines, ["order_id"], latest="landed_at").collect()
            survivors = sorted((tuple(r) for r in kept), key=repr)
        finally:
            spark.conf.set("spark.sql.session.timeZone", previous)
        results.append((late, survivors))
    assert results[0] == results[1] == results[2]
