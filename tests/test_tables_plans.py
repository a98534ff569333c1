"""Stored tables, bronze loads, the silver build and incremental merges."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmesh.plans import incremental, refresh
from salesmesh.plans.silver import silver_rows
from salesmesh.schema import ORDER_LINES_SCHEMA, SILVER_COLUMNS
from salesmesh.sources import tables
from salesmesh.sources.landed import read_order_lines
from salesmesh.sources.tables import (
    TableError,
    append_table,
    create_empty_table,
    list_partitions,
    overwrite_table,
    read_table,
    replace_partitions,
)


def _dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_round_trip_keeps_rows_types_and_order(spark, odd_dir):
    lines = read_order_lines(spark, odd_dir)
    path = os.path.join(_dir(), "t")
    overwrite_table(lines, path)
    back = read_table(spark, path)
    assert back.schema == lines.schema
    assert _same(back, lines)


def test_missing_table_is_an_error(spark):
    with pytest.raises(TableError):
        read_table(spark, os.path.join(_dir(), "nothing"))


def test_overwrite_refuses_self_read_and_keeps_data(spark, small_dir):
    lines = read_order_lines(spark, small_dir)
    path = os.path.join(_dir(), "t")
    overwrite_table(lines, path)
    with pytest.raises(TableError):
        overwrite_table(read_table(spark, path).where("quantity > 1"), path)
    assert read_table(spark, path).count() == lines.count()


def test_failed_overwrite_leaves_old_contents(spark):
    path = os.path.join(_dir(), "t")
    overwrite_table(spark.createDataFrame([("a",)], "x string"), path)
    failing = spark.createDataFrame([("b",)], "x string").select(
        F.when(F.col("x") == "b", F.raise_error(F.lit("boom"))).otherwise(F.col("x")).alias("x")
    )
    with pytest.raises(Exception):
        overwrite_table(failing, path)
    assert [r[0] for r in read_table(spark, path).collect()] == ["a"]


def test_append_checks_schema_and_keeps_duplicates(spark):
    path = os.path.join(_dir(), "t")
    create_empty_table(spark, path, spark.createDataFrame([], "x string, n int").schema)
    row = spark.createDataFrame([("a", 1)], "x string, n int")
    append_table(row, path)
    append_table(row, path)
    assert read_table(spark, path).count() == 2
    with pytest.raises(TableError):
        append_table(spark.createDataFrame([("a", 1)], "x string, n long"), path)
    assert read_table(spark, path).count() == 2


def test_partitioned_overwrite_replaces_whole_table(spark, small_dir):
    silver = silver_rows(read_order_lines(spark, small_dir)).select(*SILVER_COLUMNS)
    path = os.path.join(_dir(), "silver")
    overwrite_table(silver, path, partition_by=["year", "month"])
    back = read_table(spark, path)
    assert back.columns == SILVER_COLUMNS and back.schema["year"].dataType.simpleString() == "int"
    assert _same(back, silver)
    nulls = [r for r in list_partitions(spark, path).collect() if r["year"] is None]
    assert len(nulls) == 1 and nulls[0]["month"] is None
    one = silver.where("year = 2020 AND month = 3")
    overwrite_table(one, path, partition_by=["year", "month"])
    parts = list_partitions(spark, path).collect()
    assert [(r["year"], r["month"]) for r in parts] == [(2020, 3)]


def test_replace_partitions_leaves_other_files(spark, small_dir):
    silver = silver_rows(read_order_lines(spark, small_dir)).select(*SILVER_COLUMNS)
    path = os.path.join(_dir(), "silver")
    overwrite_table(silver, path, partition_by=["year", "month"])
    batch = [d for d in os.listdir(path) if d.startswith("batch-")][0]
    untouched = os.path.join(path, batch, "year=2021", "month=5")
    before = sorted(os.listdir(untouched))
    staged = os.path.join(_dir(), "staged")
    overwrite_table(silver.where("year = 2020 AND month = 1"), staged)
    replace_partitions(read_table(spark, staged), path)
    assert sorted(os.listdir(untouched)) == before
    assert _same(read_table(spark, path), silver)


def _files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_replace_survives_a_stop_and_empties_only_its_month(spark, monkeypatch):
    path = os.path.join(_dir(), "t")
    rows = spark.createDataFrame([("a", 2020, 1), ("b", 2020, 2), ("c", None, None)], "id string, year int, month int")
    overwrite_table(rows, path, partition_by=["year", "month"])
    before = _files(path)
    moved = read_table(spark, path).where("id = 'a'").withColumn("month", F.lit(3))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(tables, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            replace_partitions(moved, path, {("2020", "1")})
    assert _same(read_table(spark, path), rows)

    replace_partitions(moved, path, {("2020", "1")})
    after = {(r["id"], r["month"]) for r in read_table(spark, path).collect()}
    assert after == {("a", 3), ("b", 2), ("c", None)}
    assert before.items() <= _files(path).items()

    replace_partitions(rows.where("id = 'c'").withColumn("id", F.lit("d")), path)
    assert {r["id"] for r in read_table(spark, path).collect()} == {"a", "b", "d"}


def test_partitioned_appends_and_odd_partition_values(spark):
    path = os.path.join(_dir(), "t")
    rows = spark.createDataFrame([(1, "a/b=c %"), (2, "é"), (3, None), (4, "x")], "id int, k string")
    overwrite_table(rows.where("id = 1"), path, partition_by=["k"])
    append_table(rows.where("id = 2"), path)
    append_table(rows.where("id > 2"), path)
    assert _same(read_table(spark, path), rows)
    replace_partitions(rows.where("id = 4").withColumn("id", F.lit(5)), path, {("a/b=c %",), (None,)})
    assert {tuple(r) for r in read_table(spark, path).collect()} == {(2, "é"), (5, "x")}


def test_affected_months_prune_the_stored_folders(spark):
    path = os.path.join(_dir(), "t")
    rows = spark.createDataFrame([(i, 2020, 1 + i % 12) for i in range(24)], "id int, year int, month int")
    overwrite_table(rows, path, partition_by=["year", "month"])
    stored = read_table(spark, path)
    few = stored.where(tables.in_partitions(stored, ["year", "month"], {("2020", "4"), (None, None)}))
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert few.count() == 2


def test_silver_build_stores_agreeing_tables(spark, small_dir):
    root = os.path.join(_dir(), "silver")
    counts = refresh.refine_silver(read_order_lines(spark, small_dir), root)
    stored = read_table(spark, f"{root}/sales")
    assert counts["output"] == stored.count() and counts["input"] == read_order_lines(spark, small_dir).count()
    rows = refresh.check_reconciliation(refresh.reconcile_reports(spark, root))
    assert {r["report"] for r in rows} == {"sales_by_category", "sales_by_region", "customer_summary", "monthly_revenue"}
    digest = refresh.report_digest(refresh.silver_reports(spark, root))
    assert digest.where("report = 'top_customers'").count() == 20


def _line(oid, date, landed, qty=1, region="North", source="f"):
    """A made-up landed order line for the merge tests."""
    return (oid, date, "c1", "p1", "n", "k", qty, 10.0, 0.0, region, source, landed)


def test_upsert_and_backfill_equal_full_build(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 5), dt.datetime(2024, 7, 2), dt.datetime(2024, 8, 1)
    rows = [
        _line("o1", "2024-01-03", t1),
        _line("o1", "2024-02-10", t2, qty=3, region="West"),
        _line("o2", "2024-01-04", t1),
        _line("o3", "bad", t1),
        _line("o3", "2024-03-01", t3),
        _line("o4", "2024-07-30", t3, qty=-1),
        _line("o5", "2024-07-30", t3),
    ]
    lines = spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    cut = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    full = silver_rows(lines).select(*SILVER_COLUMNS)
    for merge in ("upsert", "backfill"):
        path = os.path.join(_dir(), merge)
        overwrite_table(silver_rows(lines.where(F.col("landed_at") < cut)).select(*SILVER_COLUMNS), path, partition_by=["year", "month"])
        if merge == "upsert":
            incremental.upsert_silver(lines.where(F.col("landed_at") >= cut), path)
            incremental.upsert_silver(lines.where(F.col("landed_at") >= cut), path)
        else:
            incremental.backfill_silver_months(lines, lines.where(F.col("landed_at") >= cut), path)
        assert _same(read_table(spark, path), full), merge


def test_replay_by_landing_day_resumes(spark):
    days = [dt.datetime(2024, 1, d, 9) for d in (1, 2, 3)]
    rows = [
        _line("o1", "2024-01-01", days[0]),
        _line("o1", "2024-01-01", days[2], qty=4),
        _line("o2", "2023-12-30", days[1], region="South"),
    ]
    lines = spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    root = _dir()
    silver, progress = f"{root}/silver", f"{root}/progress"
    first = incremental.replay_by_landing_day(lines.where(F.col("landed_at") < days[2]), silver, progress)
    rest = incremental.replay_by_landing_day(lines, silver, progress)
    assert len(first) == 2 and len(rest) == 1
    assert incremental.replay_by_landing_day(lines, silver, progress) == []
    assert _same(read_table(spark, silver), silver_rows(lines).select(*SILVER_COLUMNS))


def test_month_filter_prunes_stored_partitions(spark, small_dir):
    silver = silver_rows(read_order_lines(spark, small_dir)).select(*SILVER_COLUMNS)
    path = os.path.join(_dir(), "silver")
    overwrite_table(silver, path, partition_by=["year", "month"])
    df = read_table(spark, path).where("year = 2023 AND month = 11").select("order_id", "net_revenue")
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan
    assert "ReadSchema: struct<order_id:string,net_revenue:double>" in plan
    assert df.count() == silver.where("year = 2023 AND month = 11").count()


def test_looking_up_a_table_starts_no_spark_job(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/t"
    tables.overwrite_table(spark.range(3), path)
    spark.sparkContext.setJobGroup("look-up", "table state")
    try:
        state = tables.table_state(spark, path)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert state["schema"].fieldNames() == ["id"]
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("look-up")
