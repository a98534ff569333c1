"""Streaming jobs over a landing folder filled in steps, with restarts from
the checkpoint; the final sinks equal the batch answers."""

import datetime as dt
import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from salesmesh.operators import quality as Q
from salesmesh.operators import reports as R
from salesmesh.plans.silver import silver_rows
from salesmesh.schema import ORDER_LINES_SCHEMA
from salesmesh.sources.tables import read_table
from salesmesh.streaming.daily import STATE_PARTITIONS, daily_revenue_stream, future_dated_lines, start_daily_stream
from salesmesh.streaming.ingest import start_bronze_stream, start_file_sink, start_quarantine_stream
from salesmesh.streaming.sources import landed_stream, run_to_end
from salesmesh.streaming.totals import current_totals, start_totals_stream
from tests.conftest import assert_rows_equal

LINES_DDL = "file_name string, line_no bigint, line string, landed_at timestamp_ntz"


def _land(spark, df, landing, name):
    os.makedirs(landing, exist_ok=True)
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/s"
    df.coalesce(1).write.parquet(staging)
    shutil.move(glob.glob(f"{staging}/part-*.parquet")[0], f"{landing}/{name}.parquet")


def _line(oid, landed, region="North", qty=1, price=10.0, date="2024-01-01"):
    """A made-up landed order line for the streaming tests."""
    return (oid, date, "c", "p", "n", "k", qty, price, 0.1, region, "f", landed)


def _batches(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    first = [_line("o1", t[0]), _line("o2", t[0], "South"), _line(None, t[0]), _line("o3", t[1], qty=0)]
    second = [_line("o1", t[2], "West", qty=2), _line("o2", t[1], "East"), _line("o4", t[3], "South")]
    return (
        spark.createDataFrame(first, ORDER_LINES_SCHEMA),
        spark.createDataFrame(second, ORDER_LINES_SCHEMA),
    )


def _run_in_two_steps(spark, start):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = _batches(spark)
    _land(spark, first, f"{root}/landing", "a")
    run_to_end(start(landed_stream(spark, f"{root}/landing", ORDER_LINES_SCHEMA), root))
    _land(spark, second, f"{root}/landing", "b")
    run_to_end(start(landed_stream(spark, f"{root}/landing", ORDER_LINES_SCHEMA), root))
    run_to_end(start(landed_stream(spark, f"{root}/landing", ORDER_LINES_SCHEMA), root))
    return root, first.unionByName(second)


def test_region_totals_follow_latest_version(spark):
    root, allrows = _run_in_two_steps(
        spark, lambda s, r: start_totals_stream(s, "region", f"{r}/totals", f"{r}/ck")
    )
    got = [tuple(x) for x in current_totals(spark, f"{root}/totals", "region").collect()]
    want = [tuple(x) for x in R.sales_by_region(silver_rows(allrows)).collect()]
    assert_rows_equal(got, want)
    assert {g[0] for g in got} == {"West", "East", "South"}


def test_category_totals_match_batch(spark):
    root, allrows = _run_in_two_steps(
        spark, lambda s, r: start_totals_stream(s, "category", f"{r}/totals", f"{r}/ck")
    )
    got = [tuple(x) for x in current_totals(spark, f"{root}/totals", "category").collect()]
    want = [tuple(x) for x in R.sales_by_category(silver_rows(allrows)).collect()]
    assert_rows_equal(got, want)


def test_quarantine_stream_writes_each_rejected_line_once(spark):
    root, allrows = _run_in_two_steps(
        spark, lambda s, r: start_quarantine_stream(s, f"{r}/q", f"{r}/ck")
    )
    got = [tuple(x) for x in spark.read.parquet(f"{root}/q").collect()]
    assert_rows_equal(got, [tuple(x) for x in Q.reject_quarantine(allrows).collect()])


def test_daily_stream_closes_days_and_drops_late_lines(spark):
    # Made-up lines: days 1..3 land in order, then a line for day 1 lands after
    # the watermark (latest day seen minus one day) has passed it.
    t = dt.datetime(2024, 2, 1)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, sink, ck = f"{root}/landing", f"{root}/d", f"{root}/ck"
    steps = [
        [_line("a", t, date="2024-01-01"), _line("b", t, date="2024-01-01")],
        [_line("c", t, date="2024-01-02"), _line("typo", t, date="2219-12-08")],
        [_line("d", t, date="2024-01-04")],
        [_line("e", t, date="2024-01-01"), _line("f", t, date="2024-01-05")],
        [_line("g", t, date="2024-01-09")],
    ]
    for i, rows in enumerate(steps):
        _land(spark, spark.createDataFrame(rows, ORDER_LINES_SCHEMA), landing, f"s{i}")
        stream = landed_stream(spark, landing, ORDER_LINES_SCHEMA)
        run_to_end(start_file_sink(daily_revenue_stream(stream, "1 day"), sink, ck))
    out = {str(r["order_date"]): r["lines"] for r in spark.read.parquet(sink).collect()}
    assert out["2024-01-01"] == 2 and out["2024-01-02"] == 1 and out["2024-01-04"] == 1
    # the mistyped year neither closes the days after it nor gets lost
    assert "2219-12-08" not in out
    landed = spark.read.parquet(landing)
    assert [r["order_id"] for r in future_dated_lines(landed).collect()] == ["typo"]


def test_daily_stream_keeps_its_few_open_days_in_few_state_partitions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2024, 2, 1)
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 40)
    try:
        for i, dates in enumerate((["2024-01-01", "2024-01-01", "2024-01-02"], ["2024-01-02", "2024-01-09"])):
            rows = [_line(f"o{i}", t, date=d) for d in dates]
            _land(spark, spark.createDataFrame(rows, ORDER_LINES_SCHEMA), f"{root}/landing", f"s{i}")
            stream = landed_stream(spark, f"{root}/landing", ORDER_LINES_SCHEMA)
            run_to_end(start_daily_stream(stream, f"{root}/d", f"{root}/ck", "1 day"))
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)
    partitions = [name for name in os.listdir(f"{root}/ck/state/0") if name.isdigit()]
    assert 0 < len(partitions) <= STATE_PARTITIONS
    out = {str(r["order_date"]): r["lines"] for r in spark.read.parquet(f"{root}/d").collect()}
    assert out == {"2024-01-01": 2, "2024-01-02": 2}


def test_bronze_stream_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = "order_id,order_date,customer_id,product_id,product_name,category,quantity,unit_price,discount,region"
    t = dt.datetime(2024, 1, 1)
    a = [("a.csv", 1, header, t), ("a.csv", 2, "o1,2024-01-01,c,p,n,k,1,2.5,,North", t), ("a.csv", 3, "o2,,c,p,n,k,1,2.5,,North", t)]
    b = [("b.csv", 1, header, t), ("b.csv", 2, "o3,2024-01-02,c,p,n,k,2,2.5,0.1,West", t)]
    landing, ck, sink = f"{root}/landing", f"{root}/ck", f"{root}/bronze"
    schema = spark.createDataFrame([], LINES_DDL).schema
    _land(spark, spark.createDataFrame(a, LINES_DDL), landing, "a")
    run_to_end(start_bronze_stream(landed_stream(spark, landing, schema), sink, ck))
    _land(spark, spark.createDataFrame(b, LINES_DDL), landing, "b")
    for _ in range(2):
        run_to_end(start_bronze_stream(landed_stream(spark, landing, schema), sink, ck))
    out = spark.read.parquet(sink)
    assert sorted((r["file_name"], r["line_no"]) for r in out.collect()) == [("a.csv", 2), ("b.csv", 2)]
    assert out.where(F.col("ingestion_timestamp").isNull()).count() == 0


def test_retraction_keeps_its_month_when_versions_mix_null_dates(spark):
    # Made-up order: first landing mixes a dated and an undated version, the
    # dated one wins; a later landing replaces it with another dated version.
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    first = [
        ("o1", "2023-12-19", "c", "p", "n", "Apparel", 4, 74.17, 0.05, "East", "f1", t1),
        ("o1", " 2023-12-19", "c", "p", "n", "Books", 1, 29.72, 0.0, "East", "f1", t1),
    ]
    second = [("o1", "2023-12-19", "c", "p", "n", "Apparel", 3, 15.78, 0.05, "East", "f2", t2)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    _land(spark, spark.createDataFrame(first, ORDER_LINES_SCHEMA), landing, "a")
    run_to_end(start_totals_stream(landed_stream(spark, landing, ORDER_LINES_SCHEMA), "category", f"{root}/t", f"{root}/ck"))
    _land(spark, spark.createDataFrame(second, ORDER_LINES_SCHEMA), landing, "b")
    run_to_end(start_totals_stream(landed_stream(spark, landing, ORDER_LINES_SCHEMA), "category", f"{root}/t", f"{root}/ck"))
    got = [tuple(r) for r in current_totals(spark, f"{root}/t", "category").collect()]
    assert len(got) == 1 and got[0][:3] == (2023, 12, "Apparel") and got[0][4] == 1


def test_survivor_is_found_across_small_arrow_chunks(spark):
    # Made-up hot order: forty versions of one order id in one micro-batch,
    # delivered to the state function three rows at a time.
    rows = [
        ("hot", "2024-01-01", "c", "p", "n", "k", q, 10.0, 0.0, f"r{q % 7}", "f", dt.datetime(2024, 1, 1 + q % 5))
        for q in range(1, 41)
    ]
    lines = spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, lines, f"{root}/landing", "a")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        stream = landed_stream(spark, f"{root}/landing", ORDER_LINES_SCHEMA)
        run_to_end(start_totals_stream(stream, "region", f"{root}/t", f"{root}/ck"))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    got = [tuple(r) for r in current_totals(spark, f"{root}/t", "region").collect()]
    want = [tuple(r) for r in R.sales_by_region(silver_rows(lines)).collect()]
    assert_rows_equal(got, want)


def test_nan_revenue_shows_until_it_is_replaced(spark):
    # Made-up orders: one of two northern prices is no number until a later landing mends it.
    t = [dt.datetime(2024, 1, d) for d in (1, 2)]
    steps = [[_line("o1", t[0]), _line("o2", t[0], price=float("nan")), _line("o3", t[0], "South")], [_line("o2", t[1], price=7.0)]]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n, rows in enumerate(steps):
        _land(spark, spark.createDataFrame(rows, ORDER_LINES_SCHEMA), f"{root}/landing", str(n))
        stream = landed_stream(spark, f"{root}/landing", ORDER_LINES_SCHEMA)
        run_to_end(start_totals_stream(stream, "region", f"{root}/t", f"{root}/ck"))
        landed = silver_rows(spark.createDataFrame(sum(steps[: n + 1], []), ORDER_LINES_SCHEMA))
        got = [tuple(r) for r in current_totals(spark, f"{root}/t", "region").collect()]
        assert_rows_equal(got, [tuple(r) for r in R.sales_by_region(landed).collect()])


def test_versions_of_one_instant_are_ranked_across_batches(spark):
    # Made-up orders that land in three files at one instant: o1's smallest version comes second, o2's first.
    t = dt.datetime(2024, 1, 1)
    steps = [
        [_line("o1", t, "South", qty=2), _line("o2", t, "East", qty=1)],
        [_line("o1", t, "North", qty=1), _line("o2", t, "West", qty=3)],
        [_line("o1", t, "West", qty=5), _line("o2", t, "South", qty=4)],
    ]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n, rows in enumerate(steps):
        _land(spark, spark.createDataFrame(rows, ORDER_LINES_SCHEMA), f"{root}/landing", str(n))
        stream = landed_stream(spark, f"{root}/landing", ORDER_LINES_SCHEMA)
        run_to_end(start_totals_stream(stream, "region", f"{root}/t", f"{root}/ck"))
    got = [tuple(r) for r in current_totals(spark, f"{root}/t", "region").collect()]
    assert_rows_equal(got, [("North", 9.0, 1, 9.0), ("East", 9.0, 1, 9.0)])
    # only the versions that won are kept: both of the first file, o1's of the second, none of the third
    winners = read_table(spark, f"{root}/t/orders").collect()
    assert sorted((r["batch_id"], r["order_id"]) for r in winners) == [(0, "o1"), (0, "o2"), (1, "o1")]


def test_one_batch_takes_every_landed_file(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2024, 1, 1)
    for n in range(3):
        _land(spark, spark.createDataFrame([_line(f"o{n}", t)], ORDER_LINES_SCHEMA), f"{root}/landing", str(n))
    stream = landed_stream(spark, f"{root}/landing", ORDER_LINES_SCHEMA, files_per_batch=None)
    run_to_end(start_totals_stream(stream, "region", f"{root}/t", f"{root}/ck"))
    assert {r["batch_id"] for r in read_table(spark, f"{root}/t/orders").collect()} == {0}
    assert [r["total_orders"] for r in current_totals(spark, f"{root}/t", "region").collect()] == [3]
