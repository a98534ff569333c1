"""Gold spellings, silver from all feeds, refreshes from CSV folders, and return scores."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmesh.plans import all_feeds, gold, plans_sql, refresh, retention
from salesmesh.plans.history import order_versions
from salesmesh.plans.silver import silver_rows
from salesmesh.schema import SALES_COLUMNS
from salesmesh.sources.landed import read_csv_lines, read_json_files, read_order_lines
from salesmesh.sources.tables import TableError, read_table
from tests.conftest import assert_matches_sql, assert_rows_equal


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_gold_matches_sql_and_is_settled(spark, data_dir):
    found = gold.gold_sales(spark, data_dir)
    assert_matches_sql(found, plans_sql.GOLD_SALES_SQL, data_dir)
    assert_rows_equal(rows(gold.agreed_spellings(found)), rows(found))
    assert found.groupBy("product_id").agg(F.countDistinct("product_name", "category").alias("n")).where("n > 1").isEmpty()


def test_ties_go_to_the_smallest_spelling(spark):
    sales = [("p", "B", "x", "North "), ("p", "a", None, "north"), ("p", None, None, None), ("q", None, None, "north")]
    silver = spark.createDataFrame(sales, "product_id string, product_name string, category string, region string")
    assert sorted(rows(gold.agreed_spellings(silver)), key=str) == sorted(
        [("p", "B", "x", "north"), ("p", "B", "x", "north"), ("p", "B", "x", None), ("q", None, None, "north")], key=str
    )


def test_all_feeds_match_sql(spark, data_dir):
    assert_matches_sql(all_feeds.silver_all_feeds(spark, data_dir), plans_sql.SILVER_ALL_FEEDS_SQL, data_dir)


def test_one_feed_alone_equals_its_silver(spark, small_dir, tmp_path):
    lines, root = read_order_lines(spark, small_dir), str(tmp_path / "one")
    all_feeds.refine_all_feeds(lines, read_csv_lines(spark, small_dir).limit(0), read_json_files(spark, small_dir).limit(0), root)
    assert_rows_equal(rows(read_table(spark, f"{root}/silver/sales")), rows(silver_rows(lines)))


def write_files(lines, folder):
    """One export file per file name, byte for byte."""
    os.makedirs(folder)
    files = {}
    for r in sorted(lines.collect(), key=lambda r: (r["file_name"], r["line_no"])):
        files.setdefault(r["file_name"], []).append(r["line"] + "\n")
    for name, text in files.items():
        with open(f"{folder}/{name.replace('/', '_')}", "w", encoding="utf-8", newline="") as f:
            f.writelines(text)


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_refresh_from_a_folder_twice(spark, small_dir, tmp_path, format):
    write_files(read_csv_lines(spark, small_dir), str(tmp_path / "exports"))
    root, stamps = str(tmp_path / "tables"), []
    for _ in range(2):
        counts = refresh.refresh_csv_folder(spark, str(tmp_path / "exports"), root, format)
        silver = read_table(spark, f"{root}/silver/sales", format)
        columns = [c for c in refresh.stored_columns([]) if c in silver.columns]
        stored = silver.select(*columns).withColumns({"gross_revenue": F.col("gross_revenue")})
        sales = stored.drop("gross_revenue", "net_revenue", "year", "month", "day")
        expected = f"SELECT * EXCLUDE (rn) FROM ({plans_sql.SILVER_FROM_BRONZE_SQL})"
        assert_matches_sql(sales, expected, small_dir)
        assert counts["parsed"] > counts["kept"] > counts["silver"] == silver.count()
        stamps += [r[0] for r in silver.select("ingestion_timestamp").distinct().collect()]
    assert len(stamps) == 2 and stamps[0] < stamps[1]
    assert read_table(spark, f"{root}/reports/region_ranking", format).count() > 0


def test_missing_format_fails_before_any_write(spark, small_dir, tmp_path):
    write_files(read_csv_lines(spark, small_dir).where("line_no < 4"), str(tmp_path / "exports"))
    with pytest.raises(TableError, match="nosuchformat"):
        refresh.refresh_csv_folder(spark, str(tmp_path / "exports"), str(tmp_path / "tables"), "nosuchformat")
    assert not (tmp_path / "tables").exists()


def ranking_quality(scored):
    """The chance that a customer who returned scores higher than one who did not."""
    ranks = scored.groupby("score")["returned"].agg(["sum", "count"]).sort_index()
    others = ranks["count"] - ranks["sum"]
    wins = (ranks["sum"] * (others.cumsum() - others / 2)).sum()
    return wins / (ranks["sum"].sum() * others.sum())


def test_scores_rank_customers(spark):
    scored = retention.return_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).toPandas()
    assert scored["score"].between(0, 1).all() and scored["customer_id"].is_unique
    by_orders = scored.drop(columns="score").rename(columns={"orders": "score"})
    assert ranking_quality(scored) > ranking_quality(by_orders) - 0.02


def test_scores_ignore_what_came_later(spark, small_dir, tmp_path):
    lines, day = read_order_lines(spark, small_dir), dt.date(2024, 10, 1)
    known = lines.where(F.col("landed_at") < F.lit(day).cast("timestamp_ntz"))
    both = [retention.customer_return_scores(order_versions(x), day, str(tmp_path / n)).collect() for n, x in (("all", lines), ("known", known))]
    full, early = ({r["customer_id"]: (r["orders"], round(r["score"], 6)) for r in found} for found in both)
    assert full == early and any(r["returned"] for r in both[0]) and not any(r["returned"] for r in both[1])
    assert retention.customer_return_scores(order_versions(lines.limit(0)), day, str(tmp_path / "none")).count() == 0


def test_stored_labels_give_the_same_gold(spark, small_dir):
    silver = silver_rows(read_order_lines(spark, small_dir))
    labels = {column: gold.commonest(silver, key, column) for column, key in gold.spelling_keys().items()}
    assert_rows_equal(
        [tuple(r) for r in gold.agreed_spellings(silver, labels).collect()],
        [tuple(r) for r in gold.agreed_spellings(silver).collect()],
    )


def test_many_small_exports_make_few_bronze_files(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    for n in range(20):
        line = f"O{n},2024-01-02,C1,P1,Lamp,Home,1,2.5,0.0,North"
        (tmp_path / f"exports/{n}.csv").write_text(f"{','.join(SALES_COLUMNS)}\n{line}\n")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4m")  # a task for each export
    try:
        refresh.refresh_csv_folder(spark, str(tmp_path / "exports"), str(tmp_path / "tables"))
    finally:
        spark.conf.set(setting, before)
    bronze = read_table(spark, str(tmp_path / "tables/bronze/sales"))
    assert bronze.count() == 20 and len(bronze.inputFiles()) == 1
