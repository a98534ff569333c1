"""Similar product names, repaired CSV layouts and forgotten customers."""

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from salesmesh.operators import reports
from salesmesh.operators.similar_names import product_names, similar_product_names
from salesmesh.plans import layouts, privacy, report_jobs, upkeep_sql
from salesmesh.plans.silver import silver_rows
from salesmesh.schema import SALES_COLUMNS, SILVER_COLUMNS
from salesmesh.session import new_run_dir
from salesmesh.sources.landed import read_csv_lines, read_order_lines
from salesmesh.sources.tables import TableError, overwrite_table, read_table
from tests.conftest import assert_matches_sql, assert_rows_equal


def rows(df):
    return [tuple(r) for r in df.collect()]


def edits(a, b):
    """Levenshtein distance, one row of the table at a time."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_similar(named):
    """Every pair of products compared with every other."""
    plain = {(p, " ".join(unicodedata.normalize("NFC", n.lower()).split())) for p, n in named if p is not None and n is not None}
    best = {}
    for a, x in plain:
        for b, y in plain:
            n = max(len(x), len(y))
            if a < b and x and y and abs(len(x) - len(y)) * 5 <= n:
                e = edits(x, y)
                if 5 * e <= n:
                    best[a, b] = max(best.get((a, b), 0), 1 - e / n)
    return [(*pair, s) for pair, s in best.items()]


def test_similar_names_equal_all_pairs_on_landed_rows(spark, data_dir):
    named = rows(read_order_lines(spark, data_dir).select("product_id", "product_name").distinct())
    assert_rows_equal(rows(report_jobs.similar_product_names(spark, data_dir)), all_similar(named))


def test_similar_names_equal_all_pairs_on_mutated_names(spark):
    # made-up names with 0 to 5 letters dropped, doubled or changed, in lengths around each limit
    draw = random.Random(3)
    named = [("p0", None), (None, "desk"), ("p1", " "), ("p2", "Café  Lamp"), ("p3", "café lamp "), ("p4", "\U0001f600lamp"), ("p5", "\U0001f601lamp")]
    for family in range(30):
        name = "".join(draw.choices("abcd ", k=draw.choice([1, 4, 5, 6, 9, 10, 14, 15, 19, 20, 24, 25, 41, 60])))
        for copy in range(7):
            text = list(name)
            for _ in range(draw.randint(0, 5)):
                at = draw.randrange(len(text) + 1)
                text[at : at + draw.randint(0, 1)] = draw.choices("abcx", k=draw.randint(0, 1))
            named.append((f"q{family}-{copy}", "".join(text)))
    lines = spark.createDataFrame(named * 2, "product_id string, product_name string")
    path = new_run_dir(spark, "names")
    overwrite_table(product_names(lines), path)
    assert_rows_equal(rows(similar_product_names(read_table(spark, path))), all_similar(named))


def test_repaired_bronze_matches_sql(spark, data_dir):
    assert_matches_sql(layouts.bronze_repair_layouts(spark, data_dir), upkeep_sql.REPAIRED_BRONZE_SQL, data_dir)


def test_column_order_header_and_second_repair_change_nothing(spark):
    values = ["SO-1", "2024-01-02", "CU-1", "PRD-1", '"a, b"', "Toys", "2", "1.5", "", "North"]
    backwards = lambda fields: ",".join(reversed(fields))
    files = {
        "expected": [",".join(SALES_COLUMNS), ",".join(values)],
        "backwards": ["\ufeff" + backwards([f" {c.upper().replace('_', ' ')} " for c in SALES_COLUMNS]) + "\r", backwards(values), ""],
        "headless": ["\ufeff" + ",".join(values), ",".join(values)],
        "twice the same column": [",".join(["region", *SALES_COLUMNS[1:]]), ",".join(values)],
        "blank": ["", ",".join(values)],
    }
    lines = [(name, i, text) for name, texts in files.items() for i, text in enumerate(texts, 1)]
    lines = spark.createDataFrame(lines, "file_name string, line_no long, line string").withColumn("landed_at", F.lit("2024-02-01").cast("timestamp_ntz"))
    path = new_run_dir(spark, "layouts")
    layouts.load_bronze_by_month(lines, path)
    layouts.repair_layouts(lines, path)
    once = rows(read_table(spark, path))
    kept = {(r[10], r[11]) for r in once}
    assert kept == {("expected", 2), ("backwards", 2), ("headless", 1), ("headless", 2), ("twice the same column", 2), ("blank", 2)}
    assert {r[:10] for r in once} == {("SO-1", "2024-01-02", "CU-1", "PRD-1", "a, b", "Toys", 2, 1.5, None, "North")}
    layouts.repair_layouts(lines, path)
    assert_rows_equal(rows(read_table(spark, path)), once)


def test_forgotten_customers_match_sql(spark, data_dir):
    assert_matches_sql(privacy.forget_inactive_customers(spark, data_dir), upkeep_sql.SILVER_WITHOUT_INACTIVE_SQL, data_dir)


@pytest.fixture(scope="module")
def forgotten(spark, small_dir):
    """Tables written by a run that stopped after bronze and was then run again."""
    root = new_run_dir(spark, "forgotten")
    lines = read_order_lines(spark, small_dir)
    silver = silver_rows(lines).select(*SILVER_COLUMNS)
    with pytest.raises(Exception):
        privacy.forget_customers(lines, silver.withColumn("quantity", F.raise_error(F.lit("stopped")).cast("int")), root)
    privacy.forget_customers(lines, silver, root)
    return root, lines, silver


def test_no_stored_file_names_a_forgotten_customer(spark, forgotten):
    root, lines, _ = forgotten
    gone = privacy.inactive_customers(lines)
    assert not gone.isEmpty()
    for table in ("bronze", "silver/sales"):
        files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(f"{root}/{table}")
        assert files.count() and files.join(gone, "customer_id").isEmpty()


def test_forgetting_keeps_rows_and_totals(spark, forgotten):
    root, lines, silver = forgotten
    bronze, after = read_table(spark, f"{root}/bronze"), read_table(spark, f"{root}/silver/sales")
    assert_rows_equal(rows(bronze.drop("customer_id")), rows(lines.drop("customer_id")))
    for report in (reports.sales_by_region, reports.sales_by_category):
        assert_rows_equal(rows(report(after)), rows(report(silver)))
    again = privacy.without_ids(after, privacy.inactive_customers(bronze))
    assert_rows_equal(rows(again), rows(after))


def test_tables_with_ids_are_not_written_over(spark, forgotten):
    root, _, silver = forgotten
    with pytest.raises(TableError):
        privacy.forget_customers(read_table(spark, f"{root}/bronze"), silver, root)
