"""CSV-line and JSON-body sources against reference SQL, plus edge cases."""

import pytest

from salesmesh.sources import json_text
from salesmesh.sources import text_sql as S
from salesmesh.sources.landed import read_json_files, read_order_lines
from tests.conftest import assert_matches_sql
JSON_CASES = {
    "json_orders_scan": (json_text.json_orders_scan, S.JSON_ORDERS_SCAN_SQL),
    "json_corrupt_files": (json_text.json_corrupt_files, S.JSON_CORRUPT_FILES_SQL),
}


@pytest.mark.parametrize("name", sorted(JSON_CASES))
def test_json_matches_sql(spark, data_dir, name):
    fn, sql = JSON_CASES[name]
    assert_matches_sql(fn(read_json_files(spark, data_dir)), sql, data_dir)


def _lines(spark, texts, first_line=1):
    rows = [("f.csv", i + first_line, t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at timestamp_ntz")


def test_json_bodies_arrays_objects_lines_and_corrupt(spark):
    # Made-up export bodies for the test.
    bodies = [
        ("arr.json", '[{"order_id": "A", "quantity": "3", "unit_price": "9.5"}, {"order_id": "B", "quantity": 2.5}]'),
        ("obj.json", '{"order_id": "C", "quantity": 4, "unit_price": 2, "tags": ["x"], "shipping": {"fee": 1}}'),
        ("lines.json", '{"order_id": "D", "quantity": 99999999999}\n\n{"order_id": "E", "discount": 0.5}\n'),
        ("empty.json", "[]"),
        ("cut.json", '[{"order_id": "F", "quan'),
        ("cutlines.json", '{"order_id": "G"}\n{"order_id": "H", "qu'),
        ("tail.json", '{"order_id": "I"} trailing'),
    ]
    df = spark.createDataFrame([(f, None, b) for f, b in bodies], "file_name string, landed_at timestamp_ntz, body string")
    out = {(r["file_name"], r["element"]): r for r in json_text.json_orders_scan(df).collect()}
    assert sorted(out) == [
        ("arr.json", 1), ("arr.json", 2), ("cut.json", 1), ("cutlines.json", 1),
        ("lines.json", 1), ("lines.json", 2), ("obj.json", 1), ("tail.json", 1),
    ]
    assert out[("cutlines.json", 1)]["corrupt_record"] is not None
    assert out[("tail.json", 1)]["corrupt_record"] is not None
    assert out[("arr.json", 1)]["quantity"] == 3 and out[("arr.json", 1)]["unit_price"] is None
    assert out[("arr.json", 2)]["quantity"] is None
    assert out[("obj.json", 1)]["unit_price"] == 2.0
    assert out[("lines.json", 1)]["quantity"] is None and out[("lines.json", 2)]["discount"] == 0.5
    assert out[("cut.json", 1)]["corrupt_record"] == bodies[4][1]
    assert out[("cut.json", 1)]["order_id"] is None
    corrupt = sorted((r["file_name"], r["body_chars"]) for r in json_text.json_corrupt_files(df).collect())
    assert corrupt == sorted((f, len(b)) for f, b in bodies[4:])


def test_json_scan_infers_schema(spark, small_dir):
    out = json_text.json_scan(read_json_files(spark, small_dir))
    assert "order_id" in out.columns and out.columns == sorted(out.columns[:-1]) + ["_corrupt_record"]
    assert out.where("order_id IS NOT NULL").count() > 0


def test_json_bodies_hold_exactly_one_value(spark):
    # bodies made up and broken on purpose
    bodies = {'{"order_id":"A"}': True, '{"order_id":"A"}]': False, '[{"order_id":"A"}]] tail': False, '{"order_id":"A"} {}': False, "[]": True}
    files = spark.createDataFrame([(str(n), b) for n, b in enumerate(bodies)], "file_name string, body string")
    marked = {r["file_name"] for r in json_text.json_orders_scan(files).where("corrupt_record is not null").collect()}
    assert marked == {str(n) for n, ok in enumerate(bodies.values()) if not ok}
    quantity = spark.createDataFrame([("a", '{"quantity":"3\\n"}'), ("b", '{"quantity":"3"}')], "file_name string, body string")
    assert {r["file_name"]: r["quantity"] for r in json_text.json_orders_scan(quantity).collect()} == {"a": None, "b": 3}


def test_last_of_repeated_json_keys_counts(spark):
    # export bodies made up for the test
    bodies = ['{"order_id":"A","order_id":"B","quantity":1}', '[{"quantity":1,"quantity":2}]', '{"order_id":"A","order_id":"B"']
    files = spark.createDataFrame([(str(n), b) for n, b in enumerate(bodies)], "file_name string, body string")
    rows = [(r["order_id"], r["quantity"], r["corrupt_record"]) for r in json_text.json_orders_scan(files).orderBy("file_name").collect()]
    assert rows == [("B", 1, None), (None, 2, None), (None, None, bodies[2])]


def test_order_lines_are_read_in_small_parts(spark, small_dir):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for asked, used in (("128MB", 16 * 1024 * 1024), ("16m", 16 * 1024 * 1024), ("8m", 8 * 1024 * 1024)):
            spark.conf.set(setting, asked)
            read_order_lines(spark, small_dir)
            now = spark.conf.get(setting)
            assert (int(now[:-1]) * 1024 * 1024 if now.endswith("m") else int(now.rstrip("b"))) == used
    finally:
        spark.conf.set(setting, before)
