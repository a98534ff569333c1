"""Reference SQL (DuckDB dialect) for the CSV-line and JSON-body sources."""

# Raw field texts of every data line: a leading comma is added so that each
# field match starts with its separator.
_FIELDS = """
WITH d AS (
  SELECT file_name, line_no, line, landed_at,
         regexp_replace(line, '\\r$', '') AS text
  FROM order_csv_lines WHERE line_no > 1),
f AS (
  SELECT *, regexp_extract_all(',' || text, ',((?:[^",]|"[^"]*"|")*)', 1) AS raw
  FROM d WHERE text <> ''),
u AS (
  SELECT *, list_transform(raw, lambda x: nullif(
             CASE WHEN regexp_full_match(x, '"([^"]|"")*"')
                  THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, '')) AS v
  FROM f)
"""

INTEGER_SQL = "CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"
DECIMAL_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN') "
    "THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)


CSV_SCAN_SQL = f"""{_FIELDS}
SELECT v[1] AS order_id, v[2] AS order_date, v[3] AS customer_id, v[4] AS product_id,
       v[5] AS product_name, v[6] AS category,
       {INTEGER_SQL.format(x="v[7]")} AS quantity,
       {DECIMAL_SQL.format(x="v[8]")} AS unit_price,
       {DECIMAL_SQL.format(x="v[9]")} AS discount,
       v[10] AS region, file_name, line_no
FROM u
"""

CSV_BAD_LINES_SQL = f"""{_FIELDS}
SELECT file_name, line_no, line,
       CASE WHEN len(raw) <> 10 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM u
WHERE len(raw) <> 10
   OR (v[7] IS NOT NULL AND ({INTEGER_SQL.format(x="v[7]")}) IS NULL)
   OR (v[8] IS NOT NULL AND ({DECIMAL_SQL.format(x="v[8]")}) IS NULL)
   OR (v[9] IS NOT NULL AND ({DECIMAL_SQL.format(x="v[9]")}) IS NULL)
"""

CSV_HEADER_MISMATCH_SQL = """
SELECT file_name, line AS header, landed_at FROM order_csv_lines
WHERE line_no = 1
  AND regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')
      <> 'order_id,order_date,customer_id,product_id,product_name,category,quantity,unit_price,discount,region'
"""

# Records of each body: the body as one value, else its non-blank lines when
# every one is a JSON object.
_RECORDS = """
WITH b AS (
  SELECT file_name, landed_at, body,
         list_filter(string_split(body, chr(10)),
                     lambda x: trim(regexp_replace(x, '\\r$', '')) <> '') AS lines
  FROM order_json_files),
k AS (
  SELECT *, json_valid(body) AS whole_ok,
         len(lines) > 0 AND list_bool_and(list_transform(lines,
             lambda x: CASE WHEN json_valid(x) THEN json_type(x) = 'OBJECT' ELSE false END)) AS lines_ok
  FROM b),
r AS (
  SELECT *, CASE WHEN whole_ok THEN
                    CASE WHEN json_type(body) = 'ARRAY'
                         THEN CAST(json_extract(body, '$[*]') AS VARCHAR[])
                         ELSE [body] END
                 WHEN lines_ok THEN lines END AS recs
  FROM k)
"""

JSON_CORRUPT_FILES_SQL = f"""{_RECORDS}
SELECT file_name, landed_at, CAST(length(body) AS INTEGER) AS body_chars
FROM r WHERE NOT whole_ok AND NOT lines_ok
"""


def _json_text(name: str) -> str:
    return (
        f"CASE WHEN json_type(rec, '$.{name}') = 'VARCHAR' "
        f"THEN json_extract_string(rec, '$.{name}') END AS {name}"
    )


def _json_number(name: str) -> str:
    return (
        f"CASE WHEN json_type(rec, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(json_extract_string(rec, '$.{name}') AS DOUBLE) END AS {name}"
    )


JSON_ORDERS_SCAN_SQL = f"""{_RECORDS},
e AS (SELECT file_name, unnest(recs) AS rec, unnest(generate_series(1, len(recs))) AS element
      FROM r WHERE whole_ok OR lines_ok)
SELECT {_json_text('order_id')}, {_json_text('order_date')}, {_json_text('customer_id')},
       {_json_text('product_id')}, {_json_text('product_name')}, {_json_text('category')},
       CASE WHEN json_type(rec, '$.quantity') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(json_extract_string(rec, '$.quantity') AS INTEGER)
            WHEN json_type(rec, '$.quantity') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(rec, '$.quantity'), '-?[0-9]+')
                 THEN TRY_CAST(json_extract_string(rec, '$.quantity') AS INTEGER) END AS quantity,
       {_json_number('unit_price')}, {_json_number('discount')}, {_json_text('region')},
       file_name, CAST(element AS INTEGER) AS element, CAST(NULL AS VARCHAR) AS corrupt_record
FROM e
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, file_name, 1, body
FROM r WHERE NOT whole_ok AND NOT lines_ok
"""
