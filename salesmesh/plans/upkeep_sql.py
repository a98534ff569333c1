"""Reference SQL (DuckDB dialect) for repaired bronze rows and for silver without inactive customers."""

from salesmesh.plans.silver_sql import SILVER_ROWS_SQL
from salesmesh.schema import REQUIRED_COLUMNS, SALES_COLUMNS
from salesmesh.sources.text_sql import DECIMAL_SQL, INTEGER_SQL

_FIELD_OF = ", ".join(f"v[list_position(names, '{c}')] AS {c}" for c in SALES_COLUMNS)

# Every line is split alike; a file's first line then decides what its fields are.
REPAIRED_BRONZE_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no,
         regexp_replace(CASE WHEN line_no = 1 THEN ltrim(line, chr(65279)) ELSE line END, '\\r$', '') AS text
  FROM order_csv_lines),
split AS (
  SELECT file_name, line_no, list_transform(
           regexp_extract_all(',' || text, ',((?:[^",]|"[^"]*"|")*)', 1),
           lambda x: nullif(CASE WHEN regexp_full_match(x, '"([^"]|"")*"')
                            THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, '')) AS v
  FROM lines WHERE text <> ''),
headers AS (
  SELECT file_name, any_value(list_transform(v, lambda x: replace(lower(trim(x)), ' ', '_'))) AS names
  FROM split WHERE line_no = 1 GROUP BY file_name HAVING list_sort(names) = list_sort({SALES_COLUMNS})),
bound AS (
  SELECT {_FIELD_OF}, file_name, line_no
  FROM (SELECT split.*, coalesce(headers.names, {SALES_COLUMNS}) AS names
        FROM split LEFT JOIN headers USING (file_name)
        WHERE line_no > 1 OR headers.names IS NULL)),
typed AS (
  SELECT * REPLACE ({INTEGER_SQL.format(x="quantity")} AS quantity,
                    {DECIMAL_SQL.format(x="unit_price")} AS unit_price,
                    {DECIMAL_SQL.format(x="discount")} AS discount) FROM bound)
SELECT * FROM typed WHERE {" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS)}
"""

SILVER_WITHOUT_INACTIVE_SQL = f"""
SELECT * REPLACE (CASE WHEN customer_id IN (
    SELECT customer_id FROM order_lines WHERE landed_at >= TIMESTAMP '2023-01-01') THEN customer_id END AS customer_id)
FROM ({SILVER_ROWS_SQL})
"""
