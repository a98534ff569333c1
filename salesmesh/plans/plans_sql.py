"""Reference SQL (DuckDB dialect) for the stored-table and refresh jobs."""

from salesmesh.plans.silver_sql import SILVER_ROWS_SQL
from salesmesh.sources.text_sql import CSV_SCAN_SQL, JSON_ORDERS_SCAN_SQL

STORED_ORDER_LINES_SQL = "SELECT * FROM order_lines"

RECENT_ORDER_LINES_SQL = (
    "SELECT * FROM order_lines WHERE landed_at >= TIMESTAMP '2025-01-01 00:00:00'"
)

APPENDED_ORDER_LINES_SQL = """
SELECT * FROM order_lines
UNION ALL
SELECT * FROM order_lines WHERE source_file = (SELECT min(source_file) FROM order_lines)
"""

SILVER_PARTITIONS_SQL = f"""
SELECT year, month, count(*) AS rows FROM ({SILVER_ROWS_SQL}) GROUP BY year, month
"""

_BRONZE_FROM_CSV = f"""
SELECT order_id, order_date, customer_id, product_id, product_name, category, quantity,
       unit_price, discount, region
FROM ({CSV_SCAN_SQL})
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
  AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
"""

# Silver from bronze: no landing columns, so the survivor of an order id is
# the cleaned row with the smallest remaining values.
SILVER_FROM_BRONZE_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY order_date ASC NULLS LAST, customer_id ASC NULLS LAST,
               product_id ASC NULLS LAST, product_name ASC NULLS LAST,
               category ASC NULLS LAST, quantity ASC NULLS LAST,
               unit_price ASC NULLS LAST, discount ASC NULLS LAST,
               region ASC NULLS LAST) AS rn
  FROM (SELECT order_id,
               CASE WHEN length(order_date) = 10
                     AND regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN TRY_CAST(order_date AS DATE) END AS order_date,
               customer_id, product_id, product_name, category, quantity, unit_price,
               coalesce(discount, 0.0) AS discount, region
        FROM ({_BRONZE_FROM_CSV}) WHERE quantity > 0 AND unit_price > 0))
WHERE rn = 1
"""

FULL_REFRESH_TABLE_ROWS_SQL = f"""
WITH s AS ({SILVER_FROM_BRONZE_SQL})
SELECT 'bronze' AS table_name, count(*) AS rows FROM ({_BRONZE_FROM_CSV})
UNION ALL SELECT 'silver_sales', count(*) FROM s
UNION ALL SELECT 'sales_by_category', count(*) FROM
  (SELECT DISTINCT year(order_date), month(order_date), category FROM s)
UNION ALL SELECT 'sales_by_region', count(*) FROM (SELECT DISTINCT region FROM s)
"""

_SALES = """order_id, order_date, customer_id, product_id, product_name, category, quantity,
       unit_price, discount, region, file_name AS source_file, landed_at"""

# The silver rules over the rows of all three feeds.
SILVER_ALL_FEEDS_SQL = f"""
WITH csv_landed AS (SELECT DISTINCT file_name, landed_at FROM order_csv_lines),
json_landed AS (SELECT file_name, landed_at FROM order_json_files),
all_lines AS (
  SELECT * FROM order_lines
  UNION ALL SELECT {_SALES} FROM ({CSV_SCAN_SQL}) JOIN csv_landed USING (file_name)
  UNION ALL SELECT {_SALES} FROM ({JSON_ORDERS_SCAN_SQL}) JOIN json_landed USING (file_name)
  WHERE corrupt_record IS NULL)
SELECT * FROM ({SILVER_ROWS_SQL.replace("FROM order_lines", "FROM all_lines")})
"""

# One name and category per product and one spelling per region: the commonest, then the smallest.
GOLD_SALES_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
names AS (SELECT product_id, product_name FROM s WHERE product_name IS NOT NULL GROUP BY 1, 2
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_name) = 1),
categories AS (SELECT product_id, category FROM s WHERE category IS NOT NULL GROUP BY 1, 2
               QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1),
regions AS (SELECT lower(trim(region)) AS same, region FROM s WHERE region IS NOT NULL GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY lower(trim(region)) ORDER BY count(*) DESC, region) = 1)
SELECT s.* REPLACE (names.product_name AS product_name, categories.category AS category, regions.region AS region)
FROM s LEFT JOIN names ON names.product_id = s.product_id
LEFT JOIN categories ON categories.product_id = s.product_id
LEFT JOIN regions ON regions.same = lower(trim(s.region))
"""
