"""Reference SQL (DuckDB dialect) for the quality and diagnostic jobs."""

from salesmesh.plans.silver_sql import CLEANED_ROWS_SQL, SILVER_ROWS_SQL

_REQUIRED = (
    "order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL "
    "AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL"
)
_PARSED_DATE = (
    "CASE WHEN length(order_date) = 10 "
    "AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(order_date AS DATE) END"
)
_BAD_DATE = f"(order_date IS NOT NULL AND ({_PARSED_DATE}) IS NULL)"

REQUIRED_ROWS_SQL = f"SELECT * FROM order_lines WHERE {_REQUIRED}"

CLEAN_SALES_SQL = f"""
SELECT order_id, {_PARSED_DATE} AS order_date, customer_id, product_id, product_name, category,
       quantity, unit_price, coalesce(discount, 0.0) AS discount, region, source_file, landed_at
FROM order_lines WHERE quantity > 0 AND unit_price > 0
"""

REVENUE_COLUMNS_SQL = f"""
SELECT *, quantity * unit_price AS gross_revenue,
       quantity * unit_price * (1 - discount) AS net_revenue
FROM ({CLEAN_SALES_SQL})
"""

DATE_PARTS_SQL = f"""
SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day
FROM ({CLEAN_SALES_SQL})
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM order_lines"

LATEST_ROW_PER_ORDER_SQL = """
SELECT order_id, order_date, customer_id, product_id, product_name, category, quantity,
       unit_price, discount, region, source_file, landed_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY landed_at DESC NULLS LAST, order_date ASC NULLS LAST,
                 customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
                 product_name ASC NULLS LAST, category ASC NULLS LAST,
                 quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
                 discount ASC NULLS LAST, region ASC NULLS LAST,
                 source_file ASC NULLS LAST) AS rn
      FROM order_lines)
WHERE rn = 1
"""

RENAMED_COLUMNS_SQL = """
SELECT order_id AS order_key, order_date, customer_id, product_id, product_name, category,
       quantity AS units, unit_price, discount, region AS sales_area, source_file, landed_at
FROM order_lines
"""

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM order_lines"

TABLE_PROFILE_SQL = """
SELECT 'order_lines' AS label, CAST(position AS INTEGER) AS position, column_name, data_type,
       true AS nullable, (SELECT count(*) FROM order_lines) AS row_count
FROM (VALUES (1, 'order_id', 'string'), (2, 'order_date', 'string'),
             (3, 'customer_id', 'string'), (4, 'product_id', 'string'),
             (5, 'product_name', 'string'), (6, 'category', 'string'),
             (7, 'quantity', 'int'), (8, 'unit_price', 'double'), (9, 'discount', 'double'),
             (10, 'region', 'string'), (11, 'source_file', 'string'),
             (12, 'landed_at', 'timestamp_ntz')) AS c(position, column_name, data_type)
"""

REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN NOT ({_REQUIRED}) THEN 'missing_required'
                 WHEN quantity <= 0 THEN 'bad_quantity'
                 WHEN unit_price <= 0 THEN 'bad_price' END AS reason
  FROM order_lines)
WHERE reason IS NOT NULL
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
SELECT 'raw' AS stage, count(*) AS rows FROM order_lines
UNION ALL SELECT 'required', count(*) FROM order_lines WHERE {_REQUIRED}
UNION ALL SELECT 'cleaned', count(*) FROM order_lines
          WHERE {_REQUIRED} AND quantity > 0 AND unit_price > 0
UNION ALL SELECT 'deduplicated', count(*) FROM silver
UNION ALL SELECT 'null_date', count(*) FROM silver WHERE order_date IS NULL
"""

QUALITY_COUNTS_BY_FILE_SQL = f"""
WITH d AS (SELECT source_file, count(*) AS rows, min(landed_at) AS landed_at,
                  count(*) FILTER (WHERE NOT ({_REQUIRED})) AS missing_required,
                  count(*) FILTER (WHERE {_BAD_DATE}) AS bad_date,
                  count(*) FILTER (WHERE quantity <= 0) AS bad_quantity,
                  count(*) FILTER (WHERE unit_price <= 0) AS bad_price,
                  count(*) FILTER (WHERE discount < 0 OR discount > 1) AS discount_out_of_range
           FROM order_lines GROUP BY source_file),
u AS (SELECT source_file, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY source_file)
SELECT d.source_file, landed_at, rows, missing_required, bad_date, bad_quantity, bad_price,
       discount_out_of_range, rows - distinct_rows AS exact_duplicates
FROM d JOIN u ON d.source_file IS NOT DISTINCT FROM u.source_file
"""

CONFLICTING_ORDER_IDS_SQL = f"""
WITH c AS ({CLEANED_ROWS_SQL}),
v AS (SELECT order_id, count(*) AS versions
      FROM (SELECT DISTINCT order_id, order_date, customer_id, product_id, product_name,
                   category, quantity, unit_price, discount, region FROM c)
      GROUP BY order_id),
r AS (SELECT order_id, count(*) AS rows, count(DISTINCT source_file) AS files
      FROM c GROUP BY order_id)
SELECT r.order_id, rows, versions, files FROM r JOIN v USING (order_id) WHERE versions > 1
"""

MULTI_PRODUCT_ORDERS_SQL = f"""
SELECT order_id, count(DISTINCT product_id) AS products, count(*) AS rows
FROM ({CLEANED_ROWS_SQL}) GROUP BY order_id HAVING count(DISTINCT product_id) > 1
"""

PRODUCT_NAME_VARIANTS_SQL = """
SELECT product_id, count(DISTINCT product_name) AS names,
       list_sort(list(DISTINCT product_name)) AS name_list
FROM order_lines WHERE product_id IS NOT NULL AND product_name IS NOT NULL
GROUP BY product_id HAVING count(DISTINCT product_name) > 1
"""

BAD_DATE_VALUES_SQL = f"""
SELECT order_date, count(*) AS rows, count(DISTINCT source_file) AS files
FROM order_lines WHERE {_BAD_DATE} GROUP BY order_date
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT source_file, landed_at,
                  date_diff('day', {_PARSED_DATE}, CAST(landed_at AS DATE)) AS delay
           FROM order_lines WHERE ({_PARSED_DATE}) IS NOT NULL)
SELECT source_file, min(landed_at) AS landed_at, count(*) FILTER (WHERE delay > 7) AS late_rows,
       CAST(max(delay) FILTER (WHERE delay > 7) AS INTEGER) AS max_delay_days
FROM d GROUP BY source_file HAVING count(*) FILTER (WHERE delay > 7) > 0
"""

PRICE_OUTLIERS_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
m AS (SELECT product_id, median(unit_price) AS median_price FROM s
      WHERE NOT isnan(unit_price) GROUP BY product_id)
SELECT order_id, s.product_id, unit_price, median_price
FROM s JOIN m ON s.product_id = m.product_id WHERE unit_price > 10 * median_price
"""
