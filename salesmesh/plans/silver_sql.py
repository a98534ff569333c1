"""Reference SQL (DuckDB dialect) stating what the silver build returns.

Views named after the landed tables (``order_lines``) must exist.  The test
suite runs these statements against the same Parquet tables and compares
the results with the Spark jobs.
"""

# Landed order lines passing the required-field and cleaning rules.
CLEANED_ROWS_SQL = """
SELECT order_id,
       CASE WHEN length(order_date) = 10
             AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(order_date AS DATE) END AS order_date,
       customer_id, product_id, product_name, category, quantity, unit_price,
       coalesce(discount, 0.0) AS discount, region, source_file, landed_at
FROM order_lines
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
  AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
  AND quantity > 0 AND unit_price > 0
"""

# One row per order id: latest landed_at, ties by the smallest remaining values.
SILVER_ROWS_SQL = f"""
WITH cleaned AS ({CLEANED_ROWS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY landed_at DESC NULLS LAST, order_date ASC NULLS LAST,
               customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
               product_name ASC NULLS LAST, category ASC NULLS LAST,
               quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
               discount ASC NULLS LAST, region ASC NULLS LAST,
               source_file ASC NULLS LAST) AS rn
  FROM cleaned)
SELECT order_id, order_date, customer_id, product_id, product_name, category,
       quantity, unit_price, discount, region, source_file, landed_at,
       quantity * unit_price AS gross_revenue,
       quantity * unit_price * (1 - discount) AS net_revenue,
       CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day
FROM ranked WHERE rn = 1
"""
