"""Reference SQL (DuckDB dialect) for order versions and restated months."""

from salesmesh.plans.silver_sql import CLEANED_ROWS_SQL, SILVER_ROWS_SQL

SILVER_HISTORY_SQL = f"""
WITH c AS ({CLEANED_ROWS_SQL}),
v AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id, landed_at
      ORDER BY order_date NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST,
               product_name NULLS LAST, category NULLS LAST, quantity NULLS LAST,
               unit_price NULLS LAST, discount NULLS LAST, region NULLS LAST,
               source_file NULLS LAST) AS rn
  FROM c QUALIFY rn = 1)
SELECT order_id, order_date, customer_id, product_id, product_name, category,
       quantity, unit_price, discount, region, source_file, landed_at,
       quantity * unit_price AS gross_revenue,
       quantity * unit_price * (1 - discount) AS net_revenue,
       CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day,
       lead(landed_at) OVER (PARTITION BY order_id ORDER BY landed_at) AS replaced_at
FROM v
"""

# One silver build per month, from the rows that had landed when it closed.
RESTATED_MONTHS_SQL = f"""
WITH c AS ({CLEANED_ROWS_SQL}),
closes AS (
  SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS first_day,
         CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH AS TIMESTAMP) AS closed
  FROM c WHERE order_date IS NOT NULL),
builds AS (
  SELECT * FROM closes JOIN c ON c.landed_at < closes.closed
  QUALIFY row_number() OVER (
      PARTITION BY first_day, order_id
      ORDER BY landed_at DESC, order_date NULLS LAST, customer_id NULLS LAST,
               product_id NULLS LAST, product_name NULLS LAST, category NULLS LAST,
               quantity NULLS LAST, unit_price NULLS LAST, discount NULLS LAST,
               region NULLS LAST, source_file NULLS LAST) = 1),
booked AS (
  SELECT year(order_date) AS year, month(order_date) AS month,
         sum(quantity * unit_price * (1 - discount)) AS revenue, count(*) AS orders
  FROM builds WHERE date_trunc('month', order_date) = first_day GROUP BY 1, 2),
now AS (
  SELECT year, month, sum(net_revenue) AS revenue, count(*) AS orders
  FROM ({SILVER_ROWS_SQL}) WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       coalesce(booked.revenue, 0.0) AS booked_net_revenue,
       coalesce(now.revenue, 0.0) AS current_net_revenue,
       coalesce(booked.orders, 0) AS booked_orders, coalesce(now.orders, 0) AS current_orders
FROM booked FULL JOIN now USING (year, month)
"""
