"""Reference SQL (DuckDB dialect) for baskets, episodes, trailing revenue and subtotals."""

from salesmesh.plans.silver_sql import CLEANED_ROWS_SQL, SILVER_ROWS_SQL

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM ({CLEANED_ROWS_SQL})),
sold AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both,
       any_value(a.orders) AS orders_a, any_value(b.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM held)
         / CAST(any_value(a.orders) * any_value(b.orders) AS DOUBLE) AS lift
FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN sold a ON a.product_id = x.product_id JOIN sold b ON b.product_id = y.product_id
GROUP BY 1, 2
"""

PURCHASE_EPISODES_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_ROWS_SQL}) WHERE order_date IS NOT NULL),
starts AS (
  SELECT DISTINCT customer_id, order_date AS started FROM s x
  WHERE NOT EXISTS (SELECT 1 FROM s y WHERE y.customer_id = x.customer_id
                    AND y.order_date < x.order_date AND y.order_date >= x.order_date - 30))
SELECT s.customer_id, started AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS orders, sum(net_revenue) AS net_revenue
FROM s ASOF JOIN starts ON s.customer_id = starts.customer_id AND s.order_date >= starts.started
GROUP BY 1, 2
"""

TRAILING_REVENUE_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_ROWS_SQL}) WHERE order_date IS NOT NULL),
days AS (SELECT DISTINCT region, CAST(order_date + CAST(k AS INTEGER) AS DATE) AS day FROM s, range(28) t(k)),
daily AS (SELECT region, order_date, sum(net_revenue) AS revenue FROM s GROUP BY 1, 2)
SELECT region, day,
  (SELECT sum(revenue) FROM daily d WHERE d.region IS NOT DISTINCT FROM days.region
   AND d.order_date BETWEEN day - 27 AND day) AS net_revenue_28d,
  coalesce((SELECT sum(revenue) FROM daily d WHERE d.region IS NOT DISTINCT FROM days.region
   AND d.order_date BETWEEN CAST(day - INTERVAL 1 YEAR AS DATE) - 27 AND CAST(day - INTERVAL 1 YEAR AS DATE)), 0.0)
   AS net_revenue_28d_year_before
FROM days
"""

REVENUE_SUBTOTALS_SQL = f"""
SELECT region, category, year, grouping(region) = 1 AS all_regions,
       grouping(category) = 1 AS all_categories, grouping(year) = 1 AS all_years,
       sum(net_revenue) AS net_revenue, count(*) AS total_orders
FROM ({SILVER_ROWS_SQL}) GROUP BY CUBE (region, category, year)
"""
