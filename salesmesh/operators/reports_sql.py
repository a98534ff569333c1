"""Reference SQL (DuckDB dialect) stating what each revenue report returns.

Each statement reads the ``order_lines`` view and derives the silver rows
with the same rules as the silver build.
"""

from salesmesh.plans.silver_sql import SILVER_ROWS_SQL

_S = f"WITH silver AS ({SILVER_ROWS_SQL})"

SALES_BY_CATEGORY_SQL = f"""{_S}
SELECT year, month, category, sum(net_revenue) AS total_net_revenue,
       count(order_id) AS total_orders, avg(net_revenue) AS avg_net_revenue
FROM silver GROUP BY year, month, category
"""

SALES_BY_REGION_SQL = f"""{_S}
SELECT region, sum(net_revenue) AS total_net_revenue, count(order_id) AS total_orders,
       avg(net_revenue) AS avg_net_revenue
FROM silver GROUP BY region
"""

CUSTOMER_SUMMARY_SQL = f"""{_S}
SELECT customer_id, count(order_id) AS total_orders, sum(net_revenue) AS total_net_revenue,
       avg(net_revenue) AS avg_order_value, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM silver GROUP BY customer_id
"""

MONTHLY_REVENUE_SQL = f"""{_S}
SELECT year, month, sum(net_revenue) AS monthly_net_revenue FROM silver GROUP BY year, month
"""

TOP_PRODUCTS_SQL = f"""{_S},
totals AS (SELECT product_id, product_name, sum(net_revenue) AS total_net_revenue,
                  count(order_id) AS total_orders
           FROM silver GROUP BY product_id, product_name),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY total_net_revenue DESC NULLS LAST) AS INTEGER) AS rank
           FROM totals)
SELECT * FROM ranked WHERE rank <= 10
"""

MONTHLY_REVENUE_ORDERED_SQL = f"""WITH m AS ({MONTHLY_REVENUE_SQL})
SELECT row_number() OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST) AS position,
       year, month, monthly_net_revenue
FROM m
"""

TOP_PRODUCTS_ORDERED_SQL = f"""WITH t AS ({TOP_PRODUCTS_SQL})
SELECT row_number() OVER (ORDER BY rank ASC, product_id ASC NULLS FIRST,
                                   product_name ASC NULLS FIRST) AS position,
       product_id, product_name, total_net_revenue, total_orders, rank
FROM t
"""

REGION_RANKING_SQL = f"""WITH r AS ({SALES_BY_REGION_SQL})
SELECT row_number() OVER (ORDER BY total_net_revenue DESC NULLS LAST,
                                   region ASC NULLS FIRST) AS position,
       region, total_net_revenue, total_orders, avg_net_revenue
FROM r
"""

TOP_CUSTOMERS_SQL = f"""WITH c AS ({CUSTOMER_SUMMARY_SQL}),
o AS (SELECT row_number() OVER (ORDER BY total_net_revenue DESC NULLS LAST,
                                        customer_id ASC NULLS FIRST) AS position, *
      FROM c)
SELECT position, customer_id, total_orders, total_net_revenue, avg_order_value,
       first_order_date, last_order_date
FROM o WHERE position <= 20
"""

REGION_MONTHLY_REVENUE_SQL = f"""{_S}
SELECT region, year, month, sum(net_revenue) AS total_net_revenue, count(order_id) AS total_orders
FROM silver GROUP BY region, year, month
"""

DAILY_REVENUE_SQL = f"""{_S}
SELECT order_date, sum(gross_revenue) AS gross_revenue, sum(net_revenue) AS net_revenue,
       count(order_id) AS total_orders
FROM silver GROUP BY order_date
"""

DISCOUNT_BY_CATEGORY_SQL = f"""{_S}
SELECT category, year, sum(gross_revenue) AS gross_revenue, sum(net_revenue) AS net_revenue,
       sum(gross_revenue) - sum(net_revenue) AS discount_given,
       count(*) FILTER (WHERE discount <> 0) AS discounted_orders,
       count(order_id) AS total_orders
FROM silver GROUP BY category, year
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{_S},
totals AS (SELECT category, product_id, product_name, sum(net_revenue) AS total_net_revenue,
                  count(order_id) AS total_orders
           FROM silver GROUP BY category, product_id, product_name),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY category
                                       ORDER BY total_net_revenue DESC NULLS LAST) AS INTEGER) AS rank
           FROM totals)
SELECT * FROM ranked WHERE rank <= 5
"""

TOP_CUSTOMERS_PER_REGION_SQL = f"""{_S},
totals AS (SELECT region, customer_id, sum(net_revenue) AS total_net_revenue,
                  count(order_id) AS total_orders
           FROM silver GROUP BY region, customer_id),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY region
                                         ORDER BY total_net_revenue DESC NULLS LAST,
                                                  customer_id ASC NULLS FIRST) AS INTEGER) AS position
      FROM totals)
SELECT region, position, customer_id, total_net_revenue, total_orders FROM o WHERE position <= 10
"""

CUSTOMER_COHORTS_SQL = f"""{_S},
c AS (SELECT customer_id, min(order_date) AS first_order_date, count(*) AS lines,
             sum(net_revenue) AS net_revenue
      FROM silver GROUP BY customer_id)
SELECT CAST(year(first_order_date) AS INTEGER) AS cohort_year,
       CAST(month(first_order_date) AS INTEGER) AS cohort_month,
       count(*) AS customers, sum(lines) AS orders, sum(net_revenue) AS net_revenue
FROM c WHERE first_order_date IS NOT NULL GROUP BY 1, 2
"""

ACTIVE_CUSTOMERS_BY_MONTH_SQL = f"""{_S}
SELECT year, month, count(DISTINCT customer_id) AS active_customers, count(*) AS orders,
       sum(net_revenue) AS net_revenue
FROM silver GROUP BY year, month
"""

PRODUCT_MONTHLY_REVENUE_SQL = f"""{_S}
SELECT product_id, year, month, sum(CAST(quantity AS BIGINT)) AS units,
       sum(net_revenue) AS net_revenue, count(order_id) AS total_orders
FROM silver GROUP BY product_id, year, month
"""

CUSTOMER_CONCENTRATION_SQL = f"""{_S},
c AS (SELECT customer_id, sum(net_revenue) AS revenue FROM silver GROUP BY customer_id),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC NULLS LAST,
                                                  customer_id ASC NULLS FIRST) AS place FROM c),
t AS (SELECT sum(net_revenue) AS total FROM silver),
n AS (SELECT * FROM (VALUES (1), (10), (100), (1000)) v(top_n))
SELECT CAST(n.top_n AS INTEGER) AS top_n, coalesce(sum(r.revenue), 0.0) AS top_revenue,
       coalesce(sum(r.revenue), 0.0) / any_value(t.total) AS share
FROM n CROSS JOIN t LEFT JOIN r ON r.place <= n.top_n
GROUP BY n.top_n
"""

CATEGORY_SHARE_BY_REGION_SQL = f"""{_S},
p AS (SELECT region, category, sum(net_revenue) AS total_net_revenue,
             count(order_id) AS total_orders
      FROM silver GROUP BY region, category),
r AS (SELECT region, sum(total_net_revenue) AS region_total FROM p GROUP BY region)
SELECT p.region, category, total_net_revenue, total_orders,
       total_net_revenue / region_total AS share
FROM p JOIN r ON p.region IS NOT DISTINCT FROM r.region
"""

RETURNING_CUSTOMERS_BY_MONTH_SQL = f"""{_S},
a AS (SELECT DISTINCT customer_id, year, month, year * 12 + month AS m
      FROM silver WHERE order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS first_m FROM a GROUP BY customer_id)
SELECT year, month, count(*) AS active_customers,
       count(*) FILTER (WHERE m = first_m) AS new_customers,
       count(*) FILTER (WHERE m > first_m) AS returning_customers
FROM a JOIN f USING (customer_id) GROUP BY year, month
"""
