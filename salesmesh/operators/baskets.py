"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(cleaned: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance.

    ``cleaned`` has the order lines before deduplication, which keeps one
    product of an order.  An order counts a product once, however often its
    lines are repeated or re-sent.  ``lift`` is the number of orders with both
    products over the number expected if products were bought independently.

    Orders are brought together once.  Pairs are made where an order lies, row
    by row, and added up before they are shuffled.
    """
    baskets = cleaned.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    products = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    first = baskets.where(F.size("products") > 1).select("products", F.posexplode("products").alias("place", "product_a"))
    rest = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = first.select("product_a", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))

    of = lambda side: products.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    all_orders = baskets.agg(F.count("*")).scalar()
    both = pairs.join(of("a"), "product_a").join(of("b"), "product_b")
    lift = F.col("orders_both").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
