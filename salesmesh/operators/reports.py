"""Revenue reports over silver sales rows.

Each measure has one definition, shared by every report:

* ``total_net_revenue`` sums ``net_revenue`` (a NaN makes the sum NaN);
* ``total_orders`` counts rows with a non-NULL ``order_id`` -- not distinct
  orders, which it equals only after deduplication by order id;
* ``avg_net_revenue`` is the mean of the non-NULL ``net_revenue`` values.

NULL grouping keys form groups of their own.  All aggregates combine
map-side before the shuffle, so a hot customer or product costs no more than
any other key.  Ranked reports use window limits that Spark trims in every
task before the single-partition exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _money_sum(scale: int | None) -> Column:
    if scale is None:
        return F.sum("net_revenue")
    return F.sum(F.col("net_revenue").cast(f"decimal(38,{scale})")).cast("double")


def total_net_revenue(money_scale: int | None = None) -> Column:
    """Sum of net revenue: plain doubles, or with ``money_scale`` digits summed
    as decimals so the total does not depend on row order (NaN and infinite
    values then become NULL)."""
    return _money_sum(money_scale).alias("total_net_revenue")


def total_orders() -> Column:
    return F.count("order_id").alias("total_orders")


def avg_net_revenue(name: str = "avg_net_revenue", money_scale: int | None = None) -> Column:
    if money_scale is None:
        return F.avg("net_revenue").alias(name)
    return F.try_divide(_money_sum(money_scale), F.count("net_revenue")).alias(name)


def sales_by_category(silver: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Per year, month and category: total net revenue, order count and average."""
    return silver.groupBy("year", "month", "category").agg(
        total_net_revenue(money_scale), total_orders(), avg_net_revenue(money_scale=money_scale)
    )


def sales_by_region(silver: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Per region over all time: total net revenue, order count and average."""
    return silver.groupBy("region").agg(
        total_net_revenue(money_scale), total_orders(), avg_net_revenue(money_scale=money_scale)
    )


def customer_summary(silver: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Per customer: order count, net revenue, average order value, first and last order date."""
    return silver.groupBy("customer_id").agg(
        total_orders(),
        total_net_revenue(money_scale),
        avg_net_revenue("avg_order_value", money_scale),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def monthly_revenue(category_totals: DataFrame) -> DataFrame:
    """Per year and month: the sum of the stored category totals."""
    return category_totals.groupBy("year", "month").agg(
        F.sum("total_net_revenue").alias("monthly_net_revenue")
    )


def monthly_revenue_ordered(monthly: DataFrame) -> DataFrame:
    """The monthly trend in chronological order (NULL month first), with ``position``."""
    order = [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()]
    return (
        monthly.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
        .select("position", "year", "month", "monthly_net_revenue")
        .orderBy("position")
    )


def _revenue_desc() -> Column:
    # Spark orders NaN above every number, so descending puts NaN first.
    return F.col("total_net_revenue").desc_nulls_last()


def top_products(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Products (id and name) ranked by net revenue, keeping every tie at the cut.

    ``rank`` leaves gaps after ties, so more than ``top_n`` rows can appear.
    Up to 1000 Spark trims each task to its own top rows before the global
    rank; above that the cut-off revenue is found first with a distributed
    top-k, and only products at or above it are ranked.
    """
    totals = silver.groupBy("product_id", "product_name").agg(total_net_revenue(), total_orders())
    return rank_top(totals, top_n)


def rank_top(totals: DataFrame, top_n: int, partition_by: list[str] | None = None) -> DataFrame:
    """Keep rows whose ``rank`` by ``total_net_revenue`` (descending) is at most ``top_n``."""
    if top_n <= 0:
        return totals.withColumn("rank", F.lit(None).cast("int")).where(F.lit(False))
    window = Window.orderBy(_revenue_desc())
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(_revenue_desc())
    elif top_n > 1000:
        # The n-th largest revenue, from a distributed top-k (NaN counts as largest).
        nth = (
            totals.select("total_net_revenue")
            .orderBy(_revenue_desc())
            .limit(top_n)
            .agg(F.min("total_net_revenue"))
            .scalar()
        )
        totals = totals.where(
            nth.isNull()
            | F.col("total_net_revenue").isNull()
            | F.isnan("total_net_revenue")
            | (F.col("total_net_revenue") >= nth)
        )
    ranked = totals.withColumn("rank", F.rank().over(window).cast("int"))
    return ranked.where(F.col("rank") <= top_n)


def top_products_ordered(top: DataFrame) -> DataFrame:
    """The top-product list by rank, ties by product id then name (NULL first), with ``position``."""
    order = [
        F.col("rank").asc(),
        F.col("product_id").asc_nulls_first(),
        F.col("product_name").asc_nulls_first(),
    ]
    return (
        top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
        .select("position", "product_id", "product_name", "total_net_revenue", "total_orders", "rank")
        .orderBy("position")
    )


def region_ranking(regions: DataFrame) -> DataFrame:
    """Every region by net revenue, highest first (NaN first, NULL last), with ``position``."""
    order = [_revenue_desc(), F.col("region").asc_nulls_first()]
    return (
        regions.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
        .select("position", "region", "total_net_revenue", "total_orders", "avg_net_revenue")
        .orderBy("position")
    )


def top_customers(customers: DataFrame, n: int = 20) -> DataFrame:
    """Exactly the first ``n`` customers by net revenue; ties at the cut go to the lower id."""
    order = [_revenue_desc(), F.col("customer_id").asc_nulls_first()]
    top = customers.orderBy(*order).limit(n)
    return (
        top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
        .select(
            "position",
            "customer_id",
            "total_orders",
            "total_net_revenue",
            "avg_order_value",
            "first_order_date",
            "last_order_date",
        )
        .orderBy("position")
    )


def region_monthly_revenue(silver: DataFrame) -> DataFrame:
    """Per region and calendar month: net revenue and order count."""
    return silver.groupBy("region", "year", "month").agg(total_net_revenue(), total_orders())


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Per order day: gross and net revenue and order count (NULL dates in one group)."""
    return silver.groupBy("order_date").agg(
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        total_orders(),
    )


def discount_by_category(silver: DataFrame) -> DataFrame:
    """Per category and year: gross and net revenue, what discounts cost, and how many lines had one."""
    return (
        silver.groupBy("category", "year")
        .agg(
            F.sum("gross_revenue").alias("gross_revenue"),
            F.sum("net_revenue").alias("net_revenue"),
            F.count_if(F.col("discount") != 0).alias("discounted_orders"),
            total_orders(),
        )
        .withColumn("discount_given", F.col("gross_revenue") - F.col("net_revenue"))
        .select(
            "category",
            "year",
            "gross_revenue",
            "net_revenue",
            "discount_given",
            "discounted_orders",
            "total_orders",
        )
    )


def top_products_per_category(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` products by net revenue within each category, keeping ties."""
    totals = silver.groupBy("category", "product_id", "product_name").agg(
        total_net_revenue(), total_orders()
    )
    return rank_top(totals, top_n, partition_by=["category"]).select(
        "category", "product_id", "product_name", "total_net_revenue", "total_orders", "rank"
    )


def top_customers_per_region(silver: DataFrame, n: int = 10) -> DataFrame:
    """Exactly the first ``n`` customers by net revenue in each region (ties by customer id)."""
    totals = silver.groupBy("region", "customer_id").agg(total_net_revenue(), total_orders())
    window = Window.partitionBy("region").orderBy(_revenue_desc(), F.col("customer_id").asc_nulls_first())
    return (
        totals.withColumn("position", F.row_number().over(window).cast("int"))
        .where(F.col("position") <= n)
        .select("region", "position", "customer_id", "total_net_revenue", "total_orders")
    )


def customer_cohorts(silver: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first dated order: cohort size,
    their lines (all dates) and lifetime net revenue."""
    per_customer = silver.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_revenue").alias("net_revenue"),
    )
    return (
        per_customer.where(F.col("first_order_date").isNotNull())
        .groupBy(
            F.year("first_order_date").alias("cohort_year"),
            F.month("first_order_date").alias("cohort_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("lines").alias("orders"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )


def active_customers_by_month(silver: DataFrame) -> DataFrame:
    """Per calendar month: exact distinct customers, lines and net revenue."""
    return silver.groupBy("year", "month").agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_revenue").alias("net_revenue"),
    )


def product_monthly_revenue(silver: DataFrame) -> DataFrame:
    """Per product id and calendar month: units, net revenue and order count (names ignored)."""
    return silver.groupBy("product_id", "year", "month").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum("net_revenue").alias("net_revenue"),
        total_orders(),
    )


def customer_concentration(silver: DataFrame, sizes: tuple[int, ...] = (1, 10, 100, 1000)) -> DataFrame:
    """Share of all net revenue taken by the ``n`` largest customers, for each ``n``.

    Only the largest ``max(sizes)`` customer totals leave the distributed
    top-k; the grand total is a scalar subquery over the same aggregate.
    """
    per_customer = silver.groupBy("customer_id").agg(F.sum("net_revenue").alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]
    top = per_customer.orderBy(*order).limit(max(sizes))
    top = top.withColumn("place", F.row_number().over(Window.orderBy(*order)))
    total = per_customer.agg(F.sum("revenue")).scalar()
    sums = top.agg(
        *[F.sum(F.when(F.col("place") <= n, F.col("revenue"))).alias(f"top_{n}") for n in sizes]
    )
    stacked = ", ".join(f"{n}, top_{n}" for n in sizes)
    return (
        sums.selectExpr(f"stack({len(sizes)}, {stacked}) as (top_n, top_revenue)")
        .withColumn("top_n", F.col("top_n").cast("int"))
        .withColumn("top_revenue", F.coalesce(F.col("top_revenue"), F.lit(0.0)))
        .withColumn("share", F.try_divide(F.col("top_revenue"), total))
    )


def category_share_by_region(silver: DataFrame) -> DataFrame:
    """Each category's net revenue within its region and its share of the region's total.

    Region totals come from the same per-(region, category) aggregate, joined
    back on the region key; both sides are small after aggregation and
    adaptive execution picks the join.
    """
    per_pair = silver.groupBy("region", "category").agg(
        total_net_revenue(), total_orders()
    )
    per_region = per_pair.groupBy(F.col("region").alias("_region")).agg(
        F.sum("total_net_revenue").alias("_region_total")
    )
    joined = per_pair.alias("p").join(
        per_region.alias("r"), F.col("p.region").eqNullSafe(F.col("r._region"))
    )
    return joined.select(
        F.col("p.region").alias("region"),
        "category",
        "total_net_revenue",
        "total_orders",
        F.try_divide(F.col("total_net_revenue"), F.col("_region_total")).alias("share"),
    )


def returning_customers_by_month(silver: DataFrame) -> DataFrame:
    """Per calendar month: active customers, how many bought for the first time,
    and how many had bought in an earlier month.  Undated lines are left out."""
    dated = silver.where(F.col("order_date").isNotNull())
    month = F.col("year") * 12 + F.col("month")
    active = dated.select("customer_id", "year", "month", month.alias("_m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("_m").alias("_first"))
    flagged = active.join(first, "customer_id")
    return flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("_m") == F.col("_first")).alias("new_customers"),
        F.count_if(F.col("_m") > F.col("_first")).alias("returning_customers"),
    )
