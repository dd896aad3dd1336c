"""Reports over the star schema: customer behaviour, product performance, sales trend and
revenue by category and line.  Each is one grouped aggregate with partial (map-side)
aggregation, followed by joins and windows over the much smaller aggregated rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import month_start
from strata.operators.distinct import sums_and_distinct_counts
from strata.plans import DEFAULT_AS_OF
from strata.plans.gold import gold_ctes
from strata.session import stored


def _sum64(c: str):
    return F.sum(F.col(c).cast("long"))


def revenue_by_category_line(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per (category, product line); unmatched sales fall in
    the (NULL, NULL) group."""
    joined = fact.select("product_key", "quantity", "sales_amount").join(
        products.select("product_key", "category", "product_line"), "product_key", "left"
    )
    return joined.groupBy("category", "product_line").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum64("quantity").alias("quantity"),
        _sum64("sales_amount").alias("revenue"),
    )


def report_customers(fact: DataFrame, customers: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer with sales: orders, products, quantity, revenue, first and last
    order date, days since the last order and average order value."""
    per_customer = sums_and_distinct_counts(
        stored(fact.select("customer_key", "product_key", "order_number", "quantity", "sales_amount", "order_date"), "report-lines"),
        "customer_key",
        {"orders": "order_number", "products": "product_key"},
        _sum64("quantity").alias("quantity"),
        _sum64("sales_amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    # customer_key is unique in the dimension, so this join keeps one row per customer.
    attrs = customers.select("customer_key", "customer_number", "country")
    out = per_customer.join(attrs, "customer_key", "left")
    return out.select(
        "customer_key",
        "customer_number",
        "country",
        "orders",
        "products",
        "quantity",
        "revenue",
        "first_order_date",
        "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("days_since_last_order"),
        F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders")).alias("avg_order_value"),
    )


def report_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product with sales: orders, customers, quantity, revenue, margin at current
    cost and revenue rank within its category (1, 1, 3 on ties; NULL revenue last)."""
    per_product = sums_and_distinct_counts(
        stored(fact.select("customer_key", "product_key", "order_number", "quantity", "sales_amount"), "report-lines"),
        "product_key",
        {"orders": "order_number", "customers": "customer_key"},
        _sum64("quantity").alias("quantity"),
        _sum64("sales_amount").alias("revenue"),
    )
    attrs = products.select("product_key", "product_number", "category", "cost")
    out = per_product.join(attrs, "product_key", "left")
    rank_w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last())
    return out.select(
        "product_key",
        "product_number",
        "category",
        "cost",
        "orders",
        "customers",
        "quantity",
        "revenue",
        (F.col("revenue") - F.col("quantity") * F.col("cost").cast("long")).alias("margin"),
        F.rank().over(rank_w).cast("int").alias("revenue_rank"),
    )


def top_products_per_category(product_report: DataFrame, k: int = 5) -> DataFrame:
    """Products with non-NULL revenue ranked within the top ``k`` of their category,
    ties at the cut included."""
    return product_report.where(F.col("revenue").isNotNull() & (F.col("revenue_rank") <= k)).select(
        "category", "product_key", "product_number", "revenue", "revenue_rank"
    )


def report_sales_monthly(fact: DataFrame) -> DataFrame:
    """Monthly revenue, orders, customers and quantity with running revenue and the
    change from the previous listed month."""
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            _sum64("sales_amount").alias("revenue"),
            F.count_distinct("order_number").alias("orders"),
            F.count_distinct("customer_key").alias("customers"),
            _sum64("quantity").alias("quantity"),
        )
    )
    # One row per month: the unpartitioned window runs over a few hundred rows.
    by_month = Window.orderBy("month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month",
        "revenue",
        "orders",
        "customers",
        "quantity",
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).over(running).alias("running_revenue"),
        (F.col("revenue") - F.lag("revenue").over(by_month)).alias("revenue_change"),
    )


REVENUE_BY_CATEGORY_LINE_SQL = gold_ctes() + """
SELECT p.category, p.product_line, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.category, p.product_line
"""

REPORT_CUSTOMERS_SQL = gold_ctes() + """
SELECT f.customer_key, any_value(c.customer_number) AS customer_number, any_value(c.country) AS country,
       count(DISTINCT f.order_number) AS orders, count(DISTINCT f.product_key) AS products,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
       CAST(DATE '2025-01-01' - max(f.order_date) AS INTEGER) AS days_since_last_order,
       CASE WHEN count(DISTINCT f.order_number) > 0
            THEN CAST(sum(f.sales_amount) AS DOUBLE) / count(DISTINCT f.order_number) END AS avg_order_value
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.customer_key IS NOT NULL
GROUP BY f.customer_key
"""

REPORT_PRODUCTS_BODY = """
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (
    SELECT f.product_key, any_value(p.product_number) AS product_number, any_value(p.category) AS category,
           any_value(p.cost) AS cost, count(DISTINCT f.order_number) AS orders,
           count(DISTINCT f.customer_key) AS customers, CAST(sum(f.quantity) AS BIGINT) AS quantity,
           CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
           CAST(sum(f.sales_amount) AS BIGINT) - CAST(sum(f.quantity) AS BIGINT) * any_value(p.cost) AS margin
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.product_key IS NOT NULL
    GROUP BY f.product_key
) g
"""

REPORT_PRODUCTS_SQL = gold_ctes() + REPORT_PRODUCTS_BODY

TOP_PRODUCTS_PER_CATEGORY_SQL = gold_ctes() + f"""
SELECT category, product_key, product_number, revenue, revenue_rank
FROM ({REPORT_PRODUCTS_BODY}) r
WHERE revenue IS NOT NULL AND revenue_rank <= 5
"""

REPORT_SALES_MONTHLY_SQL = gold_ctes() + """
SELECT month, revenue, orders, customers, quantity,
       CAST(sum(coalesce(revenue, 0)) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS running_revenue,
       revenue - lag(revenue) OVER (ORDER BY month) AS revenue_change
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(sum(sales_amount) AS BIGINT) AS revenue, count(DISTINCT order_number) AS orders,
           count(DISTINCT customer_key) AS customers, CAST(sum(quantity) AS BIGINT) AS quantity
    FROM fact_sales WHERE order_date IS NOT NULL
    GROUP BY 1
) m
"""
