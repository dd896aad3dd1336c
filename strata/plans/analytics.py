"""Sales analyses over the silver and gold tables.

Aggregations run with partial aggregation before their shuffle.  Windows run over
already-aggregated rows (one per month, year or cohort cell); neighbours within a customer or
product come from ``with_neighbours``, which spreads large ones over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import COUNTRY_SYNONYMS, match_key, month_start, standardize
from strata.operators.itemsets import frequent_itemsets, frequent_itemsets_by_count
from strata.operators.joins import skew_aware_join
from strata.operators.profile import mapping_crosswalk, max_length, preview, value_domain
from strata.operators.sketches import approx_distinct_per_group, approx_quantiles_per_group, heavy_hitters
from strata.operators.windows import with_neighbours
from strata.plans.gold import gold_ctes
from strata.plans.silver import silver_ctes
from strata.sources.bronze import text_columns

# Sales lines that one task puts together into orders.
LINES_PER_TASK = 1_000_000


def _sum64(c: str):
    return F.sum(F.col(c).cast("long"))


def order_summary(sales: DataFrame) -> DataFrame:
    """One header row per order number.

    Lines are first dealt to tasks by order, ``LINES_PER_TASK`` to each, so that a task needs no
    more memory for more sales.  The sets of customers and products are those of one order."""
    lines = sales.where(F.col("sls_ord_num").isNotNull())
    tasks = max(sales.sparkSession.sparkContext.defaultParallelism, lines.count() // LINES_PER_TASK + 1)
    return (
        lines.repartition(tasks, "sls_ord_num")
        .groupBy("sls_ord_num")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.size(F.collect_set("sls_cust_id")).cast("long").alias("customers"),
            F.min("sls_cust_id").alias("_any_customer"),
            F.size(F.collect_set(match_key("sls_prd_key"))).cast("long").alias("products"),
            _sum64("sls_quantity").alias("quantity"),
            _sum64("sls_sales").alias("amount"),
            F.min("sls_order_dt").alias("order_date"),
            F.max("sls_ship_dt").alias("last_ship_date"),
        )
        .select(
            "sls_ord_num",
            "lines",
            "customers",
            F.when(F.col("customers") == 1, F.col("_any_customer")).alias("customer_id"),
            "products",
            "quantity",
            "amount",
            "order_date",
            "last_ship_date",
        )
    )


def customer_order_gaps(sales: DataFrame) -> DataFrame:
    """Days between consecutive orders of each customer."""
    orders = (
        sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_ord_num").isNotNull())
        .groupBy("sls_cust_id", "sls_ord_num")
        .agg(F.min("sls_order_dt").alias("order_date"))
        .where(F.col("order_date").isNotNull())
    )
    order = [F.col("order_date").asc(), F.col("sls_ord_num").asc()]
    # A customer has no more orders than lines, and lines are cheaper to count.
    lines = sales.where(F.col("sls_cust_id").isNotNull())
    paired = with_neighbours(orders, ["sls_cust_id"], order, previous={"previous_order_date": "order_date"}, sized_by=lines)
    return paired.withColumn("gap_days", F.datediff("order_date", "previous_order_date"))


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Per order month: lines shipped, mean, longest and shortest days to ship, and lines
    shipped after their due date."""
    shipped = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull()).withColumn(
        "_days", F.datediff("sls_ship_dt", "sls_order_dt")
    )
    return shipped.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("_days").cast("double").alias("avg_ship_days"),
        F.max("_days").alias("max_ship_days"),
        F.min("_days").alias("min_ship_days"),
        F.count_if(F.col("sls_due_dt").isNotNull() & (F.col("sls_due_dt") < F.col("sls_ship_dt"))).alias("late_lines"),
    )


def sales_at_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line with the product version valid on its order date.

    An equi-join on the product number with the validity range as an extra condition;
    the best-selling products are split off by ``skew_aware_join``."""
    versions = products.select(
        F.col("prd_key").alias("_v_key"), "prd_id", "cat_id", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"
    )
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales")
    in_range = (F.col("prd_start_dt") <= F.col("sls_order_dt")) & (
        F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt"))
    )
    joined = skew_aware_join(lines, versions, match_key("sls_prd_key"), match_key("_v_key"), "left", condition=in_range)
    return joined.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "prd_id", "cat_id", "prd_cost", "prd_line"
    )


def product_cost_history(products: DataFrame) -> DataFrame:
    """Each product version with the previous version's cost and the change."""
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first(), F.col("prd_cost").asc_nulls_last()]
    versions = with_neighbours(products, ["cat_id", "prd_key"], order, previous={"previous_cost": "prd_cost"}, number="version_no")
    return versions.select(
        "cat_id",
        "prd_key",
        "prd_id",
        "prd_start_dt",
        "prd_end_dt",
        "prd_cost",
        "previous_cost",
        (F.col("prd_cost") - F.col("previous_cost")).alias("cost_change"),
        "version_no",
    )


def gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers whose known CRM gender differs from a known ERP gender."""
    known = ["Female", "Male"]
    crm = customers.where(F.col("cst_gndr").isin(known)).select("cst_id", "cst_key", "cst_gndr")
    erp = demographics.where(F.col("gen").isin(known)).select(match_key("cid").alias("_cid"), "gen")
    matched = crm.join(erp, match_key("cst_key") == F.col("_cid")).where(F.col("cst_gndr") != F.col("gen"))
    return matched.groupBy(
        "cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender")
    ).agg(F.count(F.lit(1)).alias("erp_rows"))


def baskets(sales: DataFrame) -> DataFrame:
    """Distinct (order, normalised product) pairs of sales lines with both values."""
    return (
        sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
        .select(F.col("sls_ord_num").alias("order"), match_key("sls_prd_key").alias("item"))
        .distinct()
    )


def product_pairs_bought_together(sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Unordered pairs of products in at least ``min_orders`` common orders.

    A pair can only reach ``min_orders`` if both products do, so only pairs of such
    products are formed, with the bounded per-order work of the itemset miner.
    """
    sets = frequent_itemsets_by_count(baskets(sales), min_orders, max_size=2)
    return sets.where(F.size("items") == 2).select(
        F.element_at("items", 1).alias("product_a"), F.element_at("items", 2).alias("product_b"), "orders"
    )


def yearly_category_growth(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category and order year with last year's revenue and growth."""
    joined = fact.where(F.col("order_date").isNotNull()).select("product_key", "order_date", "sales_amount").join(
        products.select("product_key", "category"), "product_key", "left"
    )
    yearly = joined.groupBy("category", F.year("order_date").alias("year")).agg(_sum64("sales_amount").alias("revenue"))
    # One row per (category, year): the window runs over aggregated rows.
    w = Window.partitionBy("category").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("revenue").over(w))
    out = yearly.select("category", F.col("year").cast("int").alias("year"), "revenue", prev.alias("previous_revenue"))
    growth = F.when(
        F.col("previous_revenue").isNotNull() & (F.col("previous_revenue") != 0) & F.col("revenue").isNotNull(),
        (F.col("revenue") - F.col("previous_revenue")) / F.col("previous_revenue"),
    )
    return out.withColumn("growth", growth.cast("double"))


def sales_by_country_month(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, orders and customers per customer country and order month."""
    joined = fact.where(F.col("order_date").isNotNull()).select(
        "customer_key", "order_number", "order_date", "sales_amount"
    ).join(customers.select("customer_key", "country"), "customer_key", "left")
    return joined.groupBy("country", month_start("order_date").alias("month")).agg(
        _sum64("sales_amount").alias("revenue"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers grouped by month of first order, and how many are active each later
    month."""
    active = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", month_start("order_date").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    placed = active.select(
        "customer_key",
        cohort.alias("cohort_month"),
        F.months_between("month", cohort).cast("int").alias("months_since"),
    )
    cells = placed.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    # One row per cohort cell: the cohort size is the cell at months_since 0.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month",
        "months_since",
        "active_customers",
        size.alias("cohort_size"),
        (F.col("active_customers") / size).cast("double").alias("retention"),
    )


def value_domains(
    customers: DataFrame, products: DataFrame, demographics: DataFrame, locations: DataFrame, bronze_categories: DataFrame
) -> DataFrame:
    """Distinct values with row counts of the coded columns after cleansing."""
    return (
        value_domain(customers, "crm_cust_info", ["cst_marital_status", "cst_gndr"])
        .unionByName(value_domain(products, "crm_prd_info", ["prd_line", "cat_id"]))
        .unionByName(value_domain(demographics, "erp_cust_az12", ["gen"]))
        .unionByName(value_domain(locations, "erp_loc_a101", ["cntry"]))
        .unionByName(value_domain(bronze_categories, "erp_px_cat_g1v2", ["maintenance"]))
    )


def country_crosswalk(raw_locations: DataFrame) -> DataFrame:
    """Each distinct raw country value with its standardised country and row count."""
    return mapping_crosswalk(
        raw_locations, "cntry", lambda c: standardize(c, COUNTRY_SYNONYMS), "raw_country", "country"
    )


def max_text_length(sources: dict[str, DataFrame]) -> DataFrame:
    """Longest value and overlong rows of every text column of the source extracts."""
    out = None
    for name, df in sources.items():
        part = max_length(df, name, text_columns(df))
        out = part if out is None else out.unionByName(part)
    return out


def preview_rows(sales: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` cleansed sales lines in a total order, NULL first."""
    cols = [c for c in sales.columns if c != "dwh_load_date"]
    return preview(sales.select(*cols), n, [F.col(c).asc_nulls_first() for c in cols])


def frequent_product_sets(sales: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Sets of products bought together in at least ``min_support`` of the orders."""
    return frequent_itemsets(baskets(sales), min_support)


# Independent statements of the analyses in DuckDB SQL over the raw source tables.

_SILVER = "WITH " + silver_ctes()

ORDER_SUMMARY_SQL = _SILVER + """
SELECT sls_ord_num, count(*) AS lines, count(DISTINCT sls_cust_id) AS customers,
       CASE WHEN count(DISTINCT sls_cust_id) = 1 THEN min(sls_cust_id) END AS customer_id,
       count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS products,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS amount,
       min(sls_order_dt) AS order_date, max(sls_ship_dt) AS last_ship_date
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
"""

CUSTOMER_ORDER_GAPS_SQL = _SILVER + """,
o AS (
    SELECT sls_cust_id, sls_ord_num, min(sls_order_dt) AS order_date FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL
    GROUP BY sls_cust_id, sls_ord_num HAVING min(sls_order_dt) IS NOT NULL
)
SELECT sls_cust_id, sls_ord_num, order_date, lag(order_date) OVER w AS previous_order_date,
       CAST(order_date - lag(order_date) OVER w AS INTEGER) AS gap_days
FROM o WINDOW w AS (PARTITION BY sls_cust_id ORDER BY order_date, sls_ord_num)
"""

SHIPPING_LEAD_TIMES_SQL = _SILVER + """
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines,
       CAST(avg(sls_ship_dt - sls_order_dt) AS DOUBLE) AS avg_ship_days,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
       CAST(min(sls_ship_dt - sls_order_dt) AS INTEGER) AS min_ship_days,
       count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_due_dt < sls_ship_dt) AS late_lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
GROUP BY 1
"""

SALES_AT_VERSION_SQL = _SILVER + """
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_sales,
       p.prd_id, p.cat_id, p.prd_cost, p.prd_line
FROM silver_sales s
LEFT JOIN silver_products p
  ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
"""

PRODUCT_COST_HISTORY_SQL = _SILVER + """
SELECT cat_id, prd_key, prd_id, prd_start_dt, prd_end_dt, prd_cost,
       lag(prd_cost) OVER w AS previous_cost, prd_cost - lag(prd_cost) OVER w AS cost_change,
       CAST(row_number() OVER w AS INTEGER) AS version_no
FROM silver_products
WINDOW w AS (PARTITION BY cat_id, prd_key
             ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_cost ASC NULLS LAST)
"""

GENDER_CONFLICTS_SQL = _SILVER + """
SELECT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender, count(*) AS erp_rows
FROM silver_customers c JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
WHERE c.cst_gndr IN ('Female', 'Male') AND d.gen IN ('Female', 'Male') AND c.cst_gndr <> d.gen
GROUP BY c.cst_id, c.cst_key, c.cst_gndr, d.gen
"""

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = _SILVER + """,
b AS (
    SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS item FROM silver_sales
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
)
SELECT x.item AS product_a, y.item AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.o = y.o AND x.item < y.item
GROUP BY 1, 2 HAVING count(*) >= 20
"""

YEARLY_CATEGORY_GROWTH_SQL = gold_ctes() + """,
y AS (
    SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS yr, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.category, a.yr AS year, a.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0 AND a.revenue IS NOT NULL
            THEN CAST(a.revenue - b.revenue AS DOUBLE) / b.revenue END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.yr = a.yr - 1
"""

SALES_BY_COUNTRY_MONTH_SQL = gold_ctes() + """
SELECT c.country, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
       CAST(sum(f.sales_amount) AS BIGINT) AS revenue, count(DISTINCT f.order_number) AS orders,
       count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = gold_ctes() + """,
a AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
c AS (SELECT customer_key, min(m) AS cohort FROM a GROUP BY 1),
cells AS (
    SELECT c.cohort AS cohort_month, CAST(date_diff('month', c.cohort, a.m) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM a JOIN c USING (customer_key) GROUP BY 1, 2
)
SELECT cohort_month, months_since, active_customers,
       max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
       CAST(active_customers AS DOUBLE)
           / max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS retention
FROM cells
"""

VALUE_DOMAINS_SQL = _SILVER + """
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value,
       count(*) AS row_count FROM silver_customers GROUP BY 3
UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, count(*) FROM silver_customers GROUP BY 3
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, count(*) FROM silver_products GROUP BY 3
UNION ALL SELECT 'crm_prd_info', 'cat_id', cat_id, count(*) FROM silver_products GROUP BY 3
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, count(*) FROM silver_demographics GROUP BY 3
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, count(*) FROM silver_locations GROUP BY 3
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, count(*) FROM erp_px_cat_g1v2
    WHERE coalesce(length(id) > 50 OR length(cat) > 50 OR length(subcat) > 50 OR length(maintenance) > 50, false) = false
    GROUP BY 3
"""

COUNTRY_CROSSWALK_SQL = """
SELECT cntry AS raw_country,
       CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE cntry END AS country,
       count(*) AS row_count
FROM erp_loc_a101 GROUP BY cntry
"""

# Text columns of the six source extracts, in declared order.
SOURCE_TEXT_COLUMNS = {
    "crm_cust_info": ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_key", "prd_nm", "prd_line"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key"],
    "erp_cust_az12": ["cid", "gen"],
    "erp_loc_a101": ["cid", "cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
}

MAX_TEXT_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(max(length(rtrim({c}, ' '))) AS INTEGER) AS max_length, "
    f"count(*) FILTER (WHERE length(rtrim({c}, ' ')) > 50) AS over_50 FROM {t}"
    for t, cols in SOURCE_TEXT_COLUMNS.items()
    for c in cols
)

PREVIEW_ROWS_SQL = _SILVER + """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price
FROM silver_sales
ORDER BY sls_ord_num ASC NULLS FIRST, sls_prd_key ASC NULLS FIRST, sls_cust_id ASC NULLS FIRST,
         sls_order_dt ASC NULLS FIRST, sls_ship_dt ASC NULLS FIRST, sls_due_dt ASC NULLS FIRST,
         sls_sales ASC NULLS FIRST, sls_quantity ASC NULLS FIRST, sls_price ASC NULLS FIRST
LIMIT 200
"""


def approx_customers_per_product(sales: DataFrame) -> DataFrame:
    """Lines and estimated distinct customers per normalised product number."""
    rows = sales.where(F.col("sls_prd_key").isNotNull())
    est = approx_distinct_per_group(rows, match_key("sls_prd_key"), F.col("sls_cust_id"))
    return est.select(F.col("group").alias("product_number"), "lines", F.col("approx").cast("long").alias("approx_customers"))


def approx_order_value_quantiles(sales: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Order count and approximate median, 90th and 99th percentile of order value per
    order year, over orders with a date and an amount."""
    orders = (
        sales.where(F.col("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(F.min("sls_order_dt").alias("order_date"), _sum64("sls_sales").alias("amount"))
        .where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
    )
    q = approx_quantiles_per_group(orders, F.year("order_date"), F.col("amount"), list(probabilities))
    return q.select(
        F.col("group").cast("int").alias("year"),
        F.col("n").alias("orders"),
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sales lines, with their line counts."""
    hh = heavy_hitters(sales, match_key("sls_prd_key"), share)
    return hh.select(F.col("item").alias("product_number"), F.col("count").alias("approx_lines"))

DAILY_REVENUE_SQL = _SILVER + """
SELECT sls_order_dt AS order_date, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       CAST(sum(sls_sales) AS BIGINT) AS revenue
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""
