"""Reviews of revenue: what loading changes, what drives growth, and all subtotals for dashboards."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import month_start
from strata.operators.distinct import repeated_rows
from strata.plans.gold import gold_ctes
from strata.plans.silver import clean_sales_columns
from strata.session import new_work_dir, shared_dir

CUBE_DIMENSIONS = ["year", "country", "gender", "marital_status", "category"]


def sales_reconciliation(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly revenue of the source lines, after cleansing, and in the sales fact.

    The differences are explained: ``repair_change`` comes from repaired amounts,
    ``repeated_amount`` from lines sent more than once, ``fanout_change`` from lookup keys that
    match several dimension rows, and ``unlinked_amount`` lacks a product or customer.  Undated
    lines count under a NULL month.

    Only repeated lines are grouped; all others go straight into the sums of their month.
    """
    amount = F.col("sls_sales").cast("long")
    source = clean_sales_columns(raw_sales, amount.alias("source_amount")).select(
        month_start("sls_order_dt").alias("month"),
        F.lit(1).cast("long").alias("source_lines"),
        "source_amount",
        amount.alias("silver_amount"),
    )
    repeated = clean_sales_columns(repeated_rows(raw_sales, "_copies"), "_copies").select(
        month_start("sls_order_dt").alias("month"), ((F.col("_copies") - 1) * amount).alias("repeated_amount")
    )
    sold = F.col("sales_amount").cast("long")
    stored = fact.select(
        month_start("order_date").alias("month"),
        F.lit(1).cast("long").alias("fact_rows"),
        sold.alias("fact_amount"),
        F.when(F.col("product_key").isNull() | F.col("customer_key").isNull(), sold).alias("unlinked_amount"),
    )
    parts = [source, repeated, stored]
    sums = [c for part in parts for c in part.columns if c != "month"]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    monthly = together.groupBy("month").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))
    return monthly.select(
        "month",
        *sums,
        (F.col("silver_amount") - F.col("source_amount")).alias("repair_change"),
        (F.col("fact_amount") - F.col("silver_amount")).alias("fanout_change"),
    )


def revenue_change_drivers(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Why each category's revenue changed from the previous year.

    Of products sold in both years, units sold at the old price give the volume effect and the
    rest is the price effect; products sold in one of the years only are new or lost.  The four
    effects add up to the change.  Sales without a product count as one product without category.

    The fact is summed per product and year first; all else works on those few rows.
    """
    shared_dir(fact.sparkSession)
    yearly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("product_key", F.year("order_date").alias("year"))
        .agg(*(F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).alias(n) for c, n in (("sales_amount", "r1"), ("quantity", "q1"))))
        .checkpoint()
    )
    first, last = yearly.agg(F.min("year"), F.max("year")).first()
    # Each year counts once as itself and once as the year before the next one.
    before = yearly.select("product_key", (F.col("year") + 1).alias("year"), F.col("r1").alias("r0"), F.col("q1").alias("q0"))
    both = (
        yearly.unionByName(before, allowMissingColumns=True)
        .where((F.col("year") > F.lit(first)) & (F.col("year") <= F.lit(last)))
        .groupBy("product_key", "year")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("r0", "q0", "r1", "q1")))
    )
    change = F.col("r1") - F.col("r0")
    sold_before, sold_now = F.col("q0") > 0, F.col("q1") > 0
    at_old_price = lambda units: F.when(sold_before & sold_now, units * F.col("r0") / F.col("q0"))
    effects = {
        "volume_effect": at_old_price((F.col("q1") - F.col("q0")).cast("double")),
        "price_effect": F.col("r1") - at_old_price(F.col("q1").cast("double")),
        "new_effect": F.when(~sold_before, change),
        "lost_effect": F.when(sold_before & ~sold_now, change),
    }
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return (
        both.join(products.select("product_key", "category"), "product_key", "left")
        .groupBy("category", "year")
        .agg(
            total("r0").alias("previous_revenue"),
            total("r1").alias("revenue"),
            *(F.round(total(effects[name]), 4).alias(name) for name in ("volume_effect", "price_effect")),
            *(total(effects[name]).alias(name) for name in ("new_effect", "lost_effect")),
        )
    )


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales for every combination of year, customer group and category, with all subtotals.

    ``level`` names the dimensions that a row is about; the others are NULL in it.  A missing
    value is a value of its own.  Orders and customers count once per row of the result.

    Lines are summed over all five dimensions once; the subtotals add up those few cells.
    Orders and customers can't be added up.  Each cell has a code with some bits for every
    dimension, so clearing bits leads to its subtotals.  Ids that occur in the same cells are
    counted together, and each such set of cells finds by itself the rows in which it counts.
    """
    spark = fact.sparkSession
    path = new_work_dir(spark, "cube-lines")
    (
        fact.join(customers.select("customer_key", "customer_id", "country", "gender", "marital_status"), "customer_key", "left")
        .join(products.select("product_key", "category"), "product_key", "left")
        .select(F.year("order_date").alias("year"), *CUBE_DIMENSIONS[1:], "order_number", "customer_id", "quantity", "sales_amount")
        .write.parquet(path)
    )
    lines = spark.read.parquet(path)
    finest = lines.groupBy(*CUBE_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("long")).alias("quantity"), F.sum(F.col("sales_amount").cast("long")).alias("revenue")
    )
    # Values are numbered from 1, as 0 stands for a dimension that a row is not about.
    cells = finest.withColumns({f"_{d}": F.dense_rank().over(Window.orderBy(d)) for d in CUBE_DIMENSIONS}).checkpoint()
    code, masks = F.lit(0).cast("long"), {}
    used = 0
    for d, values in zip(CUBE_DIMENSIONS, cells.agg(*(F.max(f"_{d}") for d in CUBE_DIMENSIONS)).first()):
        bits = (values or 0).bit_length()
        code = code + F.shiftleft(F.col(f"_{d}").cast("long"), used)
        masks[d] = ((1 << bits) - 1) << used
        used += bits
    if used > 63:
        raise ValueError("the dimensions have too many different values for a cube")
    subsets = [kept for size in range(len(CUBE_DIMENSIONS) + 1) for kept in combinations(CUBE_DIMENSIONS, size)]
    mask = lambda kept: F.lit(sum(masks[d] for d in kept)).cast("long")
    coded = cells.withColumn("code", code)
    types = dict(lines.dtypes)
    level = lambda kept: F.struct(
        F.col("code").bitwiseAND(mask(kept)).alias("row"),
        F.lit(",".join(kept)).alias("level"),
        *((F.col(d) if d in kept else F.lit(None).cast(types[d])).alias(d) for d in CUBE_DIMENSIONS),
    )
    key = ["row", "level", *CUBE_DIMENSIONS]
    sums = coded.select("lines", "quantity", "revenue", F.inline(F.array(*map(level, subsets)))).groupBy(*key).agg(
        *(F.sum(c).alias(c) for c in ("lines", "quantity", "revenue"))
    )
    names = coded.select("code", *(F.col(d).alias(f"_{d}") for d in CUBE_DIMENSIONS))
    same_cell = reduce(and_, (F.col(d).eqNullSafe(F.col(f"_{d}")) for d in CUBE_DIMENSIONS))

    def different(column: str, name: str) -> DataFrame:
        """How many different ids each row of every level has."""
        ids = lines.where(F.col(column).isNotNull()).select(column, *CUBE_DIMENSIONS).join(F.broadcast(names), same_cell)
        alike = ids.groupBy(column).agg(F.sort_array(F.collect_set("code")).alias("codes")).groupBy("codes").agg(F.count(F.lit(1)).alias("ids"))
        rows = F.flatten(F.transform(F.array(*map(mask, subsets)), lambda m: F.transform("codes", lambda c: c.bitwiseAND(m))))
        return alike.select("ids", F.explode(F.array_distinct(rows)).alias("row")).groupBy("row").agg(F.sum("ids").alias(name))

    counted = sums.join(different("order_number", "orders"), "row", "left").join(different("customer_id", "customers"), "row", "left")
    return counted.fillna(0, ["orders", "customers"]).select("level", *CUBE_DIMENSIONS, "lines", "orders", "customers", "quantity", "revenue")


# Independent statements of the reviews in DuckDB SQL over the raw source tables.

SALES_RECONCILIATION_SQL = gold_ctes() + """,
raw AS (
    SELECT date_trunc('month', CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
               THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END) AS m,
           count(*) AS source_lines, coalesce(sum(sls_sales), 0) AS source_amount
    FROM crm_sales_details GROUP BY 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
                                              sls_due_dt, sls_sales, sls_quantity, sls_price) AS copy
    FROM crm_sales_details
),
again AS (
    SELECT date_trunc('month', sls_order_dt) AS m, sum(sls_sales) AS repeated
    FROM (
        SELECT CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
                    THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
               CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                         OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                    THEN TRY_CAST(CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) AS INTEGER)
                    ELSE sls_sales END AS sls_sales
        FROM numbered WHERE copy > 1
    ) r GROUP BY 1
),
cleansed AS (SELECT date_trunc('month', sls_order_dt) AS m, coalesce(sum(sls_sales), 0) AS silver_amount FROM silver_sales GROUP BY 1),
sold AS (
    SELECT date_trunc('month', order_date) AS m, count(*) AS fact_rows, coalesce(sum(sales_amount), 0) AS fact_amount,
           coalesce(sum(sales_amount) FILTER (product_key IS NULL OR customer_key IS NULL), 0) AS unlinked_amount
    FROM fact_sales GROUP BY 1
)
SELECT CAST(raw.m AS DATE) AS month, source_lines, CAST(source_amount AS BIGINT) AS source_amount,
       CAST(silver_amount AS BIGINT) AS silver_amount, CAST(coalesce(repeated, 0) AS BIGINT) AS repeated_amount, fact_rows,
       CAST(fact_amount AS BIGINT) AS fact_amount, CAST(unlinked_amount AS BIGINT) AS unlinked_amount,
       CAST(silver_amount - source_amount AS BIGINT) AS repair_change, CAST(fact_amount - silver_amount AS BIGINT) AS fanout_change
FROM raw
LEFT JOIN cleansed ON cleansed.m IS NOT DISTINCT FROM raw.m
LEFT JOIN sold ON sold.m IS NOT DISTINCT FROM raw.m
LEFT JOIN again ON again.m IS NOT DISTINCT FROM raw.m
"""

REVENUE_CHANGE_DRIVERS_SQL = gold_ctes() + """,
yearly AS (
    SELECT coalesce(f.product_key, -1) AS product, any_value(p.category) AS category, year(order_date) AS y,
           coalesce(sum(sales_amount), 0) AS r, coalesce(sum(quantity), 0) AS q
    FROM fact_sales f LEFT JOIN dim_products p USING (product_key)
    WHERE order_date IS NOT NULL GROUP BY 1, 3
),
years AS (SELECT unnest(range((SELECT min(y) FROM yearly) + 1, (SELECT max(y) FROM yearly) + 1)) AS y),
pairs AS (
    SELECT t.product, t.category, years.y, coalesce(b.r, 0) AS r0, coalesce(b.q, 0) AS q0, coalesce(n.r, 0) AS r1, coalesce(n.q, 0) AS q1
    FROM (SELECT DISTINCT product, category FROM yearly) t CROSS JOIN years
    LEFT JOIN yearly b ON b.product = t.product AND b.y = years.y - 1
    LEFT JOIN yearly n ON n.product = t.product AND n.y = years.y
    WHERE b.product IS NOT NULL OR n.product IS NOT NULL
)
SELECT category, CAST(y AS INTEGER) AS year, CAST(sum(r0) AS BIGINT) AS previous_revenue, CAST(sum(r1) AS BIGINT) AS revenue,
       round(coalesce(sum(CAST(q1 - q0 AS DOUBLE) * r0 / q0) FILTER (q0 > 0 AND q1 > 0), 0), 4) AS volume_effect,
       round(coalesce(sum(r1 - CAST(q1 AS DOUBLE) * r0 / q0) FILTER (q0 > 0 AND q1 > 0), 0), 4) AS price_effect,
       CAST(coalesce(sum(r1 - r0) FILTER (q0 <= 0), 0) AS BIGINT) AS new_effect,
       CAST(coalesce(sum(r1 - r0) FILTER (q0 > 0 AND q1 <= 0), 0) AS BIGINT) AS lost_effect
FROM pairs GROUP BY category, y
"""

SALES_CUBE_SQL = gold_ctes() + """
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                 CASE WHEN grouping(marital_status) = 0 THEN 'marital_status' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END) AS level,
       year, country, gender, marital_status, category, count(*) AS lines, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM (
    SELECT CAST(year(order_date) AS INTEGER) AS year, country, gender, marital_status, category, order_number, customer_id, quantity, sales_amount
    FROM fact_sales LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key)
) f
GROUP BY CUBE (year, country, gender, marital_status, category)
"""
