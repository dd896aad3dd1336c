"""Gold star schema: customer and product dimensions and the sales fact.

Dimensions get gap-free surrogate keys in a total order, so a rebuild from the same
silver tables gives the same keys.  Lookups are not deduplicated: a repeated ERP id or
product number repeats dimension and fact rows, and the quality checks report it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.cleanse import current_rows, prefer_source
from strata.operators.joins import hot_keys, skew_aware_join
from strata.operators.windows import asc_nulls_last, surrogate_key, with_neighbours
from strata.plans.silver import silver_ctes

DIM_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "firstname",
    "lastname",
    "country",
    "marital_status",
    "gender",
    "birth_date",
    "create_date",
]

DIM_PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
]


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birth date, gender and country, numbered 1..N.

    Keys follow customer id, then the other columns ascending with NULL last.
    """
    return surrogate_key(customer_rows(customers, demographics, locations), asc_nulls_last(DIM_CUSTOMER_COLUMNS), "customer_key")


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The rows of the customer dimension, without keys.

    ERP rows match on the customer number, case-insensitively and ignoring trailing
    spaces.  The CRM gender wins unless it is unknown.
    """
    demo = demographics.select(match_key("cid").alias("_demo_key"), "bdate", "gen")
    loc = locations.select(match_key("cid").alias("_loc_key"), "cntry")
    key = match_key("cst_key")
    joined = customers.join(demo, key == F.col("_demo_key"), "left").join(loc, key == F.col("_loc_key"), "left")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("firstname"),
        F.col("cst_lastname").alias("lastname"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )


def keep_customer_keys(rows: DataFrame, old: DataFrame) -> DataFrame:
    """Number changed ``rows`` of the customer dimension so that known customers keep their keys.

    Within a customer id, rows take the keys of the ``old`` dimension's rows in order.  Rows left
    over are numbered on from the highest old key; keys left over are not used again.
    """
    order = asc_nulls_last(DIM_CUSTOMER_COLUMNS)
    place = lambda df: with_neighbours(df, ["customer_id"], order, number="_place")
    before = place(old).select("customer_id", "_place", F.col("customer_key").alias("_old_key"))
    matched = place(rows).join(before, ["customer_id", "_place"], "left").checkpoint()
    kept = matched.where("_old_key IS NOT NULL").select(F.col("_old_key").alias("customer_key"), *DIM_CUSTOMER_COLUMNS)
    highest = old.agg(F.max("customer_key")).first()[0] or 0
    added = surrogate_key(matched.where("_old_key IS NULL").select(*DIM_CUSTOMER_COLUMNS), order, "customer_key")
    return kept.unionByName(added.withColumn("customer_key", F.col("customer_key") + highest))


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, deduplicated, numbered 1..N
    by start date, product number and then the other columns (NULL last)."""
    current = current_rows(products, "prd_end_dt")
    cats = categories.select(match_key("id").alias("_cat_key"), "cat", "subcat", "maintenance")
    joined = current.join(cats, match_key("cat_id") == F.col("_cat_key"), "left")
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    ).distinct()
    order = ["start_date", "product_number"] + [c for c in DIM_PRODUCT_COLUMNS if c not in ("start_date", "product_number")]
    return surrogate_key(rows, asc_nulls_last(order), "product_key").select("product_key", *DIM_PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines carrying product and customer surrogate keys instead of natural keys.

    Every sale maps to the current product version.  Unmatched sales keep a NULL key;
    a sale matching two dimension rows appears once per match.  Both lookups go through
    ``skew_aware_join``, so a product or customer on a large share of the lines does not
    land in one task.
    """
    prod = products.select("product_key", "product_number")
    cust = customers.select("customer_key", F.col("customer_id").alias("_customer_id"))
    with_product = skew_aware_join(
        sales, prod, match_key("sls_prd_key"), match_key("product_number"), "left"
    )
    with_customer = skew_aware_join(
        with_product, cust, F.col("sls_cust_id"), F.col("_customer_id"), "left",
        hot=hot_keys(sales, "sls_cust_id"),
    )
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


# Independent statements of the gold rules in DuckDB SQL, over the raw source tables.

DIM_CUSTOMERS_CTE = """
SELECT row_number() OVER (
           ORDER BY customer_id ASC NULLS LAST, customer_number ASC NULLS LAST, firstname ASC NULLS LAST,
                    lastname ASC NULLS LAST, country ASC NULLS LAST, marital_status ASC NULLS LAST,
                    gender ASC NULLS LAST, birth_date ASC NULLS LAST, create_date ASC NULLS LAST) AS customer_key,
       *
FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS firstname,
           c.cst_lastname AS lastname, l.cntry AS country, c.cst_marital_status AS marital_status,
           coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birth_date,
           c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
    LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
) j
"""

DIM_PRODUCTS_CTE = """
SELECT row_number() OVER (
           ORDER BY start_date ASC NULLS LAST, product_number ASC NULLS LAST, product_id ASC NULLS LAST,
                    product_name ASC NULLS LAST, category_id ASC NULLS LAST, category ASC NULLS LAST,
                    subcategory ASC NULLS LAST, maintenance ASC NULLS LAST, cost ASC NULLS LAST,
                    product_line ASC NULLS LAST) AS product_key,
       *
FROM (
    SELECT DISTINCT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance,
           p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories k ON upper(rtrim(k.id, ' ')) = upper(rtrim(p.cat_id, ' '))
    WHERE p.prd_end_dt IS NULL
) j
"""

FACT_SALES_CTE = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
"""


def gold_ctes() -> str:
    """Silver and gold statements as one ``WITH`` list."""
    return (
        "WITH "
        + silver_ctes()
        + f",\ndim_customers AS ({DIM_CUSTOMERS_CTE}),\ndim_products AS ({DIM_PRODUCTS_CTE}),\n"
        + f"fact_sales AS ({FACT_SALES_CTE})\n"
    )


DIM_CUSTOMERS_SQL = gold_ctes() + "SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = gold_ctes() + "SELECT * FROM dim_products"
FACT_SALES_SQL = gold_ctes() + "SELECT * FROM fact_sales"
