"""Data-quality checks and reconciliation queries.

Every check returns its offending rows; an empty result means the check passes.  A
comparison with NULL is not a violation unless the rule names NULL.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import differs_from_stripped, match_key, repaired_amount, repaired_price
from strata.operators.distinct import repeated_rows
from strata.operators.joins import missing_keys, skew_aware_join
from strata.operators.profile import duplicate_keys
from strata.plans import DEFAULT_AS_OF
from strata.plans.gold import gold_ctes
from strata.plans.silver import silver_ctes

SALES_COLUMNS = [
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
]

EARLIEST_BIRTH_DATE = date(1924, 1, 1)
RAW_DUE_DATE_BOUNDS = (19000101, 20500101)


# The rules on single rows: true for an offending row.


def ordered_too_late() -> Column:
    o = F.col("sls_order_dt")
    return F.coalesce(o > F.col("sls_ship_dt"), F.lit(False)) | F.coalesce(o > F.col("sls_due_dt"), F.lit(False))


def no_due_date(due: Column, bounds: tuple[int, int] = RAW_DUE_DATE_BOUNDS) -> Column:
    return (due <= 0) | (F.length(due.cast("string")) != 8) | (due > bounds[1]) | (due < bounds[0])


def amount_does_not_add_up() -> Column:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return (
        s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
        | (s.cast("long") != q.cast("long") * p.cast("long"))
    )


def unlikely_birth_date(as_of: date = DEFAULT_AS_OF, earliest: date = EARLIEST_BIRTH_DATE) -> Column:
    return (F.col("bdate") < F.lit(earliest)) | (F.col("bdate") > F.lit(as_of))


def no_cost() -> Column:
    return F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)


def ends_before_start() -> Column:
    return F.col("prd_end_dt") < F.col("prd_start_dt")


def unlinked() -> Column:
    return F.col("product_key").isNull() | F.col("customer_key").isNull()


def check_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or repeated, with their row counts."""
    return duplicate_keys(customers, ["cst_id"], flag_nulls=True)


def check_product_ids(products: DataFrame) -> DataFrame:
    """Product version ids that are NULL or repeated, with their row counts."""
    return duplicate_keys(products, ["prd_id"], flag_nulls=True)


def check_gold_keys(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Surrogate key values present more than once in either dimension."""
    def dups(df, name, key):
        return duplicate_keys(df.select(F.col(key).alias("key_value")), ["key_value"], False, "duplicate_count").select(
            F.lit(name).alias("dimension"), "key_value", "duplicate_count"
        )

    return dups(dim_customers, "dim_customers", "customer_key").unionByName(
        dups(dim_products, "dim_products", "product_key")
    )


def check_lookup_duplicates(
    demographics: DataFrame, locations: DataFrame, categories: DataFrame, products: DataFrame
) -> DataFrame:
    """Normalised lookup keys carried by more than one row of their lookup table.

    The four key lists are unioned first, so one aggregate counts them all."""
    keys = (
        demographics.select(F.lit("demographics").alias("lookup"), match_key("cid").alias("key_value"))
        .unionByName(locations.select(F.lit("locations").alias("lookup"), match_key("cid").alias("key_value")))
        .unionByName(categories.select(F.lit("categories").alias("lookup"), match_key("id").alias("key_value")))
        .unionByName(
            products.where(F.col("prd_end_dt").isNull()).select(
                F.lit("current_products").alias("lookup"), match_key("prd_key").alias("key_value")
            )
        )
    )
    return duplicate_keys(keys.where(F.col("key_value").isNotNull()), ["lookup", "key_value"], False)


def _spaced_values(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("_cv")
    ).select("_cv.column_name", "_cv.value")
    return long.where(differs_from_stripped("value")).select(F.lit(table).alias("table_name"), "column_name", "value")


def check_whitespace(customers: DataFrame, products: DataFrame, bronze_categories: DataFrame) -> DataFrame:
    """Values with leading or trailing spaces, counted per (table, column, value)."""
    spaced = (
        _spaced_values(customers, "crm_cust_info", ["cst_key", "cst_marital_status"])
        .unionByName(_spaced_values(products, "crm_prd_info", ["prd_nm"]))
        .unionByName(_spaced_values(bronze_categories, "erp_px_cat_g1v2", ["cat", "subcat", "maintenance"]))
    )
    return spaced.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def check_product_cost(products: DataFrame) -> DataFrame:
    """Cleansed product versions with NULL or negative cost; zero passes."""
    return products.where(no_cost()).select("prd_id", "prd_key", "prd_cost")


def check_product_dates(bronze_products: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Versions ending before they start, in the raw and in the cleansed table."""
    cols = ["prd_id", "prd_key", "prd_start_dt", "prd_end_dt"]

    def bad(df, layer):
        return df.where(ends_before_start()).select(F.lit(layer).alias("layer"), *cols)

    return bad(bronze_products, "bronze").unionByName(bad(silver_products, "silver"))


def check_sales_dates(sales: DataFrame) -> DataFrame:
    """Cleansed sales lines ordered after their ship or due date."""
    return sales.where(ordered_too_late()).select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def check_raw_due_dates(bronze_sales: DataFrame, bounds: tuple[int, int] = RAW_DUE_DATE_BOUNDS) -> DataFrame:
    """Raw due dates not positive, not eight digits or out of bounds (0 shown as NULL).
    Impossible calendar days are not this check's concern."""
    due = F.nullif("sls_due_dt", F.lit(0)).alias("sls_due_dt")
    return bronze_sales.where(no_due_date(F.col("sls_due_dt"), bounds)).select("sls_ord_num", "sls_prd_key", due)


def check_sales_amounts(sales: DataFrame) -> DataFrame:
    """Distinct (amount, quantity, price) triples that do not reconcile or are missing
    or not positive.  The product is computed in 64 bits."""
    return sales.where(amount_does_not_add_up()).select("sls_sales", "sls_quantity", "sls_price").distinct()


def check_birth_dates(demographics: DataFrame, as_of: date = DEFAULT_AS_OF, earliest: date = EARLIEST_BIRTH_DATE) -> DataFrame:
    """Distinct birth dates before ``earliest`` or after ``as_of``."""
    return demographics.where(unlikely_birth_date(as_of, earliest)).select("bdate").distinct()


def check_star_integrity(fact: DataFrame) -> DataFrame:
    """Fact rows missing the product or the customer dimension."""
    return fact.where(unlinked()).select(
        "order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity", "price"
    )


def orphan_product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions whose category id is missing from the category table; a NULL
    category id in that table hides nothing."""
    known = categories.select(match_key("id").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    rows = products.where(F.col("cat_id").isNotNull())
    return rows.join(known, match_key("cat_id") == F.col("_id"), "left_anti").select(
        "prd_id", "cat_id", "prd_key", "prd_nm"
    )


def unsold_products(products: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Product versions whose number is on no sales line (SQL ``NOT IN`` rules)."""
    return missing_keys(products, match_key("prd_key"), raw_sales, match_key("sls_prd_key")).select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_start_dt", "prd_end_dt"
    )


def orphan_sales_products(raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Raw sales lines whose product number matches no cleansed product version."""
    return missing_keys(raw_sales, match_key("sls_prd_key"), products, match_key("prd_key")).select(*SALES_COLUMNS)


def orphan_sales_customers(raw_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw sales lines whose customer id is not a cleansed CRM customer."""
    return missing_keys(raw_sales, F.col("sls_cust_id"), customers, F.col("cst_id")).select(*SALES_COLUMNS)


def orphan_demographics(demographics: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleansed ERP demographic rows with no CRM customer key."""
    return missing_keys(demographics, match_key("cid"), customers, match_key("cst_key")).select("cid", "bdate", "gen")


def orphan_locations(locations: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleansed ERP location rows with no CRM customer key."""
    return missing_keys(locations, match_key("cid"), customers, match_key("cst_key")).select("cid", "cntry")


def sales_repair_diff(raw_sales: DataFrame) -> DataFrame:
    """Each raw line's original and repaired amount and price, and whether either changed."""
    new_sales = repaired_amount("sls_sales", "sls_quantity", "sls_price")
    new_price = repaired_price("sls_sales", "sls_quantity", "sls_price")
    out = raw_sales.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_quantity",
        F.col("sls_sales").alias("old_sales"),
        new_sales.alias("new_sales"),
        F.col("sls_price").alias("old_price"),
        new_price.alias("new_price"),
    )
    changed = ~F.col("new_sales").eqNullSafe(F.col("old_sales")) | ~F.col("new_price").eqNullSafe(F.col("old_price"))
    return out.withColumn("changed", changed)


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Raw sales lines present more than once, equal in all nine columns."""
    return repeated_rows(raw_sales.select(*SALES_COLUMNS), "copies")


def price_outliers(sales: DataFrame, factor: float = 2.0) -> DataFrame:
    """Cleansed sales lines with a unit price over ``factor`` times the product's usual one, or under that part of it.

    The usual price is the exact median of the product's positive prices.  Lines are counted
    per product and price first, so a best-seller costs as many rows as it has prices."""
    prices = sales.where("sls_prd_key IS NOT NULL AND sls_price > 0").groupBy(match_key("sls_prd_key").alias("_product"), "sls_price")
    usual = prices.agg(F.count(F.lit(1)).alias("lines")).groupBy("_product").agg(F.percentile("sls_price", 0.5, F.col("lines")).alias("usual_price"))
    joined = skew_aware_join(sales.where("sls_price IS NOT NULL"), usual, match_key("sls_prd_key"), "_product", "inner")
    far = (F.col("sls_price") > factor * F.col("usual_price")) | (F.col("sls_price") < F.col("usual_price") / factor)
    return joined.where(far).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_quantity", "sls_price", "usual_price"
    )


PRICE_OUTLIERS_SQL = "WITH " + silver_ctes() + """,
usual AS (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS product, median(sls_price) AS usual_price
    FROM silver_sales WHERE sls_price > 0 GROUP BY ALL
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_quantity, sls_price, usual_price
FROM silver_sales JOIN usual ON upper(rtrim(sls_prd_key, ' ')) = product
WHERE sls_price > 2 * usual_price OR sls_price < usual_price / 2
"""


CHECK_NAMES = (
    "check_customer_ids",
    "check_product_ids",
    "check_gold_keys",
    "check_lookup_duplicates",
    "check_whitespace",
    "check_product_cost",
    "check_product_dates",
    "check_sales_dates",
    "check_raw_due_dates",
    "check_sales_amounts",
    "check_birth_dates",
    "check_star_integrity",
    "orphan_product_categories",
)


def quality_report(w) -> DataFrame:
    """How many rows each check finds, and whether it passed: ``(check_name, violations, passed)``.

    ``w`` is any object with the layer attributes of ``strata.jobs.Warehouse``.  The rules on
    single rows of a table are counted together in one aggregate, so every table is read once
    for them, and all repeated keys are counted in one more."""
    spaced = lambda *columns: sum(F.count_distinct(F.when(differs_from_stripped(c), F.col(c))) for c in columns)
    known = w.categories.select(match_key("id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    products = w.products.join(known, match_key("cat_id") == F.col("_known"), "left")
    cleansed, triple = F.col("_cleansed"), F.struct("sls_sales", "sls_quantity", "sls_price")
    rules = [
        (w.sales_with_raw_due, {
            "check_sales_dates": F.count_if(cleansed & ordered_too_late()),
            "check_raw_due_dates": F.count_if(no_due_date(F.col("_raw_due"))),
            "check_sales_amounts": F.count_distinct(F.when(cleansed & amount_does_not_add_up(), triple)),
        }),
        (products, {
            "check_product_cost": F.count_if(no_cost()),
            "check_product_dates": F.count_if(ends_before_start()),
            "check_whitespace": spaced("prd_nm"),
            "orphan_product_categories": F.count_if(F.col("cat_id").isNotNull() & F.col("_known").isNull()),
        }),
        (w.loaded("crm_prd_info"), {"check_product_dates": F.count_if(ends_before_start())}),
        (w.customers, {"check_whitespace": spaced("cst_key", "cst_marital_status")}),
        (w.loaded("erp_px_cat_g1v2"), {"check_whitespace": spaced("cat", "subcat", "maintenance")}),
        (w.demographics, {"check_birth_dates": F.count_distinct(F.when(unlikely_birth_date(w.as_of), F.col("bdate")))}),
        (w.fact_sales, {"check_star_integrity": F.count_if(unlinked())}),
    ]
    keys = [
        ("check_customer_ids", w.loaded("crm_cust_info"), F.col("cst_id")),
        ("check_product_ids", w.loaded("crm_prd_info"), F.col("prd_id")),
        ("check_gold_keys", w.dim_customers, F.col("customer_key")),
        ("check_gold_keys", w.dim_products, F.col("product_key")),
        ("check_lookup_duplicates", w.demographics, match_key("cid")),
        ("check_lookup_duplicates", w.locations, match_key("cid")),
        ("check_lookup_duplicates", w.categories, match_key("id")),
        ("check_lookup_duplicates", w.products.where(F.col("prd_end_dt").isNull()), match_key("prd_key")),
    ]
    # Checks of ids also report the rows without any.
    listed = [
        df.select(F.lit(name).alias("check_name"), F.lit(i).alias("source"), key.cast("string").alias("key"))
        for i, (name, df, key) in enumerate(keys)
    ]
    groups = reduce(DataFrame.unionByName, listed).groupBy("check_name", "source", "key").agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("key").isNull() & F.col("check_name").isin("check_customer_ids", "check_product_ids")
    repeated = groups.groupBy("check_name").agg(F.count_if(missing | (F.col("key").isNotNull() & (F.col("n") > 1))).alias("violations"))
    counts = [repeated, w.categories.sparkSession.createDataFrame([(name, 0) for name in CHECK_NAMES], "check_name string, violations bigint")]
    for df, found in rules:
        wide = df.agg(*(count.cast("long").alias(name) for name, count in found.items()))
        rows = F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(name).alias("violations")) for name in found))
        counts.append(wide.select(F.inline(rows)))
    total = reduce(DataFrame.unionByName, counts).groupBy("check_name").agg(F.sum("violations").alias("violations"))
    return total.withColumn("passed", F.col("violations") == 0)


# Independent statements of the checks in DuckDB SQL.  "Bronze" means the source rows
# the bronze load accepts: no text value longer than 50 characters.

BRONZE_CUSTOMERS_CTE = """bronze_customers AS (
    SELECT * FROM crm_cust_info
    WHERE coalesce(length(cst_key) > 50 OR length(cst_firstname) > 50 OR length(cst_lastname) > 50
                   OR length(cst_marital_status) > 50 OR length(cst_gndr) > 50, false) = false
)"""

BRONZE_PRODUCTS_CTE = """bronze_products AS (
    SELECT * FROM crm_prd_info
    WHERE coalesce(length(prd_key) > 50 OR length(prd_nm) > 50 OR length(prd_line) > 50, false) = false
)"""

BRONZE_SALES_CTE = """bronze_sales AS (
    SELECT * FROM crm_sales_details
    WHERE coalesce(length(sls_ord_num) > 50 OR length(sls_prd_key) > 50, false) = false
)"""

BRONZE_CATEGORIES_CTE = """bronze_categories AS (
    SELECT * FROM erp_px_cat_g1v2
    WHERE coalesce(length(id) > 50 OR length(cat) > 50 OR length(subcat) > 50 OR length(maintenance) > 50, false) = false
)"""

CHECK_CUSTOMER_IDS_SQL = f"""WITH {BRONZE_CUSTOMERS_CTE}
SELECT cst_id, count(*) AS row_count FROM bronze_customers GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
"""

CHECK_PRODUCT_IDS_SQL = f"""WITH {BRONZE_PRODUCTS_CTE}
SELECT prd_id, count(*) AS row_count FROM bronze_products GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_GOLD_KEYS_SQL = gold_ctes() + """
SELECT 'dim_customers' AS dimension, customer_key AS key_value, count(*) AS duplicate_count
FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM dim_products
WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
"""

CHECK_LOOKUP_DUPLICATES_SQL = "WITH " + silver_ctes() + """,
keys AS (
    SELECT 'demographics' AS lookup, upper(rtrim(cid, ' ')) AS key_value FROM silver_demographics
    UNION ALL SELECT 'locations', upper(rtrim(cid, ' ')) FROM silver_locations
    UNION ALL SELECT 'categories', upper(rtrim(id, ' ')) FROM silver_categories
    UNION ALL SELECT 'current_products', upper(rtrim(prd_key, ' ')) FROM silver_products WHERE prd_end_dt IS NULL
)
SELECT lookup, key_value, count(*) AS row_count FROM keys WHERE key_value IS NOT NULL
GROUP BY lookup, key_value HAVING count(*) > 1
"""

CHECK_WHITESPACE_SQL = "WITH " + silver_ctes() + f", {BRONZE_CATEGORIES_CTE}," + """
vals AS (
    SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM silver_customers
    UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM silver_products
    UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM bronze_categories
    UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM bronze_categories
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM bronze_categories
)
SELECT table_name, column_name, value, count(*) AS row_count FROM vals
WHERE value <> trim(value, ' ') GROUP BY table_name, column_name, value
"""

CHECK_PRODUCT_COST_SQL = "WITH " + silver_ctes() + """
SELECT prd_id, prd_key, prd_cost FROM silver_products WHERE prd_cost IS NULL OR prd_cost < 0
"""

CHECK_PRODUCT_DATES_SQL = "WITH " + silver_ctes() + f", {BRONZE_PRODUCTS_CTE}" + """
SELECT 'bronze' AS layer, prd_id, prd_key, prd_start_dt, prd_end_dt FROM bronze_products WHERE prd_end_dt < prd_start_dt
UNION ALL
SELECT 'silver', prd_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_end_dt < prd_start_dt
"""

CHECK_SALES_DATES_SQL = "WITH " + silver_ctes() + """
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

CHECK_RAW_DUE_DATES_SQL = f"WITH {BRONZE_SALES_CTE}" + """
SELECT sls_ord_num, sls_prd_key, nullif(sls_due_dt, 0) AS sls_due_dt FROM bronze_sales
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
"""

CHECK_SALES_AMOUNTS_SQL = "WITH " + silver_ctes() + """
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
"""

CHECK_BIRTH_DATES_SQL = "WITH " + silver_ctes() + """
SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
"""

CHECK_STAR_INTEGRITY_SQL = gold_ctes() + """
SELECT order_number, product_key, customer_key, order_date, sales_amount, quantity, price
FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL
"""

ORPHAN_PRODUCT_CATEGORIES_SQL = "WITH " + silver_ctes() + """
SELECT prd_id, cat_id, prd_key, prd_nm FROM silver_products p
WHERE cat_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM silver_categories k WHERE upper(rtrim(k.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
"""

UNSOLD_PRODUCTS_SQL = "WITH " + silver_ctes() + """
SELECT prd_id, cat_id, prd_key, prd_nm, prd_start_dt, prd_end_dt FROM silver_products
WHERE upper(rtrim(prd_key, ' ')) NOT IN (SELECT upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details)
"""

ORPHAN_SALES_PRODUCTS_SQL = "WITH " + silver_ctes() + """
SELECT * FROM crm_sales_details
WHERE upper(rtrim(sls_prd_key, ' ')) NOT IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products)
"""

ORPHAN_SALES_CUSTOMERS_SQL = "WITH " + silver_ctes() + """
SELECT * FROM crm_sales_details WHERE sls_cust_id NOT IN (SELECT cst_id FROM silver_customers)
"""

ORPHAN_DEMOGRAPHICS_SQL = "WITH " + silver_ctes() + """
SELECT cid, bdate, gen FROM silver_demographics
WHERE upper(rtrim(cid, ' ')) NOT IN (SELECT upper(rtrim(cst_key, ' ')) FROM silver_customers)
"""

ORPHAN_LOCATIONS_SQL = "WITH " + silver_ctes() + """
SELECT cid, cntry FROM silver_locations
WHERE upper(rtrim(cid, ' ')) NOT IN (SELECT upper(rtrim(cst_key, ' ')) FROM silver_customers)
"""

SALES_REPAIR_DIFF_SQL = "WITH " + silver_ctes() + """,
raw AS (SELECT *, row_number() OVER () AS rid FROM crm_sales_details)
SELECT sls_ord_num, sls_prd_key, sls_quantity, old_sales, new_sales, old_price, new_price,
       (new_sales IS DISTINCT FROM old_sales) OR (new_price IS DISTINCT FROM old_price) AS changed
FROM (
    SELECT sls_ord_num, sls_prd_key, sls_quantity, sls_sales AS old_sales,
           CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                     OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                THEN TRY_CAST(CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) AS INTEGER)
                ELSE sls_sales END AS new_sales,
           sls_price AS old_price,
           CASE WHEN sls_price IS NULL OR sls_price < 0
                THEN TRY_CAST(CAST(sls_sales AS BIGINT) // NULLIF(CAST(sls_quantity AS BIGINT), 0) AS INTEGER)
                ELSE sls_price END AS new_price
    FROM raw
) t
"""

DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, count(*) AS copies
FROM crm_sales_details
GROUP BY ALL HAVING count(*) > 1
"""


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS check_name, count(*) AS violations FROM ({sql.strip()}) q"


QUALITY_REPORT_SQL = "SELECT check_name, violations, violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    _count_sql(n, globals()[n.upper() + "_SQL"]) for n in CHECK_NAMES
) + "\n) r"
