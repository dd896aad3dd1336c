"""Silver builds: one cleansed table per source extract.

Each build is one logical plan.  Only customers (latest record per id) and products
(validity ranges per key) shuffle; the other four are scans with a projection.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    COUNTRY_SYNONYMS,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    decode,
    match_key,
    not_after,
    parse_yyyymmdd,
    repaired_amount,
    repaired_price,
    standardize,
    strip_spaces,
)
from strata.operators.cleanse import category_of_key, number_of_key, stamp_load_time
from strata.operators.windows import asc_nulls_last, close_validity, latest_per_key
from strata.plans import DEFAULT_AS_OF, DEFAULT_LOAD_TS

SILVER_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def silver_customers(crm_cust_info: DataFrame, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """One latest record per customer id, names trimmed, codes decoded.

    Rows without an id are dropped.  The latest record has the newest create date (NULL
    dates last); ties go to the smallest remaining columns in schema order, NULL last,
    so exact repeats count once and the choice never depends on arrival order.
    """
    ranked = latest_per_key(
        crm_cust_info.where(F.col("cst_id").isNotNull()),
        ["cst_id"],
        [F.col("cst_create_date").desc_nulls_last()]
        + asc_nulls_last(["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]),
    )
    out = ranked.select(
        "cst_id",
        "cst_key",
        strip_spaces("cst_firstname").alias("cst_firstname"),
        strip_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
    )
    return stamp_load_time(out, load_ts)


def silver_products(crm_prd_info: DataFrame, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Product versions with split keys, filled cost, decoded line and rebuilt ranges.

    Versions are grouped by the whole raw key, before it is split, and each ends the day
    before the next one starts.  Every input row is kept.
    """
    ranged = close_validity(crm_prd_info, "prd_key", "prd_start_dt", "prd_id", "_end")
    out = ranged.select(
        "prd_id",
        category_of_key("prd_key").alias("cat_id"),
        number_of_key("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        "prd_start_dt",
        F.col("_end").alias("prd_end_dt"),
    )
    return stamp_load_time(out, load_ts)


def clean_sales_columns(crm_sales_details: DataFrame, *more: Column) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price, without a timestamp.

    ``more`` columns are worked out from the raw line."""
    return crm_sales_details.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_yyyymmdd("sls_order_dt").alias("sls_order_dt"),
        parse_yyyymmdd("sls_ship_dt").alias("sls_ship_dt"),
        parse_yyyymmdd("sls_due_dt").alias("sls_due_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        *more,
    )


def silver_sales(crm_sales_details: DataFrame, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Sales lines with real dates and repaired amounts; no row is dropped."""
    return stamp_load_time(clean_sales_columns(crm_sales_details), load_ts)


def silver_demographics(
    erp_cust_az12: DataFrame, as_of: date = DEFAULT_AS_OF, load_ts: datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """ERP demographics: ``NAS`` prefix removed once, future birth dates NULL, gender
    standardised."""
    cid = F.col("cid")
    out = erp_cust_az12.select(
        F.when(cid.rlike("^[Nn][Aa][Ss]"), F.substr(cid, F.lit(4))).otherwise(cid).alias("cid"),
        not_after("bdate", as_of).alias("bdate"),
        decode("gen", ERP_GENDER_CODES).alias("gen"),
    )
    return stamp_load_time(out, load_ts)


def silver_locations(erp_loc_a101: DataFrame, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """ERP locations: dashes removed from ids, country spellings standardised."""
    out = erp_loc_a101.select(
        F.replace(F.col("cid"), F.lit("-"), F.lit("")).alias("cid"),
        standardize("cntry", COUNTRY_SYNONYMS).alias("cntry"),
    )
    return stamp_load_time(out, load_ts)


def silver_categories(erp_px_cat_g1v2: DataFrame, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Product categories copied unchanged."""
    return stamp_load_time(erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance"), load_ts)


def build_silver(bronze: dict[str, DataFrame], as_of: date = DEFAULT_AS_OF, load_ts: datetime = DEFAULT_LOAD_TS) -> dict[str, DataFrame]:
    """All six silver tables from the bronze tables, keyed by source table name."""
    return {
        "crm_cust_info": silver_customers(bronze["crm_cust_info"], load_ts),
        "crm_prd_info": silver_products(bronze["crm_prd_info"], load_ts),
        "crm_sales_details": silver_sales(bronze["crm_sales_details"], load_ts),
        "erp_cust_az12": silver_demographics(bronze["erp_cust_az12"], as_of, load_ts),
        "erp_loc_a101": silver_locations(bronze["erp_loc_a101"], load_ts),
        "erp_px_cat_g1v2": silver_categories(bronze["erp_px_cat_g1v2"], load_ts),
    }


# Independent statements of the silver rules in DuckDB SQL over the raw source tables,
# used to test the builds above.  The load time is fixed at 2025-01-01 00:00:00 and the
# as-of date at 2025-01-01.

SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_load_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST,
                 cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
) t
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
           PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST
       ) - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_load_date
FROM crm_prd_info
"""

SILVER_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
            THEN TRY_CAST(CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) AS INTEGER)
            ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price < 0
            THEN TRY_CAST(CAST(sls_sales AS BIGINT) // NULLIF(CAST(sls_quantity AS BIGINT), 0) AS INTEGER)
            ELSE sls_price END AS sls_price,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_load_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN regexp_matches(cid, '^[Nn][Aa][Ss]') THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_load_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE cntry END AS cntry,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_load_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_load_date
FROM erp_px_cat_g1v2
"""


def silver_ctes() -> str:
    """The six silver statements as a ``WITH`` list, for statements built on silver."""
    return (
        f"silver_customers AS ({SILVER_CUSTOMERS_SQL}),\n"
        f"silver_products AS ({SILVER_PRODUCTS_SQL}),\n"
        f"silver_sales AS ({SILVER_SALES_SQL}),\n"
        f"silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),\n"
        f"silver_locations AS ({SILVER_LOCATIONS_SQL}),\n"
        f"silver_categories AS ({SILVER_CATEGORIES_SQL})"
    )


def merge_location_drop(existing: DataFrame, drop_rows: DataFrame, merge_ts: datetime) -> DataFrame:
    """Merge a parsed location feed drop into silver locations.

    ``drop_rows`` are parsed, accepted feed rows (with ``feed`` and ``line_no``).  The last
    line of an id, by feed and line number, is cleansed like ``silver_locations`` and takes
    the place of all existing rows with that id; all other rows stay as they are.
    """
    key = match_key(F.replace(F.col("cid"), F.lit("-"), F.lit("")))
    newest = latest_per_key(
        drop_rows.where(F.col("cid").isNotNull()).withColumn("_key", key), ["_key"], [F.col("feed").desc(), F.col("line_no").desc()]
    )
    kept = existing.join(newest.select("_key"), match_key("cid") == F.col("_key"), "left_anti")
    return kept.unionByName(silver_locations(newest, merge_ts))


def merge_customer_drop(existing: DataFrame, drop_rows: DataFrame, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Merge a parsed customer feed drop into silver customers.

    ``drop_rows`` are parsed, accepted feed rows (with ``feed`` and ``line_no``).  Per
    customer id the drop keeps its latest create date (NULL last), ties to the highest
    line number; it is cleansed like ``silver_customers``.  A drop row replaces the
    existing row when its date is equal or later, or the existing date is NULL; ids only
    on one side stay.  Both sides hold one row per id, so the merge is one outer join.
    """
    latest = latest_per_key(
        drop_rows.where(F.col("cst_id").isNotNull()),
        ["cst_id"],
        [F.col("cst_create_date").desc_nulls_last(), F.col("line_no").desc_nulls_last(), F.col("feed").desc_nulls_last()],
    )
    cleansed = stamp_load_time(
        latest.select(
            "cst_id",
            "cst_key",
            strip_spaces("cst_firstname").alias("cst_firstname"),
            strip_spaces("cst_lastname").alias("cst_lastname"),
            decode("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
            decode("cst_gndr", CRM_GENDER_CODES).alias("cst_gndr"),
            "cst_create_date",
        ),
        load_ts,
    )
    cols = [c for c in existing.columns if c != "cst_id"]
    old = existing.select("cst_id", *[F.col(c).alias("old_" + c) for c in cols])
    new = cleansed.select("cst_id", *[F.col(c).alias("new_" + c) for c in cols])
    both = old.join(new, "cst_id", "full_outer")
    take_new = F.col("new_dwh_load_date").isNotNull() & (
        F.col("old_dwh_load_date").isNull()
        | F.col("old_cst_create_date").isNull()
        | F.coalesce(F.col("new_cst_create_date") >= F.col("old_cst_create_date"), F.lit(False))
    )
    return both.select(
        "cst_id", *[F.when(take_new, F.col("new_" + c)).otherwise(F.col("old_" + c)).alias(c) for c in cols]
    )
