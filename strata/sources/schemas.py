"""Declared schemas of the three warehouse layers.

Every column is nullable.  Text columns of the source feeds are limited to
``TEXT_WIDTH`` characters; the bronze load keeps out rows that break it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Widest text value a source feed column may hold, in characters.
TEXT_WIDTH = 50

BRONZE_DDL = {
    "crm_cust_info": "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date",
    "crm_prd_info": "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt date, prd_end_dt date",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
    "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

SILVER_DDL = {
    "crm_cust_info": BRONZE_DDL["crm_cust_info"] + ", dwh_load_date timestamp_ntz",
    "crm_prd_info": "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
    "prd_line string, prd_start_dt date, prd_end_dt date, dwh_load_date timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
    "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
    "dwh_load_date timestamp_ntz",
    "erp_cust_az12": BRONZE_DDL["erp_cust_az12"] + ", dwh_load_date timestamp_ntz",
    "erp_loc_a101": BRONZE_DDL["erp_loc_a101"] + ", dwh_load_date timestamp_ntz",
    "erp_px_cat_g1v2": BRONZE_DDL["erp_px_cat_g1v2"] + ", dwh_load_date timestamp_ntz",
}

GOLD_DDL = {
    "dim_customers": "customer_key bigint, customer_id bigint, customer_number string, firstname string, "
    "lastname string, country string, marital_status string, gender string, birth_date date, "
    "create_date date",
    "dim_products": "product_key bigint, product_id bigint, product_number string, product_name string, "
    "category_id string, category string, subcategory string, maintenance string, cost int, "
    "product_line string, start_date date",
    "fact_sales": "order_number string, product_key bigint, customer_key bigint, order_date date, "
    "shipping_date date, due_date date, sales_amount int, quantity int, price int",
}

SOURCE_TABLES = tuple(BRONZE_DDL)


def schema_of(ddl: str) -> T.StructType:
    """Parse a DDL column list into a ``StructType`` with every field nullable."""
    parsed = T._parse_datatype_string(ddl)
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in parsed.fields])


def bronze_schema(table: str) -> T.StructType:
    return schema_of(BRONZE_DDL[table])


