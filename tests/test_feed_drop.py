"""A feed drop carried into gold; all customers, feeds and sales built here are made up."""

from __future__ import annotations

from datetime import date

import pytest

from strata import jobs
from strata.plans import gold

DIMENSION = "customer_id long, customer_number string, firstname string, lastname string, country string, marital_status string, gender string, birth_date date, create_date date"


def _row(customer_id, country=None, firstname="Ana"):
    return (customer_id, f"CU{customer_id}", firstname, "Li", country, "n/a", "n/a", None, date(2020, 1, 1))


def test_known_customers_keep_their_keys(spark):
    # Customer 2 loses one of two rows, 3 gains one, 4 goes, 1 and 9 are new, 5 is there twice alike.
    old = [(1, *_row(2, "France")), (2, *_row(2, "Germany")), (3, *_row(3, "France")), (4, *_row(5)), (5, *_row(5)), (6, *_row(4))]
    new = [_row(9), _row(3, "Austria"), _row(5), _row(2, "Italy"), _row(3, None), _row(1), _row(5)]
    rows = gold.keep_customer_keys(spark.createDataFrame(new, DIMENSION), spark.createDataFrame(old, "customer_key long, " + DIMENSION))
    found = sorted((r["customer_key"], r["customer_id"], r["country"]) for r in rows.collect())
    assert found == [(1, 2, "Italy"), (3, 3, "Austria"), (4, 5, None), (5, 5, None), (7, 1, None), (8, 3, None), (9, 9, None)]
    none = spark.createDataFrame([], "customer_key long, " + DIMENSION)
    first = gold.keep_customer_keys(spark.createDataFrame([_row(2), _row(1)], DIMENSION), none).collect()
    assert {(r["customer_key"], r["customer_id"]) for r in first} == {(1, 1), (2, 2)}


def _stored(spark, source, store):
    w = jobs.Warehouse(spark, source)
    for table, rows in {"crm_cust_info": w.customers, "erp_cust_az12": w.demographics, "erp_loc_a101": w.locations, "crm_sales_details": w.sales}.items():
        store.write("silver", table, rows, "r")
    for table, rows in {"dim_customers": w.dim_customers, "dim_products": w.dim_products, "fact_sales": w.fact_sales}.items():
        store.write("gold", table, rows, "r")
