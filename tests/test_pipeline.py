"""Layer loads: audit, repeatable loads, resume after a stop, failed loads keep data."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from strata.plans import  pipeline
from strata.sources.schemas import SOURCE_TABLES


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_refresh_loads_a_replaced_extract(spark, sf_small):
    source, root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="wh-")
    for table in SOURCE_TABLES:
        rows = spark.read.parquet(f"{sf_small}/{table}.parquet")
        (rows.limit(50) if table == "crm_sales_details" else rows).write.parquet(f"{source}/{table}.parquet")
    pipeline.refresh_warehouse(spark, source, root)
    assert spark.table("silver.crm_sales_details").count() == 50
    spark.read.parquet(f"{sf_small}/crm_sales_details.parquet").limit(80).write.mode("overwrite").parquet(
        f"{source}/crm_sales_details.parquet"
    )
    pipeline.refresh_warehouse(spark, source, root)
    assert spark.table("bronze.crm_sales_details").count() == spark.table("silver.crm_sales_details").count() == 80
