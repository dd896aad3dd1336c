"""Feed parsing and quarantine on lines built here (names and ids are made up for the test)."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.plans import pipeline

LINES = [
    ("crm/cust_info_000.csv", 1, "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r"),
    ("crm/cust_info_000.csv", 2, "1,CU1, Ann ,Lee,S,F,2024-01-05\r"),
    ("crm/cust_info_000.csv", 3, "\r"),
    ("crm/cust_info_000.csv", 4, "x2,CU2,Bo,Ng,M,M,2024-01-05\r"),
    ("crm/cust_info_000.csv", 5, "3,CU3,Cy,Oz,M,M,05/01/2024\r"),
    ("crm/cust_info_000.csv", 6, "4,CU4,Di,Po,M,M\r"),
    ("crm/cust_info_000.csv", 7, "5,CU5," + "Z" * 51 + ",Qu,S,F,2024-02-29"),
    ("crm/cust_info_000.csv", 8, "+6,CU6,,Ro,S,F,2023-02-29\r"),
    ("crm/cust_info_000.csv", 9, "7,CU7,Ed,Su,S,F,2024-03-01,extra\r"),
    ("erp/loc_a101_000.csv", 1, "cid,cntry\r"),
    ("erp/loc_a101_000.csv", 2, "CU-1,USA\r"),
    ("erp/loc_a101_000.csv", 3, "CU-2\r"),
    ("erp/loc_a101_000.csv", 4, "CU-3,,x\r"),
    ("erp/loc_a101_000.csv", 5, ",germany \r"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "feed string, line_no bigint, line string")


def test_quarantine_keeps_rejects_and_enforces_the_limit(spark, tmp_path):
    assert pipeline.quarantine_feeds(_lines(spark), f"{tmp_path}/allowed", max_rejected=8).count() == 8
    with pytest.raises(ValueError, match="8 feed lines rejected"):
        pipeline.quarantine_feeds(_lines(spark), f"{tmp_path}/refused", max_rejected=7)
    assert spark.read.parquet(f"{tmp_path}/refused").count() == 8


# Contents of source files, made up for the test; what is not given here has a header only.
FILES = {
    "crm_prd_info": [
        "a,b,c,d,e,f,g\r\n7,AC-BR-X1, Rack,12,R ,2020-01-01,\r\n8,AC-BR-X2,\"Bell,99999999999,M,2020-01-01,\r\n",
        "a,b,c,d,e,f,g\r\n\r\n9,AC-BR-X3,Ägir,-3,,2020-02-30,\r\n7,AC-BR-X1, Rack,12,R ,2020-01-01,\r\n10,AC-BR-X4,Lamp\r\n",
    ],
    "erp_loc_a101": ["cid,cntry\r\nCU-1,\r\n,\r\nCU-2," + "x" * 51 + "\r\nCU-3,a,b\r\n  \r\n"],
}
