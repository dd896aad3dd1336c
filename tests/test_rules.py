"""Hand-worked cases of the cleansing rules, on rows built here."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from strata.functions import (
    COUNTRY_SYNONYMS,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    decode,
    parse_iso_date,
    parse_yyyymmdd,
    repaired_amount,
    repaired_price,
    standardize,
)
from strata.operators.joins import missing_keys
from strata.plans import silver

# (amount, quantity, price) -> (repaired amount, repaired price)
REPAIRS = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((0, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((20, 2, None), (20, 10)),
    ((20, 2, -10), (20, 10)),
    ((21, 2, None), (21, 10)),
    ((30, 2, -10), (20, 15)),
    ((-20, 2, -10), (20, -10)),
    ((-21, 2, None), (None, -10)),
    ((None, 2, -10), (20, None)),
    ((20, 2, 0), (0, 0)),
    ((20, 0, None), (20, None)),
    ((20, None, 10), (20, 10)),
    ((None, 2, None), (None, None)),
    ((-7, 2, None), (None, -3)),
]


def test_amount_and_price_repair(spark):
    rows = [(i, *inp) for i, (inp, _) in enumerate(REPAIRS)]
    df = spark.createDataFrame(rows, "i int, a int, q int, p int")
    out = df.select("i", repaired_amount("a", "q", "p").alias("s"), repaired_price("a", "q", "p").alias("pr"))
    got = {r["i"]: (r["s"], r["pr"]) for r in out.collect()}
    assert got == {i: exp for i, (_, exp) in enumerate(REPAIRS)}


def test_integer_dates(spark):
    cases = {20240229: date(2024, 2, 29), 20600101: date(2060, 1, 1), 0: None, -1: None, 32154: None,
             20240230: None, 202401051: None, 20230230: None, 20231301: None, 19000101: date(1900, 1, 1)}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "d int")
    got = {r["d"]: r["v"] for r in df.select("d", parse_yyyymmdd("d").alias("v")).collect()}
    assert got == {**cases, None: None}


def test_iso_dates_are_strict(spark):
    cases = {"2024-01-05": date(2024, 1, 5), "2024-1-5": None, "13/10/2024": None, "2024-02-30": None,
             " 2024-01-05": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_iso_date("s").alias("v")).collect()}
    assert got == cases


def _mapped(spark, values, expr_fn):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r["m"] for r in df.select(expr_fn(F.col("c")).alias("m")).collect()]


def test_code_decoding(spark):
    assert _mapped(spark, [" s", "M", "Single", None], lambda c: decode(c, MARITAL_STATUS_CODES)) == [
        "Single", "Married", "n/a", "n/a"]
    assert _mapped(spark, ["f ", "M", "Female", " ", None], lambda c: decode(c, CRM_GENDER_CODES)) == [
        "Female", "Male", "n/a", "n/a", "n/a"]
    assert _mapped(spark, ["F", "Female", "male ", "U", " ", None], lambda c: decode(c, ERP_GENDER_CODES)) == [
        "Female", "Female", "Male", "n/a", "n/a", "n/a"]
    assert _mapped(spark, ["M ", "r", "T ", "S", "X", None], lambda c: decode(c, PRODUCT_LINE_CODES)) == [
        "Mountain", "Road", "Touring", "Other Sales", "n/a", "n/a"]


def test_country_standardisation_keeps_other_values_verbatim(spark):
    values = ["usa", " US", "DE", "germany ", "", "  ", None, " France", "Österreich"]
    assert _mapped(spark, values, lambda c: standardize(c, COUNTRY_SYNONYMS)) == [
        "United States", "United States", "Germany", "Germany", "n/a", "n/a", "n/a", " France", "Österreich"]


def test_product_key_split_and_versions(spark):
    rows = [
        (1, "AB-CD-PN-7", "x", 5, "M", date(2019, 7, 1), None),
        (2, "AB-CD-PN-7", "x", None, "M", date(2020, 3, 1), date(2000, 1, 1)),
        (3, "AB-CD-PN-7", "x", -1, "M", date(2021, 7, 1), date(2022, 1, 1)),
        (4, "AB", "y", 1, "r", None, None),
        (5, None, "z", 1, None, date(2020, 1, 1), None),
        (6, "EF-GH-Q", "w", 1, "T ", date(2020, 1, 1), None),
        (6, "EF-GH-Q", "w", 1, "T ", date(2020, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                                     "prd_start_dt date, prd_end_dt date")
    out = sorted(silver.silver_products(df).collect(), key=lambda r: (r["prd_id"], r["prd_end_dt"] or date.max))
    by_id = [(r["prd_id"], r["cat_id"], r["prd_key"], r["prd_cost"], r["prd_line"], r["prd_end_dt"]) for r in out]
    assert by_id == [
        (1, "AB_CD", "PN-7", 5, "Mountain", date(2020, 2, 29)),
        (2, "AB_CD", "PN-7", 0, "Mountain", date(2021, 6, 30)),
        (3, "AB_CD", "PN-7", -1, "Mountain", None),
        (4, "AB", "", 1, "Road", None),
        (5, None, None, 1, "n/a", None),
        (6, "EF_GH", "Q", 1, "Touring", date(2019, 12, 31)),
        (6, "EF_GH", "Q", 1, "Touring", None),
    ]


def test_latest_customer_record(spark):
    rows = [
        (1, "CU1", " Ann ", "Lee ", "s", "f", date(2020, 1, 1)),
        (1, "CU1", "Ann", "Lee", "M", "M", date(2021, 1, 1)),
        (1, "CU1", None, None, None, None, None),
        (None, "CU9", None, None, None, None, None),
        (2, "CU2", " Bo", None, "Single", "Female", date(2020, 5, 5)),
        (2, "CU2", " Bo", None, "Single", "Female", date(2020, 5, 5)),
    ]
    df = spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                                     "cst_marital_status string, cst_gndr string, cst_create_date date")
    out = {r["cst_id"]: r for r in silver.silver_customers(df).collect()}
    assert set(out) == {1, 2}
    assert out[1]["cst_create_date"] == date(2021, 1, 1) and out[1]["cst_marital_status"] == "Married"
    assert out[2]["cst_firstname"] == "Bo" and out[2]["cst_gndr"] == "n/a"


def test_erp_cleansing(spark):
    demo = spark.createDataFrame(
        [("NASCU1", date(2025, 1, 1), "F"), ("nasCU1", date(2025, 1, 2), "male "), ("CU1", date(1916, 2, 10), "U"),
         ("NASNAS1", None, None)],
        "cid string, bdate date, gen string",
    )
    got = [(r["cid"], r["bdate"], r["gen"]) for r in silver.silver_demographics(demo).collect()]
    assert got == [("CU1", date(2025, 1, 1), "Female"), ("CU1", None, "Male"), ("CU1", date(1916, 2, 10), "n/a"),
                   ("NAS1", None, "n/a")]
    loc = spark.createDataFrame([("CU-00-1", "usa")], "cid string, cntry string")
    assert [tuple(r)[:2] for r in silver.silver_locations(loc).collect()] == [("CU001", "United States")]


def test_not_in_rules(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")

    def run(parent_rows):
        parent = spark.createDataFrame([(v,) for v in parent_rows], "k int")
        return sorted((r["k"] for r in missing_keys(child, "k", parent, "k").collect()), key=lambda v: (v is None, v))

    assert run([1]) == [2]
    assert run([1, None]) == []
    assert run([]) == [1, 2, None]
