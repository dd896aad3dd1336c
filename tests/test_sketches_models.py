"""Approximate aggregates within their stated error, and model sanity."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata import jobs
from strata.functions import match_key
from strata.plans import models


def test_distinct_customer_estimates(spark, sf_medium):
    est = jobs.approx_customers_per_product(spark, sf_medium)
    sales = jobs.silver_sales(spark, sf_medium).where(F.col("sls_prd_key").isNotNull())
    exact = sales.groupBy(match_key("sls_prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("sls_cust_id").alias("ex"))
    rows = est.join(exact, "product_number", "full_outer").collect()
    errs = [abs(r["approx_customers"] - r["ex"]) / max(r["ex"], 1) for r in rows]
    assert all(r["lines"] == r["n"] for r in rows)
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)


def test_quantile_rank_error(spark, sf_medium):
    q = {r["year"]: r for r in jobs.approx_order_value_quantiles(spark, sf_medium).collect()}
    orders = jobs.order_summary(spark, sf_medium).where("order_date IS NOT NULL AND amount IS NOT NULL")
    values = {}
    for r in orders.select(F.year("order_date").alias("y"), "amount").collect():
        values.setdefault(r["y"], []).append(r["amount"])
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[year]["orders"] == n
        for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            v = q[year][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, sf_medium):
    got = {r["product_number"]: r["approx_lines"] for r in jobs.approx_top_products(spark, sf_medium).collect()}
    sales = jobs.silver_sales(spark, sf_medium)
    n = sales.count()
    exact = {r["p"]: r["c"] for r in sales.where(F.col("sls_prd_key").isNotNull()).groupBy(
        match_key("sls_prd_key").alias("p")).agg(F.count(F.lit(1)).alias("c")).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())


def test_repeat_purchase_model_beats_chance(spark, sf_medium):
    scored = jobs.repeat_purchase_model(spark, sf_medium)
    rows = scored.select("repeat_probability", "holdout_auc").collect()
    assert rows and all(0.0 <= r["repeat_probability"] <= 1.0 for r in rows)
    assert rows[0]["holdout_auc"] > 0.55


def test_segments_and_forecast_shapes(spark, sf_small):
    seg = jobs.customer_segments(spark, sf_small)
    assert seg.select("cst_id").distinct().count() == seg.count() > 0
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= {
        "champions", "loyal", "new", "at_risk", "lost", "regular"}
    fc = jobs.monthly_demand_forecast(spark, sf_small)
    per_cat = fc.groupBy("category").count().collect()
    assert per_cat and all(r["count"] == 6 for r in per_cat)
    assert fc.where("units_forecast < 0 OR revenue_forecast < 0").count() == 0


def test_forecast_counts_months_without_sales_as_zero(spark):
    # A product that sells ten units each December, and nothing else; made up for the test.
    sales = spark.createDataFrame(
        [("P1", f"{year}-12-05", 10, 100) for year in range(2019, 2025)], "sls_prd_key string, day string, sls_quantity int, sls_sales int"
    ).withColumn("sls_order_dt", F.to_date("day"))
    products = spark.createDataFrame([("P1", "Lights")], "product_number string, category string")
    forecast = models.monthly_demand_forecast(sales, products, horizon=12).orderBy("month").collect()
    assert [round(r["units_forecast"], 6) for r in forecast[:11]] == [0] * 11 and 5 < forecast[11]["units_forecast"] < 20
