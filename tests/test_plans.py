"""Physical plans: no Python in the data path, scans pruned, no single-task row stages."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from strata import jobs
from strata.operators.sketches import approx_distinct_per_group
from strata.plans import models, sales_reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_sales_is_one_pruned_scan_without_shuffle(spark, sf_small):
    plan = _plan(jobs.silver_sales(spark, sf_small))
    assert "Exchange" not in plan and "Python" not in plan


def test_projection_prunes_columns(spark, sf_small):
    df = jobs.silver_sales(spark, sf_small).select("sls_ord_num")
    plan = _plan(df)
    assert "ReadSchema: struct<sls_ord_num:string>" in plan


def test_fact_and_reports_use_no_python_and_no_single_partition_over_lines(spark, sf_small):
    for name in ["fact_sales", "report_customers", "order_summary", "sales_at_version"]:
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan, name


def test_cube_finds_subtotals_of_ids_without_a_group_for_each_id_and_row(spark):
    fact = spark.createDataFrame(
        [("A", 1, 1, date(2024, 1, 1), 2, 10), ("A", 1, 2, date(2024, 1, 1), 1, 5), ("B", 1, None, None, None, None), (None, 2, 1, date(2023, 1, 1), 1, 5)],
        "order_number string, customer_key long, product_key long, order_date date, quantity int, sales_amount int",
    )
    customers = spark.createDataFrame([(1, 11, "Spain", "n/a", "Single"), (2, 12, None, "n/a", "Single")], "customer_key long, customer_id long, country string, gender string, marital_status string")
    products = spark.createDataFrame([(1, "Bikes"), (2, None)], "product_key long, category string")
    cube = sales_reviews.sales_cube(fact, customers, products)
    assert not re.search(r"keys=\[[^\]]*(order_number|customer_id)#[^\]]*level#", _plan(cube))
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in cube.where("level IN ('', 'category', 'year,country')").collect()}
    nothing = (None,) * 5
    assert rows == {
        ("", *nothing): (4, 2, 2, 4, 20),
        ("category", *nothing[1:], "Bikes"): (2, 1, 2, 3, 15),
        ("category", *nothing): (2, 2, 1, 1, 5),
        ("year,country", 2024, "Spain", *nothing[2:]): (2, 1, 1, 3, 15),
        ("year,country", None, "Spain", *nothing[2:]): (1, 1, 1, None, None),
        ("year,country", 2023, None, *nothing[2:]): (1, 0, 1, 1, 5),
    }


def test_product_report_keeps_lines_once_for_its_distinct_counts(spark, sf_small):
    assert "Expand" not in _plan(jobs.report_products(spark, sf_small))


def test_customer_report_keeps_lines_once_for_its_distinct_counts(spark, sf_small):
    assert "Expand" not in _plan(jobs.report_customers(spark, sf_small))


def test_repeat_purchase_model_fits_on_stored_rows(spark, sf_small, monkeypatch):
    plans, fit = [], models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, rows: plans.append(_plan(rows)) or fit(self, rows))
    jobs.repeat_purchase_model(spark, sf_small)
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def test_distinct_estimates_hold_no_full_sketch_for_small_groups(spark):
    rows = spark.range(3000).selectExpr("id % 1000 AS product", "id AS customer")
    estimates = approx_distinct_per_group(rows, F.col("product"), F.col("customer"))
    # Sketches of a fixed size stand in the rows of a plain hash aggregate.
    assert "ObjectHashAggregate" in _plan(estimates)
    assert {tuple(r)[1:] for r in estimates.collect()} == {(3, 3)}


def test_order_summary_keeps_lines_once_for_its_distinct_counts(spark, sf_small):
    assert "Expand" not in _plan(jobs.order_summary(spark, sf_small))


def test_reconciliation_groups_only_lines_that_may_be_repeated(spark, sf_small):
    assert "LeftSemi" in _plan(jobs.sales_reconciliation(spark, sf_small))


def test_recommendations_are_ranked_where_they_are_made(spark, sf_small):
    plan = _plan(jobs.recommend_products(spark, sf_small))
    assert "Exchange hashpartitioning" not in plan[: plan.index("Generate explode")]
