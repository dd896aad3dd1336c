"""Streaming jobs: a restart resumes without losing or repeating rows."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from collections import Counter

from strata import jobs
from strata.plans import silver
from strata.streaming import sales_stream


def _land(df, feed: str, name: str) -> None:
    """Write ``df`` as one Parquet file named ``name`` in the feed folder."""
    staging = tempfile.mkdtemp(prefix="staging-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    part = glob.glob(f"{staging}/out/part-*.parquet")[0]
    os.makedirs(feed, exist_ok=True)
    shutil.copy(part, f"{feed}/{name}")


def test_stream_restart_delivers_each_row_once(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/crm_sales_details.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    base = tempfile.mkdtemp(prefix="stream-")
    feed = f"{base}/feed"
    _land(first, feed, "crm_sales_details_part1.parquet")
    sales_stream.stream_silver_sales(sales_stream.sales_stream(spark, feed), f"{base}/sink", f"{base}/ckpt")
    sales_stream.stream_daily_revenue(sales_stream.sales_stream(spark, feed), f"{base}/daily", f"{base}/ckpt2")
    # Restart after more data arrived.
    _land(second, feed, "crm_sales_details_part2.parquet")
    sales_stream.stream_silver_sales(sales_stream.sales_stream(spark, feed), f"{base}/sink", f"{base}/ckpt")
    sales_stream.stream_daily_revenue(sales_stream.sales_stream(spark, feed), f"{base}/daily", f"{base}/ckpt2")
    # A restart with nothing new adds nothing.
    sales_stream.stream_silver_sales(sales_stream.sales_stream(spark, feed), f"{base}/sink", f"{base}/ckpt")
    got = Counter(map(tuple, spark.read.parquet(f"{base}/sink").collect()))
    want = Counter(map(tuple, silver.silver_sales(raw).collect()))
    assert got == want
    daily = {r["order_date"]: (r["lines"], r["quantity"], r["revenue"]) for r in
             sales_stream.daily_revenue_table(spark, f"{base}/daily").collect()}
    batch = silver.silver_sales(raw).where("sls_order_dt IS NOT NULL").groupBy("sls_order_dt").agg(
        {"*": "count", "sls_quantity": "sum", "sls_sales": "sum"}).collect()
    assert daily == {r[0]: (r["count(1)"], r["sum(sls_quantity)"], r["sum(sls_sales)"]) for r in batch}


def test_alerts_equal_batch_orphans(spark, sf_small):
    got = Counter(map(tuple, jobs.stream_unknown_customer_alerts(spark, sf_small).collect()))
    want = Counter(map(tuple, jobs.orphan_sales_customers(spark, sf_small).collect()))
    assert got == want and sum(got.values()) > 0


def test_stream_reads_an_extract_of_several_files(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/crm_sales_details.parquet")
    base = tempfile.mkdtemp(prefix="stream-")
    raw.repartition(3).write.parquet(f"{base}/crm_sales_details.parquet")
    got = jobs.stream_silver_sales(spark, base)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, silver.silver_sales(raw).collect()))
