"""Streaming sales jobs.

The sales feed is read as a file stream: every Parquet file that lands in the feed
folder is picked up once, in arrival order, and progress is saved in a checkpoint
folder, so a restarted query resumes where it stopped.  Sinks are exactly-once: the
Parquet file sink commits each micro-batch in its own log, and ``foreachBatch`` output
is written to a folder named after the batch id, so a replayed batch overwrites itself.
No watermark is set: late rows (older dates arriving after newer ones) are never
dropped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleanse import stamp_load_time
from strata.plans import DEFAULT_LOAD_TS
from strata.plans.silver import clean_sales_columns
from strata.sources.schemas import bronze_schema

SALES_TABLE = "crm_sales_details"


def sales_stream(spark: SparkSession, feed_dir: str, name_glob: str = f"{SALES_TABLE}*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw sales lines of ``feed_dir`` as a stream with the declared bronze schema.

    ``name_glob`` names single files or folders of part files, as Spark writes them."""
    reader = spark.readStream.schema(bronze_schema(SALES_TABLE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{feed_dir.rstrip('/')}/{name_glob}")


def _run(writer, checkpoint: str, trigger_once: bool = True):
    query = writer.option("checkpointLocation", checkpoint)
    if trigger_once:
        query = query.trigger(availableNow=True)
    handle = query.start()
    if trigger_once:
        handle.awaitTermination()
    return handle


def stream_silver_sales(stream: DataFrame, sink_dir: str, checkpoint: str, load_ts: datetime = DEFAULT_LOAD_TS,
                        trigger_once: bool = True):
    """Cleanse each arriving sales line as ``silver_sales`` does and append it to a
    Parquet sink."""
    cleansed = stamp_load_time(clean_sales_columns(stream), load_ts)
    return _run(cleansed.writeStream.format("parquet").option("path", sink_dir).outputMode("append"), checkpoint,
                trigger_once)


def stream_daily_revenue(stream: DataFrame, sink_dir: str, checkpoint: str, trigger_once: bool = True):
    """Running lines, quantity and revenue per cleansed order date.

    Totals live in Spark's checkpointed state store; each micro-batch writes the dates
    it changed to ``<sink_dir>/batch_id=<id>``.  ``daily_revenue_table`` reads the
    latest total per date."""
    daily = (
        clean_sales_columns(stream)
        .where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("sls_quantity").cast("long")).alias("quantity"),
            F.sum(F.col("sls_sales").cast("long")).alias("revenue"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    return _run(daily.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, trigger_once)


def daily_revenue_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest running totals per order date from ``stream_daily_revenue`` output."""
    updates = spark.read.parquet(sink_dir)
    latest = updates.groupBy("order_date").agg(
        F.max_by(F.struct("lines", "quantity", "revenue"), F.col("batch_id")).alias("t")
    )
    return latest.select("order_date", "t.lines", "t.quantity", "t.revenue")


def stream_unknown_customer_alerts(stream: DataFrame, customers: DataFrame, sink_dir: str, checkpoint: str,
                                   trigger_once: bool = True):
    """Append every arriving sales line whose customer id is not a known customer.

    A stream-static anti join against the cleansed customers; a NULL id is an alert only
    when there are no customers at all (checked once when the query starts)."""
    known = customers.select(F.col("cst_id").alias("_known_id")).where(F.col("_known_id").isNotNull()).distinct()
    no_customers = customers.isEmpty()
    alerts = stream.join(known, F.col("sls_cust_id") == F.col("_known_id"), "left_anti")
    if not no_customers:
        alerts = alerts.where(F.col("sls_cust_id").isNotNull())
    return _run(alerts.writeStream.format("parquet").option("path", sink_dir).outputMode("append"), checkpoint,
                trigger_once)
