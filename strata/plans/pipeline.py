"""Layer loads: bronze from the sources, silver from bronze, gold from silver, then the
quality report, each table stored as a new version and audited (``TableStore``).

``refresh_warehouse`` runs the four steps in order.  A run is identified by its inputs
and parameters; rerun after a stop with ``resume=True``, it keeps every table already
written by that run and loads only the rest, so the final tables are those of an
uninterrupted run.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.profile import column_fill
from strata.plans import DEFAULT_AS_OF, DEFAULT_LOAD_TS, gold, quality, silver
from strata.sources import feeds
from strata.sources.bronze import split_rows
from strata.sources.schemas import BRONZE_DDL, SILVER_DDL, SOURCE_TABLES, schema_of
from strata.sources.storage import TableStore
from strata.sources.tables import read_typed, table_path

GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales")
LAYERS = {"bronze": SOURCE_TABLES, "silver": SOURCE_TABLES, "gold": GOLD_OBJECTS}

# Load time of a feed drop that follows the default load by a day.
DEFAULT_MERGE_TS = datetime(2025, 1, 2)

# Independent tables of one layer are loaded as concurrent Spark jobs.
PARALLEL_LOADS = 6


def _in_parallel(fn, items):
    """Apply ``fn`` to each item in driver threads (each submits its own Spark jobs),
    keeping the input order; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=PARALLEL_LOADS) as pool:
        return list(pool.map(fn, items))


def run_id_for(spark: SparkSession, source_dir: str, as_of: date, load_ts: datetime) -> str:
    """A stable id of one load: same source files and parameters, same id.

    Files count by name, size and time of change, so a replaced extract is another load."""
    paths = [table_path(source_dir, table) for table in SOURCE_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    text = f"{source_dir}|{tuple(state)}|{as_of.isoformat()}|{load_ts.isoformat()}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _reuse(store: TableStore, layer: str, table: str, run_id: str, resume: bool) -> str | None:
    return store.location(layer, table, run_id) if resume else None


def load_bronze(spark: SparkSession, source_dir: str, store: TableStore, run_id: str, resume: bool = False) -> DataFrame:
    """Load the six sources into bronze, keeping out rows that break the declared types
    or the text width; rejected rows go to a reject table with their reason.

    Returns ``(table_name, rows_read, rows_loaded, rows_rejected)``."""
    def load(table: str) -> tuple:
        rejects_path = f"{store.root}/bronze_rejects/{table}/{run_id}"

        def build() -> DataFrame:
            tagged = split_rows(read_typed(spark, source_dir, table))
            row_text = F.to_json(F.struct(*[F.col(c) for c in tagged.columns if c != "_reject"]))
            tagged.where(F.col("_reject").isNotNull()).select(
                F.lit(table).alias("feed"), F.col("_reject").alias("reason"), row_text.alias("row")
            ).write.mode("overwrite").parquet(rejects_path)
            return tagged.where(F.col("_reject").isNull()).drop("_reject", "_misfit")

        if not _reuse(store, "bronze", table, run_id, resume):
            store.write("bronze", table, build, run_id)
        # Both counts come from the written files' footers, not from another scan.
        rejected = spark.read.parquet(rejects_path).count()
        loaded = store.read("bronze", table, run_id).count()
        return (table, loaded + rejected, loaded, rejected)

    out = _in_parallel(load, SOURCE_TABLES)
    return spark.createDataFrame(out, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


def load_feed_files(spark: SparkSession, folder: str, store: TableStore, run_id: str) -> DataFrame:
    """Load the six comma-separated source files of ``folder`` into typed bronze tables.

    Lines with a wrong field count, a value outside its type or an overlong text go to the
    reject table with their reason.  Returns how full each loaded column is, so that shifted
    or missing fields show: ``(table_name, column_name, position, rows_loaded, filled, lowest,
    highest)``."""
    def load(table: str) -> DataFrame:
        fields = feeds.table_fields(table)

        def build() -> DataFrame:
            reason = feeds.reject_reason(fields, field=feeds.file_field, whole=F.col("_whole"))
            lines = feeds.read_feed_files(spark, folder, table).withColumn("reason", reason)
            lines.where(F.col("reason").isNotNull()).select(F.lit(table).alias("feed"), "reason", "line").write.parquet(
                f"{store.root}/bronze_rejects/{table}/{run_id}"
            )
            return lines.where(F.col("reason").isNull()).select(*feeds.typed_columns(fields, feeds.file_field))

        store.write("bronze", table, build, run_id)
        return column_fill(store.read("bronze", table, run_id), table)

    filled = reduce(DataFrame.unionByName, _in_parallel(load, SOURCE_TABLES))
    return filled.withColumnRenamed("row_count", "rows_loaded").drop("data_type")


def create_layers(spark: SparkSession, store: TableStore, run_id: str) -> None:
    """Set up the bronze and silver tables, empty and with their declared types, under their names."""
    tables = [(layer, t, ddl[t]) for layer, ddl in (("bronze", BRONZE_DDL), ("silver", SILVER_DDL)) for t in SOURCE_TABLES]
    _in_parallel(lambda t: store.write(t[0], t[1], spark.createDataFrame([], schema_of(t[2])), run_id), tables)
    for layer, table, _ in tables:
        store.publish(layer, table)


def publish_layers(spark: SparkSession, source_dir: str, store: TableStore, run_id: str) -> DataFrame:
    """Set up all layers, load them, and describe every table as found under its published name.

    Returns ``(layer, table_name, column_name, position, data_type, row_count, filled)``."""
    create_layers(spark, store, f"{run_id}-empty")
    load_bronze(spark, source_dir, store, run_id)
    load_silver(spark, store, run_id)
    load_gold(spark, store, run_id)
    found = [
        column_fill(spark.table(f"{layer}.{name}"), name).select(F.lit(layer).alias("layer"), "*")
        for layer, names in LAYERS.items()
        for name in names
    ]
    return reduce(DataFrame.unionByName, found).drop("lowest", "highest")


def _of_run(store: TableStore, layer: str, table: str, run_id: str) -> DataFrame:
    return store.read(layer, table, run_id if store.location(layer, table, run_id) else None)


def load_silver(
    spark: SparkSession, store: TableStore, run_id: str, as_of: date = DEFAULT_AS_OF,
    load_ts: datetime = DEFAULT_LOAD_TS, resume: bool = False,
) -> DataFrame:
    """Rebuild the six silver tables from the bronze tables of the same run, or from the
    current ones if this run loaded none.

    Returns ``(table_name, rows_in, rows_out)``."""
    bronze = {t: _of_run(store, "bronze", t, run_id) for t in SOURCE_TABLES}
    def load(table: str) -> tuple:
        rows_in = bronze[table].count()
        if _reuse(store, "silver", table, run_id, resume):
            rows_out = store.read("silver", table, run_id).count()
        else:
            build = lambda: silver.build_silver(bronze, as_of, load_ts)[table]
            rows_out = store.write("silver", table, build, run_id).rows
        return (table, rows_in, rows_out)

    out = _in_parallel(load, SOURCE_TABLES)
    return spark.createDataFrame(out, "table_name string, rows_in bigint, rows_out bigint")


def load_gold(spark: SparkSession, store: TableStore, run_id: str, resume: bool = False) -> DataFrame:
    """Store the dimensions, then the fact built from the stored dimensions, and publish
    the tables of all layers under their names, such as ``silver.crm_cust_info`` and
    ``gold.fact_sales``.

    Returns ``(object_name, row_count)``."""
    s = {t: _of_run(store, "silver", t, run_id) for t in SOURCE_TABLES}
    builds = {
        "dim_customers": lambda: gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        "dim_products": lambda: gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
        "fact_sales": lambda: gold.fact_sales(
            s["crm_sales_details"], store.read("gold", "dim_products", run_id), store.read("gold", "dim_customers", run_id)
        ),
    }
    def load(name: str) -> tuple:
        if _reuse(store, "gold", name, run_id, resume):
            return (name, store.read("gold", name, run_id).count())
        return (name, store.write("gold", name, builds[name], run_id).rows)

    # Dimensions first (in parallel), then the fact built from the stored dimensions.
    out = _in_parallel(load, GOLD_OBJECTS[:2]) + [load("fact_sales")]
    for layer, names in LAYERS.items():
        for name in names:
            if store.location(layer, name):
                store.publish(layer, name)
    return spark.createDataFrame(out, "object_name string, row_count bigint")


class StoredLayers:
    """The stored bronze, silver and gold tables of a store, under the names the quality
    suite expects."""

    def __init__(self, store: TableStore, as_of: date, run_id: str):
        self.store = store
        self.as_of = as_of
        self.run_id = run_id

    def loaded(self, table: str) -> DataFrame:
        return _of_run(self.store, "bronze", table, self.run_id)

    @property
    def sales_with_raw_due(self) -> DataFrame:
        """Cleansed sales lines, followed by the due dates of the loaded ones (``_raw_due``)."""
        raw = self.loaded("crm_sales_details").select(F.col("sls_due_dt").alias("_raw_due"), F.lit(False).alias("_cleansed"))
        return self.sales.withColumn("_cleansed", F.lit(True)).unionByName(raw, allowMissingColumns=True)

    def __getattr__(self, name: str) -> DataFrame:
        silver_names = {
            "customers": "crm_cust_info",
            "products": "crm_prd_info",
            "sales": "crm_sales_details",
            "demographics": "erp_cust_az12",
            "locations": "erp_loc_a101",
            "categories": "erp_px_cat_g1v2",
        }
        if name in silver_names:
            return _of_run(self.store, "silver", silver_names[name], self.run_id)
        if name in GOLD_OBJECTS:
            return _of_run(self.store, "gold", name, self.run_id)
        raise AttributeError(name)


def run_quality(spark: SparkSession, store: TableStore, run_id: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Run the check suite on the stored layers and store the report."""
    report = quality.quality_report(StoredLayers(store, as_of, run_id))
    path = f"{store.root}/quality/quality_report/{run_id}"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_warehouse(
    spark: SparkSession, source_dir: str, root: str, as_of: date = DEFAULT_AS_OF,
    load_ts: datetime = DEFAULT_LOAD_TS, resume: bool = True,
) -> DataFrame:
    """Run bronze, silver and gold loads and the quality report in order.

    Returns ``(step, status, tables_written)``; a step runs only after its predecessor
    succeeded.  The report is written last and so marks a finished run: only an unfinished
    one is resumed, and another refresh of the same sources loads everything again.  What
    made a step fail stands in the load audit and in the log."""
    store = TableStore(spark, root)
    source_state, attempt = run_id_for(spark, source_dir, as_of, load_ts), 0
    while store.exists(f"{store.root}/quality/quality_report/{source_state}-{attempt}/_SUCCESS"):
        attempt += 1
    run_id = f"{source_state}-{attempt}"
    steps = [
        ("bronze", len(SOURCE_TABLES), lambda: load_bronze(spark, source_dir, store, run_id, resume)),
        ("silver", len(SOURCE_TABLES), lambda: load_silver(spark, store, run_id, as_of, load_ts, resume)),
        ("gold", len(GOLD_OBJECTS), lambda: load_gold(spark, store, run_id, resume)),
        ("quality", 1, lambda: run_quality(spark, store, run_id, as_of)),
    ]
    out = []
    ok = True
    for step, n_tables, run in steps:
        if ok:
            try:
                run()
                out.append((step, "succeeded", n_tables))
                continue
            except Exception:
                logging.getLogger(__name__).exception("the %s load failed", step)
                ok = False
        out.append((step, "failed", 0))
    return spark.createDataFrame(out, "step string, status string, tables_written int")


def load_audit(store: TableStore) -> DataFrame:
    """The audit rows of every table load, without the run id."""
    return store.audit().select(
        "layer", "table_name", "status", "rows_written", "start_time", "end_time", "seconds", "error_message", "location"
    )


def quarantine_feeds(feed_lines: DataFrame, path: str, max_rejected: int | None = None) -> DataFrame:
    """Write the feed lines that do not fit their layout to ``path`` and return them.

    More than ``max_rejected`` of them fail the load, after they are written for inspection."""
    feeds.validate_feeds(feed_lines).write.parquet(path)
    rejected = feed_lines.sparkSession.read.parquet(path)
    if max_rejected is not None and (found := rejected.count()) > max_rejected:
        raise ValueError(f"{found} feed lines rejected, {max_rejected} allowed; see {path}")
    return rejected


def merge_location_drop(
    spark: SparkSession, store: TableStore, feed_lines: DataFrame, run_id: str, merge_ts: datetime = DEFAULT_MERGE_TS,
    max_rejected: int | None = None,
) -> DataFrame:
    """Merge the accepted rows of a location feed drop into the stored silver locations, as a
    new, audited version; rejected lines go to a quarantine table."""
    rejected = quarantine_feeds(feed_lines, f"{store.root}/quarantine/feed_lines/{run_id}-locations", max_rejected)
    accepted = feeds.ingest_location_feed(feed_lines).join(rejected, ["feed", "line_no"], "left_anti")
    merged = silver.merge_location_drop(store.read("silver", "erp_loc_a101"), accepted, merge_ts)
    store.write("silver", "erp_loc_a101", merged, f"{run_id}-drop")
    return store.read("silver", "erp_loc_a101")


def upsert_customer_drop(
    spark: SparkSession, store: TableStore, feed_lines: DataFrame, run_id: str, load_ts: datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Merge the accepted rows of a customer feed drop into the stored silver customers.

    Rejected lines are written to a quarantine table; the merged table is stored as a
    new, audited version of silver customers, so readers see either the old or the new
    table, never a partial one."""
    rejected = quarantine_feeds(feed_lines, f"{store.root}/quarantine/feed_lines/{run_id}-customers")
    accepted = feeds.ingest_customer_feed(feed_lines).join(rejected, ["feed", "line_no"], "left_anti")
    merged = silver.merge_customer_drop(store.read("silver", "crm_cust_info"), accepted, load_ts)
    store.write("silver", "crm_cust_info", merged, run_id + "-drop")
    return store.read("silver", "crm_cust_info")


def apply_feed_drop(
    spark: SparkSession, store: TableStore, feed_lines: DataFrame, run_id: str, load_ts: datetime = DEFAULT_LOAD_TS,
    merge_ts: datetime = DEFAULT_MERGE_TS,
) -> DataFrame:
    """Carry a customer and location feed drop through the stored silver tables into gold.

    Known customers keep their surrogate keys and new ones are numbered on, so what others have
    stored under a key stays right.  The sales fact is rebuilt with them, which links the sales of
    customers that the drop adds; both gold tables become current at once.  Rejected lines are
    quarantined.  After a stop, apply the drop again under another ``run_id``: the merges change
    nothing that they have done before.

    Returns the new customer dimension with ``is_new`` and ``sales_lines`` of each row.
    """
    old = store.read("gold", "dim_customers")
    customers = upsert_customer_drop(spark, store, feed_lines, run_id, load_ts)
    locations = merge_location_drop(spark, store, feed_lines, run_id, merge_ts)
    rows = gold.customer_rows(customers, store.read("silver", "erp_cust_az12"), locations)
    written = store.write_together(
        "gold",
        {
            "dim_customers": lambda _: gold.keep_customer_keys(rows, old),
            "fact_sales": lambda done: gold.fact_sales(
                store.read("silver", "crm_sales_details"), store.read("gold", "dim_products"), done["dim_customers"]
            ),
        },
        f"{run_id}-drop",
    )
    for layer, table in (("silver", "crm_cust_info"), ("silver", "erp_loc_a101"), *(("gold", name) for name in written)):
        store.publish(layer, table)
    lines = written["fact_sales"].groupBy("customer_key").agg(F.count(F.lit(1)).alias("sales_lines"))
    known = old.select("customer_key", F.lit(False).alias("is_new"))
    described = written["dim_customers"].join(known, "customer_key", "left").join(lines, "customer_key", "left")
    return described.fillna(True, ["is_new"]).fillna(0, ["sales_lines"]).select("customer_key", *gold.DIM_CUSTOMER_COLUMNS, "is_new", "sales_lines")
