"""Every warehouse query as a function of ``(spark, source_dir)``.

``source_dir`` is a folder holding the six source extracts as Parquet tables named
after them (``crm_sales_details.parquet`` and so on).  Each function reads the sources,
builds the layers it needs lazily and returns the result DataFrame; nothing is
collected.  Business date and load time default to ``DEFAULT_AS_OF`` and
``DEFAULT_LOAD_TS`` so that results are repeatable.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import DEFAULT_AS_OF, DEFAULT_LOAD_TS, analytics, customers, gold, models, pipeline, quality, reports, sales_reviews, silver
from strata.sources import feeds
from strata.streaming import sales_stream
from strata.sources.storage import TableStore
from strata.sources.bronze import good_rows, reject_reason
from strata.session import new_work_dir, shared_dir, stored
from strata.sources.tables import read_source, read_table


class Warehouse:
    """Lazily built layers over one source folder, shared by the queries of one call."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, load_ts=DEFAULT_LOAD_TS):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.load_ts = load_ts
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def bronze(self, table: str) -> DataFrame:
        return self._memo("bronze." + table, lambda: read_source(self.spark, self.source_dir, table))

    def loaded(self, table: str) -> DataFrame:
        """The source rows the bronze load accepts (no overlong text values)."""
        return self._memo("loaded." + table, lambda: good_rows(self.bronze(table)))

    @property
    def customers(self) -> DataFrame:
        return self._memo("customers", lambda: silver.silver_customers(self.bronze("crm_cust_info"), self.load_ts))

    @property
    def products(self) -> DataFrame:
        return self._memo("products", lambda: silver.silver_products(self.bronze("crm_prd_info"), self.load_ts))

    @property
    def sales(self) -> DataFrame:
        return self._memo("sales", lambda: silver.silver_sales(self.bronze("crm_sales_details"), self.load_ts))

    @property
    def sales_with_raw_due(self) -> DataFrame:
        """Cleansed sales lines with the due date that the bronze load has for them (``_raw_due``)."""
        raw = self.bronze("crm_sales_details")
        due = F.when(reject_reason(raw).isNull(), F.col("sls_due_dt")).alias("_raw_due")
        return silver.clean_sales_columns(raw, due, F.lit(True).alias("_cleansed"))

    @property
    def demographics(self) -> DataFrame:
        return self._memo(
            "demographics", lambda: silver.silver_demographics(self.bronze("erp_cust_az12"), self.as_of, self.load_ts)
        )

    @property
    def locations(self) -> DataFrame:
        return self._memo("locations", lambda: silver.silver_locations(self.bronze("erp_loc_a101"), self.load_ts))

    @property
    def categories(self) -> DataFrame:
        return self._memo("categories", lambda: silver.silver_categories(self.bronze("erp_px_cat_g1v2"), self.load_ts))

    # The dimensions are used by several joins of one plan and sized before the fact
    # joins, so each is materialised once in the shared checkpoint folder.

    @property
    def dim_customers(self) -> DataFrame:
        return self._memo(
            "dim_customers",
            lambda: self._stored("dim_customers", gold.dim_customers(self.customers, self.demographics, self.locations)),
        )

    @property
    def dim_products(self) -> DataFrame:
        return self._memo(
            "dim_products", lambda: self._stored("dim_products", gold.dim_products(self.products, self.categories))
        )

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        return stored(df, name)

    @property
    def fact_sales(self) -> DataFrame:
        return self._memo(
            "fact_sales", lambda: gold.fact_sales(self.sales, self.dim_products, self.dim_customers)
        )


# Silver layer


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).sales


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).categories


# Gold layer


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).fact_sales


# Reports


def revenue_by_category_line(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return reports.revenue_by_category_line(w.fact_sales, w.dim_products)


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return reports.report_customers(w.fact_sales, w.dim_customers, w.as_of)


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return reports.report_products(w.fact_sales, w.dim_products)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return reports.top_products_per_category(reports.report_products(w.fact_sales, w.dim_products))


def report_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_sales_monthly(Warehouse(spark, source_dir).fact_sales)


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return sales_reviews.sales_reconciliation(w.bronze("crm_sales_details"), w.fact_sales)


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return sales_reviews.revenue_change_drivers(w.fact_sales, w.dim_products)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return sales_reviews.sales_cube(w.fact_sales, w.dim_customers, w.dim_products)


# Quality checks


def check_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_customer_ids(Warehouse(spark, source_dir).loaded("crm_cust_info"))


def check_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_product_ids(Warehouse(spark, source_dir).loaded("crm_prd_info"))


def check_gold_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.check_gold_keys(w.dim_customers, w.dim_products)


def check_lookup_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.check_lookup_duplicates(w.demographics, w.locations, w.categories, w.products)


def check_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.check_whitespace(w.customers, w.products, w.loaded("erp_px_cat_g1v2"))


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_product_cost(Warehouse(spark, source_dir).products)


def check_product_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.check_product_dates(w.loaded("crm_prd_info"), w.products)


def check_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_sales_dates(Warehouse(spark, source_dir).sales)


def check_raw_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_raw_due_dates(Warehouse(spark, source_dir).loaded("crm_sales_details"))


def check_sales_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_sales_amounts(Warehouse(spark, source_dir).sales)


def check_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.check_birth_dates(w.demographics, w.as_of)


def check_star_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_star_integrity(Warehouse(spark, source_dir).fact_sales)


def orphan_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.orphan_product_categories(w.products, w.categories)


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.unsold_products(w.products, w.bronze("crm_sales_details"))


def orphan_sales_products(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.orphan_sales_products(w.bronze("crm_sales_details"), w.products)


def orphan_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.orphan_sales_customers(w.bronze("crm_sales_details"), w.customers)


def orphan_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.orphan_demographics(w.demographics, w.customers)


def orphan_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.orphan_locations(w.locations, w.customers)


def sales_repair_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_repair_diff(Warehouse(spark, source_dir).bronze("crm_sales_details"))


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_sales_lines(Warehouse(spark, source_dir).bronze("crm_sales_details"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report, stored as a table in the shared folder and read from there."""
    w = Warehouse(spark, source_dir)
    return w._stored("quality_report", quality.quality_report(w))


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.price_outliers(Warehouse(spark, source_dir).sales)


# Single customers


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.duplicate_customers(Warehouse(spark, source_dir).dim_customers)


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return customers.customer_master(w.dim_customers, customers.duplicate_customers(w.dim_customers), w.sales)


def customer_lifetime_value(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return customers.customer_lifetime_value(w.sales, w.customers, as_of)


def recommend_products(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return customers.recommend_products(w.sales, w.customers, w.products, as_of)


# Analyses and profiles


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.order_summary(Warehouse(spark, source_dir).sales)


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_order_gaps(Warehouse(spark, source_dir).sales)


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.shipping_lead_times(Warehouse(spark, source_dir).sales)


def sales_at_version(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return analytics.sales_at_version(w.sales, w.products)


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_cost_history(Warehouse(spark, source_dir).products)


def gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return analytics.gender_conflicts(w.customers, w.demographics)


def product_pairs_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_pairs_bought_together(Warehouse(spark, source_dir).sales)


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.frequent_product_sets(Warehouse(spark, source_dir).sales)


def yearly_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return analytics.yearly_category_growth(w.fact_sales, w.dim_products)


def sales_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return analytics.sales_by_country_month(w.fact_sales, w.dim_customers)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_cohort_retention(Warehouse(spark, source_dir).fact_sales)


def value_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return analytics.value_domains(w.customers, w.products, w.demographics, w.locations, w.loaded("erp_px_cat_g1v2"))


def country_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.country_crosswalk(Warehouse(spark, source_dir).bronze("erp_loc_a101"))


def max_text_length(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return analytics.max_text_length({t: w.bronze(t) for t in silver.SILVER_TABLES})


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.preview_rows(Warehouse(spark, source_dir).sales)


# Feeds


def ingest_customer_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.ingest_customer_feed(read_table(spark, source_dir, "feed_lines"))


def ingest_location_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.ingest_location_feed(read_table(spark, source_dir, "feed_lines"))


def validate_feeds(spark: SparkSession, source_dir: str, max_rejected: int | None = None) -> DataFrame:
    """The rejected feed lines, stored in a quarantine table; more than ``max_rejected`` are an error."""
    return pipeline.quarantine_feeds(read_table(spark, source_dir, "feed_lines"), new_work_dir(spark, "quarantine"), max_rejected)


# Layer loads.  Each call loads into a fresh warehouse folder under the shared folder.


def _fresh_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_work_dir(spark, "warehouse"))


def _run_id(spark: SparkSession, source_dir: str) -> str:
    return pipeline.run_id_for(spark, source_dir, DEFAULT_AS_OF, DEFAULT_LOAD_TS)


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.load_bronze(spark, source_dir, _fresh_store(spark), _run_id(spark, source_dir))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark)
    pipeline.load_bronze(spark, source_dir, store, _run_id(spark, source_dir))
    return pipeline.load_silver(spark, store, _run_id(spark, source_dir))


def load_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark)
    run_id = _run_id(spark, source_dir)
    pipeline.load_bronze(spark, source_dir, store, run_id)
    pipeline.load_silver(spark, store, run_id)
    return pipeline.load_gold(spark, store, run_id)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse that belongs to this source folder, resuming a stopped run."""
    name = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return pipeline.refresh_warehouse(spark, source_dir, f"{shared_dir(spark)}/strata/warehouse-of-{name}")


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_work_dir(spark, "warehouse")
    pipeline.refresh_warehouse(spark, source_dir, root)
    return pipeline.load_audit(TableStore(spark, root))


def publish_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.publish_layers(spark, source_dir, _fresh_store(spark), _run_id(spark, source_dir))


def location_drop_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark)
    run_id = _run_id(spark, source_dir)
    store.write("silver", "erp_loc_a101", Warehouse(spark, source_dir).locations, run_id)
    return pipeline.merge_location_drop(spark, store, read_table(spark, source_dir, "feed_lines"), run_id)


def upsert_customer_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark)
    run_id = _run_id(spark, source_dir)
    store.write("silver", "crm_cust_info", Warehouse(spark, source_dir).customers, run_id)
    return pipeline.upsert_customer_drop(spark, store, read_table(spark, source_dir, "feed_lines"), run_id)


def apply_feed_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the stored tables that the drop changes or needs, then apply it."""
    store, w, run_id = _fresh_store(spark), Warehouse(spark, source_dir), _run_id(spark, source_dir)
    silver_tables = {"crm_cust_info": w.customers, "erp_cust_az12": w.demographics, "erp_loc_a101": w.locations, "crm_sales_details": w.sales}
    for table, rows in silver_tables.items():
        store.write("silver", table, rows, run_id)
    for table, rows in {"dim_customers": w.dim_customers, "dim_products": w.dim_products}.items():
        store.write("gold", table, rows, run_id)
    return pipeline.apply_feed_drop(spark, store, read_table(spark, source_dir, "feed_lines"), run_id)


# Approximate aggregates


def approx_customers_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_customers_per_product(Warehouse(spark, source_dir).sales)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(Warehouse(spark, source_dir).sales)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_products(Warehouse(spark, source_dir).sales)


# Streaming.  Each call streams the sales table of ``source_dir`` to completion into a
# fresh sink, then returns the sink's content.


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    base = new_work_dir(spark, "stream-silver-sales")
    sales_stream.stream_silver_sales(sales_stream.sales_stream(spark, source_dir), f"{base}/sink", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/sink")


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    base = new_work_dir(spark, "stream-daily-revenue")
    sales_stream.stream_daily_revenue(sales_stream.sales_stream(spark, source_dir), f"{base}/sink", f"{base}/checkpoint")
    return sales_stream.daily_revenue_table(spark, f"{base}/sink")


def stream_unknown_customer_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    base = new_work_dir(spark, "stream-alerts")
    customers = Warehouse(spark, source_dir).customers
    sales_stream.stream_unknown_customer_alerts(
        sales_stream.sales_stream(spark, source_dir), customers, f"{base}/sink", f"{base}/checkpoint"
    )
    return spark.read.parquet(f"{base}/sink")


# Models


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return models.customer_segments(w.sales, w.customers, w.as_of)


def repeat_purchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return models.repeat_purchase_model(w.sales, w.dim_customers, w.as_of)


def monthly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return models.monthly_demand_forecast(w.sales, w.dim_products)
