"""Each query equals an independent DuckDB statement of its rules over the same tables."""

from __future__ import annotations

import pytest

from strata import jobs
from strata.plans import analytics, gold, quality, reports, sales_reviews, silver
from tests.oracle import assert_same

PAIRS = {
    "silver_customers": silver.SILVER_CUSTOMERS_SQL,
    "silver_products": silver.SILVER_PRODUCTS_SQL,
    "silver_sales": silver.SILVER_SALES_SQL,
    "silver_demographics": silver.SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": silver.SILVER_LOCATIONS_SQL,
    "silver_categories": silver.SILVER_CATEGORIES_SQL,
    "dim_customers": gold.DIM_CUSTOMERS_SQL,
    "dim_products": gold.DIM_PRODUCTS_SQL,
    "fact_sales": gold.FACT_SALES_SQL,
    "check_customer_ids": quality.CHECK_CUSTOMER_IDS_SQL,
    "check_product_ids": quality.CHECK_PRODUCT_IDS_SQL,
    "check_gold_keys": quality.CHECK_GOLD_KEYS_SQL,
    "check_lookup_duplicates": quality.CHECK_LOOKUP_DUPLICATES_SQL,
    "check_whitespace": quality.CHECK_WHITESPACE_SQL,
    "check_product_cost": quality.CHECK_PRODUCT_COST_SQL,
    "check_product_dates": quality.CHECK_PRODUCT_DATES_SQL,
    "check_sales_dates": quality.CHECK_SALES_DATES_SQL,
    "check_raw_due_dates": quality.CHECK_RAW_DUE_DATES_SQL,
    "check_sales_amounts": quality.CHECK_SALES_AMOUNTS_SQL,
    "check_birth_dates": quality.CHECK_BIRTH_DATES_SQL,
    "check_star_integrity": quality.CHECK_STAR_INTEGRITY_SQL,
    "unsold_products": quality.UNSOLD_PRODUCTS_SQL,
    "orphan_sales_products": quality.ORPHAN_SALES_PRODUCTS_SQL,
    "orphan_sales_customers": quality.ORPHAN_SALES_CUSTOMERS_SQL,
    "orphan_demographics": quality.ORPHAN_DEMOGRAPHICS_SQL,
    "orphan_locations": quality.ORPHAN_LOCATIONS_SQL,
    "orphan_product_categories": quality.ORPHAN_PRODUCT_CATEGORIES_SQL,
    "sales_repair_diff": quality.SALES_REPAIR_DIFF_SQL,
    "duplicate_sales_lines": quality.DUPLICATE_SALES_LINES_SQL,
    "quality_report": quality.QUALITY_REPORT_SQL,
    "price_outliers": quality.PRICE_OUTLIERS_SQL,
    "report_customers": reports.REPORT_CUSTOMERS_SQL,
    "report_products": reports.REPORT_PRODUCTS_SQL,
    "report_sales_monthly": reports.REPORT_SALES_MONTHLY_SQL,
    "revenue_by_category_line": reports.REVENUE_BY_CATEGORY_LINE_SQL,
    "top_products_per_category": reports.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "sales_reconciliation": sales_reviews.SALES_RECONCILIATION_SQL,
    "revenue_change_drivers": sales_reviews.REVENUE_CHANGE_DRIVERS_SQL,
    "sales_cube": sales_reviews.SALES_CUBE_SQL,
    "order_summary": analytics.ORDER_SUMMARY_SQL,
    "customer_order_gaps": analytics.CUSTOMER_ORDER_GAPS_SQL,
    "shipping_lead_times": analytics.SHIPPING_LEAD_TIMES_SQL,
    "sales_at_version": analytics.SALES_AT_VERSION_SQL,
    "product_cost_history": analytics.PRODUCT_COST_HISTORY_SQL,
    "gender_conflicts": analytics.GENDER_CONFLICTS_SQL,
    "product_pairs_bought_together": analytics.PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL,
    "yearly_category_growth": analytics.YEARLY_CATEGORY_GROWTH_SQL,
    "sales_by_country_month": analytics.SALES_BY_COUNTRY_MONTH_SQL,
    "customer_cohort_retention": analytics.CUSTOMER_COHORT_RETENTION_SQL,
    "value_domains": analytics.VALUE_DOMAINS_SQL,
    "country_crosswalk": analytics.COUNTRY_CROSSWALK_SQL,
    "max_text_length": analytics.MAX_TEXT_LENGTH_SQL,
    "preview_rows": analytics.PREVIEW_ROWS_SQL,
    "stream_silver_sales": silver.SILVER_SALES_SQL,
    "stream_daily_revenue": analytics.DAILY_REVENUE_SQL,
    "stream_unknown_customer_alerts": quality.ORPHAN_SALES_CUSTOMERS_SQL,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb_on_small_sample(spark, sf_small, name):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, PAIRS[name])


ODD_CASES = [
    "silver_customers",
    "silver_products",
    "silver_sales",
    "dim_customers",
    "dim_products",
    "fact_sales",
    "unsold_products",
    "orphan_sales_products",
    "check_lookup_duplicates",
    "order_summary",
    "sales_at_version",
    "product_pairs_bought_together",
    "sales_reconciliation",
    "revenue_change_drivers",
    "sales_cube",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, PAIRS[name])
