"""Every query with a SQL statement of its result, checked against DuckDB on the
same input tables."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tillstar import catalog
from tillstar.operators import analytics, checks, deliveries, drivers, inventory, recovery
from tillstar.operators import marts
from tillstar.operators import star
from tillstar.operators.marts import customer, product, quality, store, supplier, time
from tillstar.plans import verify
from tillstar.sources import landing, staging

CASES = {
    "collect_source_files": staging.COLLECT_SOURCE_FILES_SQL,
    "ingest_sales_files": staging.INGEST_SALES_FILES_SQL,
    "parse_sale_date": staging.PARSE_SALE_DATE_SQL,
    "staging_repeated_lines": staging.STAGING_REPEATED_LINES_SQL,
    "late_arriving_sales": staging.LATE_ARRIVING_SALES_SQL,
    "validate_file_deliveries": landing.VALIDATE_FILE_DELIVERIES_SQL,
    "dim_customer": star.DIM_CUSTOMER_SQL,
    "dim_seller": star.DIM_SELLER_SQL,
    "dim_product": star.DIM_PRODUCT_SQL,
    "dim_store": star.DIM_STORE_SQL,
    "dim_supplier": star.DIM_SUPPLIER_SQL,
    "dim_date": star.DIM_DATE_SQL,
    "fact_sales": star.FACT_SALES_SQL,
    "star_sales": star.STAR_SALES_SQL,
    "top10_products": product.TOP10_PRODUCTS_SQL,
    "category_revenue": product.CATEGORY_REVENUE_SQL,
    "product_ratings": product.PRODUCT_RATINGS_SQL,
    "top10_customers": customer.TOP10_CUSTOMERS_SQL,
    "customers_by_country": customer.CUSTOMERS_BY_COUNTRY_SQL,
    "avg_check_per_customer": customer.AVG_CHECK_PER_CUSTOMER_SQL,
    "monthly_trends": time.MONTHLY_TRENDS_SQL,
    "yearly_trends": time.YEARLY_TRENDS_SQL,
    "period_comparison": time.PERIOD_COMPARISON_SQL,
    "avg_order_by_month": time.AVG_ORDER_BY_MONTH_SQL,
    "top5_stores": store.TOP5_STORES_SQL,
    "sales_by_location": store.SALES_BY_LOCATION_SQL,
    "avg_check_per_store": store.AVG_CHECK_PER_STORE_SQL,
    "top5_suppliers": supplier.TOP5_SUPPLIERS_SQL,
    "avg_price_per_supplier": supplier.AVG_PRICE_PER_SUPPLIER_SQL,
    "sales_by_supplier_country": supplier.SALES_BY_SUPPLIER_COUNTRY_SQL,
    "highest_rating": quality.HIGHEST_RATING_SQL,
    "lowest_rating": quality.LOWEST_RATING_SQL,
    "rating_sales_correlation": quality.RATING_SALES_CORRELATION_SQL,
    "most_reviews": quality.MOST_REVIEWS_SQL,
    "mart_product_sales": marts.MART_PRODUCT_SALES_SQL,
    "mart_customer_sales": marts.MART_CUSTOMER_SALES_SQL,
    "mart_time_sales": marts.MART_TIME_SALES_SQL,
    "mart_store_sales": marts.MART_STORE_SALES_SQL,
    "mart_supplier_sales": marts.MART_SUPPLIER_SALES_SQL,
    "mart_product_quality": marts.MART_PRODUCT_QUALITY_SQL,
    "integrity_unique": checks.INTEGRITY_UNIQUE_SQL,
    "integrity_fk": checks.INTEGRITY_FK_SQL,
    "integrity_not_null": checks.INTEGRITY_NOT_NULL_SQL,
    "quarantine_invalid_rows": checks.QUARANTINE_INVALID_ROWS_SQL,
    "attribute_conflicts_by_key": checks.ATTRIBUTE_CONFLICTS_BY_KEY_SQL,
    "price_anomaly_rows": checks.PRICE_ANOMALY_ROWS_SQL,
    "verify_row_counts": verify.VERIFY_ROW_COUNTS_SQL,
    "verify_revenue_by_country": verify.VERIFY_REVENUE_BY_COUNTRY_SQL,
    "verify_mart_sections": verify.VERIFY_MART_SECTIONS_SQL,
    "verify_top10_products": verify.VERIFY_TOP10_PRODUCTS_SQL,
    "customer_rfm": analytics.CUSTOMER_RFM_SQL,
    "cohort_retention_monthly": analytics.COHORT_RETENTION_MONTHLY_SQL,
    "revenue_rollup_category_country_year": analytics.REVENUE_ROLLUP_CATEGORY_COUNTRY_YEAR_SQL,
    "rolling_3_month_store_revenue": analytics.ROLLING_3_MONTH_STORE_REVENUE_SQL,
    "product_copurchase_pairs": analytics.PRODUCT_COPURCHASE_PAIRS_SQL,
    "pet_type_category_crosstab": analytics.PET_TYPE_CATEGORY_CROSSTAB_SQL,
    "revenue_pareto_products": analytics.REVENUE_PARETO_PRODUCTS_SQL,
    "year_over_year_monthly": analytics.YEAR_OVER_YEAR_MONTHLY_SQL,
    "customer_lifetime_summary": analytics.CUSTOMER_LIFETIME_SUMMARY_SQL,
    "seller_revenue": analytics.SELLER_REVENUE_SQL,
    "supplier_category_mix": analytics.SUPPLIER_CATEGORY_MIX_SQL,
    "seller_store_revenue": analytics.SELLER_STORE_REVENUE_SQL,
    "repeat_purchase_gaps": analytics.REPEAT_PURCHASE_GAPS_SQL,
    "product_price_drift": analytics.PRODUCT_PRICE_DRIFT_SQL,
    "reconcile_load_by_file": deliveries.RECONCILE_LOAD_SQL,
    "monthly_revenue_restatements": deliveries.REVENUE_RESTATEMENTS_SQL,
    "product_stock_cover": inventory.STOCK_COVER_SQL,
    "fact_product_months": inventory.PRODUCT_MONTHS_SQL,
    "revenue_change_drivers": drivers.REVENUE_CHANGE_DRIVERS_SQL,
    "recover_rejected_sales": recovery.RECOVERED_SALES_SQL,
}

ORDERED = {"verify_top10_products", "verify_revenue_by_country"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    df = getattr(catalog, name)(spark, sf001)
    cols, expected = run_sql(CASES[name], sf001)
    assert df.columns == list(cols)
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(catalog, name)(spark, odd_dir)
    cols, expected = run_sql(CASES[name], odd_dir)
    assert df.columns == list(cols)
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, ordered=name in ORDERED)
