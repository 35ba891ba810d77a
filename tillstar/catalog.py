"""Every report and job as a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as parquet (``sale_records``, ``landing_files``,
``csv_texts``). Functions return DataFrames; nothing is collected. Functions that
start from staging share one ``StarBuild`` per session and input folder, so a
session that runs several reports over the same inputs builds the staging table,
dimensions and star once.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import (
    analytics, approx, checks, deliveries, drivers, identity, inventory, models, profile, recommend, repurchase,
)
from tillstar.operators import marts as mart_ops
from tillstar.operators.marts import customer as customer_mart
from tillstar.operators.marts import product as product_mart
from tillstar.operators.marts import quality as quality_mart
from tillstar.operators.marts import store as store_mart
from tillstar.operators.marts import supplier as supplier_mart
from tillstar.operators.marts import time as time_mart
from tillstar.plans import publish as publish_ops
from tillstar.plans import refresh as refresh_ops
from tillstar.plans import verify
from tillstar.plans.recover import recover_sales
from tillstar.plans.withdraw import withdraw_files
from tillstar.session import default_output_root
from tillstar.plans.build import StarBuild
from tillstar.schemas import STAGING_NAMES
from tillstar.sources import landing as landing_ops
from tillstar.sources import staging as staging_ops
from tillstar.sources.csv_text import parse_csv_texts
from tillstar.sources.tables import read_table

_builds: dict[tuple[int, str], StarBuild] = {}
_lock = threading.Lock()


def build_for(spark: SparkSession, data_dir: str) -> StarBuild:
    """The shared warehouse build of ``data_dir`` in this session.

    Inputs are assumed unchanged while the session runs; call ``forget_builds``
    after replacing them.
    """
    key = (id(spark), data_dir.rstrip("/"))
    with _lock:
        if key not in _builds:
            _builds[key] = refresh_ops.StoredBuild(
                read_table(spark, data_dir, "sale_records"), read_table(spark, data_dir, "landing_files"),
                output_root(spark, data_dir) + "/reports")
        return _builds[key]


def forget_builds() -> None:
    """Drop shared builds (and their cached data) so the next call rebuilds."""
    with _lock:
        for b in _builds.values():
            b.release()
        _builds.clear()


def _star(spark, data_dir) -> DataFrame:
    return build_for(spark, data_dir).star


# ---- sources -----------------------------------------------------------------

def collect_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).files


def ingest_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).staging


def parse_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_texts(read_table(spark, data_dir, "csv_texts"))


def validate_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_ops.validate_file_deliveries(
        read_table(spark, data_dir, "landing_files"), read_table(spark, data_dir, "sale_records"),
        read_table(spark, data_dir, "csv_texts"))


def detect_copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_ops.detect_copied_files(
        read_table(spark, data_dir, "landing_files"), read_table(spark, data_dir, "sale_records"),
        STAGING_NAMES)


def staging_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_ops.repeated_lines(read_table(spark, data_dir, "sale_records"))


def late_arriving_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_ops.late_arriving_sales(read_table(spark, data_dir, "sale_records"),
                                           read_table(spark, data_dir, "landing_files"))


def parse_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_ops.parse_sale_dates(build_for(spark, data_dir).staging)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reasons, published beside the staging table."""
    return refresh_ops.publish_table(spark, checks.quarantine_reasons(build_for(spark, data_dir).staging),
                                     output_root(spark, data_dir) + "/reports", "quarantine")


def attribute_conflicts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.attribute_conflicts(build_for(spark, data_dir).staging)


def price_anomaly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.price_anomalies(build_for(spark, data_dir).staging)


# ---- warehouse -----------------------------------------------------------------

def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).dim("customer")


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).dim("seller")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).dim("product")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).dim("store")


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).dim("supplier")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).dim("date")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).fact


def star_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_for(spark, data_dir).star


# ---- mart sections -------------------------------------------------------------

def top10_products(spark, data_dir):
    return product_mart.top10_products(_star(spark, data_dir))


def category_revenue(spark, data_dir):
    return product_mart.category_revenue(_star(spark, data_dir))


def product_ratings(spark, data_dir):
    return product_mart.product_ratings(_star(spark, data_dir))


def top10_customers(spark, data_dir):
    return customer_mart.top10_customers(_star(spark, data_dir))


def customers_by_country(spark, data_dir):
    return customer_mart.customers_by_country(_star(spark, data_dir))


def avg_check_per_customer(spark, data_dir):
    return customer_mart.avg_check_per_customer(_star(spark, data_dir))


def monthly_trends(spark, data_dir):
    return time_mart.monthly_trends(_star(spark, data_dir))


def yearly_trends(spark, data_dir):
    return time_mart.yearly_trends(_star(spark, data_dir))


def period_comparison(spark, data_dir):
    return time_mart.period_comparison(_star(spark, data_dir))


def avg_order_by_month(spark, data_dir):
    return time_mart.avg_order_by_month(_star(spark, data_dir))


def top5_stores(spark, data_dir):
    return store_mart.top5_stores(_star(spark, data_dir))


def sales_by_location(spark, data_dir):
    return store_mart.sales_by_location(_star(spark, data_dir))


def avg_check_per_store(spark, data_dir):
    return store_mart.avg_check_per_store(_star(spark, data_dir))


def top5_suppliers(spark, data_dir):
    return supplier_mart.top5_suppliers(_star(spark, data_dir))


def avg_price_per_supplier(spark, data_dir):
    return supplier_mart.avg_price_per_supplier(_star(spark, data_dir))


def sales_by_supplier_country(spark, data_dir):
    return supplier_mart.sales_by_supplier_country(_star(spark, data_dir))


def highest_rating(spark, data_dir):
    return quality_mart.highest_rating(_star(spark, data_dir))


def lowest_rating(spark, data_dir):
    return quality_mart.lowest_rating(_star(spark, data_dir))


def rating_sales_correlation(spark, data_dir):
    return quality_mart.rating_sales_correlation(_star(spark, data_dir))


def most_reviews(spark, data_dir):
    return quality_mart.most_reviews(_star(spark, data_dir))


# ---- marts ---------------------------------------------------------------------

def mart_product_sales(spark, data_dir):
    return mart_ops.mart_product_sales(_star(spark, data_dir))


def mart_customer_sales(spark, data_dir):
    return mart_ops.mart_customer_sales(_star(spark, data_dir))


def mart_time_sales(spark, data_dir):
    return mart_ops.mart_time_sales(_star(spark, data_dir))


def mart_store_sales(spark, data_dir):
    return mart_ops.mart_store_sales(_star(spark, data_dir))


def mart_supplier_sales(spark, data_dir):
    return mart_ops.mart_supplier_sales(_star(spark, data_dir))


def mart_product_quality(spark, data_dir):
    return mart_ops.mart_product_quality(_star(spark, data_dir))


# ---- checks and verification -----------------------------------------------------

def _warehouse_tables(b: StarBuild) -> dict[str, DataFrame]:
    return {n: b.table(n) for n in ("staging", "dim_customer", "dim_seller", "dim_product",
                                    "dim_store", "dim_supplier", "dim_date", "fact_sales")}


def integrity_unique(spark, data_dir):
    return checks.unique_violations(_warehouse_tables(build_for(spark, data_dir)))


def integrity_fk(spark, data_dir):
    t = _warehouse_tables(build_for(spark, data_dir))
    return checks.orphan_counts(t["fact_sales"], t)


def integrity_not_null(spark, data_dir):
    return checks.null_counts(_warehouse_tables(build_for(spark, data_dir)))


def verify_row_counts(spark, data_dir):
    return verify.row_counts(_warehouse_tables(build_for(spark, data_dir)))


def verify_revenue_by_country(spark, data_dir):
    b = build_for(spark, data_dir)
    return verify.revenue_by_country(b.fact, b.dim("customer"))


def verify_mart_sections(spark, data_dir):
    star = _star(spark, data_dir)
    return verify.mart_sections({n: f(star) for n, f in mart_ops.MARTS.items()})


def verify_top10_products(spark, data_dir):
    return verify.top10_listing(mart_ops.mart_product_sales(_star(spark, data_dir)))


def reconcile_load_by_file(spark, data_dir):
    return deliveries.reconcile_load(read_table(spark, data_dir, "sale_records"), read_table(spark, data_dir, "landing_files"),
                                     build_for(spark, data_dir).lines)


def monthly_revenue_restatements(spark, data_dir):
    return deliveries.revenue_restatements(read_table(spark, data_dir, "sale_records"), read_table(spark, data_dir, "landing_files"))


def profile_staging_columns(spark, data_dir):
    return profile.profile_columns(build_for(spark, data_dir).staging)


# ---- analytics -------------------------------------------------------------------

def customer_rfm(spark, data_dir):
    return analytics.customer_rfm(_star(spark, data_dir))


def cohort_retention_monthly(spark, data_dir):
    return analytics.cohort_retention_monthly(_star(spark, data_dir))


def revenue_rollup_category_country_year(spark, data_dir):
    return analytics.revenue_rollup(_star(spark, data_dir))


def rolling_3_month_store_revenue(spark, data_dir):
    return analytics.rolling_3_month_store_revenue(_star(spark, data_dir))


def product_copurchase_pairs(spark, data_dir):
    return analytics.product_copurchase_pairs(_star(spark, data_dir))


def pet_type_category_crosstab(spark, data_dir):
    return analytics.pet_type_category_crosstab(build_for(spark, data_dir).staging)


def revenue_pareto_products(spark, data_dir):
    return analytics.revenue_pareto_products(_star(spark, data_dir))


def year_over_year_monthly(spark, data_dir):
    return analytics.year_over_year_monthly(_star(spark, data_dir))


def customer_lifetime_summary(spark, data_dir):
    return analytics.customer_lifetime_summary(_star(spark, data_dir))


def product_stock_cover(spark, data_dir):
    return inventory.stock_cover(build_for(spark, data_dir).staging)


def fact_product_months(spark, data_dir):
    """The monthly snapshot, published as a further table of the warehouse."""
    return refresh_ops.publish_table(spark, inventory.product_months(build_for(spark, data_dir).staging),
                                     output_root(spark, data_dir) + "/warehouse", "fact_product_months")


def revenue_change_drivers(spark, data_dir):
    return drivers.revenue_change_drivers(_star(spark, data_dir))


def seller_revenue(spark, data_dir):
    b = build_for(spark, data_dir)
    return analytics.seller_revenue(b.fact, b.dim("seller"))


def supplier_category_mix(spark, data_dir):
    return analytics.supplier_category_mix(_star(spark, data_dir))


def seller_store_revenue(spark, data_dir):
    b = build_for(spark, data_dir)
    return analytics.seller_store_revenue(b.fact, b.dim("seller"), b.dim("store"))


def repeat_purchase_gaps(spark, data_dir):
    return analytics.repeat_purchase_gaps(_star(spark, data_dir))


def product_price_drift(spark, data_dir):
    b = build_for(spark, data_dir)
    return analytics.product_price_drift(b.fact, b.dim("product"))


def approx_distinct_customers_by_country(spark, data_dir):
    return approx.approx_distinct_customers_by_country(_star(spark, data_dir))


def approx_order_value_quantiles(spark, data_dir):
    return approx.approx_order_value_quantiles(_star(spark, data_dir))


def approx_top_products_heavy_hitters(spark, data_dir):
    return approx.heavy_hitter_products(_star(spark, data_dir))


def sample_sales_by_country(spark, data_dir):
    return approx.stratified_sample(_star(spark, data_dir))


def customer_identity_clusters(spark, data_dir):
    return identity.customer_identity_clusters(build_for(spark, data_dir).staging)


def merge_customer_records(spark, data_dir):
    return identity.merge_customer_records(build_for(spark, data_dir).staging)


# ---- jobs that write ---------------------------------------------------------------

def output_root(spark: SparkSession, data_dir: str) -> str:
    """Publication folder for the inputs in ``data_dir`` under the session's warehouse."""
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{default_output_root(spark)}/{tag}"


def build_star_schema(spark, data_dir):
    b = build_for(spark, data_dir)
    return refresh_ops.build_star_schema(spark, b.staging, output_root(spark, data_dir) + "/warehouse")


def _marts(spark, data_dir) -> dict[str, DataFrame]:
    star = _star(spark, data_dir)
    return {name: build(star) for name, build in mart_ops.MARTS.items()}


def publish_marts(spark, data_dir):
    _, sections, _ = publish_ops.publish_marts(
        spark, _marts(spark, data_dir), output_root(spark, data_dir) + "/marts",
        refresh_ops.MART_SECTIONS)
    return sections


def rebuild_marts_from_warehouse(spark, data_dir):
    """The warehouse is written first; then the marts come from its tables alone."""
    root = output_root(spark, data_dir)
    build_star_schema(spark, data_dir)
    return refresh_ops.rebuild_marts(spark, root + "/warehouse", root + "/marts")


def recover_rejected_sales(spark, data_dir):
    """The warehouse is written first; then its fact gets the recovered sales."""
    build_star_schema(spark, data_dir)
    return recover_sales(spark, build_for(spark, data_dir).staging, output_root(spark, data_dir) + "/warehouse")


def repair_clashing_sale_ids(spark, data_dir):
    """A whole refresh in which no two files share an id; returns the sales with new ids."""
    root = output_root(spark, data_dir) + "/own_ids"
    refresh_ops.refresh(spark, read_table(spark, data_dir, "sale_records"), read_table(spark, data_dir, "landing_files"),
                        root, own_ids=True)
    return publish_ops.read_published(spark, root, "renumbered_sales")


def withdraw_copied_files(spark, data_dir):
    """Everything is built over all files first; then the copies are taken out."""
    root = output_root(spark, data_dir) + "/copies"
    refresh_ops.refresh(spark, read_table(spark, data_dir, "sale_records"), read_table(spark, data_dir, "landing_files"),
                        root, checked=False)
    return withdraw_files(spark, root, detect_copied_files(spark, data_dir))


def export_marts_json(spark, data_dir):
    return publish_ops.export_json_lines(_marts(spark, data_dir))


def refresh_warehouse_and_marts(spark, data_dir):
    return refresh_ops.refresh(spark, read_table(spark, data_dir, "sale_records"),
                               read_table(spark, data_dir, "landing_files"),
                               output_root(spark, data_dir) + "/refresh")


def resume_refresh_after_stop(spark, data_dir):
    """A refresh that stops after the warehouse step, then a restart that completes."""
    records = read_table(spark, data_dir, "sale_records")
    landing = read_table(spark, data_dir, "landing_files")
    root = output_root(spark, data_dir) + "/refresh"
    refresh_ops.refresh(spark, records, landing, root, until="warehouse")
    return refresh_ops.resume(spark, records, landing, root)


# ---- models ------------------------------------------------------------------------

def forecast_monthly_revenue(spark, data_dir):
    return models.forecast_monthly_revenue(_star(spark, data_dir))


def predict_missing_ratings(spark, data_dir):
    b = build_for(spark, data_dir)
    return models.predict_missing_ratings(b.dim("product"), b.star)


def recommend_products(spark, data_dir):
    """Recommendations, with their hits on hidden purchases published beside those of other choices."""
    star = _star(spark, data_dir)
    refresh_ops.publish_table(spark, recommend.recommendation_hits(star), output_root(spark, data_dir) + "/reports",
                              "recommendation_hits")
    return recommend.recommend_products(star)


def predict_next_purchases(spark, data_dir):
    """Probabilities, with their quality on hidden days published beside that of a plain ranking."""
    star = _star(spark, data_dir)
    refresh_ops.publish_table(spark, repurchase.purchase_prediction_quality(star), output_root(spark, data_dir) + "/reports",
                              "purchase_prediction_quality")
    return repurchase.predict_next_purchases(star)


def customer_segments(spark, data_dir):
    b = build_for(spark, data_dir)
    return models.customer_segments(b.star, b.dim("customer"))
