"""Named jobs over a folder of raw tables.

Each function takes a Spark session and the folder holding the raw tables
(``raw_{table}.parquet``) and returns the job's result as a lazy
DataFrame. They stage the raw tables in-plan, so every job reads the raw
exports and scales with them. Jobs that make a table of the staging, mart or
quality layer store it in a fresh layer store and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import (
    analytics,
    audits,
    cube,
    double_counting,
    fulfilment,
    graph,
    mining,
    models,
    open_orders,
    payouts,
    profiling,
    quality,
    sketches,
)
from orderlake import schemas as S
from orderlake.plans.context import LazyTables, Tables
from orderlake.plans.refresh import QUALITY_TABLE
from orderlake.sources import files
from orderlake.sources.clustered import ClusteredTables
from orderlake.sources.scratch import stored
from orderlake.sources.tables import LayerStore


def _kept(spark: SparkSession, layer: str, table: str, df: DataFrame) -> DataFrame:
    """``df`` stored as ``table`` of ``layer`` and read back."""
    store = LayerStore(spark, files.scratch_dir(spark, "layers"))
    store.replace_layer(layer, {table: df})
    return store.read(layer, table)


# Staging
def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _kept(spark, S.STAGING, S.staged_name("orders"), Tables(spark, source_dir).stg("orders"))


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _kept(spark, S.STAGING, S.staged_name("order_items"), Tables(spark, source_dir).stg("order_items"))


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _kept(spark, S.STAGING, S.staged_name("products"), Tables(spark, source_dir).stg("products"))


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _kept(spark, S.STAGING, S.staged_name("customers"), Tables(spark, source_dir).stg("customers"))


def stg_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _kept(spark, S.STAGING, S.staged_name("sellers"), Tables(spark, source_dir).stg("sellers"))


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _kept(spark, S.STAGING, S.staged_name("payments"), Tables(spark, source_dir).stg("payments"))


def stg_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _kept(spark, S.STAGING, S.staged_name("category_translation"), Tables(spark, source_dir).stg("category_translation"))


def check_payment_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.payment_key_check(Tables(spark, source_dir).stg("payments"))


# Rankings, running figures and customer behaviour
def seller_sales_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return analytics.seller_sales_rank(t.stg("orders"), t.stg("order_items"))


def top_sellers_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return analytics.top_sellers_per_category(
        t.stg("orders"), t.stg("order_items"), t.stg("products"), t.stg("category_translation")
    )


def daily_sales_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return analytics.daily_sales_running_total(t.stg("orders"), t.stg("order_items"))


def daily_sales_moving_avg_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return analytics.daily_sales_moving_avg_7d(t.stg("orders"), t.stg("order_items"))


def category_monthly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return analytics.category_monthly_share(
        t.stg("orders"), t.stg("order_items"), t.stg("products"), t.stg("category_translation")
    )


def seller_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return analytics.seller_concentration(t.stg("orders"), t.stg("order_items"))


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return analytics.repeat_customers(t.stg("orders"), t.stg("customers"))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return analytics.customer_rfm(t.stg("orders"), t.stg("order_items"), t.stg("customers"))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return analytics.cohort_retention(t.stg("orders"), t.stg("customers"))


def active_sellers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return analytics.active_sellers_monthly(t.stg("orders"), t.stg("order_items"))


def new_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return analytics.new_customers_monthly(t.stg("orders"), t.stg("customers"))


# Fulfilment
def delivery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return fulfilment.delivery_times(Tables(spark, source_dir).stg("orders"))


def late_delivery_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return fulfilment.late_delivery_by_seller(t.stg("orders"), t.stg("order_items"))


def late_delivery_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return fulfilment.late_delivery_by_customer_state(t.stg("orders"), t.stg("customers"))


def shipping_limit_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return fulfilment.shipping_limit_misses(t.stg("orders"), t.stg("order_items"))


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return fulfilment.seller_delivery_performance(t.stg("orders"), t.stg("order_items"))


# Audits
def orphan_item_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return audits.orphan_item_rows(t.stg("order_items"), t.stg("orders"), t.stg("products"), t.stg("sellers"))


def duplicate_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_order_keys(Tables(spark, source_dir).stg("orders"))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return audits.payment_reconciliation(t.stg("order_items"), t.stg("payments"))


def order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.order_status_counts(Tables(spark, source_dir).stg("orders"))


def order_status_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.order_status_monthly(Tables(spark, source_dir).stg("orders"))


def lifecycle_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.lifecycle_anomalies(Tables(spark, source_dir).stg("orders"))


def staging_cast_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return audits.staging_cast_audit({n: t.raw(n) for n in ("orders", "order_items", "products", "customers", "sellers", "payments")})


def catalog_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return audits.catalog_completeness(t.stg("products"), t.stg("category_translation"))


def translation_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.translation_conflicts(Tables(spark, source_dir).stg("category_translation"))


def place_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return audits.place_name_variants(t.raw("customers"), t.raw("sellers"))


# Sketches
def approx_daily_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return sketches.approx_daily_customers(t.stg("orders"), t.stg("customers"))


def approx_seller_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return sketches.approx_seller_customers(t.stg("orders"), t.stg("order_items"), t.stg("customers"))


def approx_delivery_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return sketches.approx_delivery_percentiles(t.stg("orders"), t.stg("customers"))


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return sketches.heavy_hitter_products(t.stg("orders"), t.stg("order_items"))


# Loading and layered refresh
def raw_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderlake.sources.csv_export import load_counts

    return load_counts(Tables(spark, source_dir).all_raw())


def full_refresh(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild every layer into ``store_root`` (default: a new folder under the checkpoint folder)."""
    from orderlake.plans import refresh
    from orderlake.sources import files

    return refresh.full_refresh(spark, source_dir, store_root or files.scratch_dir(spark, "refresh"))


def refresh_by_name(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild every layer, move the names ``layer.table`` to it, and count the rows behind each name."""
    from orderlake.plans import refresh

    return refresh.refresh_by_name(spark, source_dir, store_root or files.scratch_dir(spark, "named"))


def failed_check_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh every layer, then list the staged rows behind each stored failure."""
    from orderlake.plans import from_store

    root = files.scratch_dir(spark, "refresh")
    full_refresh(spark, source_dir, root)
    return from_store.failed_check_rows(LayerStore(spark, root))


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.raw_column_profile(Tables(spark, source_dir).all_raw())


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return cube.sales_cube(
        t.stg("orders"), t.stg("order_items"), t.stg("products"), t.stg("customers"), t.stg("category_translation")
    )


def open_orders_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_orders.open_orders_daily(Tables(spark, source_dir).stg("orders"))


def seller_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return payouts.seller_payouts(t.stg("orders"), t.stg("order_items"), t.stg("payments"))


def double_counted_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return double_counting.double_counted_sales(
        t.stg("orders"), t.stg("order_items"), t.stg("products"), t.stg("category_translation")
    )


def sales_star_schema(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Store delivered sales with their dimensions; a ``store_root`` used before keeps all keys given there."""
    from orderlake.plans import star

    store = LayerStore(spark, store_root or files.scratch_dir(spark, "star"))
    return star.refresh_star(store, LazyTables(S.TABLES, Tables(spark, source_dir, materialize=True).stg))


# Basket mining and graphs
def product_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return mining.product_pair_cooccurrence(t.stg("orders"), t.stg("order_items"))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return mining.frequent_product_sets(t.stg("orders"), t.stg("order_items"))


def category_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return mining.category_association_rules(
        t.stg("orders"), t.stg("order_items"), t.stg("products"), t.stg("category_translation")
    )


def seller_buyer_components(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return graph.seller_buyer_components(t.stg("orders"), t.stg("order_items"), t.stg("customers"))


# Models
def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return models.customer_segments(t.stg("orders"), t.stg("order_items"), t.stg("customers"))


def delivery_days_model(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return models.delivery_days_model(
        t.stg("orders"), t.stg("order_items"), t.stg("products"), t.stg("customers"), t.stg("sellers")
    )


def late_delivery_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return models.late_delivery_classifier(
        t.stg("orders"), t.stg("order_items"), t.stg("products"), t.stg("customers"), t.stg("sellers")
    )


def daily_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return models.daily_sales_forecast(t.stg("orders"), t.stg("order_items"))
