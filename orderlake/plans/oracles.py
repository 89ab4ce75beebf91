"""DuckDB statements of job results, keyed by job name, for cross-checking.

Each statement restates a job's definition independently of the Spark code. It
reads views of the raw tables (``raw_orders`` ...), of the staged ones
(``stg_orders`` ...) and of the results that ``operators/sales.py`` names.
"""

from __future__ import annotations

from orderlake.operators import analytics, audits, cube, double_counting, fulfilment, open_orders, profiling, quality

ORACLE_SQL: dict[str, str] = {
    "sales_cube": cube.SALES_CUBE_SQL,
    "open_orders_daily": open_orders.OPEN_ORDERS_DAILY_SQL,
    "raw_column_profile": profiling.RAW_COLUMN_PROFILE_SQL,
    "double_counted_sales": double_counting.DOUBLE_COUNTED_SALES_SQL,
    "seller_sales_rank": analytics.SELLER_SALES_RANK_SQL,
    "top_sellers_per_category": analytics.TOP_SELLERS_PER_CATEGORY_SQL,
    "daily_sales_running_total": analytics.DAILY_SALES_RUNNING_TOTAL_SQL,
    "daily_sales_moving_avg_7d": analytics.DAILY_SALES_MOVING_AVG_7D_SQL,
    "category_monthly_share": analytics.CATEGORY_MONTHLY_SHARE_SQL,
    "seller_concentration": analytics.SELLER_CONCENTRATION_SQL,
    "repeat_customers": analytics.REPEAT_CUSTOMERS_SQL,
    "customer_rfm": analytics.CUSTOMER_RFM_SQL,
    "cohort_retention": analytics.COHORT_RETENTION_SQL,
    "active_sellers_monthly": analytics.ACTIVE_SELLERS_MONTHLY_SQL,
    "new_customers_monthly": analytics.NEW_CUSTOMERS_MONTHLY_SQL,
    "delivery_times": fulfilment.DELIVERY_TIMES_SQL,
    "late_delivery_by_seller": fulfilment.LATE_DELIVERY_BY_SELLER_SQL,
    "late_delivery_by_customer_state": fulfilment.LATE_DELIVERY_BY_CUSTOMER_STATE_SQL,
    "shipping_limit_misses": fulfilment.SHIPPING_LIMIT_MISSES_SQL,
    "seller_delivery_performance": fulfilment.SELLER_DELIVERY_PERFORMANCE_SQL,
    "order_status_monthly": audits.ORDER_STATUS_MONTHLY_SQL,
    "orphan_item_rows": audits.ORPHAN_ITEM_ROWS_SQL,
    "duplicate_order_keys": audits.DUPLICATE_ORDER_KEYS_SQL,
    "payment_reconciliation": audits.PAYMENT_RECONCILIATION_SQL,
    "order_status_counts": audits.ORDER_STATUS_COUNTS_SQL,
    "lifecycle_anomalies": audits.LIFECYCLE_ANOMALIES_SQL,
    "catalog_completeness": audits.CATALOG_COMPLETENESS_SQL,
    "translation_conflicts": audits.TRANSLATION_CONFLICTS_SQL,
    "check_payment_key": quality.CHECK_PAYMENT_KEY_SQL,
}
