"""Delivery durations, lateness and shipping-limit misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import ratio
from orderlake.operators.sales import delivered_orders
from orderlake.operators.staging import over_staged

SECONDS_PER_DAY = 86400.0


def days_between(start: str, end: str) -> Column:
    """(end - start) in seconds divided by 86,400; the session's time zone plays no part."""
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    seconds = " + ".join(f"extract({part} FROM {end} - {start}) * {n}" for part, n in parts.items())
    return F.floor(F.expr(seconds)).cast("double") / F.lit(SECONDS_PER_DAY)


def is_late() -> Column:
    """Delivered strictly after the estimate; NULL when either time is NULL."""
    return F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")


def delivery_times(orders: DataFrame) -> DataFrame:
    """Delivery duration and lateness per delivered order row with both times known."""
    o = delivered_orders(orders).where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )
    return o.select(
        "order_id",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias(
            "estimate_margin_days"
        ),
        is_late().alias("is_late"),
    )


def _with_outcome(orders: DataFrame) -> DataFrame:
    return delivered_orders(orders).where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )


def _lateness(grouped) -> DataFrame:
    return grouped.agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.count_distinct(F.when(is_late(), F.col("order_id"))).alias("late_orders"),
    ).withColumn("late_rate", ratio(F.col("late_orders"), F.col("delivered_orders")))


def late_delivery_by_seller(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Share of each seller's delivered orders that arrived after the estimate."""
    o = _with_outcome(orders).select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    pairs = items.select("order_id", "seller_id").join(o, "order_id")
    return _lateness(pairs.groupBy("seller_id"))


def late_delivery_by_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of delivered orders arriving after the estimate, per customer state."""
    o = _with_outcome(orders).select(
        "order_id", "customer_id", "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    c = customers.select("customer_id", "customer_state")
    return _lateness(o.join(c, "customer_id", "left").groupBy("customer_state"))


def shipping_limit_misses(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items handed to the carrier after their shipping limit, per seller (any status)."""
    o = orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    i = items.where(F.col("shipping_limit_date").isNotNull()).select("order_id", "seller_id", "shipping_limit_date")
    return (
        i.join(o, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("missed_count"),
        )
    )


def seller_delivery_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller, late hand-overs to the carrier next to late deliveries, in one pass.

    Pairs are staged items with every staged order row of the same id. A
    pair with both a shipping limit and a carrier time counts as a
    hand-over, missed when the carrier took it after the limit; a pair of a
    delivered order with delivery and estimate times counts its order as
    delivered, late when delivery came after the estimate.
    """
    judged = (F.col("order_status") == F.lit("delivered")) & F.col("order_delivered_customer_date").isNotNull() & F.col(
        "order_estimated_delivery_date"
    ).isNotNull()
    o = orders.select(
        "order_id",
        "order_status",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    pairs = items.select("order_id", "seller_id", "shipping_limit_date").join(o, "order_id")
    handed = F.col("shipping_limit_date").isNotNull() & F.col("order_delivered_carrier_date").isNotNull()
    return (
        pairs.groupBy("seller_id")
        .agg(
            F.count_if(handed).alias("handover_count"),
            F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("missed_handovers"),
            F.count_distinct(F.when(judged, F.col("order_id"))).alias("delivered_orders"),
            F.count_distinct(F.when(judged & is_late(), F.col("order_id"))).alias("late_orders"),
        )
        .withColumn("late_rate", ratio(F.col("late_orders"), F.col("delivered_orders")))
    )


# DuckDB statements of the same results, over the raw tables and the staging CTEs.
def _days_sql(start: str, end: str) -> str:
    return f"(epoch({end}) - epoch({start})) / 86400.0"


DELIVERY_TIMES_SQL = over_staged(
    f"""
SELECT order_id,
  {_days_sql('order_purchase_timestamp', 'order_delivered_customer_date')} AS delivery_days,
  {_days_sql('order_delivered_customer_date', 'order_estimated_delivery_date')} AS estimate_margin_days,
  order_delivered_customer_date > order_estimated_delivery_date AS is_late
FROM stg_orders
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL"""
)

_LATENESS_SQL = """
  CAST(count(DISTINCT order_id) AS BIGINT) AS delivered_orders,
  CAST(count(DISTINCT CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN order_id END)
    AS BIGINT) AS late_orders,
  CAST(count(DISTINCT CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN order_id END)
    AS DOUBLE) / NULLIF(count(DISTINCT order_id), 0) AS late_rate"""

_WITH_OUTCOME = """o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_estimated_delivery_date IS NOT NULL"""

LATE_DELIVERY_BY_SELLER_SQL = over_staged(
    f"""
SELECT seller_id, {_LATENESS_SQL}
FROM (SELECT i.seller_id, o.order_id, o.order_delivered_customer_date, o.order_estimated_delivery_date
      FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id WHERE {_WITH_OUTCOME}) x
GROUP BY 1"""
)

LATE_DELIVERY_BY_CUSTOMER_STATE_SQL = over_staged(
    f"""
SELECT c.customer_state, {_LATENESS_SQL}
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
WHERE {_WITH_OUTCOME} GROUP BY 1"""
)

SHIPPING_LIMIT_MISSES_SQL = over_staged(
    """
SELECT i.seller_id, CAST(count(*) AS BIGINT) AS item_count,
  CAST(count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS BIGINT) AS missed_count
FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
WHERE i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
GROUP BY 1"""
)

SELLER_DELIVERY_PERFORMANCE_SQL = over_staged(
    """
SELECT i.seller_id,
  CAST(count(*) FILTER (WHERE i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL)
    AS BIGINT) AS handover_count,
  CAST(count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS BIGINT) AS missed_handovers,
  CAST(count(DISTINCT CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL THEN o.order_id END) AS BIGINT) AS delivered_orders,
  CAST(count(DISTINCT CASE WHEN o.order_status = 'delivered'
    AND o.order_delivered_customer_date > o.order_estimated_delivery_date THEN o.order_id END) AS BIGINT) AS late_orders,
  CAST(count(DISTINCT CASE WHEN o.order_status = 'delivered'
    AND o.order_delivered_customer_date > o.order_estimated_delivery_date THEN o.order_id END) AS DOUBLE)
    / NULLIF(count(DISTINCT CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL THEN o.order_id END), 0) AS late_rate
FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
GROUP BY 1"""
)
