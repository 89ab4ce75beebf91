"""Approximate figures from mergeable sketches.

Distinct buyers use HyperLogLog sketches (``hll_sketch_agg``, whose
list and set modes keep small groups exact) and percentiles use Spark's
quantile summaries (``percentile_approx``). Both
are partial aggregates that merge across tasks, so a hot day, seller or
state costs one small sketch per task instead of a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.analytics import delivered_person_orders, persons
from orderlake.operators.fulfilment import days_between
from orderlake.operators.sales import delivered_orders, delivered_pairs
from orderlake.session import checkpoint_dir

# log2 of the sketch's register count: 2^14 registers give a relative
# standard error near 0.8%, so every group stays well within 5%.
SKETCH_LG_K = 14
# Quantile accuracy: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10000


def distinct_estimate(column: str):
    """Estimated number of distinct non-NULL values, rounded to a whole count."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LG_K))).cast("bigint")


def approx_daily_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct buyers per purchase day over delivered orders."""
    po = delivered_person_orders(orders, customers, require_purchase_time=True)
    return po.groupBy(F.to_date("order_purchase_timestamp").alias("order_date")).agg(
        distinct_estimate("customer_unique_id").alias("approx_customers")
    )


def approx_seller_customers(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct buyers per seller over delivered items."""
    pairs = delivered_pairs(orders, items, ("customer_id",)).join(persons(customers), "customer_id")
    return pairs.groupBy("seller_id").agg(
        distinct_estimate("customer_unique_id").alias("approx_customers")
    )


def approx_delivery_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery days per customer state."""
    rows = delivered_orders(orders).where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )
    rows = rows.select(
        "customer_id", days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days")
    )
    c = customers.select("customer_id", "customer_state")
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        rows.join(c, "customer_id", "left")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "customer_state",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_hitter_products(orders: DataFrame, items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of delivered item pairs, with their counts.

    Counts are exact per-product partial aggregates (a hot product reaches
    the shuffle as one partial count per task), written once; the total
    number of pairs is summed from them.
    """
    checkpoint_dir(orders.sparkSession)
    counts = (
        delivered_pairs(orders, items).groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_items")).checkpoint()
    )
    n = counts.agg(F.sum("approx_items")).scalar()
    return counts.where(F.col("approx_items") >= F.lit(share) * n)
