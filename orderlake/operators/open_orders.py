"""Orders that are open, and overdue, at the end of each day.

An order is open from its purchase day up to the day before its delivery. Listing
every order on every day of that span would multiply the table by the length of
the spans. Instead each span gives two events, +1 on its first day and -1 on the
day after its last, and the number open on a day is the sum of all events up to
it. Events are added up per day first, so the running sum sees one row per day.

An order may have several rows with overlapping spans. They are merged first, so
that it counts once a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEVER_OPEN = ("canceled", "unavailable")
FOREVER = "9999-12-31"


def merged_spans(spans: DataFrame, key: str) -> DataFrame:
    """The fewest spans [``start``, ``stop``) that cover the same days of each ``key``; empty spans go."""
    earlier = Window.partitionBy(key).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(key).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = F.coalesce(F.col("start") > F.max("stop").over(earlier), F.lit(True))
    numbered = (
        spans.where("start < stop")
        .distinct()
        .withColumn("_begins", begins.cast("int"))
        .withColumn("_span", F.sum("_begins").over(upto))
    )
    return numbered.groupBy(key, "_span").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("_span")


def events(spans: DataFrame, name: str) -> DataFrame:
    """``day`` and ``name``: how many spans begin less how many have ended, per day with a change."""
    changes = F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("stop").alias("day"), F.lit(-1).alias("change")),
    )
    return spans.select(F.inline(changes)).groupBy("day").agg(F.sum("change").alias(name))


def open_orders_daily(orders: DataFrame) -> DataFrame:
    """``open_orders`` and ``overdue_orders`` for every day from the first to the last purchase.

    Cancelled and unavailable orders are never open, nor are delivered ones
    whose delivery time is missing. An order is overdue from the day of its
    estimate on. No orders give no days.
    """
    status = F.coalesce("order_status", F.lit(""))
    lost: Column = (status == "delivered") & F.col("order_delivered_customer_date").isNull()
    rows = orders.where(
        F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull() & ~status.isin(*NEVER_OPEN) & ~lost
    ).select(
        "order_id",
        F.to_date("order_purchase_timestamp").alias("start"),
        F.coalesce(F.to_date("order_delivered_customer_date"), F.lit(FOREVER).cast("date")).alias("stop"),
        F.to_date("order_estimated_delivery_date").alias("due"),
    )
    overdue = rows.where("due IS NOT NULL").select("order_id", F.greatest("start", "due").alias("start"), "stop")
    changes = events(merged_spans(rows.select("order_id", "start", "stop"), "order_id"), "opened").join(
        events(merged_spans(overdue, "order_id"), "became_overdue"), "day", "full"
    )
    limits = rows.agg(F.min("start").alias("first"), F.max("start").alias("last")).where("first IS NOT NULL")
    days = limits.select(F.explode(F.sequence("first", "last")).alias("day"), F.lit(True).alias("listed"))
    # One row per calendar day from here on, so one task can add them up in order.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda name: F.coalesce(F.sum(name).over(upto), F.lit(0)).cast("bigint")
    return (
        days.join(changes, "day", "full")
        .select("day", "listed", total("opened").alias("open_orders"), total("became_overdue").alias("overdue_orders"))
        .where("listed")
        .drop("listed")
    )


#: ``open_orders_daily`` in DuckDB: every order row on every day, for small tables.
OPEN_ORDERS_DAILY_SQL = """
WITH counted AS (
  SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_delivered_customer_date AS DATE) AS delivered,
    CAST(order_estimated_delivery_date AS DATE) AS due
  FROM stg_orders
  WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    AND (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
    AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (
  SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM counted)
SELECT day, count(DISTINCT order_id), count(DISTINCT order_id) FILTER (WHERE due <= day)
FROM days LEFT JOIN counted ON bought <= day AND (delivered IS NULL OR delivered > day) GROUP BY day
"""
