"""Sales by month, category and customer state, with every subtotal.

A dashboard asks for the same measures at each level of detail, from one month
and category in one state up to the grand total. Sums add up across levels, but
counts of distinct orders don't, so each level needs its own. They are all taken
from one table of partial results: the pairs reduced to one row for each order
and combination of values. Only these rows, not the pairs, are multiplied by the
eight levels, and they are grouped by order as well as by level first, so that a
total over everything is still spread over all tasks. The pairs are brought
together by order once, before all this, so the multiplied rows stay where they are.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import exact_sum
from orderlake.operators.sales import delivered_pairs, with_category

DIMENSIONS = ("order_month", "category", "customer_state")
MEASURES = ("order_count", "item_count", "total_sales", "total_freight")


def levels(dimensions: tuple[str, ...]) -> list[tuple[str, ...]]:
    """Every subset of ``dimensions``, each in their order, the most detailed first."""
    return [kept for n in range(len(dimensions), -1, -1) for kept in combinations(dimensions, n)]


def cube(pairs: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """The measures for each combination of values that occurs, at every level of ``dimensions``.

    ``kept`` names the dimensions of a row's level, joined by ``+``. The others
    are NULL; a kept one may be NULL too and is then a group of its own.
    """
    per_order = pairs.repartition("order_id").groupBy("order_id", *dimensions).agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("sales"), F.sum("freight_value").alias("freight")
    )
    rows = [
        F.struct(
            F.lit("+".join(kept)).alias("kept"),
            *[(F.col(d) if d in kept else F.lit(None).cast(pairs.schema[d].dataType)).alias(d) for d in dimensions],
        )
        for kept in levels(dimensions)
    ]
    spread = per_order.select("order_id", "items", "sales", "freight", F.inline(F.array(*rows)))
    groups = ["kept", *dimensions]
    once = spread.groupBy("order_id", *groups).agg(
        F.sum("items").alias("items"), F.sum("sales").alias("sales"), F.sum("freight").alias("freight")
    )
    return once.groupBy(*groups).agg(
        F.count("order_id").alias("order_count"),
        F.sum("items").alias("item_count"),
        exact_sum("sales").alias("total_sales"),
        exact_sum("freight").alias("total_freight"),
    )


def sales_cube(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame, translation: DataFrame
) -> DataFrame:
    """Delivered sales by purchase month, category label and customer state, with all subtotals.

    An order whose customer is unknown counts under the NULL state; one with
    several customer rows counts once for each.
    """
    # Items and orders get their dimensions before they meet, so the pairs come out together by order.
    located = orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    labelled = with_category(items, products, translation)
    placed = delivered_pairs(located, labelled, ("order_purchase_timestamp", "customer_state"))
    month = F.trunc("order_purchase_timestamp", "month").alias("order_month")
    return cube(placed.select("order_id", month, "category", "customer_state", "price", "freight_value"), DIMENSIONS)


#: ``sales_cube`` in DuckDB, over views of the staged tables and the labelled delivered pairs.
SALES_CUBE_SQL = """
WITH placed AS (
  SELECT l.order_id, l.price, l.freight_value, l.category, c.customer_state,
    CAST(date_trunc('month', l.order_purchase_timestamp) AS DATE) AS order_month
  FROM labelled l LEFT JOIN stg_customers c ON l.customer_id = c.customer_id)
SELECT concat_ws('+', CASE WHEN grouping(order_month) = 0 THEN 'order_month' END,
    CASE WHEN grouping(category) = 0 THEN 'category' END,
    CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END) AS kept,
  order_month, category, customer_state, count(DISTINCT order_id), count(*),
  CAST(sum(price) AS DECIMAL(20, 2)), CAST(sum(freight_value) AS DECIMAL(20, 2))
FROM placed GROUP BY CUBE (order_month, category, customer_state)
"""
