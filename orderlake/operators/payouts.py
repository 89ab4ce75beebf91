"""What sellers are owed: each delivered order's payments, shared by what they sold in it.

All shares are whole cents in exact decimals, so the payouts of an order add up
to what was paid for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.aggregates import exact_sum
from orderlake.operators.sales import delivered_orders

#: Holds the product of two sums of money in cents.
CENTS = "decimal(19,0)"


def seller_payouts(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """``payout`` of every seller in every paid and delivered order.

    A share is rounded down to cents; the cents left over go one each to the
    sellers whose shares lost most, ties by ``seller_id``. Items without a
    seller count as one seller, missing amounts as 0. An order whose items are
    worth nothing, or that has none, keeps its money in one row without a seller.

    Repeated order rows change nothing, and items are added up per order and
    seller before any order is looked at as a whole, so a window holds one row
    for each seller of an order.
    """
    amount = lambda c: F.coalesce(c, F.lit(0).cast("decimal(10,2)"))
    delivered = delivered_orders(orders).select("order_id")
    paid = (
        payments.join(delivered, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(exact_sum(amount("payment_value")).alias("paid_total"))
    )
    sold = items.groupBy("order_id", "seller_id").agg(
        exact_sum(amount("price") + amount("freight_value")).alias("seller_total")
    )
    order = Window.partitionBy("order_id")
    cents = lambda c: (F.col(c) * 100).cast(CENTS)
    shares = (
        paid.join(sold, "order_id", "left")
        .withColumn("order_total", F.coalesce(F.sum("seller_total").over(order), F.lit(0)).cast("decimal(20,2)"))
        .withColumns({"_paid": cents("paid_total"), "_part": cents("seller_total"), "_whole": cents("order_total")})
        .withColumn("_product", F.when(F.col("_whole") != 0, F.col("_paid") * F.col("_part")))
        .withColumn("_rest", F.expr("_product % _whole"))
        # Division cuts towards zero: a negative share with a rest is one cent too high.
        .withColumn("_down", F.expr("_rest <> 0 AND (_rest < 0) <> (_whole < 0)"))
        .withColumn("_share", F.expr("_product div _whole - if(_down, 1, 0)"))
        .withColumn("_lost", F.expr("abs(if(_down, _rest + _whole, _rest))"))
    )
    most_lost = order.orderBy(F.desc("_lost"), F.asc_nulls_last("seller_id"))
    left_over = F.col("_paid") - F.sum("_share").over(order)
    ranked = shares.withColumns({"_rank": F.row_number().over(most_lost), "_left_over": left_over})
    worthless = F.col("_whole") == 0
    payout = (F.col("_share") + F.when(F.col("_rank") <= F.col("_left_over"), 1).otherwise(0)).cast("decimal(20,0)") / 100
    return ranked.where(~worthless | (F.col("_rank") == 1)).select(
        "order_id",
        F.when(~worthless, F.col("seller_id")).alias("seller_id"),
        F.when(worthless, 0).otherwise(F.col("seller_total")).cast("decimal(20,2)").alias("seller_total"),
        "paid_total",
        F.when(worthless, F.col("paid_total")).otherwise(payout).cast("decimal(20,2)").alias("payout"),
    )
