"""Aggregate expressions shared by the marts and reports.

All money arithmetic stays in decimals. Spark's ``avg`` of a decimal
rounds to six places before any later rounding, which can move a cent, so
means are computed as the exact sum over the count and rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(20,2)"
MEAN_TYPE = "decimal(10,2)"


def exact_sum(c: Column | str) -> Column:
    """Exact decimal sum; NULL when no input value is non-NULL."""
    return F.sum(c).cast(SUM_TYPE)


def mean_2dp(c: Column | str, result_type: str = MEAN_TYPE) -> Column:
    """Mean of non-NULL values rounded half away from zero to cents; NULL when none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.try_divide(F.sum(col), F.count(col)), 2).cast(result_type)


def round_cents(c: Column) -> Column:
    """Round a decimal half away from zero to cents."""
    return F.round(c, 2)


def sales_measures(item_count: Column | None = None) -> list[Column]:
    """The five sales measures of the sales marts, in their published order.

    ``item_count`` overrides how items are counted; by default every joined
    row counts.
    """
    return [
        F.count_distinct("order_id").alias("order_count"),
        (item_count if item_count is not None else F.count(F.lit(1))).alias("item_count"),
        exact_sum("price").alias("total_sales"),
        exact_sum("freight_value").alias("total_freight"),
        mean_2dp("price").alias("avg_item_price"),
    ]


def ratio(numerator: Column, denominator: Column) -> Column:
    """Floating share, NULL when either side is NULL or the denominator is zero."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
