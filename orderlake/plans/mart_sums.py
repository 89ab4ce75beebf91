"""Marts kept as sums, to which a batch adds only what it changes.

Every mart groups the pairs of delivered orders with their items or
payments. A mart's snapshot holds its published columns and, beside them,
the counts needed to go on adding: pairs per group, and non-NULL values per
total. A batch changes the pairs of the orders it touches and no others, so
``changes`` takes the pairs of these orders once as they are now and, with
a negative sign, as they were, and sums both per group. An order counts
once in a group, so it adds one to the group's distinct orders when it has
pairs there now and had none before. ``merge`` adds the changes to the
previous snapshot. No group is ever computed from its whole history, also
not the seller or payment method that holds most of the rows.

Money is summed in decimals, so a merged mart equals a full rebuild to the
cent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import MEAN_TYPE, SUM_TYPE, round_cents
from orderlake.operators.sales import delivered_orders, sorted_small

WAS_THERE = "_was_there"
SIGN = "_sign"
PAIRS = "_pairs"


@dataclass(frozen=True)
class MartLayout:
    """Columns of one mart: its key, row count, totals by source column, and the mean of the first total."""

    key: str
    row_count: str
    totals: dict[str, str]
    mean: str
    counted: str | None = None  # rows count only where this column is not NULL

    def columns(self) -> list[str]:
        return [self.key, "order_count", self.row_count, *self.totals, self.mean]


_SALES = {"total_sales": "price", "total_freight": "freight_value"}

LAYOUTS: dict[str, MartLayout] = {
    "daily_sales": MartLayout("order_date", "item_count", _SALES, "avg_item_price", counted="order_item_id"),
    "seller_order_summary": MartLayout("seller_id", "item_count", _SALES, "avg_item_price"),
    "category_sales_summary": MartLayout("product_category_name", "item_count", _SALES, "avg_item_price"),
    "payment_type_summary": MartLayout(
        "payment_type", "payment_count", {"total_payment_value": "payment_value"}, "avg_payment_value"
    ),
}


def _values(total: str) -> str:
    return f"_values_{total}"


def changed_pairs(
    touched: DataFrame | None, new_orders: DataFrame, old_orders: DataFrame, new_facts: DataFrame, old_facts: DataFrame
) -> DataFrame:
    """All delivered pairs of the ``touched`` orders, marked ``_was_there`` if both sides are old.

    ``touched`` holds distinct order ids; None stands for all orders.
    """

    def both(new: DataFrame, old: DataFrame, mark: str) -> DataFrame:
        if touched is not None:
            old = old.join(touched, "order_id", "left_semi")
        return new.withColumn(mark, F.lit(False)).unionByName(old.withColumn(mark, F.lit(True)))

    columns = ("order_id", "order_purchase_timestamp")
    orders = both(delivered_orders(new_orders).select(*columns), delivered_orders(old_orders).select(*columns), "_old_order")
    pairs = both(new_facts, old_facts, "_old_fact").join(orders, "order_id")
    return pairs.withColumn(WAS_THERE, F.col("_old_order") & F.col("_old_fact")).drop("_old_order", "_old_fact")


def signed(pairs: DataFrame) -> DataFrame:
    """Each pair as it is now (+1) and, if it was there before, as it was (-1)."""
    signs = F.when(F.col(WAS_THERE), F.array(F.lit(1), F.lit(-1))).otherwise(F.array(F.lit(1)))
    return pairs.withColumn(SIGN, F.explode(signs))


def changes(rows: DataFrame, layout: MartLayout) -> DataFrame:
    """What signed pairs add to each group of a mart; ``rows`` carry the mart's key."""

    def count(condition: Column | None = None) -> Column:
        sign = F.col(SIGN) if condition is None else F.when(condition, F.col(SIGN)).otherwise(0)
        return F.sum(sign)

    counted = F.col(layout.counted).isNotNull() if layout.counted else None
    measures = [count().alias(PAIRS), count(counted).alias(layout.row_count)]
    for total, source in layout.totals.items():
        value = F.col(source)
        measures.append(F.sum(F.when(F.col(SIGN) > 0, value).otherwise(-value)).alias(total))
        measures.append(count(value.isNotNull()).alias(_values(total)))
    now, before = F.max((F.col(SIGN) > 0).cast("int")), F.max((F.col(SIGN) < 0).cast("int"))
    per_order = rows.groupBy(layout.key, "order_id").agg((now - before).alias("order_count"), *measures)
    return _summed(per_order.drop("order_id"), layout)


def _summed(rows: DataFrame, layout: MartLayout) -> DataFrame:
    counts = [PAIRS, "order_count", layout.row_count, *map(_values, layout.totals)]
    return rows.groupBy(layout.key).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
        *[F.sum(t).cast(SUM_TYPE).alias(t) for t in layout.totals],
    )


def merge(previous: DataFrame | None, change: DataFrame, layout: MartLayout) -> DataFrame:
    """The mart's next snapshot: groups left without pairs go, totals without values are NULL."""
    sums = change if previous is None else _summed(previous.drop(layout.mean).unionByName(change), layout)
    first = next(iter(layout.totals))
    totals = {t: F.when(F.col(_values(t)) > 0, F.col(t)) for t in layout.totals}
    snapshot = (
        sums.where(F.col(PAIRS) > 0)
        .withColumns(totals)
        .withColumn(layout.mean, round_cents(F.try_divide(F.col(first), F.col(_values(first)))).cast(MEAN_TYPE))
        .select(*layout.columns(), PAIRS, *map(_values, layout.totals))
    )
    if layout.key == "order_date":
        return sorted_small(snapshot, layout.key)
    order = [F.col(first).desc_nulls_first(), F.col(layout.key).asc_nulls_last()]
    return snapshot.orderBy(*order) if layout.key == "seller_id" else sorted_small(snapshot, *order)
