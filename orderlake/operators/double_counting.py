"""Delivered items that the category mart counts more than once.

A join repeats an item for every delivered row of its order, every row of its
product and every translation of the category. Each is a fault of the exports
that the totals of the marts share, so comparing totals does not show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.sales import delivered_orders


def double_counted_sales(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Items counted ``order_rows * label_rows`` times, and the sales that this adds.

    ``label_rows`` counts the labels of the item's product over all its rows;
    a row without a translation has one. The repeats are counted per key before
    the joins, so no item is multiplied to find out how often it would be.
    """
    rows = F.count(F.lit(1))
    per_order = delivered_orders(orders).groupBy("order_id").agg(rows.alias("order_rows"))
    names = translation.groupBy("product_category_name").agg(rows.alias("_names"))
    per_product = (
        products.select("product_id", "product_category_name")
        .join(names, "product_category_name", "left")
        .groupBy("product_id")
        .agg(F.sum(F.coalesce("_names", F.lit(1))).alias("label_rows"))
        .where("label_rows > 1")
    )
    times = F.col("order_rows") * F.col("label_rows")
    return (
        items.select("order_id", "order_item_id", "product_id", "price")
        .join(per_order, "order_id")
        .join(per_product, "product_id", "left")
        .withColumn("label_rows", F.coalesce("label_rows", F.lit(1)).cast("bigint"))
        .where(times > 1)
        .select(
            "order_id", "order_item_id", "product_id", "price", "order_rows", "label_rows",
            (F.col("price") * (times - 1)).cast("decimal(20,2)").alias("excess_sales"),
        )
    )


#: ``double_counted_sales`` in DuckDB: each item looks up its own repeats.
DOUBLE_COUNTED_SALES_SQL = """
WITH repeats AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.price,
    (SELECT count(*) FROM stg_orders o WHERE o.order_id = i.order_id AND o.order_status = 'delivered') AS order_rows,
    greatest(1, (
      SELECT count(*) FROM stg_products p LEFT JOIN stg_category_translation t
        ON p.product_category_name = t.product_category_name
      WHERE p.product_id = i.product_id)) AS label_rows
  FROM stg_order_items i)
SELECT *, CAST(price * (order_rows * label_rows - 1) AS DECIMAL(20, 2)) FROM repeats WHERE order_rows * label_rows > 1
"""
