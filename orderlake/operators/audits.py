"""Row-level audits: orphans, repeated keys, payment gaps, backwards lifecycles,
cast rejects, catalog gaps, translation conflicts and place-name variants.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas as S
from orderlake.functions import casts
from orderlake.functions.aggregates import SUM_TYPE
from orderlake.operators.staging import over_staged


def orphan_item_rows(items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Staged item rows whose order, product or seller does not exist (NULL is missing).

    One pass over the items: each is looked up in the distinct keys of the
    three parents (left joins, so no row is multiplied), and the missing
    references are exploded into rows.
    """
    cols = ["order_id", "order_item_id", "product_id", "seller_id", "price"]

    def keys(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))

    looked_up = (
        items.select(*cols)
        .join(keys(orders, "order_id", "_has_order"), "order_id", "left")
        .join(keys(products, "product_id", "_has_product"), "product_id", "left")
        .join(keys(sellers, "seller_id", "_has_seller"), "seller_id", "left")
    )
    missing = F.array(
        F.when(F.col("_has_order").isNull(), F.lit("order")),
        F.when(F.col("_has_product").isNull(), F.lit("product")),
        F.when(F.col("_has_seller").isNull(), F.lit("seller")),
    )
    return looked_up.select(*cols, F.explode(F.filter(missing, lambda m: m.isNotNull())).alias("missing"))


def duplicate_order_keys(orders: DataFrame) -> DataFrame:
    """Order ids held by more than one staged order row."""
    return (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("order_status").alias("status_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .where(F.col("row_count") >= 2)
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Orders whose payments differ from item prices plus freight by more than ``tolerance``.

    Items and payments are stacked and summed per order in one aggregation,
    so an order present on one side only still appears, with 0 on the other.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    i = items.where(F.col("order_id").isNotNull()).select(
        "order_id",
        (F.coalesce("price", zero) + F.coalesce("freight_value", zero)).alias("_items"),
        zero.alias("_paid"),
    )
    p = payments.where(F.col("order_id").isNotNull()).select(
        "order_id", zero.alias("_items"), F.coalesce("payment_value", zero).alias("_paid")
    )
    totals = i.unionByName(p).groupBy("order_id").agg(
        F.sum("_items").cast(SUM_TYPE).alias("items_total"),
        F.sum("_paid").cast(SUM_TYPE).alias("payments_total"),
    )
    diff = (F.col("payments_total") - F.col("items_total")).cast("decimal(21,2)")
    return totals.withColumn("difference", diff).where(
        F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(10,2)")
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders and rows per status text, exactly as written."""
    return orders.groupBy("order_status").agg(
        F.count_distinct("order_id").alias("order_count"), F.count(F.lit(1)).alias("row_count")
    )


def order_status_monthly(orders: DataFrame) -> DataFrame:
    """Orders and rows per purchase month and status text (NULL month for no purchase time).

    Shows where orders sit in their lifecycle month by month, so orders
    stuck before delivery stand out.
    """
    return orders.groupBy(
        F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("order_month"), "order_status"
    ).agg(F.count_distinct("order_id").alias("order_count"), F.count(F.lit(1)).alias("row_count"))


# (rule name, later time, earlier time): the later time must not precede the earlier.
LIFECYCLE_RULES: tuple[tuple[str, str, str], ...] = (
    ("approved_before_purchase", "order_approved_at", "order_purchase_timestamp"),
    ("carrier_before_approval", "order_delivered_carrier_date", "order_approved_at"),
    ("delivered_before_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
)


def lifecycle_anomalies(orders: DataFrame) -> DataFrame:
    """One row per staged order row and lifecycle rule it breaks, in a single pass."""
    broken = F.array(*[F.when(F.col(later) < F.col(earlier), F.lit(name)) for name, later, earlier in LIFECYCLE_RULES])
    return orders.select(
        "order_id", "order_status", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("anomaly")
    )


def staging_cast_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Per converted column, raw values the staging conversion would reject, and NULL or empty ones."""
    frames = []
    for table, spec in S.STAGING_SPECS.items():
        converted = [c for c in spec if c.kind in (S.TIMESTAMP, S.STRICT_INT, S.ROUNDED_INT, S.MONEY)]
        if not converted or table not in raw:
            continue
        aggs = []
        rows = []
        for i, c in enumerate(converted):
            aggs.append(F.expr(f"count_if(({casts.accepted_sql(c.kind, c.source)}) = FALSE)").alias(f"bad{i}"))
            aggs.append(F.expr(f"count_if({casts.blank_to_null_sql(c.source)} IS NULL)").alias(f"null{i}"))
            rows.append(
                f"named_struct('table_name', {casts.sql_string('raw_' + table)}, "
                f"'column_name', {casts.sql_string(c.source)}, "
                f"'bad_values', CAST(bad{i} AS BIGINT), 'null_values', CAST(null{i} AS BIGINT))"
            )
        counted = raw[table].agg(*aggs)
        frames.append(counted.selectExpr(f"inline(array({', '.join(rows)}))"))
    return reduce(DataFrame.unionByName, frames)


def catalog_completeness(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Per category: products, products lacking a measure, and whether a translation exists."""
    incomplete = reduce(lambda a, b: a | b, [F.col(m).isNull() for m in S.PRODUCT_MEASURES])
    per = products.groupBy("product_category_name").agg(
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct(F.when(incomplete, F.col("product_id"))).alias("incomplete_count"),
    )
    names = (
        translation.where(F.col("product_category_name").isNotNull())
        .select("product_category_name")
        .distinct()
        .withColumn("_translated", F.lit(True))
    )
    return per.join(names, "product_category_name", "left").select(
        "product_category_name",
        "product_count",
        "incomplete_count",
        F.coalesce("_translated", F.lit(False)).alias("translated"),
    )


def translation_conflicts(translation: DataFrame) -> DataFrame:
    """Native category names with two or more distinct English names."""
    return (
        translation.where(
            F.col("product_category_name").isNotNull() & F.col("product_category_name_english").isNotNull()
        )
        .select("product_category_name", "product_category_name_english")
        .distinct()
        .groupBy("product_category_name")
        .agg(
            F.array_sort(F.collect_list("product_category_name_english")).alias("english_names"),
            F.count(F.lit(1)).alias("name_count"),
        )
        .where(F.col("name_count") >= 2)
    )


def canonical_text(value: str) -> str:
    """Trim, collapse inner white space, lower-case, and drop accents (NFD, combining marks removed)."""
    folded = " ".join(value.split()).lower()
    return "".join(ch for ch in unicodedata.normalize("NFD", folded) if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def canonical_city(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else canonical_text(v))


def place_name_variants(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """City spellings of customers and sellers that share one canonical form.

    Rows are first counted per distinct spelling, so the Python
    normalisation runs once per spelling, not once per row.
    """
    cities = customers.select(F.col("customer_city").alias("city")).unionByName(
        sellers.select(F.col("seller_city").alias("city"))
    )
    spellings = cities.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        spellings.withColumn("canonical_city", canonical_city(F.col("city")))
        .groupBy("canonical_city")
        .agg(
            F.array_sort(F.collect_list("city")).alias("variants"),
            F.sum("_rows").cast("bigint").alias("row_count"),
        )
        .where(F.size("variants") >= 2)
    )


# DuckDB statements of the same results, over the raw tables and the staging CTEs.
ORPHAN_ITEM_ROWS_SQL = over_staged(
    """
SELECT order_id, order_item_id, product_id, seller_id, price, 'order' AS missing FROM stg_order_items i
WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT order_id, order_item_id, product_id, seller_id, price, 'product' FROM stg_order_items i
WHERE NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = i.product_id)
UNION ALL
SELECT order_id, order_item_id, product_id, seller_id, price, 'seller' FROM stg_order_items i
WHERE NOT EXISTS (SELECT 1 FROM stg_sellers s WHERE s.seller_id = i.seller_id)"""
)

DUPLICATE_ORDER_KEYS_SQL = over_staged(
    """
SELECT order_id, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT order_status) AS BIGINT) AS status_count,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""
)

PAYMENT_RECONCILIATION_SQL = over_staged(
    """,
i AS (SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS t
      FROM stg_order_items WHERE order_id IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, coalesce(sum(payment_value), 0) AS t FROM stg_payments WHERE order_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(i.order_id, p.order_id) AS order_id, CAST(coalesce(i.t, 0) AS DECIMAL(20, 2)) AS items_total,
        CAST(coalesce(p.t, 0) AS DECIMAL(20, 2)) AS payments_total
      FROM i FULL OUTER JOIN p ON i.order_id = p.order_id)
SELECT order_id, items_total, payments_total, CAST(payments_total - items_total AS DECIMAL(21, 2)) AS difference
FROM j WHERE abs(payments_total - items_total) > 0.01"""
)

ORDER_STATUS_COUNTS_SQL = over_staged(
    """
SELECT order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS row_count
FROM stg_orders GROUP BY 1"""
)

LIFECYCLE_ANOMALIES_SQL = over_staged(
    """
SELECT order_id, order_status, 'approved_before_purchase' AS anomaly FROM stg_orders
WHERE order_approved_at < order_purchase_timestamp
UNION ALL
SELECT order_id, order_status, 'carrier_before_approval' FROM stg_orders
WHERE order_delivered_carrier_date < order_approved_at
UNION ALL
SELECT order_id, order_status, 'delivered_before_carrier' FROM stg_orders
WHERE order_delivered_customer_date < order_delivered_carrier_date"""
)

CATALOG_COMPLETENESS_SQL = over_staged(
    """
SELECT p.product_category_name, CAST(count(DISTINCT p.product_id) AS BIGINT) AS product_count,
  CAST(count(DISTINCT CASE WHEN product_name_length IS NULL OR product_description_length IS NULL
    OR product_photos_qty IS NULL OR product_weight_g IS NULL OR product_length_cm IS NULL
    OR product_height_cm IS NULL OR product_width_cm IS NULL THEN p.product_id END) AS BIGINT) AS incomplete_count,
  p.product_category_name IN (SELECT product_category_name FROM stg_category_translation
    WHERE product_category_name IS NOT NULL) IS TRUE AS translated
FROM stg_products p GROUP BY 1"""
)

TRANSLATION_CONFLICTS_SQL = over_staged(
    """
SELECT product_category_name, list_sort(list(DISTINCT product_category_name_english)) AS english_names,
  CAST(count(DISTINCT product_category_name_english) AS BIGINT) AS name_count
FROM stg_category_translation
WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT product_category_name_english) >= 2"""
)

ORDER_STATUS_MONTHLY_SQL = over_staged(
    """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month, order_status,
  CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS row_count
FROM stg_orders GROUP BY 1, 2"""
)
