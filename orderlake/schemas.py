"""Table layouts of the raw and staging layers.

The raw layer holds the marketplace exports exactly as text. Each staging
table is described column by column: the raw column it reads, the name it
gets and the conversion applied. The staging job (``operators.staging``)
interprets these specifications, so the same machinery serves any export
with the same kinds of columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The seven exports, in the order every report lists them.
TABLES: tuple[str, ...] = (
    "orders",
    "order_items",
    "products",
    "customers",
    "sellers",
    "payments",
    "category_translation",
)

# Raw column names per table, in export order. Two product headers are
# misspelt in the exports and are kept as they are in the raw layer.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "sellers": (
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
    "payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "category_translation": (
        "product_category_name",
        "product_category_name_english",
    ),
}


def raw_schema(table: str) -> T.StructType:
    """All-text, all-nullable schema of a raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


# Conversion kinds understood by the staging job.
TEXT = "text"  # passes unchanged
BLANK_TO_NULL = "blank_to_null"  # text, empty string becomes NULL
TIMESTAMP = "timestamp"  # zone-less ISO date or date-time
STRICT_INT = "strict_int"  # integer literal only
ROUNDED_INT = "rounded_int"  # decimal text rounded half away from zero
MONEY = "money"  # decimal(10,2), rounded half away from zero


@dataclass(frozen=True)
class StagedColumn:
    source: str
    kind: str = TEXT
    name: str | None = None

    @property
    def target(self) -> str:
        return self.name or self.source


def _spec(*cols: StagedColumn | str) -> tuple[StagedColumn, ...]:
    return tuple(c if isinstance(c, StagedColumn) else StagedColumn(c) for c in cols)


STAGING_SPECS: dict[str, tuple[StagedColumn, ...]] = {
    "orders": _spec(
        "order_id",
        "customer_id",
        "order_status",
        StagedColumn("order_purchase_timestamp", TIMESTAMP),
        StagedColumn("order_approved_at", TIMESTAMP),
        StagedColumn("order_delivered_carrier_date", TIMESTAMP),
        StagedColumn("order_delivered_customer_date", TIMESTAMP),
        StagedColumn("order_estimated_delivery_date", TIMESTAMP),
    ),
    "order_items": _spec(
        "order_id",
        StagedColumn("order_item_id", STRICT_INT),
        "product_id",
        "seller_id",
        StagedColumn("shipping_limit_date", TIMESTAMP),
        StagedColumn("price", MONEY),
        StagedColumn("freight_value", MONEY),
    ),
    "products": _spec(
        "product_id",
        StagedColumn("product_category_name", BLANK_TO_NULL),
        StagedColumn("product_name_lenght", ROUNDED_INT, "product_name_length"),
        StagedColumn("product_description_lenght", ROUNDED_INT, "product_description_length"),
        StagedColumn("product_photos_qty", ROUNDED_INT),
        StagedColumn("product_weight_g", ROUNDED_INT),
        StagedColumn("product_length_cm", ROUNDED_INT),
        StagedColumn("product_height_cm", ROUNDED_INT),
        StagedColumn("product_width_cm", ROUNDED_INT),
    ),
    "customers": _spec(
        "customer_id",
        "customer_unique_id",
        StagedColumn("customer_zip_code_prefix", STRICT_INT),
        "customer_city",
        "customer_state",
    ),
    "sellers": _spec(
        "seller_id",
        StagedColumn("seller_zip_code_prefix", STRICT_INT),
        "seller_city",
        "seller_state",
    ),
    "payments": _spec(
        "order_id",
        StagedColumn("payment_sequential", STRICT_INT),
        "payment_type",
        StagedColumn("payment_installments", STRICT_INT),
        StagedColumn("payment_value", MONEY),
    ),
    "category_translation": _spec(
        "product_category_name",
        "product_category_name_english",
    ),
}

# The seven product measures, by their staged names.
PRODUCT_MEASURES: tuple[str, ...] = tuple(
    c.target for c in STAGING_SPECS["products"] if c.kind == ROUNDED_INT
)

# Layer names used by the stored pipeline.
RAW, STAGING, MART, QUALITY = "raw", "staging", "mart", "quality"
MARTS: tuple[str, ...] = (
    "daily_sales",
    "seller_order_summary",
    "category_sales_summary",
    "payment_type_summary",
)


def staged_name(table: str) -> str:
    return f"stg_{table}"
