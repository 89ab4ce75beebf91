"""Staging: type the raw text tables and remove exact repeats.

``stage`` applies a column specification from ``orderlake.schemas``: each
column is converted by its kind, kept in order, and then whole rows equal
after conversion are collapsed (so ``89.9`` and ``89.90`` meet). No row is
filtered and no text is trimmed or case-folded; rows that share a key but
differ elsewhere all remain.

At scale the de-duplication is one hash aggregation on all columns. Hashing
on every column spreads rows evenly even when one key (a hot seller, a
repeated order id) holds a large share of the table, and the map-side
partial aggregation drops repeats before they cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake import schemas as S
from orderlake.functions import casts
from orderlake.functions.repeats import distinct_rows


def conversion_exprs(spec: tuple[S.StagedColumn, ...]) -> list[str]:
    """SQL expressions converting raw columns by ``spec``, named by their targets."""
    return [f"{casts.conversion_sql(c.kind, c.source)} AS {casts.sql_name(c.target)}" for c in spec]


def typed(raw: DataFrame, spec: tuple[S.StagedColumn, ...]) -> DataFrame:
    """Convert the columns of ``raw`` by ``spec`` without de-duplicating."""
    return raw.selectExpr(*conversion_exprs(spec))


def stage(raw: DataFrame, spec: tuple[S.StagedColumn, ...]) -> DataFrame:
    """Typed rows of ``raw``, each distinct converted row once (NULLs compare equal)."""
    return typed(raw, spec).distinct()


def stage_table(raw: DataFrame, table: str) -> DataFrame:
    return stage(raw, S.STAGING_SPECS[table])


def stage_stored(raw: DataFrame, table: str) -> DataFrame:
    """``stage_table`` of a stored table, which is read twice so that few rows have to be moved."""
    return distinct_rows(typed(raw, S.STAGING_SPECS[table]))


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with the five lifecycle times parsed."""
    return stage_table(raw_orders, "orders")


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Items with item number, shipping limit, price and freight converted."""
    return stage_table(raw_order_items, "order_items")


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Products with blank category to NULL, rounded measures, corrected headers."""
    return stage_table(raw_products, "products")


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with the zip prefix as a strict integer."""
    return stage_table(raw_customers, "customers")


def stg_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Sellers with the zip prefix as a strict integer."""
    return stage_table(raw_sellers, "sellers")


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """Payments with sequence and instalments as integers and value as money."""
    return stage_table(raw_payments, "payments")


def stg_category_translation(raw_translation: DataFrame) -> DataFrame:
    """Distinct (native, English) label pairs; values stay as given."""
    return stage_table(raw_translation, "category_translation")


def stage_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage every raw table present in ``raw``."""
    return {t: stage_table(df, t) for t, df in raw.items()}


def over_staged(body: str) -> str:
    """A DuckDB statement over views of the staged tables; ``body`` may begin with ", name AS (...)"."""
    body = body.strip()
    return f"WITH {body[1:]}" if body.startswith(",") else body
