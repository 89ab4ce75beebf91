"""Delivered sales as a star schema: a fact table and three dimensions with lasting keys.

A layer store keeps the layer ``star``: ``fact_sales``, ``dim_product``,
``dim_seller`` and ``dim_customer``, and for each dimension every key ever given
(``keys_...``), so that an id that comes back after an export without it has its
old key again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.sales import delivered_pairs
from orderlake.sources.scratch import stored
from orderlake.sources.tables import LayerStore

LAYER = "star"
#: Staged table and id of each dimension.
DIMENSIONS = {"product": ("products", "product_id"), "seller": ("sellers", "seller_id"), "customer": ("customers", "customer_id")}
UNKNOWN_KEY = 0


def lasting_keys(ids: DataFrame, given: DataFrame | None) -> DataFrame:
    """(id, ``key``) for the distinct ``ids`` and all of ``given``, whose keys stay. New keys are above all earlier ones.

    Each task numbers its own new ids in a range of its own, so keys have gaps.
    They are stored before anything reads them: a repeated task can't change them.
    """
    (id_column,) = ids.columns
    new, highest = ids, UNKNOWN_KEY
    if given is not None:
        new = ids.join(given, id_column, "left_anti")
        highest = given.agg(F.max("key")).first()[0] or UNKNOWN_KEY
    numbered = new.withColumn("key", F.monotonically_increasing_id() + F.lit(highest + 1))
    return stored(numbered if given is None else given.unionByName(numbered), "keys")


def dimension(staged: DataFrame, id_column: str, keys: DataFrame, key_column: str) -> DataFrame:
    """One row per id with its key and attributes, and one for unknown ids.

    Of several rows of an id, the first in order of all attributes counts.
    """
    attributes = [c for c in staged.columns if c != id_column]
    rows = (
        staged.where(F.col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(F.min(F.struct(*attributes)).alias("_row"))
        .join(keys, id_column)
        .select(F.col("key").alias(key_column), id_column, "_row.*")
    )
    unknown = staged.sparkSession.range(1).select(F.lit(UNKNOWN_KEY).cast("bigint").alias(key_column))
    return rows.unionByName(unknown, allowMissingColumns=True)


def refresh_star(store: LayerStore, staged: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the star schema in ``store`` by one of the staged tables; returns the fact table."""
    known = set(store.tables(LAYER))
    frames = {}
    facts = delivered_pairs(staged["orders"], staged["order_items"], ("order_purchase_timestamp", "customer_id"))
    for name, (source, id_column) in DIMENSIONS.items():
        rows = staged[source]
        ids = rows.select(id_column).where(F.col(id_column).isNotNull()).distinct()
        keys = lasting_keys(ids, store.read(LAYER, f"keys_{name}") if f"keys_{name}" in known else None)
        frames[f"keys_{name}"] = keys
        frames[f"dim_{name}"] = stored(dimension(rows, id_column, keys, f"{name}_key"), f"dim-{name}")
        facts = facts.join(frames[f"dim_{name}"].select(id_column, f"{name}_key"), id_column, "left")
    frames["fact_sales"] = facts.select(
        "order_id", "order_item_id", F.to_date("order_purchase_timestamp").alias("order_date"),
        *[id_column for _, id_column in DIMENSIONS.values()],
        *[F.coalesce(f"{name}_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias(f"{name}_key") for name in DIMENSIONS],
        "price", "freight_value",
    )
    store.replace_layer(LAYER, frames)
    return store.read(LAYER, "fact_sales")
