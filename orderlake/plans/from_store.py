"""Jobs that read stored layers instead of the raw exports.

Staging a full history costs more than most reports on it. Once a refresh has
stored the layers, these jobs start from them: the raw exports may be gone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions.casts import sql_name, sql_string
from orderlake.operators import quality
from orderlake.operators.sales import build_marts, daily_sales, shared_pairs, sorted_small
from orderlake.plans.context import LazyTables
from orderlake.plans.refresh import QUALITY_TABLE, marts_from_store, staged_from_store
from orderlake.sources.scratch import stored
from orderlake.sources.tables import LayerStore

#: The columns of each mart that the common form takes: group, rows, total, freight and mean.
MART_COLUMNS: dict[str, tuple[str, str, str, str | None, str]] = {
    "daily_sales": ("order_date", "item_count", "total_sales", "total_freight", "avg_item_price"),
    "seller_order_summary": ("seller_id", "item_count", "total_sales", "total_freight", "avg_item_price"),
    "category_sales_summary": ("product_category_name", "item_count", "total_sales", "total_freight", "avg_item_price"),
    "payment_type_summary": ("payment_type", "payment_count", "total_payment_value", None, "avg_payment_value"),
}


def rebuild_marts(store: LayerStore) -> DataFrame:
    """Replace the mart layer from the stored staging layer; returns all marts in one form."""
    staged = staged_from_store(store)
    pairs = stored(shared_pairs(staged), "pairs")
    store.replace_layer(S.MART, build_marts(staged, pairs=pairs))
    return stacked_marts(marts_from_store(store))


def stacked_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """The rows of all marts with the name of their mart and their group as text."""

    def common(name: str) -> DataFrame:
        group, rows, total, freight, mean = MART_COLUMNS[name]
        return marts[name].select(
            F.lit(name).alias("mart_name"),
            F.col(group).cast("string").alias("group_key"),
            "order_count",
            F.col(rows).alias("row_count"),
            F.col(total).alias("total_value"),
            (F.col(freight) if freight else F.lit(None)).cast("decimal(20,2)").alias("total_freight"),
            F.col(mean).alias("avg_value"),
        )

    return reduce(DataFrame.unionByName, [common(name) for name in S.MARTS])


def sales_revisions(store: LayerStore, new_daily_sales: DataFrame) -> DataFrame:
    """Put ``new_daily_sales`` in the place of the stored mart; returns the days on which the two differ.

    The earlier version stays in the store, so the difference can be read again.
    """
    before = store.current_version(S.MART)
    old = store.spark.read.parquet(store.table_path(S.MART, "daily_sales", before))
    kept = {t: store.read(S.MART, t) for t in store.tables(S.MART) if t != "daily_sales"}
    after = store.replace_layer(S.MART, {**kept, "daily_sales": new_daily_sales})
    new = store.spark.read.parquet(store.table_path(S.MART, "daily_sales", after))
    return changed_days(old, new)


def backfill_daily_sales(
    store: LayerStore, orders: DataFrame, items: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Replace the stored daily sales from ``first`` to ``last`` by those of the staged ``orders`` and ``items``.

    All other days keep their stored rows. Only orders bought in these days are
    joined. The mart has one row per day, so writing it anew costs little; a
    failure leaves the version before in place. Returns the whole mart.
    """
    if first > last:
        raise ValueError(f"the first day {first} comes after the last day {last}")
    day = F.to_date("order_purchase_timestamp")
    corrected = daily_sales(orders.where(day.between(F.lit(first), F.lit(last))), items)
    marts = {t: store.read(S.MART, t) for t in store.tables(S.MART)}
    others = marts["daily_sales"].where(~F.col("order_date").between(F.lit(first), F.lit(last)))
    store.replace_layer(S.MART, {**marts, "daily_sales": sorted_small(others.unionByName(corrected), "order_date")})
    return store.read(S.MART, "daily_sales")


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Days that only one mart has or whose rows differ, NULL equal to NULL."""
    measures = ("order_count", "item_count", "total_sales")
    everything = F.struct(*[c for c in old.columns if c != "order_date"]).alias("row")
    a, b = (df.select("order_date", everything).alias(side) for df, side in ((old, "o"), (new, "n")))
    both = a.join(b, "order_date", "full").where(~F.col("o.row").eqNullSafe(F.col("n.row")))
    value = lambda side: F.coalesce(F.col(f"{side}.row.total_sales"), F.lit(0))
    return both.select(
        "order_date",
        *[F.col(f"{side}.row.{m}").alias(f"{name}_{m}") for m in measures for side, name in (("o", "old"), ("n", "new"))],
        (value("n") - value("o")).cast("decimal(21,2)").alias("sales_change"),
    )


#: What a row behind a failed check is told by; ``line_number`` numbers the items or payments of an order.
ROW_COLUMNS = ("order_id", "line_number", "product_id", "seller_id", "customer_id")
LINE_NUMBERS = {"order_items": "order_item_id", "payments": "payment_sequential"}


def _identified(rows: DataFrame, table: str, check: str) -> DataFrame:
    sources = {c: c for c in ROW_COLUMNS if c in rows.columns} | {"line_number": LINE_NUMBERS.get(table)}
    columns = [
        f"CAST({sql_name(sources[c]) if sources.get(c) else 'NULL'} AS {'INT' if c == 'line_number' else 'STRING'}) AS {c}"
        for c in ROW_COLUMNS
    ]
    return rows.selectExpr(f"{sql_string(check)} AS check_name", *columns)


def rows_sharing_a_key(staged: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows whose key other rows have too, NULL equal to NULL; of a single column, all rows without a key."""
    per_key = staged.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_n"))
    shared = F.col("_n") > 1
    if len(keys) == 1:
        shared |= F.col(f"_{keys[0]}").isNull()
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    # Stored, the usually few keys have a known size, so Spark can send them to the rows and leave these in place.
    return staged.join(stored(per_key.where(shared).drop("_n"), "shared-keys"), same, "left_semi")


def failed_check_rows(store: LayerStore) -> DataFrame:
    """The staged rows behind every stored failure of a key, reference or value check.

    The stored results say what to look for, so tables whose checks passed are
    not read. Without failures there are no rows.
    """
    failed = store.read(S.QUALITY, QUALITY_TABLE).where(F.col("status") == quality.FAIL).select("check_name")
    names = {r.check_name for r in failed.collect()}  # at most one row for each check of the suite
    staged = LazyTables(S.TABLES, lambda t: store.read(S.STAGING, S.staged_name(t)))
    looked_for = {}
    for t, c in quality.NOT_NULL_KEYS:
        looked_for[f"null_check.stg_{t}_{c}"] = t, lambda t=t, c=c: staged[t].where(F.col(c).isNull())
    for t, c in quality.UNIQUE_KEYS:
        looked_for[f"duplicate_check.stg_{t}_{c}"] = t, lambda t=t, c=c: rows_sharing_a_key(staged[t], (c,))
    for t, keys, name in quality.COMPOSITE_KEYS:
        looked_for[f"duplicate_check.stg_{t}_{name}"] = t, lambda t=t, keys=keys: rows_sharing_a_key(staged[t], keys)
    for t, key, parent in quality.REFERENCES:
        looked_for[f"referential_check.{t}_{key}_exists_in_{parent}"] = (
            t, lambda t=t, key=key, parent=parent: quality.reference_orphans(staged[t], key, staged[parent])
        )
    for name, t, c in quality.NON_NEGATIVE:
        looked_for[name] = t, lambda t=t, c=c: staged[t].where(F.col(c) < 0)
    found = [_identified(rows(), t, name) for name, (t, rows) in looked_for.items() if name in names]
    nothing = store.spark.createDataFrame(
        [], "check_name string, order_id string, line_number int, product_id string, seller_id string, customer_id string"
    )
    return reduce(DataFrame.unionByName, found) if found else nothing
