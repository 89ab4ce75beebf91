"""Every version of each order over successive full exports.

Each export is one version of the layer ``order_history``. It holds the rows
that are valid from then on (``open``), the rows that ended with it
(``closed``) and its date (``export``). Ended rows are written once and never
again, so adding an export costs as much as the export, however long the history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.tables import LayerStore

LAYER = "order_history"


def latest_export(store: LayerStore) -> dt.date | None:
    """The date of the last export added, or None before the first."""
    return None if store.current_version(LAYER) is None else store.read(LAYER, "export").first()["added"]


def add_export(store: LayerStore, orders: DataFrame, date: dt.date) -> None:
    """Add the full export ``orders`` of ``date`` to the stored history.

    Rows are told apart by all their columns, NULL equal to NULL; repeated rows
    count once. Adding the latest date again changes nothing, an earlier one is
    an error. A failure leaves the history as it was.
    """
    latest = latest_export(store)
    if latest == date:
        return
    if latest is not None and date < latest:
        raise ValueError(f"exports are added in order of their dates: {date} comes before {latest}")
    columns = orders.columns
    rows = orders.select(*columns, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("present"))
    if latest is not None:
        rows = rows.unionByName(store.read(LAYER, "open").withColumn("present", F.lit(False)))
    # One aggregation over all columns compares the two sides without a join on nullable columns.
    merged = rows.groupBy(*columns).agg(F.max("valid_from").alias("valid_from"), F.max("present").alias("present"))
    still = merged.where("present").select(*columns, F.coalesce("valid_from", F.lit(date)).alias("valid_from"))
    ended = merged.where("NOT present").select(*columns, "valid_from", F.lit(date).alias("valid_to"))
    added = store.spark.createDataFrame([(date,)], "added date")
    store.replace_layer(LAYER, {"open": still, "closed": ended, "export": added})


def order_history(store: LayerStore) -> DataFrame:
    """All versions of all orders with ``valid_from`` and ``valid_to`` (exclusive; NULL: still valid)."""
    read = store.spark.read.parquet
    closed = [read(store.table_path(LAYER, "closed", v)) for v in store.committed_versions(LAYER)]
    still = store.read(LAYER, "open").withColumn("valid_to", F.lit(None).cast("date"))
    return reduce(DataFrame.unionByName, closed, still)


def orders_at(store: LayerStore, date: dt.date) -> DataFrame:
    """The distinct order rows of the last export up to ``date``."""
    valid = (F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date)))
    return order_history(store).where(valid).drop("valid_from", "valid_to")
