"""Stored layers: versioned table sets, append by name and keyed writes.

A ``LayerStore`` keeps each layer (raw, staging, mart, quality) under a
root folder as numbered versions::

    {root}/{layer}/v{N}/{table}/      Parquet files of one table
    {root}/{layer}/v{N}/_COMMITTED    written last; lists the tables

A layer is replaced by writing every table into a new version folder and
only then creating its ``_COMMITTED`` marker; the current version is the
highest committed one. A failed or interrupted refresh therefore never
exposes a half-written layer, and readers keep seeing the previous
complete version. Nothing is appended to a committed version, so a rerun
cannot double any row.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas as S
from orderlake.functions.casts import sql_name
from orderlake.sources import files

# Staged tables whose files are sorted on their lookup key.
KEYED_TABLES: dict[str, str] = {
    "stg_orders": "order_id",
    "stg_order_items": "order_id",
    "stg_payments": "order_id",
    "stg_products": "product_id",
    "stg_customers": "customer_id",
    "stg_sellers": "seller_id",
}


class LayerStore:
    """Versioned layers under ``root`` with atomic commit per layer."""

    def __init__(self, spark: SparkSession, root: str, parallel_writes: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parallel_writes = parallel_writes

    # Locations
    def _layer_dir(self, layer: str) -> str:
        return files.join(self.root, layer)

    def _version_dir(self, layer: str, version: int) -> str:
        return files.join(self._layer_dir(layer), f"v{version}")

    def _marker(self, layer: str, version: int) -> str:
        return files.join(self._version_dir(layer, version), "_COMMITTED")

    def _versions(self, layer: str) -> list[int]:
        names = files.list_names(self.spark, self._layer_dir(layer))
        return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())

    def committed_versions(self, layer: str) -> list[int]:
        """Every committed version of a layer, oldest first."""
        return [v for v in self._versions(layer) if files.exists(self.spark, self._marker(layer, v))]

    def current_version(self, layer: str) -> int | None:
        for v in reversed(self._versions(layer)):
            if files.exists(self.spark, self._marker(layer, v)):
                return v
        return None

    def _next_version(self, layer: str) -> int:
        return max(self._versions(layer), default=0) + 1

    def table_path(self, layer: str, table: str, version: int | None = None) -> str:
        v = version if version is not None else self.current_version(layer)
        if v is None:
            raise FileNotFoundError(f"layer {layer} has no committed version under {self.root}")
        return files.join(self._version_dir(layer, v), table)

    # Reading
    def read(self, layer: str, table: str) -> DataFrame:
        """The committed version of a table."""
        return self.spark.read.parquet(self.table_path(layer, table))

    def tables(self, layer: str) -> list[str]:
        v = self.current_version(layer)
        text = files.read_text(self.spark, self._marker(layer, v)) if v is not None else None
        return json.loads(text)["tables"] if text else []

    # Writing
    def replace_layer(
        self,
        layer: str,
        frames: dict[str, DataFrame],
        on_table_written: Callable[[str, str], None] | None = None,
    ) -> int:
        """Write every frame into a new version, then commit it as the layer.

        Tables are written as concurrent jobs. ``on_table_written(layer,
        table)`` is called after each table write; if it (or a write)
        raises, the layer keeps its previous version.
        """
        from orderlake.concurrency import run_all

        version = self._next_version(layer)

        def write(table: str, df: DataFrame) -> Callable[[], None]:
            def task() -> None:
                path = files.join(self._version_dir(layer, version), table)
                write_keyed(df, path, KEYED_TABLES.get(table) if layer == S.STAGING else None)
                if on_table_written is not None:
                    on_table_written(layer, table)

            return task

        run_all({t: write(t, df) for t, df in frames.items()}, self.parallel_writes)
        payload = json.dumps({"version": version, "tables": sorted(frames)})
        files.create_text(self.spark, self._marker(layer, version), payload)
        return version

    def register_views(self, layer: str) -> None:
        """Point catalog views ``{layer}.{table}`` at the committed version.

        The layer's namespace is created if absent; each view is replaced
        by a statement naming the committed files, so queries by name move
        to the new version together with the commit.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_name(layer)}")
        for table in self.tables(layer):
            path = self.table_path(layer, table)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {sql_name(layer)}.{sql_name(table)} "
                f"AS SELECT * FROM parquet.{sql_name(path)}"
            )


def write_keyed(df: DataFrame, path: str, key: str | None) -> None:
    """Write ``df`` as Parquet at ``path``, each file sorted on ``key`` when given.

    Sorting within each task's output needs no shuffle, so a key holding a
    large share of rows cannot turn into one oversized task; the sorted
    files give tight per-row-group key ranges that readers use to skip
    data on key lookups and joins.
    """
    out = df.sortWithinPartitions(key) if key else df
    out.write.mode("errorifexists").parquet(path, compression=files.COMPRESSION)


class UnknownColumnsError(ValueError):
    pass


def align_by_name(batch: DataFrame, table: str) -> DataFrame:
    """Project ``batch`` onto the raw layout of ``table`` by column name.

    Absent columns become NULL text; a column the table lacks is an error,
    raised before anything is written.
    """
    declared = S.RAW_COLUMNS[table]
    unknown = [c for c in batch.columns if c not in declared]
    if unknown:
        raise UnknownColumnsError(f"columns not in raw {table}: {unknown}")
    present = set(batch.columns)
    return batch.selectExpr(
        *[
            f"CAST({sql_name(c)} AS STRING) AS {sql_name(c)}" if c in present else f"CAST(NULL AS STRING) AS {sql_name(c)}"
            for c in declared
        ]
    )


def append_by_name(batch: DataFrame, table: str, path: str) -> None:
    """Append ``batch`` to the raw table stored at ``path``, matching columns by name."""
    align_by_name(batch, table).write.mode("append").parquet(path)
