"""Stored tables under lasting names that all change at once.

Users query ``mart.daily_sales`` and the like. A refresh writes many tables, one
after the other, and nobody should meet some of them new and others old. Every
refresh has a number, and a table keeps each refresh in a partition of its own::

    {root}/{layer}/{table}/refresh={N}/   Parquet files
    {root}/refreshes/{N}                  written last, holds N

The names are views over the partition whose number is the highest in
``refreshes``. Creating that one small file therefore moves all names to the new
refresh, and a refresh that fails before it moves none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake.concurrency import run_all
from orderlake.functions.casts import sql_name, sql_string
from orderlake.sources import files

REFRESH = "refresh"


class NamedTables:
    """Layers of tables under ``root``, each readable as ``layer.table`` in the session's catalog."""

    def __init__(self, spark: SparkSession, root: str, parallel_writes: int = 4):
        self.spark, self.root, self.parallel_writes = spark, root.rstrip("/"), parallel_writes

    def _commits(self) -> str:
        return files.join(self.root, "refreshes")

    def committed(self) -> list[int]:
        """The numbers of all complete refreshes, oldest first."""
        return sorted(int(n) for n in files.list_names(self.spark, self._commits()) if n.isdigit())

    def begin(self) -> Refresh:
        """A new refresh. Its number was never used, not even by one that failed."""
        started = files.join(self.root, "started")
        number = max((int(n) for n in files.list_names(self.spark, started)), default=0) + 1
        files.create_text(self.spark, files.join(started, str(number)), str(number))
        return Refresh(self, number)

    def sizes(self, tables: dict[str, list[str]]) -> DataFrame:
        """``layer_name``, ``table_name`` and ``row_count`` of every table, read by its name."""
        counts = [
            f"SELECT {sql_string(layer)} AS layer_name, {sql_string(t)} AS table_name, count(*) AS row_count"
            f" FROM {sql_name(layer)}.{sql_name(t)}"
            for layer, names in tables.items()
            for t in names
        ]
        return self.spark.sql(" UNION ALL ".join(counts))


class Refresh:
    """One refresh in the making; it reads what it has written itself."""

    def __init__(self, tables: NamedTables, number: int):
        self.tables, self.spark, self.number = tables, tables.spark, number
        self.written: dict[str, list[str]] = {}

    def _path(self, layer: str, table: str) -> str:
        return files.join(self.tables.root, layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(files.join(self._path(layer, table), f"{REFRESH}={self.number}"))

    def replace_layer(
        self, layer: str, frames: dict[str, DataFrame], on_table_written: Callable[[str, str], None] | None = None
    ) -> None:
        """Write the tables of a layer. They have no effect on the names before ``commit``."""

        def write(table: str, df: DataFrame) -> Callable[[], None]:
            def task() -> None:
                df.write.parquet(files.join(self._path(layer, table), f"{REFRESH}={self.number}"))
                if on_table_written is not None:
                    on_table_written(layer, table)

            return task

        run_all({t: write(t, df) for t, df in frames.items()}, self.tables.parallel_writes)
        self.written[layer] = list(frames)

    def commit(self) -> dict[str, list[str]]:
        """Move all names to this refresh; returns the tables of each layer.

        The views say the same at every refresh, so replacing them changes
        nothing for readers until the number is written.
        """
        latest = f"(SELECT max(CAST(value AS INT)) FROM text.{sql_name(self.tables._commits() + '/*')})"
        first = not self.tables.committed()
        if first:
            files.create_text(self.spark, files.join(self.tables._commits(), str(self.number)), str(self.number))
        for layer, names in self.written.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_name(layer)}")
            for table in names:
                columns = ", ".join(sql_name(c) for c in self.read(layer, table).columns)
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {sql_name(layer)}.{sql_name(table)} AS SELECT {columns}"
                    f" FROM parquet.{sql_name(self._path(layer, table))} WHERE {REFRESH} = {latest}"
                )
        if not first:
            files.create_text(self.spark, files.join(self.tables._commits(), str(self.number)), str(self.number))
        return self.written
