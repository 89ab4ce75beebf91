"""Tables stored clustered on a key, so that joins on it move no rows.

Spark buckets put all rows of a key into one file per table, and tables with the
same buckets join file by file without a shuffle. A key that holds a large share
of the rows would fill one file, though, and one task. Such keys are cut into a
grid: the rows of the one side are dealt to its rows, those of the other side to
its columns, and each is copied along its line. Every pair of rows then meets in
exactly one cell, and cells are buckets like any other key.

``parent`` is the table with the key's own rows (orders), the others are its
``children`` (items, payments). ``read`` leaves the copies out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.casts import sql_name
from orderlake.sources import files
from orderlake.sources.scratch import stored

#: Rows of one key that may lie in one file.
KEY_ROWS = 100_000
CELL, COPY = "_cell", "_copy"


def _cut_keys(parent: DataFrame, children: list[DataFrame], key: str, key_rows: int) -> DataFrame:
    """``key``, ``_rows`` and ``_columns`` of the grid, for keys with over ``key_rows`` rows in a table."""
    sizes = None
    for k, df in enumerate([parent, *children]):
        counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > key_rows)
        part = counted.select(key, F.lit(k == 0).alias("is_parent"), F.ceil(F.col("n") / key_rows).alias("parts"))
        sizes = part if sizes is None else sizes.unionByName(part)
    parts = lambda of_parent: F.coalesce(F.max(F.when(F.col("is_parent") == of_parent, F.col("parts"))), F.lit(1))
    return sizes.groupBy(key).agg(parts(True).alias("_rows"), parts(False).alias("_columns"))


def _in_cells(df: DataFrame, cut: DataFrame, key: str, is_parent: bool, buckets: int) -> DataFrame:
    """``df`` with its cell and whether the row is a copy; rows without a key never join and are spread."""
    spread = F.xxhash64(*df.columns)
    rows, columns = F.coalesce("_rows", F.lit(1)), F.coalesce("_columns", F.lit(1))
    line: Column = F.pmod(spread, rows if is_parent else columns)
    along = F.sequence(F.lit(0).cast("bigint"), (columns if is_parent else rows) - 1)
    cell = (line * columns + F.col(COPY)) if is_parent else (F.col(COPY) * columns + line)
    return (
        df.join(cut, key, "left")
        .withColumn(COPY, F.explode(along))
        .withColumn(CELL, F.when(F.col(key).isNull(), F.pmod(spread, F.lit(buckets))).otherwise(cell))
        .select(*df.columns, CELL, COPY)
    )


class ClusteredTables:
    """Bucketed tables of one catalog ``database``, with their files under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark, self.database, self.root = spark, database, root

    def _name(self, table: str) -> str:
        return f"{sql_name(self.database)}.{sql_name(table)}"

    def store(
        self, parent: tuple[str, DataFrame], children: dict[str, DataFrame], key: str, buckets: int, key_rows: int = KEY_ROWS
    ) -> None:
        """Store all tables in the same ``buckets`` of ``key``, one file for each bucket."""
        name, df = parent
        tables = {t: stored(x, t) for t, x in {name: df, **children}.items()}
        cut = stored(_cut_keys(tables[name], [tables[t] for t in children], key, key_rows), "cut-keys")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_name(self.database)}")
        for t, x in tables.items():
            placed = _in_cells(x, cut, key, t == name, buckets).repartition(buckets, key, CELL)
            writer = placed.write.format("parquet").mode("overwrite").option("path", files.join(self.root, t))
            writer.bucketBy(buckets, key, CELL).sortBy(key, CELL).saveAsTable(self._name(t))

    def read(self, table: str) -> DataFrame:
        """The rows of a stored table, each once."""
        return self.spark.table(self._name(table)).where(F.col(COPY) == 0).drop(CELL, COPY)

    def join(self, parent: DataFrame | str, child: DataFrame | str, key: str) -> DataFrame:
        """Each row of ``child`` with each of ``parent`` of the same key, bucket by bucket.

        Both are stored tables, by name, or ``cells`` of them narrowed to some rows and columns.
        """
        left, right = (self.cells(x) if isinstance(x, str) else x for x in (child, parent))
        return left.drop(COPY).join(right.drop(COPY).hint("merge"), [key, CELL]).drop(CELL)

    def cells(self, table: str) -> DataFrame:
        """A stored table with its copies, to be filtered and then joined. Keep the key and ``_cell``."""
        return self.spark.table(self._name(table))
