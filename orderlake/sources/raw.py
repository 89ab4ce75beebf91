"""Readers for the raw layer stored as Parquet.

A raw table is stored as ``raw_{table}.parquet`` (a file or a folder of
part files) under a source folder. Readers always project the declared
columns by name, in declared order, as text, so column pruning reaches the
Parquet scan and a reordered file still binds correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas as S
from orderlake.functions.casts import sql_name
from orderlake.sources import files


def raw_path(source_dir: str, table: str) -> str:
    return files.join(source_dir, f"raw_{table}.parquet")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared raw layout of ``table``."""
    return df.selectExpr(*[f"CAST({sql_name(c)} AS STRING) AS {sql_name(c)}" for c in S.RAW_COLUMNS[table]])


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table from ``source_dir``."""
    return conform(spark.read.parquet(raw_path(source_dir, table)), table)


def read_raw_tables(
    spark: SparkSession, source_dir: str, tables: tuple[str, ...] = S.TABLES
) -> dict[str, DataFrame]:
    """Read the raw tables named in ``tables`` (all seven by default)."""
    return {t: read_raw(spark, source_dir, t) for t in tables}
