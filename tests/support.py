"""Helpers shared by the tests: sample locations, DuckDB views, raw frames, bag comparison."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas as S


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duckdb_over(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in S.TABLES:
        con.execute(f"CREATE VIEW raw_{t} AS SELECT * FROM read_parquet('{folder}/raw_{t}.parquet')")
    return con


def raw_frame(spark: SparkSession, table: str, text: str) -> DataFrame:
    """A raw table from headed CSV text: missing columns and empty fields are NULL."""
    lines = [ln for ln in text.strip().splitlines() if ln.strip()]
    header = lines[0].split(",")
    rows = []
    for ln in lines[1:]:
        values = dict(zip(header, ln.split(",")))
        rows.append(tuple((values.get(c) or None) for c in S.RAW_COLUMNS[table]))
    return spark.createDataFrame(rows, S.raw_schema(table))


def rows_as_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    return sorted(a, key=key) == sorted(b, key=key)
