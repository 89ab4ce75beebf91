"""Profiles of raw text columns, to choose their types before staging.

All columns of a table are profiled in one read. Each row becomes one (column,
text) pair per column, and the pairs are reduced to distinct texts with their
number of rows before they are shuffled, so a value that fills half a column is
one row per task. Exact distinct counts, lengths and the type that fits then
come from the distinct texts alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions.casts import accepted_sql, sql_name, sql_string

#: Types that a column may get, the first that takes all its values wins.
FITTING = (("integer", S.STRICT_INT), ("money", S.MONEY), ("timestamp", S.TIMESTAMP))
OTHERWISE = "text"


def fitting_sql() -> str:
    """SQL for the first type of ``FITTING`` that takes all texts of a group, of which one at least is not empty."""
    tries = " ".join(f"WHEN bool_and({accepted_sql(kind, 'value')}) THEN {sql_string(name)}" for name, kind in FITTING)
    return f"CASE {tries} ELSE {sql_string(OTHERWISE)} END"


def profile_columns(raw: DataFrame, table_name: str) -> DataFrame:
    """One row per column of a raw table, also if it has no rows.

    NULLs count as ``null_count`` only. The empty string counts as blank and
    as one distinct text, and every type takes it.
    """
    pairs = ", ".join(f"named_struct('column_name', {sql_string(c)}, 'value', {sql_name(c)})" for c in raw.columns)
    texts = raw.selectExpr(f"inline(array({pairs}))").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    measured = texts.groupBy("column_name").agg(
        F.expr("sum(n) FILTER (WHERE value IS NULL)").alias("null_count"),
        F.expr("sum(n) FILTER (WHERE value = '')").alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
        F.expr(fitting_sql()).alias("fits"),
    )
    names = raw.sparkSession.createDataFrame([(c,) for c in raw.columns], "column_name string")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return names.join(measured, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", zero("null_count"), zero("blank_count"), zero("distinct_count"),
        "min_length", "max_length", F.coalesce("fits", F.lit(OTHERWISE)).alias("fits"),
    )


def raw_column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """The profiles of all raw tables."""
    return reduce(DataFrame.unionByName, [profile_columns(df, f"raw_{t}") for t, df in raw.items()])


def _column_sql(table: str, column: str) -> str:
    whole, decimal = r"'^\s*[+-]?\d+\s*$'", r"'^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$'"
    time = r"'^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\s*$'"
    given = f"FILTER (WHERE {column} <> '')"
    fits = " ".join(
        f"WHEN bool_and(regexp_matches({column}, {p})) {given} THEN '{t}'"
        for p, t in ((whole, "integer"), (decimal, "money"), (time, "timestamp"))
    )
    return (
        f"SELECT 'raw_{table}', '{column}', count(*) FILTER (WHERE {column} IS NULL), count(*) FILTER (WHERE {column} = ''),"
        f" count(DISTINCT {column}), min(length({column})), max(length({column})), CASE {fits} ELSE 'text' END FROM raw_{table}"
    )


#: ``raw_column_profile`` in DuckDB, over the raw tables, for values of usual size.
RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(_column_sql(t, c) for t in S.TABLES for c in S.RAW_COLUMNS[t])
