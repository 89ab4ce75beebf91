"""Staging exports that hold values the conversions reject.

The plain staging jobs stop at the first value they cannot convert. Here each raw
row is tried first: rows with a bad value are set aside with the names of the
columns at fault and all their texts, and the others are staged as usual. A run
over a dirty export then ends, and nothing is lost: every raw row is either
staged or in quarantine, from where it can be mended and sent again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from orderlake import schemas as S
from orderlake.functions.casts import accepted_sql, sql_name, sql_string
from orderlake.operators.staging import stage_table
from orderlake.sources.tables import LayerStore

QUARANTINE = "quarantine"


def bad_columns_sql(table: str) -> str:
    """SQL array of the raw columns whose value the staging of ``table`` rejects, in raw order.

    NULL and empty texts are never rejected.
    """
    spec = sorted(S.STAGING_SPECS[table], key=lambda c: S.RAW_COLUMNS[table].index(c.source))
    tried = [c for c in spec if c.kind not in (S.TEXT, S.BLANK_TO_NULL)]
    flags = [f"CASE WHEN NOT {accepted_sql(c.kind, c.source)} THEN {sql_string(c.source)} END" for c in tried]
    return f"array_compact(array({', '.join(flags)}))" if flags else "CAST(array() AS array<string>)"


def split_bad_rows(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows that can be staged, rows in quarantine) of a raw table; repeated rows are kept."""
    tried = raw.selectExpr("*", f"{bad_columns_sql(table)} AS bad_columns")
    values = ", ".join(sql_name(c) for c in S.RAW_COLUMNS[table])
    good = tried.where("size(bad_columns) = 0").select(*raw.columns)
    bad = tried.where("size(bad_columns) > 0").selectExpr(
        f"{sql_string('raw_' + table)} AS table_name", "bad_columns", f"array({values}) AS raw_values"
    )
    return good, bad


def stage_with_quarantine(raw: dict[str, DataFrame], store: LayerStore) -> DataFrame:
    """Store the staging layer without the bad rows, and the bad rows in the layer ``quarantine``, which is returned."""
    parts = {t: split_bad_rows(df, t) for t, df in raw.items()}
    bad = reduce(DataFrame.unionByName, [bad for _, bad in parts.values()])
    store.replace_layer(QUARANTINE, {"rejected_rows": bad})
    store.replace_layer(S.STAGING, {S.staged_name(t): stage_table(good, t) for t, (good, _) in parts.items()})
    return store.read(QUARANTINE, "rejected_rows")
