"""Loading headed CSV exports into the raw layer.

Each export is read with Spark's CSV reader in fail-fast mode, with no type
inference: every value stays text, so ids keep their leading zeros. Fields
bind to the declared raw columns by header name, and the NULL tokens of
common spreadsheet and dataframe exports become NULL. Rows loaded are
counted on the committed Parquet tables, which Spark answers from the file
footers without reading the data again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas as S
from orderlake.functions.casts import sql_name, sql_string
from orderlake.sources import files
from orderlake.sources.tables import LayerStore, align_by_name

# Text read as NULL: the empty field and the usual missing-value tokens of
# CSV exports written by spreadsheet and dataframe tools.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


class ExportError(ValueError):
    pass


def read_export(
    spark: SparkSession,
    path: str,
    table: str,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
    multiline: bool = False,
) -> DataFrame:
    """One headed, comma-separated UTF-8 export as a raw text table.

    Rows with too few or too many fields fail the job when it runs, and so does
    a part file whose header differs from the first one's;
    ``multiline`` allows quoted line breaks at the cost of unsplittable files.
    """
    df = spark.read.csv(
        path,
        header=True,
        inferSchema=False,
        escape='"',
        mode="FAILFAST",
        enforceSchema=False,
        encoding="UTF-8",
        multiLine=multiline,
    )
    if not df.columns:
        raise ExportError(f"{path} holds no header")
    aligned = align_by_name(df, table)
    tokens = ", ".join(sql_string(t) for t in null_tokens)
    return aligned.selectExpr(
        *[f"CASE WHEN {sql_name(c)} IN ({tokens}) THEN NULL ELSE {sql_name(c)} END AS {sql_name(c)}" for c in aligned.columns]
    )


def check_exports(spark: SparkSession, exports: dict[str, str]) -> None:
    """Fail before anything is written if an export is missing or empty."""
    unknown = [t for t in exports if t not in S.RAW_COLUMNS]
    if unknown:
        raise ExportError(f"unknown tables: {unknown}")
    missing = [p for p in exports.values() if not files.exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"missing exports: {missing}")
    empty = [p for p in exports.values() if files.size(spark, p) == 0]
    if empty:
        raise ExportError(f"zero-byte exports: {empty}")


def ingest(
    spark: SparkSession,
    exports: dict[str, str],
    store: LayerStore,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
    multiline: bool = False,
) -> DataFrame:
    """Replace the raw layer of ``store`` with the exports; report rows per table.

    ``exports`` maps table names (``orders`` ... ``category_translation``)
    to files or folders of CSV parts. All paths are checked first; the raw
    layer is committed only if every table was written.
    """
    check_exports(spark, exports)
    frames = {table: read_export(spark, path, table, null_tokens, multiline) for table, path in exports.items()}
    store.replace_layer(S.RAW, frames)
    return load_counts({t: store.read(S.RAW, t) for t in exports})


def load_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows per raw table, repeats included; an empty table gives 0."""
    frames = [df.selectExpr(f"{sql_string(t)} AS table_name", "count(*) AS row_count") for t, df in raw.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
