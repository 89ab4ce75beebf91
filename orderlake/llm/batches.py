"""Running a text function over a table in Arrow batches.

``add_columns`` is the one place where documents cross into Python: the
caller gives a function from a list of texts to lists of column values, and
Spark keeps partitioning the rows. Batches are cut so that a task never holds
more than a few megabytes of text at once, apart from a single longer text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.sources import files

BATCH_BYTES = 4 << 20

#: From the texts of one batch (None for NULL) to one sequence of values per new column.
TextFunction = Callable[[list], list]


def slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``limit`` bytes in ``column`` each."""
    rows = batch.num_rows
    per_row = max(1, batch.column(batch.schema.get_field_index(column)).nbytes // max(rows, 1))
    step = max(1, limit // per_row)
    for start in range(0, rows, step):
        yield batch.slice(start, step)


def frees_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` with its unused memory returned to the system at its end.

    Python workers live on after a task. Without this each idle one keeps the
    memory that its largest batch took, next to those that work.
    """

    @wraps(run)
    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return task


def add_columns(
    df: DataFrame,
    fields: str,
    make: Callable[[], TextFunction],
    text: str = "text",
    keep: list[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """``df`` with the columns of the DDL string ``fields`` computed from ``text``.

    ``make`` runs once per task and returns the text function, so that it can
    load a model first. ``keep`` names the input columns to return (default:
    all). A new column replaces an input column of the same name.
    """
    new = StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    schema = StructType([df.schema[c] for c in kept] + list(new))
    source = df.select(*[f"`{c}`" for c in dict.fromkeys([*kept, text])])
    arrow = to_arrow_schema(schema)

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for whole in batches:
            for part in slices(whole, text, batch_bytes):
                values = function(part.column(part.schema.get_field_index(text)).to_pylist())
                columns = [part.column(part.schema.get_field_index(c)) for c in kept]
                columns += [
                    v if isinstance(v, pa.Array) else pa.array(v, arrow.field(len(kept) + i).type)
                    for i, v in enumerate(values)
                ]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow
                )

    return source.mapInArrow(run, schema)


def where_text(df: DataFrame, make: Callable[[], Callable[[list], list]], text: str = "text") -> DataFrame:
    """The rows of ``df`` for whose ``text`` the function that ``make`` returns says true."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for whole in batches:
            for part in slices(whole, text):
                texts = part.column(part.schema.get_field_index(text)).to_pylist()
                yield part.filter(pa.array(function(texts), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{table}.parquet"))
