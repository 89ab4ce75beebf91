"""Structured Streaming over folders of raw export files.

New Parquet files dropped into a table's folder are picked up by Spark's
file source. All watched tables are read as one stream (their columns
unioned by name with a ``_table`` tag), and every micro-batch is applied to
an ``IncrementalStore`` under the micro-batch id. The streaming checkpoint
records which files each batch covered, and the store ignores batch ids it
has already committed, so after a stop the query resumes without losing or
repeating rows, and rows arriving in any order or split give the same
tables as one run over everything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas as S
from orderlake.plans.incremental import IncrementalStore


def watch(spark: SparkSession, folders: dict[str, str], max_files_per_batch: int | None = None) -> DataFrame:
    """One stream over the raw tables in ``folders`` ({table: folder of Parquet files})."""
    streams = []
    for table, folder in folders.items():
        reader = spark.readStream.schema(S.raw_schema(table))
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        streams.append(reader.parquet(folder).withColumn("_table", F.lit(table)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def split_batch(batch: DataFrame, tables: list[str]) -> dict[str, DataFrame]:
    """The rows of each table in one micro-batch, in their raw layout."""
    return {t: batch.where(F.col("_table") == t).select(*S.RAW_COLUMNS[t]) for t in tables}


def start(
    spark: SparkSession,
    folders: dict[str, str],
    store_root: str,
    checkpoint: str,
    marts: tuple[str, ...] = (),
    with_quality: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start maintaining ``store_root`` from the watched folders.

    ``marts`` names the marts kept current; ``with_quality`` re-evaluates the
    check suite after each batch. With ``available_now`` the query processes
    what is there and stops; otherwise it runs on ``processing_time``.
    """
    store = IncrementalStore(spark, store_root)
    tables = list(folders)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch_id, split_batch(batch, tables), marts=marts, with_quality=with_quality)

    writer = watch(spark, folders, max_files_per_batch).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an available-now query has processed everything, re-raising its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
