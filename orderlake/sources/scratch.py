"""Intermediate tables in the session's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.sources import files


def stored(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh scratch folder and read it back.

    Later reads take only the columns and row groups they need, and a lost
    executor costs a read, not a recomputation.
    """
    path = files.scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path, partitionBy=partition_by, compression=files.COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
