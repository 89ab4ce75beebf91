"""File-system helpers over Hadoop's FileSystem API.

Paths may live on any store Spark can reach (local disk, HDFS, object
stores); every check goes through the session's Hadoop configuration rather
than the driver's local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Codec of stored tables. Ids written in hexadecimal digits take half the space of the default codec.
COMPRESSION = "zstd"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def size(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path`` (a file or a folder)."""
    fs, p = _fs_and_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it already exists."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [r.strip("/") for r in rest])


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate data under the session's shared checkpoint folder."""
    from orderlake.session import checkpoint_dir

    return join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
