"""Session helpers: a builder with sensible defaults and the checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(
    master: str | None = None, app_name: str = "orderlake", conf: dict[str, str] | None = None
) -> SparkSession:
    """Create or get a session with adaptive execution on and the web UI off.

    ``conf`` adds or overrides settings, e.g. ``{"spark.sql.shuffle.partitions": "8"}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    defaults.update(conf or {})
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's ``spark.checkpoint.dir``. When that is unset
    and the session runs in local mode (tests, single machine), a fresh
    folder is created and recorded in the session; on a cluster an unset
    setting is an error, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="orderlake-checkpoints-")
        spark.conf.set(CHECKPOINT_SETTING, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
