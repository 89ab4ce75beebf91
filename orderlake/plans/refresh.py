"""Full refresh: rebuild the raw, staging, mart and quality layers.

Each layer is built from the previous layer *as stored*, so every step
reads committed Parquet instead of re-deriving its input: lineage is cut at
each layer, a lost executor costs at most the layer being written, and the
stored tables are exactly what later jobs and users read. A layer becomes
visible only when all its tables are written (``LayerStore``), so a failed
run leaves every earlier complete layer readable and a restart simply runs
again from the inputs. Failed checks are results, not errors: the refresh
finishes and returns them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas as S
from orderlake.concurrency import run_all
from orderlake.operators import quality, staging
from orderlake.operators.sales import build_marts, shared_pairs
from orderlake.sources import files
from orderlake.sources.named import NamedTables, Refresh
from orderlake.sources.raw import raw_path, read_raw
from orderlake.sources.scratch import stored
from orderlake.sources.tables import LayerStore

QUALITY_TABLE = "data_quality_results"


def staged_from_store(store: LayerStore) -> dict[str, DataFrame]:
    return {t: store.read(S.STAGING, S.staged_name(t)) for t in S.TABLES}


def raw_from_store(store: LayerStore) -> dict[str, DataFrame]:
    return {t: store.read(S.RAW, t) for t in S.TABLES}


def marts_from_store(store: LayerStore) -> dict[str, DataFrame]:
    return {m: store.read(S.MART, m) for m in S.MARTS}


def refresh_from_raw(
    store: LayerStore | Refresh,
    on_table_written: Callable[[str, str], None] | None = None,
) -> DataFrame:
    """Rebuild staging, marts and quality from the store's committed raw layer."""
    raw = raw_from_store(store)
    staged: dict[str, DataFrame] = {}

    def stage(t: str) -> Callable[[], None]:
        return lambda: staged.update({t: staging.stage_stored(raw[t], t)})

    run_all({t: stage(t) for t in S.TABLES})
    store.replace_layer(S.STAGING, {S.staged_name(t): staged[t] for t in S.TABLES}, on_table_written)
    st = staged_from_store(store)
    # Items joined to delivered orders once; the item marts and the
    # reconciliation aggregate this one join.
    pairs = stored(shared_pairs(st), "pairs")
    store.replace_layer(S.MART, build_marts(st, pairs=pairs), on_table_written)
    results = quality.Suite(raw, st, marts_from_store(store), pairs).results()
    store.replace_layer(S.QUALITY, {QUALITY_TABLE: results}, on_table_written)
    return store.read(S.QUALITY, QUALITY_TABLE)


def _require_inputs(spark: SparkSession, source_dir: str) -> None:
    missing = [t for t in S.TABLES if not files.exists(spark, raw_path(source_dir, t))]
    if missing:
        raise FileNotFoundError(f"missing raw inputs in {source_dir}: {missing}")


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    store_root: str,
    on_table_written: Callable[[str, str], None] | None = None,
) -> DataFrame:
    """Replace every layer under ``store_root`` from the raw tables in ``source_dir``.

    All seven inputs are checked before anything is written. Returns the
    stored quality results (39 rows with status).
    """
    _require_inputs(spark, source_dir)
    store = LayerStore(spark, store_root)
    store.replace_layer(S.RAW, {t: read_raw(spark, source_dir, t) for t in S.TABLES}, on_table_written)
    return refresh_from_raw(store, on_table_written)


def refresh_by_name(
    spark: SparkSession,
    source_dir: str,
    root: str,
    on_table_written: Callable[[str, str], None] | None = None,
) -> DataFrame:
    """Rebuild every layer and move the names ``layer.table`` to it, all at once.

    If anything fails, the names stay on the refresh before. Returns the rows
    found under each name.
    """
    _require_inputs(spark, source_dir)
    tables = NamedTables(spark, root)
    refresh = tables.begin()
    refresh.replace_layer(S.RAW, {t: read_raw(spark, source_dir, t) for t in S.TABLES}, on_table_written)
    refresh_from_raw(refresh, on_table_written)
    return tables.sizes(refresh.commit())


def quality_history(store: LayerStore) -> DataFrame:
    """The check results of every committed refresh, with the refresh's version number.

    Each refresh stores its results as a new version of the quality layer,
    so failures can be followed from one refresh to the next.
    """
    frames = [
        store.spark.read.parquet(store.table_path(S.QUALITY, QUALITY_TABLE, v)).selectExpr(
            f"{v} AS version", *quality.RESULT_COLUMNS
        )
        for v in store.committed_versions(S.QUALITY)
    ]
    if not frames:
        raise FileNotFoundError(f"no committed quality results under {store.root}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
