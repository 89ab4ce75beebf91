"""Lazy access to the raw and staged tables of one source folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas as S
from orderlake.operators import staging
from orderlake.sources import raw as raw_source
from orderlake.sources.scratch import stored


class Tables:
    """Raw tables read from ``source_dir`` and their staged forms.

    With ``materialize`` the staged tables are stored (written once as Parquet
    to the session's shared scratch folder) the first time they are asked
    for. Jobs that read a staged table in several branches use this: the
    branches push different filters below the de-duplication, so Spark
    cannot share one shuffle between them and would otherwise re-stage the
    table once per branch.
    """

    def __init__(self, spark: SparkSession, source_dir: str, materialize: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.materialize = materialize
        self._raw: dict[str, DataFrame] = {}
        self._stg: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = raw_source.read_raw(self.spark, self.source_dir, table)
        return self._raw[table]

    def stg(self, table: str) -> DataFrame:
        if table not in self._stg:
            staged = staging.stage_table(self.raw(table), table)
            if self.materialize:
                staged = stored(staged, S.staged_name(table))
            self._stg[table] = staged
        return self._stg[table]

    def all_raw(self) -> dict[str, DataFrame]:
        return {t: self.raw(t) for t in S.TABLES}

    def all_staged(self) -> dict[str, DataFrame]:
        """All seven staged tables; when materializing, they are written as concurrent jobs."""
        if self.materialize:
            from orderlake.concurrency import run_all

            run_all({t: (lambda t=t: self.stg(t)) for t in S.TABLES if t not in self._stg})
        return {t: self.stg(t) for t in S.TABLES}


class LazyTables(Mapping):
    """Read-only mapping that builds each table on first access."""

    def __init__(self, names: tuple[str, ...], build: Callable[[str], DataFrame]):
        self._names = names
        self._build = build
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
