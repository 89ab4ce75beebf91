"""Exact comparisons of whole rows that move few of them.

Equal rows have equal hashes. Hashes are small, so they are compared first; the
few that occur more than once are sent to all tasks. Only rows with such a hash
are then compared column by column, and all others stay where they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.scratch import stored

HASH = "_row_hash"
#: Hashes that are sent to every task, 8 bytes each. With more of them, rows are moved instead.
MOST_HASHES = 1_000_000


def _hashed(rows: DataFrame) -> DataFrame:
    return rows.withColumn(HASH, F.xxhash64(*rows.columns))


def _if_few(hashes: DataFrame) -> DataFrame | None:
    found = stored(hashes.select(HASH), "hashes")
    return F.broadcast(found) if found.count() <= MOST_HASHES else None


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows.distinct()``; reads ``rows`` at once to find the hashes that repeat."""
    hashed = _hashed(rows)
    repeated = _if_few(hashed.groupBy(HASH).count().where("count > 1"))
    if repeated is None:
        return rows.distinct()
    single = hashed.join(repeated, HASH, "left_anti").drop(HASH)
    return single.unionByName(hashed.join(repeated, HASH, "left_semi").drop(HASH).distinct())


def _unlike(new: DataFrame, old: DataFrame) -> DataFrame:
    same = reduce(lambda a, b: a & b, [new[c].eqNullSafe(old[c]) for c in new.columns])
    return new.join(old, same, "left_anti")


def rows_not_in(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows of ``new`` without an equal row in ``old``, NULL equal to NULL; reads both at once to compare hashes."""
    old = old.select(*new.columns)
    new_hashed, old_hashed = _hashed(new), _hashed(old)
    shared = _if_few(new_hashed.select(HASH).distinct().join(old_hashed.select(HASH), HASH, "left_semi"))
    if shared is None:
        return _unlike(new, old)
    apart = new_hashed.join(shared, HASH, "left_anti").drop(HASH)
    alike = [side.join(shared, HASH, "left_semi").drop(HASH) for side in (new_hashed, old_hashed)]
    return apart.unionByName(_unlike(*alike))
