"""Whole-row comparisons by hash against Spark's own."""

from __future__ import annotations

import pytest

from orderlake.functions import repeats
from support import rows_as_tuples, same_bag

# Made-up rows: repeats, NULLs and rows that share their key only.
ROWS = [("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1), (None, None), ("b", None), ("b", None), ("c", 3)]
OLD = [("a", 1), (None, None), ("c", 4), ("c", 4), ("b", 1)]


@pytest.mark.parametrize("most_hashes", [0, repeats.MOST_HASHES])
def test_rows_compare_as_a_whole(spark, monkeypatch, most_hashes):
    monkeypatch.setattr(repeats, "MOST_HASHES", most_hashes)
    new, old = (spark.createDataFrame(rows, "k string, n int") for rows in (ROWS, OLD))
    assert same_bag(rows_as_tuples(repeats.distinct_rows(new)), list(set(ROWS)))
    assert same_bag(rows_as_tuples(repeats.rows_not_in(new, old)), [r for r in ROWS if r not in OLD])


def test_only_rows_with_a_repeated_hash_are_moved(spark):
    rows = spark.range(20_000).selectExpr("id % 19990 AS id", "repeat('x', 100) AS text")
    found = repeats.distinct_rows(rows)
    assert found.count() == 19_990
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    moved = [part for part in plan.split("Exchange hashpartitioning")[1:]]
    assert moved and all("LeftSemi" in part for part in moved)
