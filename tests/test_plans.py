"""Physical plans of the main jobs have the shape that scales."""

from __future__ import annotations

from orderlake.operators import quality
from orderlake.plans import queries
from orderlake.plans.context import Tables


def _checks(spark, folder):
    t = Tables(spark, folder)
    return quality.standard_suite(t.all_raw(), t.all_staged(), None).results()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators whose specification starts with an ordering, i.e. has no PARTITION BY."""
    found = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        spec = line.split("windowspecdefinition(", 1)[1]
        first = spec.split(",", 1)[0]
        if " ASC" in first or " DESC" in first:
            found.append(first)
    return found


def test_ranks_do_not_gather_rows_in_one_partition(spark, sf001):
    for job in (queries.seller_sales_rank, queries.daily_sales_running_total, queries.top_sellers_per_category):
        plan = _formatted(job(spark, sf001))
        # Only the range-offset table (one row per range partition) is ordered without a partition.
        assert all(w.startswith("_range") for w in _unpartitioned_windows(plan))


def test_checks_make_no_cross_join(spark, sf001):
    plan = _formatted(_checks(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
