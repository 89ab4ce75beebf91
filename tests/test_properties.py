"""Properties of staging, marts and the stored refresh."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import strategies as st

from orderlake import schemas as S
from orderlake.operators import quality, staging
from orderlake.plans import queries
from orderlake.plans.context import Tables
from orderlake.plans.refresh import full_refresh
from orderlake.sources import files
from orderlake.sources.tables import LayerStore
from support import rows_as_tuples, same_bag


def test_partitioning_changes_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    spread = {name: t.raw(name).repartition(7) for name in S.TABLES}
    a = quality.standard_suite(t.all_raw(), staging.stage_all(t.all_raw())).results()
    b = quality.standard_suite(spread, staging.stage_all(spread)).results()
    assert same_bag(rows_as_tuples(a), rows_as_tuples(b))


def test_second_refresh_stores_the_same_tables(spark, sf0001):
    root = files.scratch_dir(spark, "twice")
    first = rows_as_tuples(full_refresh(spark, sf0001, root))
    store = LayerStore(spark, root)
    before = {t: rows_as_tuples(store.read(S.STAGING, S.staged_name(t))) for t in S.TABLES}
    second = rows_as_tuples(full_refresh(spark, sf0001, root))
    assert same_bag(first, second) and len(first) == 39
    for t in S.TABLES:
        assert same_bag(before[t], rows_as_tuples(store.read(S.STAGING, S.staged_name(t))))
        assert store.read(S.RAW, t).count() == Tables(spark, sf0001).raw(t).count()


def test_refresh_requires_every_input(spark, sf0001, tmp_path):
    partial = tmp_path / "partial"
    partial.mkdir()
    for t in S.TABLES[:-1]:
        os.symlink(os.path.join(sf0001, f"raw_{t}.parquet"), partial / f"raw_{t}.parquet")
    root = files.scratch_dir(spark, "missing")
    with pytest.raises(FileNotFoundError):
        full_refresh(spark, str(partial), root)
    assert not files.exists(spark, root)


# Made-up raw rows: prices with one, two or three places, blanks, status variants.
_ids = st.sampled_from(["o1", "o2", "o3", "o4", None])
_prices = st.sampled_from(["10.00", "10.0", "10", "0.005", "-1.00", "89.900", "", None])
_status = st.sampled_from(["delivered", "Delivered", "delivered ", "shipped", None])
_times = st.sampled_from(["2021-01-01 10:00:00", "2021-01-01T23:59:59", "2021-01-02", "", None])


def _cents(value: str | None) -> Decimal | None:
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP) if value else None


def _daily_sales(orders: list[tuple], items: list[tuple]) -> list[tuple]:
    """Daily sales of the made-up rows, one pair after the other."""
    staged_orders = {(o, s, datetime.fromisoformat(t) if t else None) for o, s, t in orders}
    staged_items = {(o, int(n) if n else None, _cents(p), _cents(f)) for o, n, p, f in items}
    days: dict = {}
    for o, status, time in staged_orders:
        for i, number, price, freight in staged_items:
            if o is not None and o == i and status == "delivered" and time:
                days.setdefault(time.date(), []).append((o, number, price, freight))
    out = []
    for day, pairs in sorted(days.items()):
        prices, freights = ([x[k] for x in pairs if x[k] is not None] for k in (2, 3))
        mean = (sum(prices) / len(prices)).quantize(Decimal("0.01"), ROUND_HALF_UP) if prices else None
        numbered = sum(x[1] is not None for x in pairs)
        out.append((day, len({x[0] for x in pairs}), numbered, sum(prices) if prices else None, sum(freights) if freights else None, mean))
    return out
