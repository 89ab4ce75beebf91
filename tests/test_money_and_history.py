"""Payouts, double counting, backfills, order history and the star schema."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from orderlake.operators import payouts
from orderlake.plans import history, queries, star
from orderlake.plans.context import Tables
from orderlake.sources import files
from orderlake.sources.tables import LayerStore
from support import rows_as_tuples, same_bag

ITEM = "order_id string, seller_id string, price decimal(10,2), freight_value decimal(10,2)"


def plain_payouts(orders, items, payments) -> list[tuple]:
    """Shares in fractions, one order at a time."""
    delivered = {o for o, status in orders if status == "delivered"}
    paid, sold = Counter(), defaultdict(Counter)
    for o, value in payments:
        if o is not None and o in delivered:
            paid[o] += int((value or 0) * 100)
    for o, seller, price, freight in items:
        sold[o][seller] += int(((price or 0) + (freight or 0)) * 100)
    money = lambda cents: Decimal(cents) / 100
    out = []
    for o in {o for o, _ in payments if o in paid}:
        whole = sum(sold[o].values())
        if not whole:
            out.append((o, None, money(0), money(paid[o]), money(paid[o])))
            continue
        exact = {s: Fraction(paid[o] * part, whole) for s, part in sold[o].items()}
        down = {s: math.floor(x) for s, x in exact.items()}
        most_lost = sorted(exact, key=lambda s: (down[s] - exact[s], s is None, (s or "").encode()))
        for s in most_lost[: paid[o] - sum(down.values())]:
            down[s] += 1
        out += [(o, s, money(sold[o][s]), money(paid[o]), money(down[s])) for s in exact]
    return out


def test_payouts_of_odd_orders_add_up(spark):
    # Made-up orders: thirds of a cent, refunds, no items, worthless items, no seller, repeated and missing ids.
    d = Decimal
    orders = [("a", "delivered"), ("a", "delivered"), *[(o, "delivered") for o in "bcdefg"], ("x", "shipped"), (None, "delivered")]
    items = [("a", s, d("1.00"), None) for s in ("s1", "s2", "s3")] + [("b", "s1", d("5.00"), d("0.01")), ("b", None, d("2.50"), None)]
    items += [("d", "s1", d("3.00"), d("0.00")), ("d", "s2", d("-3.00"), None), (None, "s1", d("1.00"), None), ("x", "s1", d("1.00"), None)]
    items += [("e", "s1", d("7.00"), None), ("e", "s2", d("-2.00"), None), ("f", "s1", d("-7.00"), None), ("f", "s2", d("3.00"), None)]
    items += [("g", s, d("0.10"), None) for s in ("s2", "s1", None)]
    payments = [("a", d("1.00")), ("b", d("9.99")), ("b", None), ("c", d("4.00")), ("d", d("6.00")), ("e", d("0.99")), ("f", d("1.01"))]
    payments += [("g", d("-0.10")), ("x", d("1.00")), (None, d("1.00"))]
    got = rows_as_tuples(
        payouts.seller_payouts(
            spark.createDataFrame(orders, "order_id string, order_status string"),
            spark.createDataFrame(items, ITEM),
            spark.createDataFrame(payments, "order_id string, payment_value decimal(10,2)"),
        )
    )
    assert same_bag([(*r[:2], *map(float, r[2:])) for r in got], [(*r[:2], *map(float, r[2:])) for r in plain_payouts(orders, items, payments)])
    total = Counter()
    for o, _, _, paid, payout in got:
        total[o, paid] += payout
    assert len(total) == 7 and all(paid == value for (_, paid), value in total.items())


def test_payouts_match_fractions(spark, odd_dir):
    t = Tables(spark, odd_dir)
    plain = plain_payouts(
        rows_as_tuples(t.stg("orders").select("order_id", "order_status")),
        rows_as_tuples(t.stg("order_items").select("order_id", "seller_id", "price", "freight_value")),
        rows_as_tuples(t.stg("payments").select("order_id", "payment_value")),
    )
    plain = {(o, s): tuple(map(float, rest)) for o, s, *rest in plain}
    got = rows_as_tuples(queries.seller_payouts(spark, odd_dir))
    assert len(got) == len(plain) > 100
    assert {(o, s): tuple(map(float, rest)) for o, s, *rest in got} == plain


def test_every_export_can_be_read_again(spark):
    # Made-up exports: a changed row, one that goes and comes back, a repeated one, NULLs, and an export without rows.
    exports = {
        dt.date(2024, 1, 1): [("a", "new"), ("b", None), ("b", None), (None, None)],
        dt.date(2024, 2, 1): [("a", "sent"), (None, None)],
        dt.date(2024, 3, 1): [("a", "sent"), ("b", None)],
        dt.date(2024, 4, 1): [],
        dt.date(2024, 5, 1): [("a", "sent")],
    }
    store = LayerStore(spark, files.scratch_dir(spark, "history"))
    frame = lambda rows: spark.createDataFrame(rows, "order_id string, order_status string")
    for date, rows in exports.items():
        history.add_export(store, frame(rows), date)
        history.add_export(store, frame([("z", "z")]), date)
    for date, rows in exports.items():
        assert same_bag(rows_as_tuples(history.orders_at(store, date)), list(set(rows)))
    jan, feb, mar, apr, may = exports
    want = [("a", "new", jan, feb), ("b", None, jan, feb), (None, None, jan, mar), ("a", "sent", feb, apr), ("b", None, mar, apr), ("a", "sent", may, None)]
    assert same_bag(rows_as_tuples(history.order_history(store)), want)
    with pytest.raises(ValueError):
        history.add_export(store, frame([]), apr)
