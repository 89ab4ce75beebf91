"""Approximate jobs within their error bounds; text audits against plain Python."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

from orderlake import schemas as S
from orderlake.operators import analytics, audits
from orderlake.plans import queries
from orderlake.plans.context import Tables


def test_approx_daily_customers_within_5_percent(spark, sf001):
    t = Tables(spark, sf001)
    po = analytics.delivered_person_orders(t.stg("orders"), t.stg("customers"), require_purchase_time=True)
    exact = defaultdict(set)
    for r in po.collect():
        exact[r.order_purchase_timestamp.date()].add(r.customer_unique_id)
    got = {r.order_date: r.approx_customers for r in queries.approx_daily_customers(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - len(v)) <= 0.05 * len(v) for d, v in exact.items())


def test_approx_seller_customers_within_5_percent(spark, sf001):
    people = defaultdict(set)
    for r in Tables(spark, sf001).stg("customers").collect():
        people[r.customer_id].add(r.customer_unique_id)
    exact = defaultdict(set)
    for seller, _, customer in _delivered_items(spark, sf001):
        exact[seller] |= people[customer] - {None}
    got = {r.seller_id: r.approx_customers for r in queries.approx_seller_customers(spark, sf001).collect()}
    assert set(got) == {s for s, found in exact.items() if found}
    assert all(abs(got[s] - len(exact[s])) <= 0.05 * len(exact[s]) for s in got)


def _delivered_items(spark, folder) -> list[tuple]:
    """(seller, product, customer) of every delivered item and order row."""
    t = Tables(spark, folder)
    customers = defaultdict(list)
    for r in t.stg("orders").collect():
        if r.order_id is not None and r.order_status == "delivered":
            customers[r.order_id].append(r.customer_id)
    return [(r.seller_id, r.product_id, c) for r in t.stg("order_items").collect() for c in customers.get(r.order_id, [])]


def test_heavy_hitters(spark, sf001):
    counts = Counter(product for _, product, _ in _delivered_items(spark, sf001))
    n = sum(counts.values())
    got = {r.product_id: r.approx_items for r in queries.heavy_hitter_products(spark, sf001).collect()}
    assert all(p in got for p, c in counts.items() if c >= 0.01 * n)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def _canonical(text: str) -> str:
    folded = " ".join(text.split()).lower()
    return "".join(c for c in unicodedata.normalize("NFD", folded) if not unicodedata.combining(c))


def test_place_name_variants_small(spark):
    # Made-up city spellings differing in case, spacing and accents.
    customers = spark.createDataFrame(
        [("c1", "são paulo"), ("c2", "Sao  Paulo "), ("c3", "sao paulo"), ("c4", None), ("c5", "rio")],
        "customer_id string, customer_city string",
    )
    sellers = spark.createDataFrame([("s1", "SÃO PAULO"), ("s2", "rio")], "seller_id string, seller_city string")
    rows = audits.place_name_variants(customers, sellers).collect()
    assert [(r.canonical_city, r.variants, r.row_count) for r in rows] == [
        ("sao paulo", sorted(["são paulo", "Sao  Paulo ", "sao paulo", "SÃO PAULO"]), 4)
    ]


def test_place_name_variants_match_python(spark, sf001):
    t = Tables(spark, sf001)
    cities = [r[0] for r in t.raw("customers").select("customer_city").collect() if r[0] is not None]
    cities += [r[0] for r in t.raw("sellers").select("seller_city").collect() if r[0] is not None]
    forms = defaultdict(list)
    for c in cities:
        forms[_canonical(c)].append(c)
    want = {k: (sorted(set(v)), len(v)) for k, v in forms.items() if len(set(v)) >= 2}
    got = {r.canonical_city: (r.variants, r.row_count) for r in queries.place_name_variants(spark, sf001).collect()}
    assert got == want


def test_cast_audit_counts_rejects(spark):
    # Made-up raw rows with values the staging casts reject.
    raw = {t: spark.createDataFrame([], S.raw_schema(t)) for t in S.TABLES}
    raw["order_items"] = spark.createDataFrame(
        [("o1", "1", "p", "s", "2018-01-01", "1.5", "x"), ("o1", "40.0", "p", "s", "01/02/2018", "", None)],
        S.raw_schema("order_items"),
    )
    rows = {(r.table_name, r.column_name): (r.bad_values, r.null_values) for r in audits.staging_cast_audit(raw).collect()}
    assert rows[("raw_order_items", "order_item_id")] == (1, 0)
    assert rows[("raw_order_items", "shipping_limit_date")] == (1, 0)
    assert rows[("raw_order_items", "price")] == (0, 1)
    assert rows[("raw_order_items", "freight_value")] == (1, 1)
    assert rows[("raw_orders", "order_purchase_timestamp")] == (0, 0)
    assert len(rows) == 21
