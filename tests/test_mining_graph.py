"""Basket mining and components against brute-force Python over collected baskets."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from orderlake.functions.components import components
from orderlake.operators import graph, mining
from orderlake.plans import queries
from orderlake.plans.context import Tables


def _baskets(df) -> dict[str, set[str]]:
    out: dict[str, set[str]] = defaultdict(set)
    for r in df.collect():
        out[r.order_id].add(r.item)
    return out


def _brute_sets(baskets: dict[str, set[str]], min_orders: int, max_size: int | None = None) -> dict[tuple, int]:
    single = Counter(i for items in baskets.values() for i in items)
    frequent = {i for i, n in single.items() if n >= min_orders}
    found: dict[tuple, int] = {(i,): n for i, n in single.items() if n >= min_orders}
    size = 2
    while max_size is None or size <= max_size:
        counts: Counter = Counter()
        for items in baskets.values():
            for combo in combinations(sorted(items & frequent), size):
                if all(sub in found for sub in combinations(combo, size - 1)):
                    counts[combo] += 1
        level = {k: v for k, v in counts.items() if v >= min_orders}
        if not level:
            break
        found.update(level)
        size += 1
    return found


def test_frequent_sets_small(spark):
    # Made-up baskets: a and b together in three orders, c alone in two.
    rows = [("o1", "a"), ("o1", "b"), ("o2", "a"), ("o2", "b"), ("o3", "a"), ("o3", "b"), ("o3", "c"), ("o4", "c")]
    df = spark.createDataFrame(rows, "order_id string, item string")
    got = {tuple(r.items): r.order_count for r in mining.frequent_sets(df, 2).collect()}
    assert got == {("a",): 3, ("b",): 3, ("c",): 2, ("a", "b"): 3}


def test_product_pairs_match_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    baskets = _baskets(mining.product_baskets(t.stg("orders"), t.stg("order_items")))
    want = {k: v for k, v in _brute_sets(baskets, 3, max_size=2).items() if len(k) == 2}
    got = {(r.product_a, r.product_b): r.order_count for r in queries.product_pair_cooccurrence(spark, sf001).collect()}
    assert got == want


def test_frequent_product_sets_match_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    baskets = _baskets(mining.product_baskets(t.stg("orders"), t.stg("order_items")))
    want = _brute_sets(baskets, 20)
    got = {tuple(r.products): r.order_count for r in queries.frequent_product_sets(spark, sf001).collect()}
    assert got == want and want


def test_association_rules_match_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    baskets = _baskets(
        mining.label_baskets(t.stg("orders"), t.stg("order_items"), t.stg("products"), t.stg("category_translation"))
    )
    n = len(baskets)
    single = Counter(i for items in baskets.values() for i in items)
    pair = Counter(c for items in baskets.values() for c in combinations(sorted(items), 2))
    want = {}
    for (a, b), nab in pair.items():
        if nab >= 10:
            for x, y in ((a, b), (b, a)):
                conf = nab / single[x]
                want[(x, y)] = (nab, round(nab / n, 12), round(conf, 12), round(conf / (single[y] / n), 12))
    got = {
        (r.antecedent, r.consequent): (r.n_ab, round(r.support, 12), round(r.confidence, 12), round(r.lift, 12))
        for r in queries.category_association_rules(spark, sf001).collect()
    }
    assert got == want and want


def _union_find_components(edges):
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, p in edges:
        parent[find(("s", s))] = find(("p", p))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        sellers = sorted(m[1] for m in members if m[0] == "s")
        persons = [m for m in members if m[0] == "p"]
        for s in sellers:
            out[s] = (sellers[0], len(sellers), len(persons))
    return out


def test_components_small(spark):
    # Made-up links: s1-p1-s2 form one community, s3-p2 another.
    edges = spark.createDataFrame([("s2", "p1"), ("s1", "p1"), ("s3", "p2")], "seller_id string, customer_unique_id string")
    nodes = graph.bipartite_components(edges, "seller_id", "customer_unique_id").collect()
    assert {r.node: r.label for r in nodes if r.side == 0} == {"s1": "s1", "s2": "s1", "s3": "s3"}
    assert {r.node: r.label for r in nodes if r.side == 1} == {"p1": "s1", "p2": "s3"}


def test_a_long_chain_is_one_component(spark):
    # Made-up links: 300 sellers, each sharing a buyer with the next.
    rows = [(f"s{i:03}", f"p{j:03}") for i in range(300) for j in (i, i + 1)]
    edges = spark.createDataFrame(rows, "seller_id string, customer_unique_id string")
    nodes = graph.bipartite_components(edges, "seller_id", "customer_unique_id").collect()
    assert len(nodes) == 601 and {r.label for r in nodes} == {"s000"}


def test_buyers_of_one_seller_add_no_links(spark, monkeypatch):
    # Made-up links: 500 buyers of s1, one of whom also bought from s2.
    rows = [("s1", f"p{i:03}") for i in range(500)] + [("s2", "p007")]
    edges = spark.createDataFrame(rows, "seller_id string, customer_unique_id string")
    searched = []

    def recorded(links, *ends):
        searched.append(links.count())
        return components(links, *ends)

    monkeypatch.setattr(graph, "components", recorded)
    nodes = graph.bipartite_components(edges, "seller_id", "customer_unique_id").collect()
    assert len(nodes) == 502 and {r.label for r in nodes} == {"s1"}
    assert searched == [1]


def test_components_match_union_find(spark, sf001):
    t = Tables(spark, sf001)
    edges = [
        (r.seller_id, r.customer_unique_id)
        for r in graph.seller_person_edges(t.stg("orders"), t.stg("order_items"), t.stg("customers")).collect()
    ]
    want = _union_find_components(edges)
    got = {
        r.seller_id: (r.component, r.component_sellers, r.component_persons)
        for r in queries.seller_buyer_components(spark, sf001).collect()
    }
    assert got == want


def test_pairs_ignore_null_products(spark):
    # Made-up orders: NULL products never pair.
    orders = spark.createDataFrame(
        [(f"o{i}", "delivered") for i in range(4)], "order_id string, order_status string"
    )
    items = spark.createDataFrame(
        [(f"o{i}", p) for i in range(4) for p in ("a", "b", None)], "order_id string, product_id string"
    )
    got = mining.product_pair_cooccurrence(orders, items).collect()
    assert [(r.product_a, r.product_b, r.order_count) for r in got] == [("a", "b", 4)]


@pytest.mark.parametrize("min_orders", [1, 2])
def test_frequent_sets_count_each_order_once(spark, min_orders):
    # Made-up basket rows with a repeated (order, item) row.
    df = spark.createDataFrame([("o1", "a"), ("o1", "a"), ("o1", "b")], "order_id string, item string").distinct()
    got = {tuple(r.items): r.order_count for r in mining.frequent_sets(df, min_orders).collect()}
    assert got == ({("a",): 1, ("b",): 1, ("a", "b"): 1} if min_orders == 1 else {})
