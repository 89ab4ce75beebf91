"""Clustered tables, names that change at once, quarantine and jobs over stored layers."""

from __future__ import annotations

import os

import pytest

from orderlake import schemas as S
from orderlake.operators import quarantine, staging
from orderlake.plans import from_store, queries, refresh
from orderlake.plans.context import Tables
from orderlake.sources import files
from orderlake.sources.clustered import ClusteredTables
from orderlake.sources.tables import LayerStore
from support import rows_as_tuples, same_bag

NAMES = {S.RAW: S.TABLES, S.STAGING: tuple(map(S.staged_name, S.TABLES)), S.MART: S.MARTS, S.QUALITY: (refresh.QUALITY_TABLE,)}


def test_clustered_join_moves_no_rows_and_splits_large_keys(spark):
    # Made-up orders and items: "hot" has many rows on both sides, some rows have no key.
    orders = [("hot", i) for i in range(35)] + [(f"o{i}", i) for i in range(50)] + [(None, i) for i in range(40)]
    items = [("hot", -i) for i in range(95)] + [(f"o{i % 60}", -i) for i in range(200)] + [(None, -1)]
    parent, child = (spark.createDataFrame(x, f"k string, {c} int") for x, c in ((orders, "a"), (items, "b")))
    tables = ClusteredTables(spark, "clustered_test", files.scratch_dir(spark, "clustered"))
    tables.store(("parent", parent), {"child": child}, "k", buckets=4, key_rows=10)
    joined = tables.join("parent", "child", "k")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    want = [(k, b, a) for k, b in items for j, a in orders if k is not None and k == j]
    assert same_bag(rows_as_tuples(joined.select("k", "b", "a")), want)
    assert same_bag(rows_as_tuples(tables.read("parent")), orders) and same_bag(rows_as_tuples(tables.read("child")), items)
    in_cells = tables.cells("child").where("k = 'hot'").groupBy("_cell").count().collect()
    assert len(in_cells) > 10 and max(r["count"] for r in in_cells) < 30


def test_names_move_together(spark, sf0001, odd_dir):
    root = files.scratch_dir(spark, "named")
    first = {tuple(r) for r in refresh.refresh_by_name(spark, sf0001, root).collect()}
    t = Tables(spark, sf0001)
    assert {(layer, name) for layer, name, _ in first} == {(layer, name) for layer, names in NAMES.items() for name in names}
    assert ("staging", "stg_orders", t.stg("orders").count()) in first and ("quality", refresh.QUALITY_TABLE, 39) in first
    reader = spark.table("mart.daily_sales")
    before = rows_as_tuples(reader)

    def fail_at_the_end(layer: str, table: str) -> None:
        if layer == S.QUALITY:
            raise RuntimeError("stopped before the refresh was complete")

    with pytest.raises(RuntimeError):
        refresh.refresh_by_name(spark, odd_dir, root, on_table_written=fail_at_the_end)
    sizes = lambda: {(layer, n, spark.table(f"{layer}.{n}").count()) for layer, names in NAMES.items() for n in names}
    assert sizes() == first and rows_as_tuples(spark.table("mart.daily_sales")) == before
    second = {tuple(r) for r in refresh.refresh_by_name(spark, odd_dir, root).collect()}
    assert sizes() == second != first


def test_failures_lead_to_their_rows(spark, odd_dir):
    root = files.scratch_dir(spark, "failures")
    store = LayerStore(spark, root)
    counts = {r.check_name: r.failed_count for r in refresh.full_refresh(spark, odd_dir, root).collect()}
    found: dict[str, list] = {}
    for r in from_store.failed_check_rows(store).collect():
        found.setdefault(r.check_name, []).append(r)
    kinds = ("null_check.", "referential_check.", "value_check.")
    for name, n in counts.items():
        if name.startswith(kinds):
            assert len(found.get(name, [])) == n, name
    ids = [r.order_id for r in store.read(S.STAGING, "stg_orders").collect()]
    shared = [i for i in ids if i is None or ids.count(i) > 1]
    assert sorted(map(str, shared)) == sorted(str(r.order_id) for r in found["duplicate_check.stg_orders_order_id"])


def test_passed_checks_have_no_rows(spark):
    store = LayerStore(spark, files.scratch_dir(spark, "passed"))
    passed = spark.createDataFrame([("null_check.stg_orders_order_id", "PASS")], "check_name string, status string")
    store.replace_layer(S.QUALITY, {refresh.QUALITY_TABLE: passed})
    assert from_store.failed_check_rows(store).collect() == []  # there is no staging layer to read


def test_bad_rows_are_set_aside(spark):
    # Made-up items: bad numbers, times and prices, blanks and repeated rows.
    good = [("o", "1", "p", "s", "2021-01-01", "1.5", ""), ("o", "", None, None, None, None, None)]
    bad = [("o", "2.0", "p", "s", "01/02/2021", "1", "x"), ("o", "1", "p", "s", None, "1,5", None)]
    raw = {t: spark.createDataFrame([], S.raw_schema(t)) for t in S.TABLES}
    raw["order_items"] = spark.createDataFrame(good * 2 + bad + bad[:1], S.raw_schema("order_items"))
    store = LayerStore(spark, files.scratch_dir(spark, "quarantine"))
    aside = [(r.table_name, tuple(r.bad_columns), tuple(r.raw_values)) for r in quarantine.stage_with_quarantine(raw, store).collect()]
    reasons = [("order_item_id", "shipping_limit_date", "freight_value"), ("price",)]
    want = [("raw_order_items", reasons[k], bad[k]) for k in (0, 0, 1)]
    assert same_bag(aside, want)
    staged = staging.stage_table(spark.createDataFrame(good, S.raw_schema("order_items")), "order_items")
    assert same_bag(rows_as_tuples(store.read(S.STAGING, "stg_order_items")), rows_as_tuples(staged))
    assert store.read(S.STAGING, "stg_orders").count() == 0


def test_revised_days(spark):
    columns = "order_date string, order_count long, item_count long, total_sales decimal(20,2)"
    old = spark.createDataFrame([("d1", 1, 1, None), ("d2", 2, 2, 5), ("d3", 1, 1, 7)], columns.replace("decimal(20,2)", "int"))
    new = spark.createDataFrame([("d1", 1, 1, None), ("d2", 2, 3, 9), ("d4", 1, 1, 4)], columns.replace("decimal(20,2)", "int"))
    got = {r.order_date: (r.old_item_count, r.new_item_count, r.sales_change) for r in from_store.changed_days(old, new).collect()}
    assert got == {"d2": (2, 3, 4), "d3": (1, None, -7), "d4": (None, 1, 4)}
    assert from_store.changed_days(old, old).collect() == []


def test_cube_brings_orders_together_once(spark, capsys):
    from orderlake.operators.cube import cube

    pairs = spark.createDataFrame([("o1", "a", "x", 1, 2)], "order_id string, month string, category string, price int, freight_value int")
    cube(pairs, ("month", "category")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(order_id") == 1


def test_stored_tables_are_compressed_for_ids(spark):
    from orderlake.sources.scratch import stored

    ids = spark.range(20_000).selectExpr("md5(CAST(id AS STRING)) AS id")
    size = lambda df: sum(os.path.getsize(f.removeprefix("file:").replace("///", "/")) for f in df.inputFiles())
    assert size(stored(ids, "ids")) < 20_000 * 24
