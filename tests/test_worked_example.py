"""A small hand-checked example through staging, marts and the 39 checks.

The rows below are made up for the test; ids like o1, p1 and s1 stand for
the 32-character ids of real exports.
"""

from __future__ import annotations

from datetime import date

import pytest

from support import raw_frame
from orderlake import schemas as S
from orderlake.operators import quality, staging

RAW = {
    "orders": """
order_id,customer_id,order_status,order_purchase_timestamp
o1,c1,delivered,2018-01-01 10:00:00
o1,c1,delivered,2018-01-01 10:00:00
o2,c2,delivered,2018-01-01 23:59:59
o3,c1,canceled,2018-01-02 08:00:00
o4,c9,delivered,
o5,c2,delivered,2018-01-03 00:00:00
""",
    "order_items": """
order_id,order_item_id,product_id,seller_id,price,freight_value
o1,1,p1,s1,10.00,1.00
o1,1,p1,s1,10.0,1.0
o1,2,p2,s2,20.01,2.00
o2,,p1,s1,10.01,-1.00
o3,1,p1,s1,99.00,9.00
o3,1,p2,s2,-5.00,0.00
o4,1,p3,s2,7.00,0.50
o5,1,p9,,,
o9,1,p1,s1,3.00,0.30
""",
    "products": """
product_id,product_category_name,product_weight_g
p1,livros,40.0
p2,jogos,40.5
p3,,
""",
    "customers": """
customer_id,customer_zip_code_prefix
c1,01310
c2,20040
""",
    "sellers": """
seller_id,seller_zip_code_prefix
s1,04101
s2,30110
""",
    "payments": """
order_id,payment_sequential,payment_type,payment_value
o1,1,card,20.00
o1,2,card,13.01
o2,1,voucher,9.01
o3,1,card,103.00
o8,1,voucher,-1.00
""",
    "category_translation": """
product_category_name,product_category_name_english
livros,books
""",
}


@pytest.fixture(scope="module")
def example(spark):
    raw = {t: raw_frame(spark, t, text) for t, text in RAW.items()}
    staged = staging.stage_all(raw)
    return raw, staged


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_staged_products_round(example):
    _, st = example
    weights = {r.product_id: r.product_weight_g for r in st["products"].collect()}
    assert weights == {"p1": 40, "p2": 41, "p3": None}


def test_suite(example):
    raw, st = example
    results = {r.check_name: r for r in quality.standard_suite(raw, st).results().collect()}
    assert len(results) == 39
    failing = {name: (r.failed_count, r.actual_value) for name, r in results.items() if r.status == "FAIL"}
    assert failing == {
        "row_count.raw_orders_vs_staging_orders": (1, "raw=6, staging=5"),
        "row_count.raw_order_items_vs_staging_order_items": (1, "raw=9, staging=8"),
        "null_check.stg_order_items_seller_id": (1, "1"),
        "duplicate_check.stg_order_items_order_item_key": (1, "total=8, distinct=7"),
        "referential_check.order_items_order_id_exists_in_orders": (1, "1"),
        "referential_check.order_items_product_id_exists_in_products": (1, "1"),
        "referential_check.order_items_seller_id_exists_in_sellers": (1, "1"),
        "referential_check.orders_customer_id_exists_in_customers": (1, "1"),
        "referential_check.payments_order_id_exists_in_orders": (1, "1"),
        "value_check.negative_order_item_price": (1, "1"),
        "value_check.negative_freight_value": (1, "1"),
        "value_check.negative_payment_value": (1, "1"),
        "reconciliation.staging_sales_vs_mart_daily_sales": (1, "staging_total=47.02, mart_total=40.02"),
    }
    assert all(r.status == "PASS" and r.failed_count == 0 for r in results.values() if r.check_name not in failing)


def test_report_orders_failures_first(example):
    raw, st = example
    report = quality.quality_report(quality.standard_suite(raw, st).results()).collect()
    statuses = [r.status for r in report]
    assert statuses == sorted(statuses, key=lambda s: s != "FAIL")
    fails = [r.check_name for r in report if r.status == "FAIL"]
    assert fails == sorted(fails)
    summary = {r.status: r.check_count for r in quality.quality_status_summary(quality.standard_suite(raw, st).results()).collect()}
    assert summary == {"FAIL": 13, "PASS": 26}


def test_empty_inputs_give_39_rows(spark):
    raw = {t: spark.createDataFrame([], S.raw_schema(t)) for t in S.TABLES}
    staged = staging.stage_all(raw)
    results = {r.check_name: r for r in quality.standard_suite(raw, staged).results().collect()}
    assert len(results) == 39
    failing = sorted(n for n, r in results.items() if r.status == "FAIL")
    assert len(failing) == 11 and all(n.endswith("_not_empty") for n in failing)
    assert results["reconciliation.staging_sales_vs_mart_daily_sales"].actual_value == "staging_total=0, mart_total=0"
