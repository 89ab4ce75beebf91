"""Cases where a customer, a part file or a clock could be misread."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from orderlake.operators import analytics, fulfilment
from orderlake.sources.csv_export import read_export


def test_an_order_without_id_still_makes_its_buyer_recent(spark):
    # Made-up rows: the only delivered order of person u1 has no id.
    orders = spark.createDataFrame(
        [(None, "c1", "delivered", datetime(2021, 5, 1)), ("o2", "c2", "delivered", datetime(2021, 5, 3))],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
    )
    items = spark.createDataFrame([("o2", Decimal("5.00")), (None, Decimal("9.00"))], "order_id string, price decimal(10,2)")
    customers = spark.createDataFrame([("c1", "u1"), ("c2", "u2")], "customer_id string, customer_unique_id string")
    got = {tuple(r) for r in analytics.customer_rfm(orders, items, customers).collect()}
    assert got == {("u1", 2, 0, Decimal("0.00")), ("u2", 0, 1, Decimal("5.00"))}


def test_part_files_with_other_headers_fail(spark, tmp_path):
    # Made-up export whose second part has its columns reversed.
    (tmp_path / "a.csv").write_text("product_category_name,product_category_name_english\njogos,games\n")
    (tmp_path / "b.csv").write_text("product_category_name_english,product_category_name\ntoys,brinquedos\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_export(spark, str(tmp_path), "category_translation").collect()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_durations_do_not_depend_on_the_session_zone(spark, zone):
    # Made-up delivery within the night in which New York skips an hour.
    row = ("o1", "delivered", datetime(2021, 3, 14, 2, 30), datetime(2021, 3, 14, 4, 30), datetime(2021, 3, 15, 4, 30))
    orders = spark.createDataFrame(
        [row],
        "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = fulfilment.delivery_times(orders).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (got.delivery_days, got.estimate_margin_days) == (7200 / 86400, 1.0)
