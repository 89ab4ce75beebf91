"""Edge cases of the staging conversions and the exact mean."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions import casts
from orderlake.functions.aggregates import mean_2dp


def convert(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def fails(spark, fn, value):
    df = spark.createDataFrame([(value,)], "s string")
    with pytest.raises(Exception):
        df.select(fn("s")).collect()


def test_blank_to_null_keeps_spaces(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("a",)], "s string")
    assert [r[0] for r in df.select(casts.blank_to_null(F.col("s"))).collect()] == [None, " ", None, "a"]


def test_timestamps(spark):
    got = convert(spark, casts.timestamp_ntz, ["", "2018-01-02", "2018-01-02T23:04:05-03:00", "2018-01-02 10:00:00"])
    assert got == [
        None,
        datetime(2018, 1, 2),
        datetime(2018, 1, 2, 23, 4, 5),
        datetime(2018, 1, 2, 10, 0, 0),
    ]


@pytest.mark.parametrize("bad", ["2018", "01/02/2018", "01310", "not a time"])
def test_timestamp_rejects(spark, bad):
    fails(spark, casts.timestamp_ntz, bad)


def test_strict_int(spark):
    assert convert(spark, casts.strict_int, ["01310", " 7 ", "", None]) == [1310, 7, None, None]


@pytest.mark.parametrize("bad", ["40.0", " ", "4e1", "x"])
def test_strict_int_rejects(spark, bad):
    fails(spark, casts.strict_int, bad)


def test_rounded_int(spark):
    assert convert(spark, casts.rounded_int, ["40.0", "40.49", "40.5", "-40.5", "4e1", ""]) == [
        40,
        40,
        41,
        -41,
        40,
        None,
    ]


@pytest.mark.parametrize("bad", ["NaN", "forty", "1,5"])
def test_rounded_int_rejects(spark, bad):
    fails(spark, casts.rounded_int, bad)


def test_money(spark):
    got = convert(spark, casts.money, ["1.005", "-1.005", "-0.004", "89.900", "121.5", ""])
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.00"), Decimal("89.90"), Decimal("121.50"), None]


@pytest.mark.parametrize("bad", ["99999999.995", "NaN", "abc"])
def test_money_rejects(spark, bad):
    fails(spark, casts.money, bad)


def test_mean_rounds_once(spark):
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "x decimal(10,2)")
    assert df.agg(mean_2dp("x")).first()[0] == Decimal("1.01")
    empty = spark.createDataFrame([(None,)], "x decimal(10,2)")
    assert empty.agg(mean_2dp("x")).first()[0] is None
    many = spark.range(20001).select(
        F.when(F.col("id") < 10000, F.lit(Decimal("0.01"))).otherwise(F.lit(Decimal("0.00"))).cast("decimal(10,2)").alias("x")
    )
    assert many.agg(mean_2dp("x")).first()[0] == Decimal("0.00")
