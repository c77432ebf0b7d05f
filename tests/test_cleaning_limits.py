"""Amounts with extreme exponents, times inside a clock change, merchant order and empty tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from txnscope.functions.cleaning import parse_amount
from txnscope.functions.formatting import run_caption, run_id
from txnscope.operators.ordering import merchant_sort_keys
from txnscope.operators.quality import approx_distinct_merchants
from txnscope.sources.workbook import serial_to_text


def test_extreme_exponents(spark):
    cases = {"1e-9999999": Decimal(0), "0e99999999": Decimal(0), "1e99999999": None, "1e3": Decimal(1000), "25e-1": Decimal("2.5")}
    df = spark.createDataFrame([(text,) for text in cases], "raw string")
    assert {r.raw: r.amount for r in df.select("raw", parse_amount(F.col("raw")).alias("amount")).collect()} == cases


def test_times_keep_their_wall_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
        serial = serial_to_text(F.lit("45361.104166667"), F.lit(1900))
        got = df.select(run_id(F.col("t")), run_caption(F.col("t")), serial).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == ("20240310_023000", "March 10, 2024 at 02:30", "2024-03-10 02:30:00")


def test_an_id_that_ends_in_a_line_break_is_not_a_number(spark):
    df = spark.createDataFrame([("123\n",), ("9",), ("a",), ("123",)], "m string")
    assert [r.m for r in df.orderBy(*merchant_sort_keys(F.col("m"))).collect()] == ["9", "123", "123\n", "a"]


def test_an_empty_table_has_no_merchants(spark):
    df = spark.createDataFrame([], "batch_id long, merchant_id string")
    assert [tuple(r) for r in approx_distinct_merchants(df).collect()] == [(None, 0.0)]
