"""Cleaning and label rules on small hand-built values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txnscope.functions import (
    coerce_amount,
    currency_label,
    date_range_label,
    days_span,
    fixed,
    normalize_state,
    parse_issue_ts,
    ratio_percent,
    round_half_even,
    success_band,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


@pytest.mark.parametrize(
    "raw, state",
    [
        ("\tSTUCK ", "Stuck"),
        ("ON_HOLD", "On_hold"),
        (" Odd", " odd"),
        ("unknown", "Unknown"),
        ("NA", "Unknown"),
        (None, "Unknown"),
        ("", "Unknown"),
        ("pending REVIEW", "Pending review"),
        ("onhold", "On hold"),
        ("In Review", "In review"),
        ("AML Review", "Aml review"),
        ("NoConfig", "No config"),
        ("remitted\n", "Remitted"),
        ("\xa0Remitted", "Remitted"),
        ("\u3000published\u2003", "Published"),
        ("Re\u200bmitted", "Re\u200bmitted"),  # a zero-width space is not white space
        ("R\u00e9jected", "R\u00e9jected"),
        ("Published", "Published"),
        (" nan", " nan"),  # not a whole-value token
    ],
)
def test_normalize_state(spark, raw, state):
    got = one_column(spark, [raw]).select(normalize_state(F.col("x"))).first()[0]
    assert got == state


@pytest.mark.parametrize(
    "raw, amount",
    [
        ("1e3", "1000"),
        (" 12.5 ", "12.5"),
        ("1,000", "0"),
        ("Rs 5", "0"),
        ("1d", "0"),
        ("-5", "-5"),
        ("-12.50", "-12.5"),
        (None, "0"),
        ("N/A", "0"),
        ("-", "0"),
        ("inf", "0"),
        ("NaN", "0"),
        ("1.2.3", "0"),
        ("\u0661\u0662", "0"),  # non-ASCII digits
        ("1234567890123456789012345", "0"),  # 1e22 or more
        ("0.0000004", "0"),
        ("0.0000005", "0.000001"),
        ("+7", "7"),
        (".5", "0.5"),
    ],
)
def test_coerce_amount(spark, raw, amount):
    got = one_column(spark, [raw]).select(coerce_amount(F.col("x"))).first()[0]
    assert got == Decimal(amount)


@pytest.mark.parametrize(
    "raw, ts",
    [
        ("03/04/2024 10:00", dt.datetime(2024, 3, 4, 10, 0)),
        ("3/4/2024 9:05:07", dt.datetime(2024, 3, 4, 9, 5, 7)),
        ("12/31/2024", dt.datetime(2024, 12, 31)),
        ("2024-01-05 10:00:00", dt.datetime(2024, 1, 5, 10, 0)),
        ("2024-01-05T10:00:00.123456", dt.datetime(2024, 1, 5, 10, 0, 0, 123456)),
        (" 2024-01-05 ", dt.datetime(2024, 1, 5)),
        ("junk", None),
        ("2024-02-30 10:00:00", None),
        ("13/01/2024", None),
        ("0000-01-01 00:00:00", None),
        ("2024-01-05 24:00:00", None),
        ("2024-01-05 10:00", None),
        ("nan", None),
        (None, None),
    ],
)
def test_parse_issue_ts(spark, raw, ts):
    got = one_column(spark, [raw]).select(parse_issue_ts(F.col("x"))).first()[0]
    assert got == ts


@pytest.mark.parametrize(
    "success, total, rate, label, band",
    [(1, 32, 3.12, "3.1", "red"), (1, 4000, 0.03, "0.0", "red"), (17499, 25000, 70.0, "70.0", "green"),
     (1, 2, 50.0, "50.0", "amber"), (0, 5, 0.0, "0.0", "red")],
)
def test_success_rate_rounding(spark, success, total, rate, label, band):
    df = spark.createDataFrame([(success, total)], "s long, n long")
    r = round_half_even(ratio_percent(F.col("s"), F.col("n")), 2)
    row = df.select(r.alias("r"), fixed(r, 1).alias("l"), success_band(r).alias("b")).first()
    assert (row.r, row.l, row.b) == (rate, label, band)


@pytest.mark.parametrize(
    "amount, text",
    [("1234.5", "Rs 1,234"), ("1235.5", "Rs 1,236"), ("-0.4", "Rs -0"), ("0", "Rs 0"),
     ("1000000", "Rs 1,000,000"), ("-1250", "Rs -1,250"), ("2179.75", "Rs 2,180")],
)
def test_currency_label(spark, amount, text):
    df = spark.createDataFrame([(Decimal(amount),)], "x decimal(38,6)")
    assert df.select(currency_label(F.col("x"))).first()[0] == text


@pytest.mark.parametrize(
    "first, last, span, label",
    [
        (dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1), 1, "01-Jan-2024 to 02-Jan-2024"),
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), 2, "01-Jan-2024 to 02-Jan-2024"),
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 23, 59, 59), 1, "01-Jan-2024"),
        (dt.datetime(2024, 2, 29, 12), dt.datetime(2024, 2, 29, 12), 1, "29-Feb-2024"),
        (None, None, None, "N/A"),
    ],
)
def test_days_span_and_range_label(spark, first, last, span, label):
    df = spark.createDataFrame([(first, last)], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(days_span(F.col("a"), F.col("b")), date_range_label(F.col("a"), F.col("b"))).first()
    assert tuple(row) == (span, label)
