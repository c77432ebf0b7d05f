"""Distributed positions and report order against a plain sort of the same rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from txnscope.operators.ordering import merchant_sort_keys, sort_merchants, with_positions


def test_positions_match_a_plain_sort(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([0, 1, 2, 3, 3, 3, 3, None]), rng.randrange(10**9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, grp int, key long").repartition(13)
    got = {r.id: r.position for r in with_positions(df, ["key", "id"]).collect()}
    want = {rid: pos for pos, (rid, _, _) in enumerate(sorted(rows, key=lambda r: (r[2], r[0])), start=1)}
    assert got == want


def test_positions_restart_within_groups(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice([1, 2, 2, 2, 2, 5, None]), rng.randrange(1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, grp int, key long").repartition(7)
    got = {r.id: r.position for r in with_positions(df, ["key", "id"], within=["grp"]).collect()}
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        want.update({r[0]: pos for pos, r in enumerate(members, start=1)})
    assert got == want


def test_report_order_of_merchant_ids(spark):
    ids = ["10", "9", "M1", "0009", "99000001 ", "99000001", "m1", "M10", " ", "12345678901234567890123456789012345678901"]
    df = spark.createDataFrame([(x,) for x in ids], "merchant_id string")
    got = [r.merchant_id for r in sort_merchants(df).orderBy("sort_pos").collect()]

    def key(x):
        numeric = x.isascii() and x.isdigit()
        digits = x.lstrip("0")
        return (0, len(digits), digits, x) if numeric else (1, 0, "", x)

    assert got == sorted(ids, key=key)
    assert got[:3] == ["0009", "9", "10"]


def test_sort_keys_are_columns(spark):
    df = spark.createDataFrame([("7",)], "merchant_id string")
    assert len(df.select(*merchant_sort_keys(F.col("merchant_id"))).columns) == 4
