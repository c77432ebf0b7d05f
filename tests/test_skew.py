"""A merchant holding a third of all rows: exact figures, and aggregation before every shuffle."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from txnscope import jobs
from txnscope.operators import aggregate
from txnscope.operators.ordering import distinct_merchants


def test_hot_merchant_figures_are_exact(spark, data_root):
    tx = jobs.cleaned(spark, str(data_root / "odd"))
    n = tx.count()
    # Made-up hot merchant: half as many rows again as the table, so it holds a third of the result.
    hot = (
        spark.range(n // 2)
        .select(
            (F.col("id") + 10**9).alias("seq"),
            F.lit(999).cast("bigint").alias("batch_id"),
            F.lit("hot.csv").alias("file_name"),
            F.lit(None).cast("string").alias("account"),
            F.lit("HOT").alias("merchant_id"),
            (F.col("id") % 7).cast("decimal(28,6)").alias("amount"),
            F.lit(None).cast("string").alias("remit_ts_raw"),
            F.lit(None).cast("string").alias("issue_ts_raw"),
            F.lit(None).cast("timestamp_ntz").alias("issue_ts"),
            F.when(F.col("id") % 3 == 0, "Remitted").otherwise("Stuck").alias("state"),
        )
    )
    skewed = tx.unionByName(hot).repartition(16)
    got = {r.merchant_id: (r.total_txns, r.success_txns, r.total_amount) for r in aggregate.merchant_rollup(skewed).collect()}
    want_n, want_s, want_a = Counter(), Counter(), Counter()
    for r in skewed.select("merchant_id", "state", "amount").collect():
        if r.merchant_id is None:
            continue
        want_n[r.merchant_id] += 1
        want_s[r.merchant_id] += r.state == "Remitted"
        want_a[r.merchant_id] += r.amount
    assert got == {m: (want_n[m], want_s[m], Decimal(want_a[m])) for m in want_n}
    assert got["HOT"][0] == n // 2 and abs(3 * got["HOT"][0] - (n + n // 2)) <= 3  # a third of all rows
    positions = sorted(r.position for r in distinct_merchants(aggregate.merchant_aggregate(skewed)).collect())
    assert positions == list(range(1, len(positions) + 1))


def test_every_exchange_follows_a_partial_aggregate(spark, data_root):
    tx = jobs.cleaned(spark, str(data_root / "odd"))
    plan = aggregate.merchant_stats(aggregate.merchant_state_aggregate(tx))._jdf.queryExecution().executedPlan().toString()
    lines = [line.strip() for line in plan.splitlines()]
    # Exchanges the planner adds for grouping (not the spreading of a single-split scan).
    hash_exchanges = [
        i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "ENSURE_REQUIREMENTS" in line
    ]
    assert hash_exchanges
    for i in hash_exchanges:
        below = lines[i + 1]
        assert "Aggregate" in below and "partial_" in below, below
