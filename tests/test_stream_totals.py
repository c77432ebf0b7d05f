"""Running totals stay whole when a micro-batch is replayed."""

from __future__ import annotations

from txnscope.streaming import stats


def test_replay_of_a_micro_batch_that_rewrites_the_totals(spark, tmp_path):
    def append(epoch, **counts):
        rows = [(merchant, n, n, None, None) for merchant, n in counts.items()]
        changed = spark.createDataFrame(rows, "merchant_id string, n bigint, s bigint, a decimal(38,6), ra decimal(38,6)")
        stats.append_totals(changed, str(tmp_path), epoch)

    def totals():
        return {r.merchant_id: r.total_txns for r in stats.read_merchant_stats(spark, str(tmp_path)).collect()}

    append(0, a=1, b=1)
    append(stats.COMPACT_EVERY - 1, a=2, c=1)
    for _ in range(2):
        append(stats.COMPACT_EVERY, a=3)
        assert totals() == {"a": 3, "b": 1, "c": 1}
    append(stats.COMPACT_EVERY + 1, b=2)
    assert totals() == {"a": 3, "b": 2, "c": 1}
    assert stats.read_overall_stats(spark, str(tmp_path)).first().total_txns == 6
