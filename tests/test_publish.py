"""Publishing replaces runs and batches; figures obey their laws under repeats and repartitioning."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tests.compare import normalize
from txnscope import jobs
from txnscope.operators.aggregate import merchant_aggregate, merchant_state_aggregate, overall_stats
from txnscope.operators.clean import CLEANED_COLUMNS
from txnscope.plans import publish
from txnscope.plans.reports import merchant_report
from txnscope.sources import loads


def rows(df):
    return Counter(tuple(normalize(v) for v in r) for r in df.collect())


def test_write_report_replaces_a_run(spark, data_root):
    d = str(data_root / "sf0.001")
    out = tempfile.mkdtemp(prefix="reports-")
    tx = jobs.cleaned(spark, d)
    when = datetime(2025, 1, 31, 12, 0, 0)
    rid = publish.write_report(tx, out, when)
    publish.write_report(tx, out, when)
    other = publish.write_report(tx.where(F.col("batch_id") == 1), out, datetime(2025, 2, 1))
    summary, merchants = publish.read_report(spark, out, rid)
    assert rid == "20250131_120000"
    assert rows(merchants.drop("run_id")) == rows(merchant_report(tx))
    assert summary.count() == 5
    assert {r.caption for r in summary.collect()} == {"January 31, 2025 at 12:00"}
    assert publish.read_report(spark, out, other)[1].count() == merchant_report(tx.where(F.col("batch_id") == 1)).count()


def test_batch_reports_are_independent(spark, data_root):
    d = str(data_root / "sf0.01")
    out = tempfile.mkdtemp(prefix="batch-reports-")
    tx = jobs.cleaned(spark, d)
    batches = jobs.read_table(spark, d, "upload_batches")
    publish.publish_batch_reports(tx, batches, out)
    publish.publish_batch_reports(tx, batches, out)
    _, merchants = publish.read_batch_reports(spark, out)
    some = merchants.select("batch_id").distinct().orderBy("batch_id").first().batch_id
    alone = merchant_report(tx.where(F.col("batch_id") == some))
    assert rows(merchants.where(F.col("batch_id") == some).drop("batch_id", "run_id")) == rows(alone)


def test_reload_replaces_only_loaded_batches(spark, data_root):
    d = str(data_root / "odd")
    table = tempfile.mkdtemp(prefix="cleaned-") + "/t"
    tx = jobs.cleaned(spark, d)
    publish.load_batches(tx, table)
    publish.load_batches(tx.where(F.col("batch_id") == 3), table)
    publish.load_batches(tx.where(F.col("batch_id") == 3), table)
    assert rows(publish.read_cleaned_table(spark, table)) == rows(tx)


def test_loading_twice_doubles_counts_and_keeps_the_rate(spark, data_root):
    tx = jobs.cleaned(spark, str(data_root / "odd"))
    once = overall_stats(merchant_aggregate(tx)).first()
    twice = overall_stats(merchant_aggregate(tx.unionByName(tx))).first()
    assert (twice.total_txns, twice.success_txns, twice.merchants) == (2 * once.total_txns, 2 * once.success_txns, once.merchants)
    assert twice.total_amount == 2 * once.total_amount and twice.success_rate == once.success_rate


def test_figures_do_not_depend_on_partitioning(spark, data_root):
    tx = jobs.cleaned(spark, str(data_root / "odd"))
    a = rows(merchant_state_aggregate(tx))
    b = rows(merchant_state_aggregate(tx.repartition(3, "state")))
    c = rows(merchant_state_aggregate(tx.repartition(17)))
    assert a == b == c


def test_state_counts_add_up(spark, data_root):
    d = str(data_root / "odd")
    per_merchant = {r.merchant_id: r.total_txns for r in jobs.merchant_stats(spark, d).collect()}
    sums = Counter()
    for r in jobs.state_counts(spark, d).collect():
        sums[r.merchant_id] += r.n
    assert dict(sums) == per_merchant
    profile = jobs.dataset_profile(spark, d).first()
    assert sum(per_merchant.values()) + profile.unassigned_txns == profile.rows
    shares = Counter()
    for r in jobs.state_share(spark, d).collect():
        shares[r.merchant_id] += r.share
    assert all(abs(v - 100) < 1e-9 for v in shares.values())


def test_approximate_distinct_merchants_within_five_percent(spark, data_root):
    d = str(data_root / "sf0.01")
    exact = {r.batch_id: r.distinct_merchants for r in jobs.batch_overview(spark, d).collect()}
    exact[None] = jobs.dataset_profile(spark, d).first().merchants
    approx = {r.batch_id: r.estimate for r in jobs.approx_distinct_merchants(spark, d).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_sql_views_agree_with_jobs(spark, data_root):
    d = str(data_root / "odd")
    names = jobs.register_views(spark, d, prefix="t_")
    assert "t_cleaned_transactions" in names
    n = spark.sql("SELECT count(*) FROM t_cleaned_transactions WHERE state = 'Remitted'").first()[0]
    assert n == jobs.overall_stats(spark, d).first().success_txns
    top = spark.sql("SELECT merchant_id, success_rate FROM t_merchant_figures").collect()
    assert rows_of(top) == rows_of(jobs.success_rate(spark, d).select("merchant_id", "success_rate").collect())


def rows_of(collected):
    return Counter(tuple(normalize(v) for v in r) for r in collected)


def test_a_stopped_load_changes_nothing(spark, data_root):
    tx = jobs.cleaned(spark, str(data_root / "odd")).select(*CLEANED_COLUMNS)
    table = tempfile.mkdtemp(prefix="stopped-")
    publish.load_batches(tx, table)
    some = tx.where(F.col("batch_id") == 3)
    load = loads.write_rows({publish.CLEANED_TABLE: some.limit(1)}, table)  # stops before its commit
    assert rows(publish.read_cleaned_table(spark, table)) == rows(tx)
    loads.publish_load(some.select("batch_id"), table, load)
    assert publish.read_cleaned_table(spark, table).where(F.col("batch_id") == 3).count() == 1


def test_a_batch_that_comes_back_empty_loses_its_rows(spark):
    folder = tempfile.mkdtemp(prefix="loads-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "batch int, x string")
    loads.write_load({"t": df}, folder, [1, 2])
    loads.write_load({"t": df.where("batch = 2")}, folder, [1])
    assert [tuple(r) for r in loads.read_loads(spark, folder, "t", "batch int, x string", "batch").collect()] == [(2, "b")]
    assert loads.read_loads(spark, folder + "/none", "t", "batch int, x string", "batch").count() == 0


def test_reports_requested_in_the_same_second_both_stay(spark, data_root):
    tx = jobs.cleaned(spark, str(data_root / "odd")).where("merchant_id is not null")
    out = tempfile.mkdtemp(prefix="same-second-")
    ids = [r.batch_id for r in tx.select("batch_id").distinct().orderBy("batch_id").limit(2).collect()]
    for batch in ids:
        request = spark.createDataFrame([(batch, datetime(2024, 3, 10, 2, 30))], "batch_id long, report_requested_at timestamp_ntz")
        publish.publish_batch_reports(tx, request, out)
    found = publish.read_batch_reports(spark, out)[1].select("batch_id", "run_id").distinct().collect()
    assert sorted(tuple(r) for r in found) == [(batch, "20240310_023000") for batch in ids]


def test_report_as_csv_reads_back_equal(spark, data_root):
    tx = jobs.cleaned(spark, str(data_root / "odd"))
    out = tempfile.mkdtemp(prefix="csv-reports-")
    rid = publish.write_report(tx, out, datetime(2025, 1, 31, 12, 0, 0), fmt="csv")
    summary, merchants = publish.read_report(spark, out, rid, fmt="csv")
    assert rows(merchants.drop("run_id")) == rows(merchant_report(tx))
    assert [r.value for r in summary.orderBy("line").collect()][0].isdigit()


def test_reads_list_only_loads_that_count(spark, tmp_path):
    schema = "batch_id bigint, n int"
    for n in range(6):
        rows = spark.createDataFrame([(1, n)] + [(2, n)] * (n == 0), schema)
        loads.write_load({"t": rows}, str(tmp_path), "batch_id")
    table = loads.read_loads(spark, str(tmp_path), "t", schema, "batch_id")
    assert sorted(map(tuple, table.collect())) == [(1, 5), (2, 0)]
    assert len({file.split("load=")[1].split("/")[0] for file in table.inputFiles() if "/t/" in file}) == 2
