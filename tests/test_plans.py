"""Physical plans: one pruned scan, no Python evaluation, filters at the scan."""

from __future__ import annotations

from txnscope.operators.restrict import small_side
from txnscope import jobs
from txnscope.plans import reports
from txnscope.operators import aggregate

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_is_one_scan_without_python(spark, data_root):
    tx = jobs.cleaned(spark, str(data_root / "sf0.01"))
    figures = aggregate.merchant_figures(aggregate.merchant_totals(aggregate.merchant_state_aggregate(tx)))
    plan = physical(figures)
    assert plan.count("FileScan parquet") == 1
    assert not any(node in plan for node in PYTHON_NODES)
    # The report numbers the figures from their checkpoint: no second scan of the table.
    assert "FileScan parquet" not in physical(reports.merchant_report(tx))


def test_figures_read_only_the_columns_they_need(spark, data_root):
    tx = jobs.cleaned(spark, str(data_root / "sf0.01"))
    plan = physical(aggregate.overall_stats(aggregate.merchant_aggregate(tx)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "merchant_id" in scan and "amount" in scan and "state" in scan
    assert "account" not in scan and "remit_ts" not in scan and "file_name" not in scan


def test_single_merchant_view_filters_at_the_scan(spark, data_root):
    plan = physical(jobs.filter_merchant(spark, str(data_root / "sf0.01"), "99000001"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "merchant_id" in scan and "99000001" in scan


def test_state_counts_and_totals_come_from_one_scan(spark, data_root):
    plan = physical(jobs.state_counts_with_total(spark, str(data_root / "sf0.01")))
    assert plan.count("FileScan parquet") == 1


def test_only_tables_of_checked_size_are_broadcast(spark):
    df = spark.createDataFrame([(1, "x" * 50, {"a": "b"}), (2, None, None)], "id int, text string, fields map<string,string>")
    hinted = lambda side: "strategy=broadcast" in side._jdf.queryExecution().analyzed().toString()
    assert hinted(small_side(df))
    assert not hinted(small_side(df, max_rows=1))
    assert not hinted(small_side(df, max_bytes=50))
    assert hinted(small_side(df.select("id"), max_bytes=0))
