"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import tempfile

from txnscope.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert {"merchant_report", "overall_stats", "ingest_upload_batch", "clean_txn_records"} <= set(names)
    assert "cleaned" not in names and "register_views" not in names


def test_cli_writes_a_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="cli-") + "/overall"
    assert main(["overall_stats", str(data_root / "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_cli_writes_csv_with_a_header(spark, data_root):
    out = tempfile.mkdtemp(prefix="cli-") + "/bands"
    assert main(["band_counts", str(data_root / "sf0.001"), "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["band", "merchants"] and back.count() == 3
