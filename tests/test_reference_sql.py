"""Every job that has reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_rows, spark_rows
from txnscope import jobs
from txnscope.duckdb_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    data_dir = data_root / scale
    got = spark_rows(getattr(jobs, name)(spark, str(data_dir)))
    want = duckdb_rows(data_dir, REFERENCE_SQL[name])
    assert got == want, diff(got, want)
