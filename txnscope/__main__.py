"""Run one job from the command line.

    python -m txnscope <job> <data_dir> [--out PATH] [--format parquet|csv] [--show N]
                       [--merchant ID] [--batch ID] [--as-of 'YYYY-MM-DD HH:MM:SS'] [--publish-to PATH]

The job is any function of (spark, data_dir) in ``txnscope.jobs``. With --out the
result is written there (replacing it); with --show the first N rows are printed.
The second line's choices are for jobs that take them: a merchant, an upload batch, the
report's time, and the folder that published tables go to.
Under spark-submit the submitted session is used; otherwise a local one is built.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from pyspark.sql import SparkSession

from txnscope import jobs
from txnscope.session import build_session

_HELPERS = {"raw_records", "cleaned", "combined", "scan", "as_of_default", "register_views", "read_table"}


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and name not in _HELPERS
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m txnscope", description="Run a txnscope job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--merchant", help="report on this merchant only")
    parser.add_argument("--batch", type=int, help="report on this upload batch only")
    parser.add_argument("--as-of", type=datetime.fromisoformat, help="time of the report")
    parser.add_argument("--publish-to", dest="out_dir", help="folder for the tables that the job publishes")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    chosen = {name: getattr(args, name) for name in ("merchant", "batch", "as_of", "out_dir") if getattr(args, name) is not None}
    unknown = sorted(set(chosen) - set(inspect.signature(job).parameters))
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(unknown)}")

    spark = SparkSession.getActiveSession() or build_session()
    result = job(spark, args.data_dir, **chosen)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
