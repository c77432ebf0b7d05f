"""Publishing report tables and keeping the cleaned table current per batch.

Everything is written as loads (see ``txnscope.sources.loads``): new rows count once their
commit record is there, so a stopped write leaves what was published before, and publishing a
run or loading a batch again replaces it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions import run_caption, run_id
from txnscope.operators.aggregate import merchant_state_aggregate, states_combined
from txnscope.operators.clean import CLEANED_COLUMNS, CLEANED_SCHEMA
from txnscope.operators.restrict import restrict_to
from txnscope.plans.reports import REPORT_COLUMNS, merchant_lines, summary_lines
from txnscope.session import checkpoint_dir
from txnscope.sources.loads import read_loads, write_load

c = F.col

SUMMARY_TABLE = "summary"
MERCHANT_TABLE = "merchants"

SUMMARY_SCHEMA = "line int, metric string, value string, caption string, run_id string"
MERCHANT_SCHEMA = (
    "sort_pos bigint, merchant_id string, merchant_label string, date_range string, total_txns string, "
    "success_txns string, sr_pct string, total_amount string, remitted_amount string, top_state string, "
    "run_id string"
)


def write_report(tx: DataFrame, out_dir: str, as_of: datetime, fmt: str = "parquet") -> str:
    """Publish the whole data set's summary and merchant tables under the run id of ``as_of``.

    ``fmt`` is "parquet" or "csv" (with a header row, for spreadsheet users).
    Returns the run id. Writing the same run id again replaces that run.
    """
    # Built from text so that no time zone (Python's or the session's) shifts the wall-clock time.
    stamp = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    rid = as_of.strftime("%Y%m%d_%H%M%S")
    msa = _aggregated(tx)
    summary = summary_lines(states_combined(msa)).select(
        "line", "metric", "value", run_caption(stamp).alias("caption"), F.lit(rid).alias("run_id")
    )
    merchants = merchant_lines(msa).withColumn("run_id", F.lit(rid))
    write_load({SUMMARY_TABLE: summary, MERCHANT_TABLE: merchants}, out_dir.rstrip("/"), [rid], fmt)
    return rid


def _aggregated(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The merchant and state aggregate that all tables of a report derive from, stored so that ``tx`` is read once."""
    checkpoint_dir(tx.sparkSession)
    return merchant_state_aggregate(tx, by).checkpoint()


def read_report(spark: SparkSession, out_dir: str, rid: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """The published (summary, merchant) tables of one run, as read back."""
    out_dir = out_dir.rstrip("/")
    summary = read_loads(spark, out_dir, SUMMARY_TABLE, SUMMARY_SCHEMA, "run_id", fmt).where(c("run_id") == rid)
    merchants = read_loads(spark, out_dir, MERCHANT_TABLE, MERCHANT_SCHEMA, "run_id", fmt).where(c("run_id") == rid)
    return summary, merchants.select("run_id", *REPORT_COLUMNS)


# A report of one batch is known by its run id and its batch.
REPORT = "report string"
BATCH_SUMMARY_SCHEMA = f"batch_id bigint, line int, metric string, value string, caption string, run_id string, {REPORT}"
BATCH_MERCHANT_SCHEMA = f"batch_id bigint, {MERCHANT_SCHEMA}, {REPORT}"


def publish_batch_reports(tx: DataFrame, batches: DataFrame, out_dir: str) -> DataFrame:
    """Publish a summary and merchant table for every batch with a report request.

    Each batch's report covers that batch's cleaned rows only and is known by its batch and
    the run id of its request time (yyyyMMdd_HHmmss), captioned with that time.
    Batches without rows publish nothing. Returns the requested batches and run ids.
    """
    requested = (
        batches.where(c("report_requested_at").isNotNull())
        .select(
            "batch_id",
            run_id(c("report_requested_at")).alias("run_id"),
            run_caption(c("report_requested_at")).alias("caption"),
        )
    )
    _publish_reports(restrict_to(tx, requested, ["batch_id"]), requested, out_dir)
    return requested


def publish_upload_reports(tx: DataFrame, uploads: DataFrame, out_dir: str, as_of: datetime) -> str:
    """Publish a summary and merchant table for every upload in ``uploads`` (``batch_id``) as of one time.

    An upload without rows publishes nothing, and loses what it had published under the same
    run id. Returns the run id.
    """
    stamp = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    requested = uploads.select("batch_id", run_id(stamp).alias("run_id"), run_caption(stamp).alias("caption")).distinct()
    _publish_reports(tx, requested, out_dir)
    return as_of.strftime("%Y%m%d_%H%M%S")


def _publish_reports(tx: DataFrame, requested: DataFrame, out_dir: str) -> None:
    """Publish the reports of the requested batches (``batch_id, run_id, caption``) in one load."""
    requested = requested.withColumn("report", F.concat_ws("/", "run_id", "batch_id"))
    msa = _aggregated(tx, ["batch_id"])
    summary = summary_lines(states_combined(msa, ["batch_id"]), ["batch_id"]).join(requested, "batch_id")
    merchants = merchant_lines(msa, ["batch_id"]).join(requested.drop("caption"), "batch_id")
    write_load({SUMMARY_TABLE: summary, MERCHANT_TABLE: merchants}, out_dir.rstrip("/"), requested.select("report"))


def read_batch_reports(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """All published per-batch (summary, merchant) tables, as read back."""
    out_dir = out_dir.rstrip("/")
    summary = read_loads(spark, out_dir, SUMMARY_TABLE, BATCH_SUMMARY_SCHEMA, "report").drop("report")
    merchants = read_loads(spark, out_dir, MERCHANT_TABLE, BATCH_MERCHANT_SCHEMA, "report")
    return summary, merchants.select("batch_id", "run_id", *REPORT_COLUMNS)


CLEANED_TABLE = "cleaned"


def load_batches(cleaned: DataFrame, table_dir: str) -> None:
    """Load cleaned rows into the cleaned table, replacing each loaded batch's rows.

    Batches not present in ``cleaned`` are left untouched; rows repeated inside a
    batch's source stay repeated. Rows are written by the tasks that clean them.
    """
    write_load({CLEANED_TABLE: cleaned.select(*CLEANED_COLUMNS)}, table_dir, "batch_id")


def read_cleaned_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned table, columns in their usual order."""
    return read_loads(spark, table_dir, CLEANED_TABLE, CLEANED_SCHEMA, "batch_id").select(*CLEANED_COLUMNS)
