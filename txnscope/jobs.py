"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the stored tables (``txn_records``, ``upload_files``, ...)
as Parquet datasets. Nothing is collected; callers write or display the result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import aggregate, clean, followup, lookup, ordering, quality
from txnscope.operators.restrict import small_side
from txnscope.plans import reports, requests
from txnscope.sources.tables import read_table

c = F.col

# Merchant shown by default in the single-merchant view: the busiest one.
DEFAULT_MERCHANT = "99000001"


def raw_records(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """The already-split transaction records as exported (text fields), optionally filtered at the scan."""
    return read_table(spark, data_dir, "txn_records", where=where)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed transaction table all reports read."""
    return clean.clean_records(raw_records(spark, data_dir))


def _msa(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate.merchant_state_aggregate(cleaned(spark, data_dir))


def _merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate.merchant_aggregate(cleaned(spark, data_dir))


def _figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate.merchant_figures(aggregate.merchant_rollup(cleaned(spark, data_dir)))


# Cleaning and filters


def clean_txn_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned transaction table and return it as read back.

    One row per exported row. Each batch written replaces that batch's rows.
    """
    from txnscope.plans import publish
    from txnscope.session import scratch_path

    out_dir = out_dir or scratch_path(spark, "cleaned")
    publish.load_batches(cleaned(spark, data_dir), out_dir)
    return publish.read_cleaned_table(spark, out_dir)


def normalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw state with its canonical state and row count."""
    from txnscope.functions import normalize_state as rule

    raw = raw_records(spark, data_dir)
    return raw.groupBy(c("state").alias("raw_state")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_state", rule(c("raw_state")).alias("state"), "rows"
    )


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's raw amount and the number it counts as."""
    from txnscope.functions import coerce_amount as rule

    return raw_records(spark, data_dir).select("seq", c("amount").alias("amount_raw"), rule(c("amount")).alias("amount"))


def parse_issue_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's raw issue time and its parsed value (null when unreadable)."""
    from txnscope.functions import parse_issue_ts as rule

    return raw_records(spark, data_dir).select(
        "seq", c("issue_ts").alias("issue_ts_raw"), rule(c("issue_ts")).alias("issue_ts")
    )


def filter_merchant(spark: SparkSession, data_dir: str, merchant: str = DEFAULT_MERCHANT) -> DataFrame:
    """One merchant's cleaned rows (the raw-data view of the merchant).

    A cleaned merchant ID equals the exported text unless that text is a
    missing-value token, so the equality is also applied to the raw column,
    where Parquet can use it to skip data.
    """
    from txnscope.vocab import NA_TOKENS

    raw_match = F.lit(False) if merchant in NA_TOKENS else c("merchant_id") == F.lit(merchant)
    return clean.filter_merchant(clean.clean_records(raw_records(spark, data_dir, where=raw_match)), merchant)


def filter_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful transactions: seq, merchant_id, amount."""
    return clean.filter_success(cleaned(spark, data_dir)).select("seq", "merchant_id", "amount")


def unassigned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with no merchant (null or a missing-value token, tested at the scan)."""
    from txnscope.functions import is_missing

    raw = raw_records(spark, data_dir, where=is_missing(c("merchant_id")))
    return clean.unassigned_transactions(clean.clean_records(raw))


def amount_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose amount text was present but unreadable."""
    return clean.amount_parse_failures(raw_records(spark, data_dir))


def issue_ts_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: valid, missing and unreadable issue times."""
    return quality.issue_ts_parse_failures(raw_records(spark, data_dir))


def unknown_state_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned states outside the known vocabulary, for follow-up."""
    return quality.unknown_state_values(_msa(spark, data_dir))


def state_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that occurs, and the TOTAL line, with its display colour."""
    return lookup.state_colors(cleaned(spark, data_dir))


# Aggregates


def merchant_state_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared (merchant, state) aggregate, null merchant included."""
    return _msa(spark, data_dir)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns present, rows, distinct merchants and unassigned rows."""
    return aggregate.dataset_profile(_merchants(spark, data_dir))


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over all transactions."""
    return aggregate.overall_stats(_merchants(spark, data_dir))


def merchant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-merchant statistics with per-state counts and amounts."""
    return aggregate.merchant_stats(_msa(spark, data_dir))


def state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per merchant and state."""
    return aggregate.state_counts(_msa(spark, data_dir))


def state_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed amount per merchant and state."""
    return aggregate.state_amounts(_msa(spark, data_dir))


def merchant_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest valid issue time per merchant."""
    return aggregate.merchant_rollup(cleaned(spark, data_dir)).select("merchant_id", "first_ts", "last_ts")


def state_counts_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """State counts in display order with a TOTAL line per merchant."""
    return aggregate.state_counts_with_total(_msa(spark, data_dir))


def top_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent state per merchant."""
    return aggregate.top_state(_msa(spark, data_dir))


def state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's share of its merchant's rows."""
    return aggregate.state_share(_msa(spark, data_dir))


def states_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """States per merchant ranked by rows."""
    return aggregate.states_by_count(_msa(spark, data_dir))


def states_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """State amounts per merchant ranked by state name."""
    return aggregate.states_by_name(_msa(spark, data_dir))


def batch_merchant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-merchant statistics within each upload batch."""
    return requests.batch_merchant_stats(cleaned(spark, data_dir))


def batch_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview figures of each upload batch."""
    return requests.batch_overview(cleaned(spark, data_dir))


def approx_distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct merchants per batch and overall."""
    return quality.approx_distinct_merchants(cleaned(spark, data_dir))


# Orders


def distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct merchants (null included) in first-seen order."""
    return ordering.distinct_merchants(_merchants(spark, data_dir))


def sort_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants in report order."""
    merchants = _merchants(spark, data_dir).where(c("merchant_id").isNotNull()).select("merchant_id")
    return ordering.sort_merchants(merchants).select("merchant_id", "sort_pos")


def merchant_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page and slot of every merchant card."""
    return ordering.merchant_page(_merchants(spark, data_dir))


# Per-merchant figures and labels


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-place success rate and its one-place label."""
    return _figures(spark, data_dir).select("merchant_id", "success_rate", "sr_label")


def success_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success band and colour per merchant."""
    return _figures(spark, data_dir).select("merchant_id", "success_rate", "band", "color")


def days_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity duration in days per merchant."""
    return _figures(spark, data_dir).select("merchant_id", "days_span")


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average transactions per day of activity."""
    return _figures(spark, data_dir).select(
        "merchant_id", "total_txns", "days_span", "daily_average", c("daily_average_label").alias("label")
    )


def date_range_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity period as text."""
    return _figures(spark, data_dir).select("merchant_id", "date_range")


def currency_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and remitted amounts as rupee text."""
    return _figures(spark, data_dir).select(
        "merchant_id", c("total_amount_label").alias("total_amount"), c("remitted_amount_label").alias("remitted_amount")
    )


def number_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rate as display text."""
    return _figures(spark, data_dir).select("merchant_id", "txns_label", "success_label", "rate_label")


def merchant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cut, selector entry and detail title of every merchant ID."""
    return _figures(spark, data_dir).select("merchant_id", "short_id", "selector", "title")


def merchant_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels shared by several merchants."""
    return quality.merchant_label_collisions(_merchants(spark, data_dir).where(c("merchant_id").isNotNull()))


# Report tables


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five summary lines of the report."""
    return reports.summary_table(cleaned(spark, data_dir))


def merchant_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Publish the report's summary and merchant tables and return the merchant table as read back.

    Rows carry sort_pos, the report order; the tables are written under the run
    id of ``as_of`` (see ``write_report``).
    """
    from txnscope.plans import publish
    from txnscope.plans.reports import REPORT_COLUMNS
    from txnscope.session import scratch_path

    out_dir = out_dir or scratch_path(spark, "report")
    rid = publish.write_report(cleaned(spark, data_dir), out_dir, as_of or as_of_default())
    return publish.read_report(spark, out_dir, rid)[1].select(*REPORT_COLUMNS)


def merchant_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-merchants cards in first-seen order."""
    return reports.merchant_cards(cleaned(spark, data_dir))


def merchant_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill-down figures of every merchant."""
    return reports.merchant_detail(cleaned(spark, data_dir))


def state_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and state: the data behind the state boxes and charts."""
    return aggregate.state_breakdown(_msa(spark, data_dir))


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant selector list."""
    return reports.merchant_directory(cleaned(spark, data_dir))


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants per success band."""
    return reports.band_counts(cleaned(spark, data_dir))


# Requests


def request_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to overview requests."""
    return requests.request_overviews(read_table(spark, data_dir, "view_requests"), cleaned(spark, data_dir))


def request_drilldowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to merchant drill-down requests."""
    return requests.request_drilldowns(read_table(spark, data_dir, "view_requests"), cleaned(spark, data_dir))


def card_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to card page requests."""
    return requests.card_page_requests(read_table(spark, data_dir, "view_requests"), cleaned(spark, data_dir))


def run_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caption and run id of each requested report."""
    return requests.run_stamps(read_table(spark, data_dir, "upload_batches"))


def as_of_default() -> datetime:
    """Default report time of the whole-data-set report."""
    return datetime(2025, 1, 31, 12, 0, 0)


# Uploaded files (stored as lines of text files and cells of workbooks)


def scan(spark: SparkSession, data_dir: str):
    """Scan of every uploaded file of the data folder."""
    from txnscope.sources.ingest import scan_uploads

    return scan_uploads(
        read_table(spark, data_dir, "upload_files"),
        read_table(spark, data_dir, "upload_lines"),
        read_table(spark, data_dir, "upload_cells"),
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data records of the comma-separated files that yield rows."""
    from txnscope.sources.ingest import scanned_records

    return scanned_records(scan(spark, data_dir), csv=True)


def scan_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data records of the first sheet of the workbooks that yield rows."""
    from txnscope.sources.ingest import scanned_records

    return scanned_records(scan(spark, data_dir), csv=False)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header fields of loaded files with their canonical column."""
    from txnscope.sources import ingest

    return ingest.normalize_headers(scan(spark, data_dir))


def project_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical columns each loaded file supplies."""
    from txnscope.sources import ingest

    return ingest.project_required(scan(spark, data_dir))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all loaded files stacked by canonical column (raw text)."""
    from txnscope.sources import ingest

    return ingest.union_by_name(scan(spark, data_dir))


def missing_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches whose loaded files lack a required column."""
    from txnscope.sources import ingest

    return ingest.batch_columns(scan(spark, data_dir))


def ingest_upload_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every file-based upload batch: write its cleaned rows and file audit, return the rows read back.

    Both tables are published together; re-ingesting a batch replaces its rows, also by none.
    """
    from txnscope.sources.loads import read_loads, write_load
    from txnscope.session import scratch_path
    from txnscope.sources import ingest

    out_dir = out_dir or scratch_path(spark, "ingest")
    result = scan(spark, data_dir)
    write_load({"rows": ingest.ingest(result), "audit": result.audit}, out_dir, result.files.select("batch_id"))
    return read_loads(spark, out_dir, "rows", INGESTED_SCHEMA, "batch_id").select(*INGESTED_COLUMNS)


INGESTED_COLUMNS = (
    "batch_id",
    "file_id",
    "record_no",
    "account",
    "merchant_id",
    "amount",
    "remit_ts_raw",
    "issue_ts_raw",
    "issue_ts",
    "state",
)
INGESTED_SCHEMA = (
    "batch_id bigint, file_id bigint, record_no int, account string, merchant_id string, amount decimal(28,6), "
    "remit_ts_raw string, issue_ts_raw string, issue_ts timestamp_ntz, state string"
)
AUDIT_SCHEMA = "file_id bigint, batch_id bigint, file_name string, status string, rows bigint, reason string"


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load status and record count of every uploaded file."""
    return scan(spark, data_dir).audit


def batch_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files processed, loaded and rejected, and rows loaded, per upload batch."""
    from txnscope.sources import ingest

    return ingest.batch_ingest_summary(scan(spark, data_dir))


def empty_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each upload batch has any transaction rows to report on."""
    from txnscope.sources import ingest

    batches = read_table(spark, data_dir, "upload_batches").select("batch_id")
    split = raw_records(spark, data_dir).groupBy("batch_id").agg(F.count(F.lit(1)).alias("_split"))
    loaded = ingest.ingest(scan(spark, data_dir)).groupBy("batch_id").agg(F.count(F.lit(1)).alias("_files"))
    rows = F.coalesce(c("_split"), F.lit(0)) + F.coalesce(c("_files"), F.lit(0))
    return (
        batches.join(split, "batch_id", "left")
        .join(loaded, "batch_id", "left")
        .select("batch_id", rows.cast("bigint").alias("loaded_rows"), (rows == 0).alias("empty"))
    )


# Published reports and the batch-partitioned cleaned table


def write_report(spark: SparkSession, data_dir: str, as_of: datetime | None = None, out_dir: str | None = None):
    """Publish the whole data set's report tables under a run id and return the merchant table read back."""
    from txnscope.plans import publish
    from txnscope.session import scratch_path

    out_dir = out_dir or scratch_path(spark, "reports")
    rid = publish.write_report(cleaned(spark, data_dir), out_dir, as_of or as_of_default())
    return publish.read_report(spark, out_dir, rid)[1]


def publish_merchant_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every requested batch report and return the merchant tables read back."""
    from txnscope.plans import publish
    from txnscope.session import scratch_path

    out_dir = out_dir or scratch_path(spark, "batch-reports")
    publish.publish_batch_reports(cleaned(spark, data_dir), read_table(spark, data_dir, "upload_batches"), out_dir)
    return publish.read_batch_reports(spark, out_dir)[1]


def reload_batch_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load every batch into the cleaned table, load every batch again, and return the table.

    Reloading replaces a batch's rows, so the table ends equal to one clean load.
    """
    from txnscope.plans import publish
    from txnscope.session import scratch_path

    table_dir = table_dir or scratch_path(spark, "cleaned-by-batch")
    rows = cleaned(spark, data_dir)
    publish.load_batches(rows, table_dir)
    publish.load_batches(rows, table_dir)
    return publish.read_cleaned_table(spark, table_dir)


# Data-quality views of uploads


def repeated_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported rows whose content repeats (double uploads)."""
    return quality.repeated_export_rows(raw_records(spark, data_dir))


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, rows issued more than 20 days before the upload."""
    return quality.late_transactions(cleaned(spark, data_dir), read_table(spark, data_dir, "upload_batches"))


# SQL access


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Register the cleaned table and the main figure tables as temporary views.

    The views are lazy DataFrames, so SQL over them is planned together with
    the cleaning (filters and column choices still reach the Parquet scan).
    Returns the view names.
    """
    tx = cleaned(spark, data_dir)
    views = {
        "cleaned_transactions": tx,
        "merchant_state_aggregate": aggregate.merchant_state_aggregate(tx),
        "merchant_figures": aggregate.merchant_figures(aggregate.merchant_rollup(tx)),
        "batch_overview": requests.batch_overview(tx),
        "batch_merchant_stats": requests.batch_merchant_stats(tx),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]


def merchant_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and issue month: transactions, successes, success rate and amount."""
    return aggregate.merchant_monthly_stats(cleaned(spark, data_dir))


# All uploads together


def combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows of every upload, raw files and stored records alike."""
    from txnscope.plans.combined import combine
    from txnscope.sources import ingest

    files, batches = read_table(spark, data_dir, "upload_files"), read_table(spark, data_dir, "upload_batches")
    return combine(cleaned(spark, data_dir), ingest.ingest(scan(spark, data_dir)), files, batches)


def all_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one cleaned table of all uploads and return it as read back; each batch written replaces its rows."""
    from txnscope.plans.combined import COMBINED_COLUMNS, COMBINED_SCHEMA
    from txnscope.session import scratch_path
    from txnscope.sources.loads import read_loads, write_load

    out_dir = out_dir or scratch_path(spark, "all-transactions")
    write_load({"transactions": combined(spark, data_dir)}, out_dir, "batch_id")
    return read_loads(spark, out_dir, "transactions", COMBINED_SCHEMA, "batch_id").select(*COMBINED_COLUMNS)


def transactions_report(
    spark: SparkSession,
    data_dir: str,
    merchant: str | None = None,
    batch: int | None = None,
    as_of: datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish a report over all uploads, or over one merchant or batch, and return its merchant table read back."""
    from txnscope.plans import publish
    from txnscope.plans.combined import in_upload_order
    from txnscope.session import scratch_path

    tx = combined(spark, data_dir)
    if merchant is not None:
        tx = clean.filter_merchant(tx, merchant)
    if batch is not None:
        tx = tx.where(c("batch_id") == batch)
    out_dir = out_dir or scratch_path(spark, "reports")
    rid = publish.write_report(in_upload_order(tx), out_dir, as_of or as_of_default())
    return publish.read_report(spark, out_dir, rid)[1]


def folder_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    out_dir: str | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Turn a folder of exported files into finished reports, one for each upload, and return their merchant tables.

    ``data_dir`` holds text files and workbooks. ``manifest`` tells which files make up an upload, and in which
    order (see ``txnscope.sources.files``); without one, all files are one upload. Files that can't be read are
    skipped. Their status is published with the cleaned rows, beside the summary and merchant tables, under
    ``out_dir``. Publishing an upload for the same time again replaces its report.
    """
    from txnscope.plans import publish
    from txnscope.plans.combined import in_file_order
    from txnscope.session import scratch_path
    from txnscope.sources import files, ingest
    from txnscope.sources.loads import read_loads, write_load

    out_dir = out_dir or scratch_path(spark, "upload-reports")
    manifest = files.list_folder(spark, data_dir) if manifest is None else manifest
    folder = files.read_upload_folder(spark, data_dir, manifest)
    found = ingest.scan_uploads(folder.files, folder.lines, folder.cells)
    uploads = manifest.select("batch_id").distinct()
    write_load({"rows": ingest.ingest(found), "audit": found.audit}, f"{out_dir}/ingested", uploads)
    rows = read_loads(spark, f"{out_dir}/ingested", "rows", INGESTED_SCHEMA, "batch_id")
    wanted = rows.join(F.broadcast(uploads), "batch_id", "left_semi")
    publish.publish_upload_reports(in_file_order(wanted, manifest), uploads, f"{out_dir}/reports", as_of or as_of_default())
    return publish.read_batch_reports(spark, f"{out_dir}/reports")[1]


def folder_rows(spark: SparkSession, data_dir: str, manifest: DataFrame | None = None) -> DataFrame:
    """Cleaned rows of every readable file of a folder (see ``folder_report``), each file standing alone."""
    from txnscope.sources import files, ingest

    folder = files.read_upload_folder(spark, data_dir, files.list_folder(spark, data_dir) if manifest is None else manifest)
    return ingest.ingest(ingest.scan_uploads(folder.files, folder.lines, folder.cells), failed_batches=True)


# What to follow up


def remittance_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: how long successful transactions take from issue to remittance."""
    return followup.remittance_delay(combined(spark, data_dir))


def success_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants that moved to another success band from one upload to their next."""
    return followup.success_band_changes(combined(spark, data_dir))


def merchant_outages(spark: SparkSession, data_dir: str, min_times: int = followup.MIN_OUTAGE_TIMES) -> DataFrame:
    """Periods in which a merchant's transactions kept coming but none succeeded."""
    return followup.merchant_outages(combined(spark, data_dir), min_times)


def retried_payments(spark: SparkSession, data_dir: str, window_days: int = followup.RETRY_DAYS) -> DataFrame:
    """Per merchant: failures that payers soon repeated with success, and the success rate without them."""
    return followup.retried_payments(combined(spark, data_dir), window_days)


def split_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose figures are split over several spellings of one ID."""
    return followup.split_merchants(combined(spark, data_dir))


def lost_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files that lost a column because its header is slightly misspelled."""
    from txnscope.sources import ingest

    return ingest.lost_columns(scan(spark, data_dir))


def report_corrections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the reports again that rows landing after the request have changed; return the changed merchant lines.

    A row without a merchant changes its report's summary, so it counts for publishing, too.
    """
    from txnscope.functions import run_id
    from txnscope.plans import publish
    from txnscope.session import checkpoint_dir, scratch_path

    checkpoint_dir(spark)
    batches = read_table(spark, data_dir, "upload_batches").where(c("report_requested_at").isNotNull())
    requested = batches.select("batch_id", run_id(c("report_requested_at")).alias("run_id"), c("report_requested_at").alias("requested_at"))
    raw = raw_records(spark, data_dir)
    rows = raw.select("loaded_at", *clean.cleaned_records(raw))
    changed = followup.corrected_figures(rows, small_side(requested)).checkpoint()
    again = batches.join(changed.select("batch_id").distinct(), "batch_id", "left_semi")
    publish.publish_batch_reports(cleaned(spark, data_dir), again, out_dir or scratch_path(spark, "batch-reports"))
    return changed.where(c("merchant_id").isNotNull())
