"""Data-quality views: values the cleaning could not use, and ambiguous labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions import is_missing, parse_issue_ts
from txnscope.operators.restrict import small_side
from txnscope.session import checkpoint_dir
from txnscope.vocab import KNOWN_STATES, REPORT_ID_WIDTH

c = F.col


def unknown_state_values(msa: DataFrame) -> DataFrame:
    """Cleaned states outside the known vocabulary: rows, merchants having them, first seq."""
    return (
        msa.where(~c("state").isin(*KNOWN_STATES))
        .groupBy("state")
        .agg(
            F.sum("n").alias("rows"),
            F.count("merchant_id").alias("merchants"),
            F.min("first_seq").alias("first_seq"),
        )
    )


def issue_ts_parse_failures(records: DataFrame) -> DataFrame:
    """Per merchant: issue times that parse, that are missing, and that are unreadable."""
    raw = c("issue_ts")
    valid = parse_issue_ts(raw).isNotNull()
    missing = is_missing(raw)
    merchant = F.when(~is_missing(c("merchant_id")), c("merchant_id"))
    return (
        records.select(merchant.alias("merchant_id"), valid.alias("v"), missing.alias("m"))
        .where(c("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count_if(c("v")).alias("valid_rows"),
            F.count_if(c("m")).alias("missing_rows"),
            F.count_if(~c("v") & ~c("m")).alias("invalid_rows"),
        )
    )


def merchant_label_collisions(merchants: DataFrame) -> DataFrame:
    """Report labels (IDs cut to 18 characters) shared by two or more distinct merchants."""
    return (
        merchants.select("merchant_id")
        .distinct()
        .groupBy(F.substring("merchant_id", 1, REPORT_ID_WIDTH).alias("short_id"))
        .agg(F.count(F.lit(1)).alias("merchants"), F.array_sort(F.collect_list("merchant_id")).alias("merchant_ids"))
        .where(c("merchants") >= 2)
    )


def approx_distinct_merchants(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null merchants per batch, plus a row for the whole table (batch_id null).

    Batches are small and counted exactly; the whole table, also an empty one, gets one
    HyperLogLog++ estimate with a relative standard deviation of 1%.
    """
    pairs = tx.select("batch_id", "merchant_id").distinct()
    per_batch = pairs.groupBy("batch_id").agg(F.count("merchant_id").cast("double").alias("estimate"))
    overall = pairs.agg(F.approx_count_distinct("merchant_id", rsd).cast("double").alias("estimate"))
    return per_batch.unionByName(overall.select(F.lit(None).cast("bigint").alias("batch_id"), "estimate"))


EXPORT_FIELDS = ("account", "merchant_id", "amount", "remit_ts", "issue_ts", "state")


def repeated_export_rows(records: DataFrame) -> DataFrame:
    """Exported rows whose whole content repeats: one row per repeated content.

    Content is the six exported fields as text (nulls equal). copies: rows with
    that content; batches: distinct upload batches among them; first_seq /
    last_seq: first and last occurrence. A file exported twice shows up here.
    Hashes that occur only once are ruled out first, so the content of most rows is never
    shuffled. All aggregations combine map-side, so a content repeated in a large share of
    all rows costs no more than any other.
    """
    hashed = records.select(*EXPORT_FIELDS, "batch_id", "seq", F.xxhash64(*EXPORT_FIELDS).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where(c("_rows") > 1).select("_hash")
    checkpoint_dir(records.sparkSession)
    candidates = hashed.join(small_side(repeated.checkpoint()), "_hash", "left_semi")
    per_batch = candidates.groupBy(*EXPORT_FIELDS, "batch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_first"), F.max("seq").alias("_last")
    )
    return (
        per_batch.groupBy(*EXPORT_FIELDS)
        .agg(
            F.sum("_n").alias("copies"),
            F.count(F.lit(1)).alias("batches"),
            F.min("_first").alias("first_seq"),
            F.max("_last").alias("last_seq"),
        )
        .where(c("copies") >= 2)
    )


def late_transactions(tx: DataFrame, batches: DataFrame, late_days: int = 20) -> DataFrame:
    """Per upload batch: rows issued more than ``late_days`` days (24-hour periods) before the upload.

    rows: the batch's rows; dated_rows: rows with a valid issue time; late_rows
    and late_share (percent of dated rows); oldest_issue_ts. The batch upload time
    is joined to each row from the batch table (one row per batch).
    """
    uploads = batches.select("batch_id", "uploaded_at")
    age = F.timestamp_diff("SECOND", c("issue_ts"), c("uploaded_at"))
    late = age > F.lit(late_days * 86400)
    return (
        tx.join(small_side(uploads), "batch_id", "left")
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("issue_ts").alias("dated_rows"),
            F.count_if(late).alias("late_rows"),
            F.min("issue_ts").alias("oldest_issue_ts"),
        )
        .select(
            "batch_id",
            "rows",
            "dated_rows",
            "late_rows",
            F.when(c("dated_rows") > 0, c("late_rows") / c("dated_rows") * 100).otherwise(F.lit(0.0)).alias("late_share"),
            "oldest_issue_ts",
        )
    )
