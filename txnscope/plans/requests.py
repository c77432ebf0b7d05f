"""Answers to the dashboard's view requests and per-upload-batch figures.

A request names a batch (and a merchant or a page); the answers join the
requests to figures computed per batch, so all requests of a kind are answered by
one distributed job instead of one filter over the table per request. The rows
are first narrowed to the requested keys when the key set is small enough to
broadcast (its size is checked); otherwise all figures are aggregated and then
joined, never shuffling raw rows by a possibly hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions import run_caption, run_id
from txnscope.operators.aggregate import merchant_aggregate, merchant_figures, merchant_rollup, overall_figures
from txnscope.operators.ordering import with_positions
from txnscope.operators.restrict import restrict_to
from txnscope.plans.reports import DETAIL_COLUMNS
from txnscope.vocab import AMOUNT_SUM_TYPE, CARD_PAGE_SIZE

c = F.col
BATCH = ("batch_id",)


def batch_overview(tx: DataFrame) -> DataFrame:
    """Overview figures of each batch present in the cleaned table."""
    return overall_figures(merchant_aggregate(tx, BATCH), BATCH)


def batch_merchant_stats(tx: DataFrame) -> DataFrame:
    """Per (batch, merchant) statistics over that batch's rows of the merchant."""
    return merchant_rollup(tx, BATCH).select(
        "batch_id", "merchant_id", "total_txns", "success_txns", "success_rate", "total_amount", "success_amount"
    )


def request_overviews(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """Each 'overview' request with the headline figures of its batch (zeros for an empty batch)."""
    wanted = requests.where(c("view") == "overview").select("request_id", "batch_id")
    figures = batch_overview(restrict_to(tx, wanted, ["batch_id"]))
    zero = F.lit(0).cast("bigint")
    zero_amount = F.lit(0).cast(AMOUNT_SUM_TYPE)
    return wanted.join(figures, "batch_id", "left").select(
        "request_id",
        "batch_id",
        F.coalesce(c("total_merchants"), zero).alias("total_merchants"),
        F.coalesce(c("rows"), zero).alias("rows"),
        F.coalesce(c("success_txns"), zero).alias("success_txns"),
        F.coalesce(c("success_rate"), F.lit(0.0)).alias("success_rate"),
        F.coalesce(c("total_amount"), zero_amount).alias("total_amount"),
        F.coalesce(c("remitted_amount"), zero_amount).alias("remitted_amount"),
    )


def request_drilldowns(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """Each 'detail' request with the merchant's figures within the requested batch.

    The merchant is matched exactly as typed; an unmatched merchant gets zero
    counts and amounts, null dates and 'N/A'.
    """
    wanted = requests.where(c("view") == "detail").select("request_id", "batch_id", "merchant_id")
    scoped = restrict_to(tx, wanted, ["batch_id", "merchant_id"])
    figures = merchant_figures(merchant_rollup(scoped, BATCH)).select("batch_id", *DETAIL_COLUMNS)
    zero = F.lit(0).cast("bigint")
    zero_amount = F.lit(0).cast(AMOUNT_SUM_TYPE)
    f = figures.alias("f")
    r = wanted.alias("r")
    joined = r.join(
        f, (c("r.batch_id") == c("f.batch_id")) & (c("r.merchant_id") == c("f.merchant_id")), "left"
    )
    return joined.select(
        c("r.request_id").alias("request_id"),
        c("r.merchant_id").alias("merchant_id"),
        F.coalesce(c("f.total_txns"), zero).alias("total_txns"),
        F.coalesce(c("f.success_txns"), zero).alias("success_txns"),
        F.coalesce(c("f.success_rate"), F.lit(0.0)).alias("success_rate"),
        F.coalesce(c("f.total_amount"), zero_amount).alias("total_amount"),
        F.coalesce(c("f.success_amount"), zero_amount).alias("success_amount"),
        c("f.first_ts").alias("first_ts"),
        c("f.last_ts").alias("last_ts"),
        F.coalesce(c("f.date_range"), F.lit("N/A")).alias("date_range"),
        c("f.days_span").alias("days_span"),
        c("f.daily_average").alias("daily_average"),
    )


def card_page_requests(requests: DataFrame, tx: DataFrame, page_size: int = CARD_PAGE_SIZE) -> DataFrame:
    """Each 'cards' request with the merchant cards of its page within its batch.

    Merchants are numbered by first seen within the batch; page p holds positions
    p*size+1 .. p*size+size. A page past the end yields no rows.
    """
    wanted = requests.where((c("view") == "cards") & c("page_no").isNotNull()).select(
        "request_id", "batch_id", c("page_no").cast("bigint").alias("page_no")
    )
    scoped = restrict_to(tx, wanted, ["batch_id"])
    figures = merchant_figures(merchant_rollup(scoped, BATCH)).select(
        "batch_id", "merchant_id", "first_seq", "total_txns", "success_txns", "success_rate", "band", "total_amount"
    )
    numbered = with_positions(figures, ["first_seq"], within=BATCH).select(
        "*",
        F.floor((c("position") - 1) / page_size).cast("bigint").alias("page_no"),
        (F.pmod(c("position") - 1, F.lit(page_size)) + 1).cast("int").alias("slot"),
    )
    return wanted.join(numbered, ["batch_id", "page_no"]).select(
        "request_id", "slot", "merchant_id", "total_txns", "success_txns", "success_rate", "band", "total_amount"
    )


def run_stamps(batches: DataFrame) -> DataFrame:
    """Caption time and run id of every batch with a report request."""
    return batches.where(c("report_requested_at").isNotNull()).select(
        "batch_id",
        run_caption(c("report_requested_at")).alias("caption"),
        run_id(c("report_requested_at")).alias("run_id"),
    )
