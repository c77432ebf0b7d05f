"""Per-merchant and overall statistics maintained while records stream in.

The streaming aggregation keeps one state row per merchant (the null merchant as
its own row): rows, successes, amount and remitted amount. There is no watermark,
so records arriving late still count. State lives in the query checkpoint, so a
restarted query resumes without double counting.

The query runs in update mode: each micro-batch emits only the merchants whose
totals changed, with their full current totals. Those rows are appended as one load,
known by its micro-batch, so the cost of a trigger follows the merchants it changed
and a replayed micro-batch replaces itself. Readers take the latest totals of each
merchant; now and then the totals before a micro-batch are written anew in place of all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnscope.functions import is_success, ratio_percent, round_half_even
from txnscope.operators.clean import clean_records
from txnscope.sources.loads import read_loads, write_load
from txnscope.vocab import AMOUNT_SUM_TYPE

c = F.col

OVERALL_STATS_SCHEMA = (
    "merchants bigint, total_txns bigint, success_txns bigint, success_rate double, "
    "total_amount decimal(38,6), remitted_amount decimal(38,6)"
)


def merchant_state(records: DataFrame) -> DataFrame:
    """Streaming per-merchant running totals over cleaned records (null merchant included)."""
    tx = clean_records(records)
    ok = is_success(c("state"))
    return tx.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ok).alias("s"),
        F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("a"),
        F.sum(F.when(ok, c("amount"))).cast(AMOUNT_SUM_TYPE).alias("ra"),
    )


def merchant_rows(state: DataFrame) -> DataFrame:
    """Merchant statistics from the running totals (null merchant left out)."""
    zero = F.lit(0).cast(AMOUNT_SUM_TYPE)
    return state.where(c("merchant_id").isNotNull()).select(
        "merchant_id",
        c("n").alias("total_txns"),
        c("s").alias("success_txns"),
        round_half_even(ratio_percent(c("s"), c("n")), 2).alias("success_rate"),
        c("a").alias("total_amount"),
        F.coalesce(c("ra"), zero).alias("success_amount"),
    )


def overall_row(state: DataFrame) -> DataFrame:
    """The single row of headline figures from the running totals."""
    zero = F.lit(0).cast(AMOUNT_SUM_TYPE)
    o = state.agg(
        (F.count("merchant_id") + F.max(F.when(c("merchant_id").isNull(), 1).otherwise(0))).alias("merchants"),
        F.sum("n").alias("total_txns"),
        F.sum("s").alias("success_txns"),
        F.sum("a").alias("total_amount"),
        F.sum("ra").alias("remitted_amount"),
    )
    return o.select(
        F.coalesce(c("merchants"), F.lit(0)).cast("bigint").alias("merchants"),
        F.coalesce(c("total_txns"), F.lit(0)).cast("bigint").alias("total_txns"),
        F.coalesce(c("success_txns"), F.lit(0)).cast("bigint").alias("success_txns"),
        ratio_percent(c("success_txns"), c("total_txns")).alias("success_rate"),
        F.coalesce(c("total_amount"), zero).cast(AMOUNT_SUM_TYPE).alias("total_amount"),
        F.coalesce(c("remitted_amount"), zero).cast(AMOUNT_SUM_TYPE).alias("remitted_amount"),
    )


TOTALS_SCHEMA = "merchant_id string, n bigint, s bigint, a decimal(38,6), ra decimal(38,6), epoch bigint"
TOTALS_TABLE = "totals"
# Every so many micro-batches, the current totals take the place of all earlier ones.
COMPACT_EVERY = 100


def _read_totals(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The latest totals of every merchant, or the latest before a micro-batch."""
    totals = read_loads(spark, out_dir, TOTALS_TABLE, TOTALS_SCHEMA, "epoch")
    if before is not None:
        totals = totals.where(c("epoch") < before)
    latest = totals.groupBy("merchant_id").agg(F.max_by(F.struct("n", "s", "a", "ra"), "epoch").alias("latest"))
    return latest.select("merchant_id", "latest.*")


def append_totals(changed: DataFrame, out_dir: str, epoch: int) -> None:
    """Publish the totals of the merchants that changed in a micro-batch; a replayed one replaces itself.

    Only totals of earlier micro-batches, which are never replayed, are written anew.
    """
    columns = ["merchant_id", "n", "s", "a", "ra"]
    if epoch and epoch % COMPACT_EVERY == 0:
        earlier = _read_totals(changed.sparkSession, out_dir, epoch).select(*columns, F.lit(epoch - 1).cast("bigint").alias("epoch"))
        write_load({TOTALS_TABLE: earlier}, out_dir, range(epoch))
    write_load({TOTALS_TABLE: changed.select(*columns, F.lit(epoch).cast("bigint").alias("epoch"))}, out_dir, [epoch])


def _start(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        merchant_state(records)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, epoch: append_totals(batch, out_dir, epoch))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_merchant_stats(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain per-merchant running totals from streaming records under ``out_dir``."""
    return _start(records, out_dir, checkpoint, available_now)


def start_overall_stats(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the running totals under ``out_dir``; the headline figures are read from them."""
    return _start(records, out_dir, checkpoint, available_now)


def read_merchant_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current merchant statistics."""
    return merchant_rows(_read_totals(spark, out_dir))


def read_overall_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current overall figures."""
    return overall_row(_read_totals(spark, out_dir))
