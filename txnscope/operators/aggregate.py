"""Aggregates over the cleaned transaction table.

Everything per merchant derives from one aggregate keyed by (merchant_id, state),
optionally within a scope such as an upload batch. Transactions are scanned once,
partially aggregated before the shuffle (so a merchant holding a large share of all
rows costs no more than any other), and only aggregated rows move afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscope.functions import (
    band_color,
    currency_label,
    date_range_label,
    days_span,
    fixed,
    is_success,
    ratio_percent,
    round_half_even,
    success_band,
)
from txnscope.vocab import AMOUNT_SUM_TYPE, CANONICAL_COLUMNS, REPORT_ID_WIDTH, TOTAL_LABEL

c = F.col


def _zero_amount() -> Column:
    return F.lit(0).cast(AMOUNT_SUM_TYPE)


def _ok() -> Column:
    return is_success(c("state"))


def merchant_state_aggregate(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (scope, merchant_id, state) that occurs, null merchant included.

    n: rows; amount: summed amount; first_ts / last_ts: earliest and latest valid
    issue time; first_seq: lowest seq (first seen).
    """
    return tx.groupBy(*by, "merchant_id", "state").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("amount"),
        F.min("issue_ts").alias("first_ts"),
        F.max("issue_ts").alias("last_ts"),
        F.min("seq").alias("first_seq"),
    )


def merchant_aggregate(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (scope, merchant_id), null merchant included, straight from the rows.

    n, s: rows and successes; amount, success_amount: summed amounts; first_ts,
    last_ts: valid issue-time range; first_seq: first seen. For figures that need
    no per-state detail this is one shuffle of partial aggregates.
    """
    ok = _ok()
    return tx.groupBy(*by, "merchant_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ok).alias("s"),
        F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("amount"),
        F.sum(F.when(ok, c("amount"))).cast(AMOUNT_SUM_TYPE).alias("success_amount"),
        F.min("issue_ts").alias("first_ts"),
        F.max("issue_ts").alias("last_ts"),
        F.min("seq").alias("first_seq"),
    )


def states_combined(msa: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``merchant_aggregate`` rows from ``merchant_state_aggregate`` rows, without another scan."""
    ok = _ok()
    return msa.groupBy(*by, "merchant_id").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(ok, c("n"))), F.lit(0)).cast("bigint").alias("s"),
        F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("amount"),
        F.sum(F.when(ok, c("amount"))).cast(AMOUNT_SUM_TYPE).alias("success_amount"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("first_seq").alias("first_seq"),
    )


def merchant_rollup(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-merchant totals (as ``merchant_totals``, without top_state) straight from the rows."""
    return (
        merchant_aggregate(tx, by)
        .where(c("merchant_id").isNotNull())
        .select(
            *by,
            "merchant_id",
            c("n").alias("total_txns"),
            c("s").alias("success_txns"),
            c("amount").alias("total_amount"),
            F.coalesce(c("success_amount"), _zero_amount()).alias("success_amount"),
            "first_ts",
            "last_ts",
            "first_seq",
            round_half_even(ratio_percent(c("s"), c("n")), 2).alias("success_rate"),
        )
    )


def merchant_totals(msa: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """Per merchant (non-null) within the scope: counts, amounts, dates, first seen and top state.

    success_rate is success_txns / total_txns * 100 rounded to two places from the
    exact binary value, halves to even. top_state is the state with most rows, ties
    going to the state seen first. ``extra`` aggregates are computed in the same pass.
    """
    ok = _ok()
    return (
        msa.where(c("merchant_id").isNotNull())
        .groupBy(*by, "merchant_id")
        .agg(
            F.sum("n").alias("total_txns"),
            F.coalesce(F.sum(F.when(ok, c("n"))), F.lit(0).cast("bigint")).alias("success_txns"),
            F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("total_amount"),
            F.coalesce(F.sum(F.when(ok, c("amount"))), _zero_amount()).cast(AMOUNT_SUM_TYPE).alias("success_amount"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.min("first_seq").alias("first_seq"),
            F.min_by("state", F.struct(-c("n"), c("first_seq"))).alias("top_state"),
            *extra,
        )
        .withColumn("success_rate", round_half_even(ratio_percent(c("success_txns"), c("total_txns")), 2))
    )


def merchant_figures(totals: DataFrame) -> DataFrame:
    """Per-merchant totals (``merchant_rollup`` or ``merchant_totals``) with every derived figure and label."""
    t = totals
    span = days_span(c("first_ts"), c("last_ts"))
    return (
        t.withColumn("band", success_band(c("success_rate")))
        .withColumn("color", band_color(c("band")))
        .withColumn("sr_label", F.concat(fixed(c("success_rate"), 1), F.lit("%")))
        .withColumn("date_range", date_range_label(c("first_ts"), c("last_ts")))
        .withColumn("days_span", span)
        .withColumn("daily_average", c("total_txns").cast("double") / c("days_span").cast("double"))
        .withColumn("daily_average_label", fixed(c("daily_average"), 1))
        .withColumn("total_amount_label", currency_label(c("total_amount")))
        .withColumn("remitted_amount_label", currency_label(c("success_amount")))
        .withColumn("txns_label", F.format_number(c("total_txns"), 0))
        .withColumn("success_label", F.format_number(c("success_txns"), 0))
        .withColumn("rate_label", F.concat(fixed(c("success_rate"), 2), F.lit("%")))
        .withColumn("short_id", F.substring(c("merchant_id"), 1, REPORT_ID_WIDTH))
        .withColumn("selector", F.concat(c("merchant_id"), F.lit(" | "), c("date_range")))
        .withColumn("title", F.concat(F.lit("Merchant: "), c("merchant_id")))
    )


def merchant_stats(msa: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-merchant statistics with the per-state counts and amounts as maps (keys sorted)."""
    ok = _ok()
    return (
        msa.where(c("merchant_id").isNotNull())
        .groupBy(*by, "merchant_id")
        .agg(
            F.sum("n").alias("total_txns"),
            F.coalesce(F.sum(F.when(ok, c("n"))), F.lit(0).cast("bigint")).alias("success_txns"),
            F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("total_amount"),
            F.coalesce(F.sum(F.when(ok, c("amount"))), _zero_amount()).cast(AMOUNT_SUM_TYPE).alias("success_amount"),
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("state", "n")))).alias("state_counts"),
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("state", "amount")))).alias("state_amounts"),
        )
        .select(
            *by,
            "merchant_id",
            "total_txns",
            "success_txns",
            round_half_even(ratio_percent(c("success_txns"), c("total_txns")), 2).alias("success_rate"),
            "total_amount",
            "success_amount",
            "state_counts",
            "state_amounts",
        )
    )


def overall_figures(merchants: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headline figures over all rows of each scope (one row when unscoped, zeros if empty).

    ``merchants`` is ``merchant_aggregate`` output. Null merchants count in every
    total; total_merchants counts them as one more merchant, distinct_merchants
    does not.
    """
    grouped = merchants.groupBy(*by) if by else merchants
    zero = F.lit(0).cast("bigint")
    out = grouped.agg(
        F.count("merchant_id").alias("distinct_merchants"),
        F.max(F.when(c("merchant_id").isNull(), 1).otherwise(0)).alias("has_null"),
        F.coalesce(F.sum("n"), zero).alias("rows"),
        F.coalesce(F.sum(F.when(c("merchant_id").isNull(), c("n"))), zero).alias("unassigned_txns"),
        F.coalesce(F.sum("s"), zero).alias("success_txns"),
        F.coalesce(F.sum("amount"), _zero_amount()).cast(AMOUNT_SUM_TYPE).alias("total_amount"),
        F.coalesce(F.sum("success_amount"), _zero_amount()).cast(AMOUNT_SUM_TYPE).alias("remitted_amount"),
    )
    return out.select(
        *by,
        "rows",
        "distinct_merchants",
        (c("distinct_merchants") + F.coalesce(c("has_null"), F.lit(0))).cast("bigint").alias("total_merchants"),
        "unassigned_txns",
        "success_txns",
        ratio_percent(c("success_txns"), c("rows")).alias("success_rate"),
        "total_amount",
        "remitted_amount",
    )


def overall_stats(merchants: DataFrame) -> DataFrame:
    """One row of headline figures over all transactions, from ``merchant_aggregate`` output."""
    return overall_figures(merchants).select(
        c("total_merchants").alias("merchants"),
        c("rows").alias("total_txns"),
        "success_txns",
        "success_rate",
        "total_amount",
        "remitted_amount",
    )


def dataset_profile(merchants: DataFrame, columns: Sequence[str] = CANONICAL_COLUMNS) -> DataFrame:
    """Columns present, row count, distinct non-null merchants and rows without a merchant."""
    present = [name for name in CANONICAL_COLUMNS if name in set(columns)]
    return overall_figures(merchants).select(
        F.array(*[F.lit(x) for x in present]).cast("array<string>").alias("columns"),
        "rows",
        c("distinct_merchants").alias("merchants"),
        "unassigned_txns",
    )


def _merchant_states(msa: DataFrame) -> DataFrame:
    return msa.where(c("merchant_id").isNotNull())


def state_counts(msa: DataFrame) -> DataFrame:
    """Rows per (merchant, state) that occurs."""
    return _merchant_states(msa).select("merchant_id", "state", "n")


def state_amounts(msa: DataFrame) -> DataFrame:
    """Summed amount per (merchant, state) that occurs."""
    return _merchant_states(msa).select("merchant_id", "state", "amount")


def state_share(msa: DataFrame) -> DataFrame:
    """Each state's percentage of its merchant's row count (unrounded)."""
    w = Window.partitionBy("merchant_id")
    return _merchant_states(msa).select(
        "merchant_id", "state", ratio_percent(c("n"), F.sum("n").over(w)).alias("share")
    )


def states_by_count(msa: DataFrame) -> DataFrame:
    """Each merchant's states ranked by rows, most first; ties go to the state seen first."""
    w = Window.partitionBy("merchant_id").orderBy(c("n").desc(), c("first_seq").asc())
    return _merchant_states(msa).select("merchant_id", "state", "n", F.row_number().over(w).alias("rank"))


def states_by_name(msa: DataFrame) -> DataFrame:
    """Each merchant's state amounts ranked by state text in code-point order."""
    w = Window.partitionBy("merchant_id").orderBy(c("state").asc())
    return _merchant_states(msa).select("merchant_id", "state", "amount", F.row_number().over(w).alias("rank"))


def state_counts_with_total(msa: DataFrame) -> DataFrame:
    """Each merchant's state counts in display order, then a TOTAL line with its row count."""
    states = F.array_sort(F.collect_list(F.struct((-c("n")).alias("fewest"), "first_seq", "state", "n")))
    listed = F.concat(
        F.transform("states", lambda s: F.struct(s["state"].alias("state"), s["n"].alias("n"))),
        F.array(F.struct(F.lit(TOTAL_LABEL).alias("state"), c("total").alias("n"))),
    )
    merchants = _merchant_states(msa).groupBy("merchant_id").agg(states.alias("states"), F.sum("n").alias("total"))
    lines = merchants.select("merchant_id", F.posexplode(listed).alias("at", "shown"))
    return lines.select("merchant_id", "shown.state", "shown.n", (c("at") + 1).cast("int").alias("line"))


def top_state(msa: DataFrame) -> DataFrame:
    """The most frequent state of each merchant, ties going to the state seen first."""
    return (
        _merchant_states(msa)
        .groupBy("merchant_id")
        .agg(F.min_by("state", F.struct(-c("n"), c("first_seq"))).alias("top_state"))
    )


def state_breakdown(msa: DataFrame) -> DataFrame:
    """Per merchant and state: count, amount, share, labels, colour and both display orders."""
    from txnscope.operators.lookup import state_color

    by_merchant = Window.partitionBy("merchant_id")
    by_count = by_merchant.orderBy(c("n").desc(), c("first_seq").asc())
    by_name = by_merchant.orderBy(c("state").asc())
    # The merchant total over the count order's whole partition shares that order's sort.
    whole = by_count.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = ratio_percent(c("n"), F.sum("n").over(whole))
    return _merchant_states(msa).select(
        "merchant_id",
        "state",
        "n",
        "amount",
        share.alias("share"),
        F.concat(fixed(share, 1), F.lit("%")).alias("share_label"),
        currency_label(c("amount")).alias("amount_label"),
        state_color(c("state")).alias("color"),
        F.row_number().over(by_count).alias("count_rank"),
        F.row_number().over(by_name).alias("name_rank"),
    )


def merchant_monthly_stats(tx: DataFrame) -> DataFrame:
    """Per merchant and issue month ('yyyy-MM'; null for rows without a valid issue time).

    total_txns, success_txns, success_rate (two places, as for merchants overall)
    and total_amount: a merchant's trend across months in one partially
    aggregated pass.
    """
    month = F.date_format(c("issue_ts"), "yyyy-MM")
    return (
        tx.where(c("merchant_id").isNotNull())
        .groupBy("merchant_id", month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_txns"),
            F.count_if(_ok()).alias("success_txns"),
            F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("total_amount"),
        )
        .select(
            "merchant_id",
            "month",
            "total_txns",
            "success_txns",
            round_half_even(ratio_percent(c("success_txns"), c("total_txns")), 2).alias("success_rate"),
            "total_amount",
        )
    )
