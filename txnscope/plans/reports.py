"""Report tables: the data behind every dashboard screen and the published report.

Each function takes the cleaned transaction table and covers all merchants at
once, so a report costs one scan of the table whatever the number of merchants.
Figures that need no per-state detail aggregate merchants straight from the rows;
the others go through the (merchant, state) aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.functions import currency_label, fixed, success_band
from txnscope.operators.aggregate import (
    merchant_aggregate,
    merchant_figures,
    merchant_rollup,
    merchant_state_aggregate,
    merchant_totals,
    overall_figures,
)
from txnscope.operators.ordering import sort_merchants, with_positions
from txnscope.vocab import SUCCESS_BANDS, TOTAL_LABEL

c = F.col

REPORT_COLUMNS = (
    "sort_pos",
    "merchant_id",
    "merchant_label",
    "date_range",
    "total_txns",
    "success_txns",
    "sr_pct",
    "total_amount",
    "remitted_amount",
    "top_state",
)


def summary_table(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The report's five summary lines (line, metric, value) from the overall figures of each scope."""
    return summary_lines(merchant_aggregate(tx, by), by)


def summary_lines(merchants: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The summary lines of each scope from its ``merchant_aggregate`` rows."""
    o = overall_figures(merchants, by)
    lines = [
        ("Total Merchants", c("total_merchants").cast("string")),
        ("Total Transactions", F.format_number(c("rows"), 0)),
        ("Overall Success Rate", F.concat(fixed(c("success_rate"), 2), F.lit("%"))),
        ("Total Amount", currency_label(c("total_amount"))),
        ("Remitted Amount", currency_label(c("remitted_amount"))),
    ]
    rows = [
        F.struct(F.lit(i).alias("line"), F.lit(metric).alias("metric"), value.alias("value"))
        for i, (metric, value) in enumerate(lines, start=1)
    ]
    return o.select(*by, F.inline(F.array(*rows)))


def merchant_report(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The report's merchant table: one text row per merchant in report order (sort_pos)."""
    return merchant_lines(merchant_state_aggregate(tx, by), by)


def merchant_lines(msa: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The merchant table of each scope from its ``merchant_state_aggregate`` rows."""
    figs = merchant_figures(merchant_totals(msa, by)).select(
        *by,
        "merchant_id",
        c("short_id").alias("merchant_label"),
        "date_range",
        c("total_txns").cast("string").alias("total_txns"),
        c("success_txns").cast("string").alias("success_txns"),
        c("sr_label").alias("sr_pct"),
        c("total_amount_label").alias("total_amount"),
        c("remitted_amount_label").alias("remitted_amount"),
        "top_state",
    )
    return sort_merchants(figs, within=by).select(*by, *REPORT_COLUMNS)


def merchant_cards(tx: DataFrame) -> DataFrame:
    """One card per merchant in first-seen order: rate, band, counts, amount and state counts.

    States are ranked inside each merchant's (small) group of states; the same
    aggregation then computes the card totals and gathers the ranked states, on
    rows already partitioned by merchant, so no join is needed.
    """
    msa = merchant_state_aggregate(tx)
    ranked = msa.where(c("merchant_id").isNotNull()).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("merchant_id").orderBy(c("n").desc(), c("first_seq").asc())),
    )
    gathered = F.array_sort(F.collect_list(F.struct("rank", "state", "n"))).alias("_states")
    figs = merchant_figures(merchant_totals(ranked, extra=[gathered]))
    listed = F.concat(
        F.transform(c("_states"), lambda s: F.struct(s["state"].alias("state"), s["n"].alias("n"))),
        F.array(F.struct(F.lit(TOTAL_LABEL).alias("state"), c("total_txns").alias("n"))),
    )
    cards = figs.select(
        "merchant_id",
        "first_seq",
        "success_rate",
        "band",
        "total_txns",
        "success_txns",
        "total_amount",
        listed.alias("states"),
    )
    return with_positions(cards, ["first_seq"]).select(
        "merchant_id",
        "position",
        "success_rate",
        "band",
        "total_txns",
        "success_txns",
        "total_amount",
        "states",
    )


def merchant_detail(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drill-down figures of every merchant: rate, counts, amounts, period, duration, daily average."""
    return merchant_figures(merchant_rollup(tx, by)).select(*by, *DETAIL_COLUMNS)


DETAIL_COLUMNS = (
    "merchant_id",
    "total_txns",
    "success_txns",
    "success_rate",
    "total_amount",
    "success_amount",
    "first_ts",
    "last_ts",
    "date_range",
    "days_span",
    "daily_average",
)


def merchant_directory(tx: DataFrame) -> DataFrame:
    """The merchant selector: merchants in first-seen order, labelled with their activity period."""
    figs = merchant_figures(merchant_rollup(tx)).select("merchant_id", "first_seq", c("selector").alias("label"))
    return with_positions(figs, ["first_seq"]).select("merchant_id", "position", "first_seq", "label")


def band_counts(tx: DataFrame) -> DataFrame:
    """Number of merchants in each success band; always the three bands, zeros included."""
    banded = merchant_rollup(tx).select(success_band(c("success_rate")).alias("band"))
    counts = banded.agg(*[F.count_if(c("band") == name).alias(name) for name, _, _ in SUCCESS_BANDS])
    rows = [F.struct(F.lit(name).alias("band"), c(name).alias("merchants")) for name, _, _ in SUCCESS_BANDS]
    return counts.select(F.inline(F.array(*rows)))
