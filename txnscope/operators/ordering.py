"""Orders and positions: first-seen order, report order and card pages.

Positions over a whole table (1..n in a total order) are assigned without a
window over all rows, which would pull every row into one task. Rows are range
partitioned and sorted within partitions; each row's index inside its partition
plus the row count of all earlier partitions gives its position. The sorted rows
are checkpointed first so the per-partition counts and the rows they number come
from the same materialised partitioning, even if executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscope.session import checkpoint_dir
from txnscope.vocab import CARD_PAGE_SIZE

c = F.col
_ROW_ID = "_txnscope_row_id"
_PART = "_txnscope_part"
_OFFSET = "_txnscope_offset"
_START = "_txnscope_start"
_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based position in the given total order, optionally restarting per ``within`` group.

    The order must be total (ties broken by the last key) for positions to be
    reproducible.
    """
    checkpoint_dir(df.sparkSession)
    keys = [c(k) if isinstance(k, str) else k for k in (*within, *order_by)]
    ranged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(c(_ROW_ID), _INDEX_BITS)
    index = c(_ROW_ID) - F.shiftleft(part, _INDEX_BITS)
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    offsets = (
        ranged.groupBy(part.alias(_PART))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(_PART, (F.sum("_rows").over(Window.orderBy(_PART)) - c("_rows")).alias(_OFFSET))
    )
    positioned = (
        ranged.join(F.broadcast(offsets), part == c(_PART))
        .withColumn(name, c(_OFFSET) + index + F.lit(1))
        .drop(_ROW_ID, _PART, _OFFSET)
    )
    if not within:
        return positioned
    p = positioned.alias("_p")
    starts = positioned.groupBy(*within).agg(F.min(name).alias(_START)).alias("_s")
    cond = [c(f"_p.{k}").eqNullSafe(c(f"_s.{k}")) for k in within]
    return p.join(starts, cond).select(
        *[c(f"_p.{x}") for x in positioned.columns if x != name], (c(f"_p.{name}") - c(_START) + 1).alias(name)
    )


def distinct_merchants(merchants: DataFrame) -> DataFrame:
    """Distinct merchant IDs (``merchant_aggregate`` rows, null included) numbered in first-seen order."""
    return with_positions(merchants.select("merchant_id", "first_seq"), ["first_seq"]).select(
        "merchant_id", "first_seq", "position"
    )


def merchant_sort_keys(merchant_id: Column) -> list[Column]:
    """Report order of merchant IDs: all-digit IDs by numeric value (then text), then the rest by text."""
    numeric = merchant_id.rlike(r"^[0-9]+\z")
    digits = F.regexp_replace(merchant_id, "^0+", "")
    return [
        F.when(numeric, 0).otherwise(1),
        F.when(numeric, F.length(digits)),
        F.when(numeric, digits),
        merchant_id,
    ]


def sort_merchants(merchants: DataFrame, name: str = "sort_pos", within: Sequence[str] = ()) -> DataFrame:
    """Number merchants (a frame with merchant_id) in report order."""
    return with_positions(merchants, merchant_sort_keys(c("merchant_id")), name=name, within=within)


def merchant_page(merchants: DataFrame, page_size: int = CARD_PAGE_SIZE) -> DataFrame:
    """Pages of merchant cards in first-seen order: page_no from 0 and slot from 1 (null merchant excluded)."""
    numbered = with_positions(
        merchants.where(c("merchant_id").isNotNull()).select("merchant_id", "first_seq"), ["first_seq"]
    )
    return numbered.select(
        "merchant_id",
        F.floor((c("position") - 1) / page_size).cast("bigint").alias("page_no"),
        (F.pmod(c("position") - 1, F.lit(page_size)) + 1).cast("int").alias("slot"),
    )
