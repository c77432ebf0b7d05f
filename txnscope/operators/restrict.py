"""Restricting a large table to the keys a small request table names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DateType, MapType, NullType, NumericType, StructType, TimestampNTZType, TimestampType

# Most distinct keys broadcast to every task when pre-filtering.
MAX_BROADCAST_KEYS = 1_000_000
# Most bytes of texts, lists and maps in a table that is broadcast.
MAX_BROADCAST_BYTES = 200_000_000
FIXED_WIDTH = (NumericType, BooleanType, NullType, DateType, TimestampType, TimestampNTZType)


def restrict_to(df: DataFrame, keys: DataFrame, on: Sequence[str], max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns appear in ``keys``, when that is cheap to decide.

    The key rows are counted first; within ``max_keys`` the distinct keys are broadcast
    and the filter runs inside each scan task with no shuffle of ``df``. Beyond
    that, ``df`` is returned unfiltered: callers aggregate it (partial
    aggregation absorbs hot keys) and join the aggregate with the keys, rather
    than shuffling raw rows by a possibly skewed key.
    """
    # The key rows (before removing repeats) bound the distinct keys; counting them needs no shuffle.
    if keys.select(*on).limit(max_keys + 1).count() > max_keys:
        return df
    return df.join(F.broadcast(keys.select(*on).distinct()), list(on), "left_semi")


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcasting when its rows and their texts are checked to be within the limits.

    Meant for per-file or per-batch tables joined to row-level data: within the
    limits the row-level side is never shuffled; beyond them the join is left to the
    planner (sort-merge join, with AQE splitting skewed partitions).
    """
    sizes = [_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields if not isinstance(f.dataType, FIXED_WIDTH)]
    row_bytes = sum((F.coalesce(size, F.lit(0)).cast("bigint") for size in sizes), F.lit(0).cast("bigint"))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def _value_bytes(value: Column, kind: DataType) -> Column:
    """About the bytes of a value whose length varies."""
    return F.length(F.to_json(value)) if isinstance(kind, (ArrayType, MapType, StructType)) else F.octet_length(value)
