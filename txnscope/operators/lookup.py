"""Keyed lookups of display attributes (a literal map, equivalent to a broadcast join)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.vocab import DEFAULT_STATE_COLOR, STATE_COLORS, TOTAL_COLOR, TOTAL_LABEL


def _colors() -> Column:
    return F.create_map(*[F.lit(x) for pair in {**STATE_COLORS, TOTAL_LABEL: TOTAL_COLOR}.items() for x in pair])


def state_color(state: Column) -> Column:
    """Display colour of a cleaned state (or the TOTAL line); exact, case-sensitive match."""
    return F.coalesce(F.try_element_at(_colors(), state), F.lit(DEFAULT_STATE_COLOR))


def state_colors(tx: DataFrame) -> DataFrame:
    """Every distinct cleaned state that occurs, plus the TOTAL line, with its colour."""
    states = tx.select("state").distinct()
    total = tx.sparkSession.range(1).select(F.lit(TOTAL_LABEL).alias("state"))
    return states.unionByName(total).select("state", state_color(F.col("state")).alias("color"))
