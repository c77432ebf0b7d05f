"""Display text of numbers, amounts, rates, dates and run stamps.

Numbers are rounded from their exact value, halves to even, which is what
``format_number`` does; this matches how the report's figures have always been
printed (e.g. 3.125 -> '3.12', 1234.5 -> '1,234').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnscope.vocab import SUCCESS_BANDS


def grouped(x: Column, decimals: int = 0) -> Column:
    """Number with comma thousands separators and a fixed number of decimals."""
    return F.format_number(x, decimals)


def fixed(x: Column, decimals: int) -> Column:
    """Number with a fixed number of decimals and no thousands separator."""
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def round_half_even(x: Column, decimals: int) -> Column:
    """A double rounded to ``decimals`` places from its exact binary value, halves to even."""
    return fixed(x, decimals).cast("double")


def percent_label(x: Column, decimals: int) -> Column:
    """Rate as text with ``decimals`` places and a '%' sign, e.g. '75.0%'."""
    return F.concat(fixed(x, decimals), F.lit("%"))


def currency_label(amount: Column) -> Column:
    """Amount as rupee text: 'Rs ' and the whole-number value with separators."""
    return F.concat(F.lit("Rs "), grouped(amount, 0))


def ratio_percent(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double (division first), 0 when whole is 0 or null."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), F.lit(0.0))


def success_band(rate: Column) -> Column:
    """Band name of a two-place success rate: green, amber or red."""
    (green, green_floor, _), (amber, amber_floor, _), (red, _, _) = SUCCESS_BANDS
    return F.when(rate >= green_floor, F.lit(green)).when(rate >= amber_floor, F.lit(amber)).otherwise(F.lit(red))


def band_color(band: Column) -> Column:
    """Display colour of a success band."""
    colors = F.create_map(*[F.lit(x) for name, _, color in SUCCESS_BANDS for x in (name, color)])
    return F.try_element_at(colors, band)


def day_label(ts: Column) -> Column:
    """A time as 'dd-MMM-yyyy' with English month abbreviations, e.g. '05-Jan-2024'."""
    return F.date_format(ts.cast("date"), "dd-MMM-yyyy")


def date_range_label(first_ts: Column, last_ts: Column) -> Column:
    """'N/A' without dates, one day label when both ends agree, else 'first to last'."""
    first, last = day_label(first_ts), day_label(last_ts)
    return (
        F.when(first_ts.isNull() | last_ts.isNull(), F.lit("N/A"))
        .when(first == last, first)
        .otherwise(F.concat(first, F.lit(" to "), last))
    )


def days_span(first_ts: Column, last_ts: Column) -> Column:
    """Whole elapsed 24-hour periods between two times, plus one; null without dates."""
    return F.timestamp_diff("DAY", first_ts, last_ts) + F.lit(1)


def run_caption(ts: Column) -> Column:
    """Report caption time, e.g. 'January 05, 2024 at 14:03'."""
    return F.concat(F.date_format(ts.cast("date"), "MMMM dd, yyyy"), F.lit(" at "), F.substring(ts.cast("string"), 12, 5))


def run_id(ts: Column) -> Column:
    """Run identifier of a report, e.g. '20240105_140312'."""
    return F.translate(F.substring(ts.cast("string"), 1, 19), " -:", "_")
