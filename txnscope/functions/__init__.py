"""Column-level rules: cleaning of raw export fields and display formats."""

from txnscope.functions.cleaning import (
    amount_unreadable,
    clean_text,
    coerce_amount,
    is_success,
    normalize_state,
    parse_amount,
    parse_issue_ts,
)
from txnscope.functions.formatting import (
    band_color,
    currency_label,
    date_range_label,
    day_label,
    days_span,
    fixed,
    grouped,
    percent_label,
    ratio_percent,
    round_half_even,
    run_caption,
    run_id,
    success_band,
)
from txnscope.functions.text import capitalize, is_missing, na_to_null, strip_outer

__all__ = [
    "amount_unreadable",
    "band_color",
    "capitalize",
    "clean_text",
    "coerce_amount",
    "currency_label",
    "date_range_label",
    "day_label",
    "days_span",
    "fixed",
    "grouped",
    "is_missing",
    "is_success",
    "na_to_null",
    "normalize_state",
    "parse_amount",
    "parse_issue_ts",
    "percent_label",
    "ratio_percent",
    "round_half_even",
    "run_caption",
    "run_id",
    "strip_outer",
    "success_band",
]
