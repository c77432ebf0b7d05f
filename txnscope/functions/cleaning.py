"""Cleaning rules for the state, amount and issue-time fields, as column expressions.

All rules run inside whole-stage code generation; none needs Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnscope.functions.text import capitalize, is_missing, na_to_null, strip_outer
from txnscope.vocab import AMOUNT_TYPE, STATE_ALIASES, SUCCESS_STATE, UNKNOWN_STATE



def _alias_map() -> Column:
    return F.create_map(*[F.lit(x) for pair in STATE_ALIASES.items() for x in pair])


# A plain decimal number: optional sign, ASCII digits with an optional fraction,
# optional exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO layout 'yyyy-MM-dd' with an optional ' HH:mm:ss' or 'THH:mm:ss' and up to six
# fraction digits.
_ISO_TS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?)?$"
# Month-first layouts 'M/d/yyyy', 'M/d/yyyy H:mm' and 'M/d/yyyy H:mm:ss'.
_US_TS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"


def normalize_state(raw: Column) -> Column:
    """Canonical state name of a raw state.

    Missing values become 'Unknown'; a known spelling (after removing outer white
    space and lower-casing) becomes its canonical name; anything else is the
    untrimmed value capitalised.
    """
    key = F.lower(strip_outer(raw))
    return F.when(is_missing(raw), F.lit(UNKNOWN_STATE)).otherwise(
        F.coalesce(F.try_element_at(_alias_map(), key), capitalize(raw))
    )


def parse_amount(raw: Column) -> Column:
    """The amount as decimal(28,6), or null when the text is missing or unreadable.

    Readable means a plain decimal number after removing outer white space; it is
    rounded half-up to six places, and magnitudes of 1e22 or more do not fit.
    """
    text = strip_outer(raw)
    # Exponents of five digits and more put any number out of range or below the last place.
    tiny, huge = text.rlike("[eE]-0*[1-9][0-9]{4,}$"), text.rlike("[eE][+]?0*[1-9][0-9]{4,}$")
    zero = F.when(tiny | ~text.rlike("^[^eE]*[1-9]"), F.lit(0).cast(AMOUNT_TYPE))
    value = F.when(tiny | huge, zero).otherwise(text.try_cast(AMOUNT_TYPE))
    return F.when(~is_missing(raw) & text.rlike(_PLAIN_NUMBER), value)


def coerce_amount(raw: Column) -> Column:
    """The amount as decimal(28,6); missing or unreadable amounts become 0."""
    return F.coalesce(parse_amount(raw), F.lit(0).cast(AMOUNT_TYPE))


def amount_unreadable(raw: Column) -> Column:
    """True when an amount is present (not missing) but could not be read."""
    return ~is_missing(raw) & parse_amount(raw).isNull()


def parse_issue_ts(raw: Column) -> Column:
    """The issue time as timestamp_ntz, or null when missing or not in an accepted layout.

    The whole value (outer white space removed) must match one layout; impossible
    dates and times, and year 0, give null. A date alone means midnight.
    """
    text = strip_outer(raw)

    def us(i: int) -> Column:
        return F.regexp_extract(text, _US_TS, i)

    us_text = F.format_string(
        "%s-%s-%s %s:%s:%s",
        us(3),
        F.lpad(us(1), 2, "0"),
        F.lpad(us(2), 2, "0"),
        F.lpad(F.when(us(4) != "", us(4)).otherwise("0"), 2, "0"),
        F.when(us(5) != "", us(5)).otherwise("00"),
        F.when(us(6) != "", us(6)).otherwise("00"),
    )
    # The ISO layout is already what the timestamp cast reads; month-first values
    # are rewritten into it first.
    canonical = F.when(text.rlike(_ISO_TS), F.translate(text, "T", " ")).when(text.rlike(_US_TS), us_text)
    parsed = canonical.try_cast("timestamp_ntz")
    return F.when(~is_missing(raw) & (F.substring(canonical, 1, 4) != "0000"), parsed)


def is_success(state: Column) -> Column:
    """True for a successful transaction: cleaned state exactly 'Remitted'."""
    return state == F.lit(SUCCESS_STATE)


def clean_text(raw: Column) -> Column:
    """Text field as exported, with missing-value tokens made null and nothing trimmed."""
    return na_to_null(raw)
