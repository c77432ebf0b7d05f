"""Column expressions for raw export text: missing-value tokens and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnscope.vocab import NA_TOKENS, WHITESPACE_CHARS


def is_missing(c: Column) -> Column:
    """True when the raw value is null or, as a whole, one of the missing-value tokens."""
    return c.isNull() | c.isin(*NA_TOKENS)


def na_to_null(c: Column) -> Column:
    """The raw value, or null when it is a missing-value token. Nothing is trimmed."""
    return F.when(~c.isin(*NA_TOKENS), c)


def strip_outer(c: Column) -> Column:
    """Remove outer Unicode white space (the characters Python's str.strip() removes)."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def capitalize(c: Column) -> Column:
    """First character upper-case, the rest lower-case; nothing is trimmed."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))
