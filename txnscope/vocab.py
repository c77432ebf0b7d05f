"""Fixed vocabulary of the transaction exports and of the dashboard views.

These values define what the cleaned table and the reports contain; every other
module reads them from here.
"""

from __future__ import annotations

# The six export columns the jobs keep, in their canonical order and spelling.
CANONICAL_COLUMNS = (
    "Account",
    "Merchant ID",
    "Amount",
    "Remit. Timestamp",
    "Issue Timestamp",
    "State",
)

# Raw (uncleaned) column name used for each canonical export column.
RAW_COLUMN = {
    "Account": "account",
    "Merchant ID": "merchant_id",
    "Amount": "amount",
    "Remit. Timestamp": "remit_ts",
    "Issue Timestamp": "issue_ts",
    "State": "state",
}

# Columns without which a batch cannot be reported on, in the order they are listed.
REQUIRED_COLUMNS = ("Merchant ID", "State", "Amount")

# Whole-field values that stand for a missing value (case-sensitive, untrimmed):
# the empty string and the usual spreadsheet / dataframe null spellings.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accepted spellings of the transaction states (trimmed, lower-cased) and their canonical names.
STATE_ALIASES = {
    "remitted": "Remitted",
    "published": "Published",
    "rejected": "Rejected",
    "on hold": "On hold",
    "onhold": "On hold",
    "stuck": "Stuck",
    "in review": "In review",
    "inreview": "In review",
    "in process": "In process",
    "inprocess": "In process",
    "aml review": "Aml review",
    "amlreview": "Aml review",
    "no config": "No config",
    "noconfig": "No config",
}

# The only state that counts as a successful transaction.
SUCCESS_STATE = "Remitted"

# State given to rows whose state is missing.
UNKNOWN_STATE = "Unknown"

# Display colour of each canonical state; other states use DEFAULT_STATE_COLOR.
STATE_COLORS = {
    "Remitted": "#10b981",
    "Published": "#3b82f6",
    "Rejected": "#ef4444",
    "On hold": "#f59e0b",
    "Stuck": "#dc2626",
    "In review": "#8b5cf6",
    "In process": "#06b6d4",
    "Aml review": "#ec4899",
    "No config": "#6b7280",
}
DEFAULT_STATE_COLOR = "#6b7280"

# Label and colour of the per-merchant total line under the state counts.
TOTAL_LABEL = "TOTAL"
TOTAL_COLOR = "#3b82f6"

# States the dashboard knows: the canonical states plus the missing-state label.
KNOWN_STATES = tuple(STATE_COLORS) + (UNKNOWN_STATE,)

# Success bands on the two-place success rate: (band, lower bound, colour), best first.
SUCCESS_BANDS = (
    ("green", 70.0, "#10b981"),
    ("amber", 50.0, "#f59e0b"),
    ("red", None, "#ef4444"),
)

# Merchant cards shown per page of the all-merchants view.
CARD_PAGE_SIZE = 6

# Characters of a merchant ID shown in the report table.
REPORT_ID_WIDTH = 18

# Characters Python's str.strip() removes: the Unicode white space set (zero-width
# characters are not in it). Written as a Java regular-expression character class.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)

# Layouts of issue times accepted besides ISO 'yyyy-MM-dd[ HH:mm:ss[.ffffff]]'
# (month first): 'M/d/yyyy H:mm:ss', 'M/d/yyyy H:mm' and 'M/d/yyyy'.
US_TIMESTAMP_LAYOUTS = ("M/d/yyyy H:mm:ss", "M/d/yyyy H:mm", "M/d/yyyy")

# The same white space as a plain set of characters, for trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Decimal type of a cleaned amount and of amount sums.
AMOUNT_TYPE = "decimal(28,6)"
AMOUNT_SUM_TYPE = "decimal(38,6)"
