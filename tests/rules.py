"""Plain-Python statements of the cleaning and scanning rules, used as brute-force checks."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NA_TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
ALIASES = {
    "remitted": "Remitted", "published": "Published", "rejected": "Rejected", "on hold": "On hold",
    "onhold": "On hold", "stuck": "Stuck", "in review": "In review", "inreview": "In review",
    "in process": "In process", "inprocess": "In process", "aml review": "Aml review",
    "amlreview": "Aml review", "no config": "No config", "noconfig": "No config",
}
CANONICAL = ["Account", "Merchant ID", "Amount", "Remit. Timestamp", "Issue Timestamp", "State"]


def missing(v):
    return v is None or v in NA_TOKENS


def na(v):
    return None if missing(v) else v


def state(v):
    if missing(v):
        return "Unknown"
    return ALIASES.get(v.strip().lower(), v[:1].upper() + v[1:].lower())


_NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def amount(v):
    if missing(v):
        return Decimal(0)
    t = v.strip()
    if not _NUM.fullmatch(t):
        return Decimal(0)
    try:
        d = Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0)
    return d if abs(d) < Decimal(10) ** 22 else Decimal(0)


_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?)?", re.ASCII)
_US = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?", re.ASCII)


def issue_ts(v):
    if missing(v):
        return None
    t = v.strip()
    m = _ISO.fullmatch(t)
    try:
        if m:
            y, mo, d, h, mi, s, frac = m.groups()
            micro = int((frac[1:] + "000000")[:6]) if frac else 0
            return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
        m = _US.fullmatch(t)
        if m:
            mo, d, y, h, mi, s = m.groups()
            return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None
    return None


def csv_records(text: str):
    """Header and data records of one comma-separated file, or None if it is rejected."""
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), strict=False) if r != []]
    if not rows:
        return None
    header, data = rows[0], rows[1:]
    out = []
    for i, r in enumerate(data, start=1):
        if len(r) > len(header) and any(x != "" for x in r[len(header):]):
            return None
        padded = (r + [None] * len(header))[: len(header)]
        out.append((i, tuple(na(x) for x in padded)))
    return header, out


def canonical(raw_header):
    key = (raw_header or "").strip().lower()
    for name in CANONICAL:
        if name.lower() == key:
            return name
    return None
