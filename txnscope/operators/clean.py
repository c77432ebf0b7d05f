"""The cleaned transaction table and the row filters the dashboard applies to it.

The cleaned table has one row per exported transaction row, repeats included:
seq, batch_id, file_name, account, merchant_id, amount, remit_ts_raw,
issue_ts_raw, issue_ts, state. A merchant is a non-null merchant_id, compared
exactly (no trimming or case folding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.functions import (
    amount_unreadable,
    clean_text,
    coerce_amount,
    is_success,
    normalize_state,
    parse_issue_ts,
)

CLEANED_COLUMNS = (
    "seq",
    "batch_id",
    "file_name",
    "account",
    "merchant_id",
    "amount",
    "remit_ts_raw",
    "issue_ts_raw",
    "issue_ts",
    "state",
)

CLEANED_SCHEMA = (
    "seq bigint, batch_id bigint, file_name string, account string, merchant_id string, "
    "amount decimal(28,6), remit_ts_raw string, issue_ts_raw string, issue_ts timestamp_ntz, state string"
)


def cleaned_fields(
    account: Column, merchant_id: Column, amount: Column, remit_ts: Column, issue_ts: Column, state: Column
) -> list[Column]:
    """Cleaned versions of the six export fields, named as in the cleaned table."""
    return [
        clean_text(account).alias("account"),
        clean_text(merchant_id).alias("merchant_id"),
        coerce_amount(amount).alias("amount"),
        clean_text(remit_ts).alias("remit_ts_raw"),
        clean_text(issue_ts).alias("issue_ts_raw"),
        parse_issue_ts(issue_ts).alias("issue_ts"),
        normalize_state(state).alias("state"),
    ]


def clean_records(records: DataFrame) -> DataFrame:
    """Clean split transaction records (raw text fields) into the typed transaction table."""
    return records.select(*cleaned_records(records))


def cleaned_records(records: DataFrame) -> list[Column]:
    """The columns of the cleaned table, from split transaction records."""
    keys, fields = ("seq", "batch_id", "file_name"), ("account", "merchant_id", "amount", "remit_ts", "issue_ts", "state")
    return [*(records[name] for name in keys), *cleaned_fields(*(records[name] for name in fields))]


def filter_merchant(tx: DataFrame, merchant_id: str) -> DataFrame:
    """One merchant's cleaned rows; the ID must match exactly and null never matches."""
    return tx.where(F.col("merchant_id") == F.lit(merchant_id))


def filter_success(tx: DataFrame) -> DataFrame:
    """Successful transactions only (state exactly 'Remitted'), null merchants included."""
    return tx.where(is_success(F.col("state")))


def unassigned_transactions(tx: DataFrame) -> DataFrame:
    """Rows without a merchant: counted in overall totals, in no merchant's figures."""
    return tx.where(F.col("merchant_id").isNull()).select("seq", "batch_id", "file_name", "amount", "state")


def amount_parse_failures(records: DataFrame) -> DataFrame:
    """Raw records whose amount is present but unreadable, and so counted as zero."""
    return records.where(amount_unreadable(F.col("amount"))).select(
        "seq", "batch_id", clean_text(F.col("merchant_id")).alias("merchant_id"), F.col("amount").alias("amount_raw")
    )
