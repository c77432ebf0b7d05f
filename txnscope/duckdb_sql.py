"""Reference SQL (DuckDB dialect) for the transaction-table jobs.

Each constant computes, over the stored tables registered as views under their
own names, the same rows as the job of the same name. The SQL is written
independently of the Spark code: it restates the cleaning rules and figures
directly, so comparing the two checks both.
"""

from __future__ import annotations

_NA = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
_WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?)?$"
_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _na(x: str) -> str:
    return f"CASE WHEN {x} IN ({_NA}) THEN NULL ELSE {x} END"


_STATE = f"""CASE WHEN state IS NULL OR state IN ({_NA}) THEN 'Unknown'
    ELSE COALESCE(CASE lower({_strip('state')})
        WHEN 'remitted' THEN 'Remitted' WHEN 'published' THEN 'Published' WHEN 'rejected' THEN 'Rejected'
        WHEN 'on hold' THEN 'On hold' WHEN 'onhold' THEN 'On hold' WHEN 'stuck' THEN 'Stuck'
        WHEN 'in review' THEN 'In review' WHEN 'inreview' THEN 'In review'
        WHEN 'in process' THEN 'In process' WHEN 'inprocess' THEN 'In process'
        WHEN 'aml review' THEN 'Aml review' WHEN 'amlreview' THEN 'Aml review'
        WHEN 'no config' THEN 'No config' WHEN 'noconfig' THEN 'No config' END,
      upper(substr(state, 1, 1)) || lower(substr(state, 2))) END"""

_AMOUNT_PARSED = f"""CASE WHEN amount IS NOT NULL AND amount NOT IN ({_NA})
      AND regexp_full_match({_strip('amount')}, '{_NUM}')
    THEN TRY_CAST({_strip('amount')} AS DECIMAL(28,6)) END"""

# Issue-time components from whichever accepted layout matches, then range checks.
_TS_PARTS = f"""
  CASE WHEN issue_ts IS NULL OR issue_ts IN ({_NA}) THEN NULL ELSE {_strip('issue_ts')} END AS ts_text"""

_TS_VALUE = f"""CASE
    WHEN regexp_full_match(ts_text, '{_ISO}') THEN
      CASE WHEN regexp_extract(ts_text, '{_ISO}', 1) <> '0000'
            AND TRY_CAST(substr(ts_text, 1, 10) AS DATE) IS NOT NULL
            AND (regexp_extract(ts_text, '{_ISO}', 4) = ''
                 OR (CAST(regexp_extract(ts_text, '{_ISO}', 4) AS INT) < 24
                     AND CAST(regexp_extract(ts_text, '{_ISO}', 5) AS INT) < 60
                     AND CAST(regexp_extract(ts_text, '{_ISO}', 6) AS INT) < 60))
      THEN CAST(TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) AS TIMESTAMP) END
    WHEN regexp_full_match(ts_text, '{_US}') THEN
      CASE WHEN regexp_extract(ts_text, '{_US}', 3) <> '0000'
            AND TRY_CAST(printf('%s-%02d-%02d', regexp_extract(ts_text, '{_US}', 3),
                  CAST(regexp_extract(ts_text, '{_US}', 1) AS INT),
                  CAST(regexp_extract(ts_text, '{_US}', 2) AS INT)) AS DATE) IS NOT NULL
            AND (regexp_extract(ts_text, '{_US}', 4) = ''
                 OR (CAST(regexp_extract(ts_text, '{_US}', 4) AS INT) < 24
                     AND CAST(regexp_extract(ts_text, '{_US}', 5) AS INT) < 60
                     AND CAST(COALESCE(NULLIF(regexp_extract(ts_text, '{_US}', 6), ''), '0') AS INT) < 60))
      THEN CAST(TRY_CAST(printf('%s-%02d-%02d %02d:%s:%s', regexp_extract(ts_text, '{_US}', 3),
                  CAST(regexp_extract(ts_text, '{_US}', 1) AS INT),
                  CAST(regexp_extract(ts_text, '{_US}', 2) AS INT),
                  CAST(COALESCE(NULLIF(regexp_extract(ts_text, '{_US}', 4), ''), '0') AS INT),
                  COALESCE(NULLIF(regexp_extract(ts_text, '{_US}', 5), ''), '00'),
                  COALESCE(NULLIF(regexp_extract(ts_text, '{_US}', 6), ''), '00')) AS TIMESTAMP) AS TIMESTAMP) END
  END"""

# The cleaned transaction table as a CTE named "cleaned" (plus "raw" with the parse helpers).
CLEANED_TXN_CTE = f"""WITH raw AS (
  SELECT *, {_AMOUNT_PARSED} AS amount_parsed, {_TS_PARTS}
  FROM txn_records
), cleaned AS (
  SELECT seq, batch_id, file_name,
    {_na('account')} AS account,
    {_na('merchant_id')} AS merchant_id,
    COALESCE(amount_parsed, CAST(0 AS DECIMAL(28,6))) AS amount,
    {_na('remit_ts')} AS remit_ts_raw,
    {_na('issue_ts')} AS issue_ts_raw,
    {_TS_VALUE} AS issue_ts,
    {_STATE} AS state,
    amount AS amount_raw,
    amount_parsed
  FROM raw
), msa AS (
  SELECT merchant_id, state, count(*) AS n, CAST(sum(amount) AS DECIMAL(38,6)) AS amount,
    min(issue_ts) AS first_ts, max(issue_ts) AS last_ts, min(seq) AS first_seq
  FROM cleaned GROUP BY merchant_id, state
), totals AS (
  SELECT merchant_id, sum(n) AS total_txns,
    COALESCE(sum(n) FILTER (WHERE state = 'Remitted'), 0) AS success_txns,
    CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount,
    CAST(COALESCE(sum(amount) FILTER (WHERE state = 'Remitted'), 0) AS DECIMAL(38,6)) AS success_amount,
    min(first_ts) AS first_ts, max(last_ts) AS last_ts, min(first_seq) AS first_seq,
    arg_min(state, (-n, first_seq)) AS top_state
  FROM msa WHERE merchant_id IS NOT NULL GROUP BY merchant_id
), figures AS (
  SELECT *,
    CAST(printf('%.2f', CAST(success_txns AS DOUBLE) / CAST(total_txns AS DOUBLE) * 100) AS DOUBLE) AS success_rate,
    CASE WHEN first_ts IS NULL THEN 'N/A'
         WHEN strftime(first_ts, '%d-%b-%Y') = strftime(last_ts, '%d-%b-%Y') THEN strftime(first_ts, '%d-%b-%Y')
         ELSE strftime(first_ts, '%d-%b-%Y') || ' to ' || strftime(last_ts, '%d-%b-%Y') END AS date_range,
    CAST(floor((epoch_us(last_ts) - epoch_us(first_ts)) / 86400000000) AS BIGINT) + 1 AS days_span
  FROM totals
)
"""

CLEAN_TXN_RECORDS_SQL = CLEANED_TXN_CTE + """
SELECT seq, batch_id, file_name, account, merchant_id, amount, remit_ts_raw, issue_ts_raw, issue_ts, state FROM cleaned
"""

NORMALIZE_STATE_SQL = CLEANED_TXN_CTE + """
SELECT r.state AS raw_state, min(c.state) AS state, count(*) AS rows
FROM raw r JOIN cleaned c USING (seq) GROUP BY r.state
"""

COERCE_AMOUNT_SQL = CLEANED_TXN_CTE + """
SELECT seq, amount_raw, amount FROM cleaned
"""

PARSE_ISSUE_TS_SQL = CLEANED_TXN_CTE + """
SELECT c.seq, r.issue_ts AS issue_ts_raw, c.issue_ts FROM cleaned c JOIN raw r USING (seq)
"""

FILTER_MERCHANT_SQL = CLEANED_TXN_CTE + """
SELECT seq, batch_id, file_name, account, merchant_id, amount, remit_ts_raw, issue_ts_raw, issue_ts, state
FROM cleaned WHERE merchant_id = '99000001'
"""

FILTER_SUCCESS_SQL = CLEANED_TXN_CTE + """
SELECT seq, merchant_id, amount FROM cleaned WHERE state = 'Remitted'
"""

UNASSIGNED_TRANSACTIONS_SQL = CLEANED_TXN_CTE + """
SELECT seq, batch_id, file_name, amount, state FROM cleaned WHERE merchant_id IS NULL
"""

AMOUNT_PARSE_FAILURES_SQL = CLEANED_TXN_CTE + f"""
SELECT seq, batch_id, merchant_id, amount_raw FROM cleaned
WHERE amount_raw IS NOT NULL AND amount_raw NOT IN ({_NA}) AND amount_parsed IS NULL
"""

ISSUE_TS_PARSE_FAILURES_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id,
  count(*) FILTER (WHERE issue_ts IS NOT NULL) AS valid_rows,
  count(*) FILTER (WHERE issue_ts_raw IS NULL) AS missing_rows,
  count(*) FILTER (WHERE issue_ts IS NULL AND issue_ts_raw IS NOT NULL) AS invalid_rows
FROM cleaned WHERE merchant_id IS NOT NULL GROUP BY merchant_id
"""

UNKNOWN_STATE_VALUES_SQL = CLEANED_TXN_CTE + """
SELECT state, count(*) AS rows, count(DISTINCT merchant_id) AS merchants, min(seq) AS first_seq
FROM cleaned
WHERE state NOT IN ('Remitted', 'Published', 'Rejected', 'On hold', 'Stuck', 'In review', 'In process',
                    'Aml review', 'No config', 'Unknown')
GROUP BY state
"""

STATE_COLOR_SQL = CLEANED_TXN_CTE + """
SELECT state, CASE state
    WHEN 'Remitted' THEN '#10b981' WHEN 'Published' THEN '#3b82f6' WHEN 'Rejected' THEN '#ef4444'
    WHEN 'On hold' THEN '#f59e0b' WHEN 'Stuck' THEN '#dc2626' WHEN 'In review' THEN '#8b5cf6'
    WHEN 'In process' THEN '#06b6d4' WHEN 'Aml review' THEN '#ec4899' WHEN 'No config' THEN '#6b7280'
    WHEN 'TOTAL' THEN '#3b82f6' ELSE '#6b7280' END AS color
FROM (SELECT DISTINCT state FROM cleaned UNION ALL SELECT 'TOTAL')
"""

MERCHANT_STATE_AGGREGATE_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, state, n, amount, first_ts, last_ts, first_seq FROM msa
"""

DATASET_PROFILE_SQL = CLEANED_TXN_CTE + """
SELECT ['Account', 'Merchant ID', 'Amount', 'Remit. Timestamp', 'Issue Timestamp', 'State'] AS columns,
  count(*) AS rows, count(DISTINCT merchant_id) AS merchants,
  count(*) FILTER (WHERE merchant_id IS NULL) AS unassigned_txns
FROM cleaned
"""

OVERALL_STATS_SQL = CLEANED_TXN_CTE + """
SELECT count(DISTINCT merchant_id) + max(CASE WHEN merchant_id IS NULL THEN 1 ELSE 0 END) AS merchants,
  count(*) AS total_txns,
  count(*) FILTER (WHERE state = 'Remitted') AS success_txns,
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE CAST(count(*) FILTER (WHERE state = 'Remitted') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 END
    AS success_rate,
  CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,6)) AS total_amount,
  CAST(COALESCE(sum(amount) FILTER (WHERE state = 'Remitted'), 0) AS DECIMAL(38,6)) AS remitted_amount
FROM cleaned
"""

STATE_COUNTS_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, state, n FROM msa WHERE merchant_id IS NOT NULL
"""

STATE_AMOUNTS_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, state, amount FROM msa WHERE merchant_id IS NOT NULL
"""

MERCHANT_DATE_RANGE_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, first_ts, last_ts FROM totals
"""

STATES_BY_COUNT_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, state, n,
  CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, first_seq) AS INT) AS rank
FROM msa WHERE merchant_id IS NOT NULL
"""

STATES_BY_NAME_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, state, amount,
  CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY state) AS INT) AS rank
FROM msa WHERE merchant_id IS NOT NULL
"""

STATE_COUNTS_WITH_TOTAL_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, state, n,
  CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, first_seq) AS INT) AS line
FROM msa WHERE merchant_id IS NOT NULL
UNION ALL
SELECT merchant_id, 'TOTAL', sum(n), CAST(count(*) + 1 AS INT) FROM msa WHERE merchant_id IS NOT NULL GROUP BY merchant_id
"""

TOP_STATE_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, top_state FROM totals
"""

STATE_SHARE_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, state,
  CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY merchant_id) AS DOUBLE) * 100 AS share
FROM msa WHERE merchant_id IS NOT NULL
"""

SUCCESS_RATE_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, success_rate, printf('%.1f', success_rate) || '%' AS sr_label FROM figures
"""

SUCCESS_BAND_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, success_rate,
  CASE WHEN success_rate >= 70 THEN 'green' WHEN success_rate >= 50 THEN 'amber' ELSE 'red' END AS band,
  CASE WHEN success_rate >= 70 THEN '#10b981' WHEN success_rate >= 50 THEN '#f59e0b' ELSE '#ef4444' END AS color
FROM figures
"""

DAYS_SPAN_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, days_span FROM figures
"""

DAILY_AVERAGE_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, total_txns, days_span,
  CAST(total_txns AS DOUBLE) / CAST(days_span AS DOUBLE) AS daily_average,
  printf('%.1f', CAST(total_txns AS DOUBLE) / CAST(days_span AS DOUBLE)) AS label
FROM figures
"""

DATE_RANGE_LABEL_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, date_range FROM figures
"""

CURRENCY_LABEL_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, 'Rs ' || format('{:,.0f}', CAST(total_amount AS DOUBLE)) AS total_amount,
  'Rs ' || format('{:,.0f}', CAST(success_amount AS DOUBLE)) AS remitted_amount
FROM figures
"""

NUMBER_LABELS_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, format('{:,}', total_txns) AS txns_label, format('{:,}', success_txns) AS success_label,
  printf('%.2f', success_rate) || '%' AS rate_label
FROM figures
"""

MERCHANT_LABELS_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, substr(merchant_id, 1, 18) AS short_id, merchant_id || ' | ' || date_range AS selector,
  'Merchant: ' || merchant_id AS title
FROM figures
"""

DISTINCT_MERCHANTS_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, first_seq, row_number() OVER (ORDER BY first_seq) AS position
FROM (SELECT merchant_id, min(first_seq) AS first_seq FROM msa GROUP BY merchant_id)
"""

SORT_MERCHANTS_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, row_number() OVER (ORDER BY
    CASE WHEN regexp_full_match(merchant_id, '^[0-9]+$') THEN 0 ELSE 1 END,
    CASE WHEN regexp_full_match(merchant_id, '^[0-9]+$') THEN length(ltrim(merchant_id, '0')) END,
    CASE WHEN regexp_full_match(merchant_id, '^[0-9]+$') THEN ltrim(merchant_id, '0') END,
    merchant_id) AS sort_pos
FROM totals
"""

MERCHANT_PAGE_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, CAST((position - 1) // 6 AS BIGINT) AS page_no, CAST((position - 1) % 6 + 1 AS INT) AS slot
FROM (SELECT merchant_id, row_number() OVER (ORDER BY first_seq) AS position FROM totals)
"""

SUMMARY_TABLE_SQL = CLEANED_TXN_CTE + """
, o AS (
  SELECT count(DISTINCT merchant_id) + max(CASE WHEN merchant_id IS NULL THEN 1 ELSE 0 END) AS merchants,
    count(*) AS total_txns,
    CASE WHEN count(*) = 0 THEN 0.0
         ELSE CAST(count(*) FILTER (WHERE state = 'Remitted') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 END
      AS success_rate,
    COALESCE(sum(amount), 0) AS total_amount,
    COALESCE(sum(amount) FILTER (WHERE state = 'Remitted'), 0) AS remitted_amount
  FROM cleaned
)
SELECT 1 AS line, 'Total Merchants' AS metric, CAST(merchants AS VARCHAR) AS value FROM o
UNION ALL SELECT 2, 'Total Transactions', format('{:,}', total_txns) FROM o
UNION ALL SELECT 3, 'Overall Success Rate', printf('%.2f', success_rate) || '%' FROM o
UNION ALL SELECT 4, 'Total Amount', 'Rs ' || format('{:,.0f}', CAST(total_amount AS DOUBLE)) FROM o
UNION ALL SELECT 5, 'Remitted Amount', 'Rs ' || format('{:,.0f}', CAST(remitted_amount AS DOUBLE)) FROM o
"""

MERCHANT_REPORT_SQL = CLEANED_TXN_CTE + """
SELECT row_number() OVER (ORDER BY
    CASE WHEN regexp_full_match(merchant_id, '^[0-9]+$') THEN 0 ELSE 1 END,
    CASE WHEN regexp_full_match(merchant_id, '^[0-9]+$') THEN length(ltrim(merchant_id, '0')) END,
    CASE WHEN regexp_full_match(merchant_id, '^[0-9]+$') THEN ltrim(merchant_id, '0') END,
    merchant_id) AS sort_pos,
  merchant_id, substr(merchant_id, 1, 18) AS merchant_label, date_range,
  CAST(total_txns AS VARCHAR) AS total_txns, CAST(success_txns AS VARCHAR) AS success_txns,
  printf('%.1f', success_rate) || '%' AS sr_pct,
  'Rs ' || format('{:,.0f}', CAST(total_amount AS DOUBLE)) AS total_amount,
  'Rs ' || format('{:,.0f}', CAST(success_amount AS DOUBLE)) AS remitted_amount,
  top_state
FROM figures
"""

MERCHANT_DETAIL_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, total_txns, success_txns, success_rate, total_amount, success_amount, first_ts, last_ts,
  date_range, days_span, CAST(total_txns AS DOUBLE) / CAST(days_span AS DOUBLE) AS daily_average
FROM figures
"""

STATE_BREAKDOWN_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, state, n, amount,
  CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY merchant_id) AS DOUBLE) * 100 AS share,
  printf('%.1f', CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY merchant_id) AS DOUBLE) * 100) || '%'
    AS share_label,
  'Rs ' || format('{:,.0f}', CAST(amount AS DOUBLE)) AS amount_label,
  CASE state
    WHEN 'Remitted' THEN '#10b981' WHEN 'Published' THEN '#3b82f6' WHEN 'Rejected' THEN '#ef4444'
    WHEN 'On hold' THEN '#f59e0b' WHEN 'Stuck' THEN '#dc2626' WHEN 'In review' THEN '#8b5cf6'
    WHEN 'In process' THEN '#06b6d4' WHEN 'Aml review' THEN '#ec4899' WHEN 'No config' THEN '#6b7280'
    ELSE '#6b7280' END AS color,
  CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, first_seq) AS INT) AS count_rank,
  CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY state) AS INT) AS name_rank
FROM msa WHERE merchant_id IS NOT NULL
"""

MERCHANT_DIRECTORY_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, row_number() OVER (ORDER BY first_seq) AS position, first_seq,
  merchant_id || ' | ' || date_range AS label
FROM figures
"""

BAND_COUNTS_SQL = CLEANED_TXN_CTE + """
SELECT b.band, count(f.merchant_id) AS merchants
FROM (VALUES ('green'), ('amber'), ('red')) AS b(band)
LEFT JOIN figures f
  ON b.band = CASE WHEN f.success_rate >= 70 THEN 'green' WHEN f.success_rate >= 50 THEN 'amber' ELSE 'red' END
GROUP BY b.band
"""

BATCH_MERCHANT_STATS_SQL = CLEANED_TXN_CTE + """
SELECT batch_id, merchant_id, count(*) AS total_txns,
  count(*) FILTER (WHERE state = 'Remitted') AS success_txns,
  CAST(printf('%.2f', CAST(count(*) FILTER (WHERE state = 'Remitted') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100)
    AS DOUBLE) AS success_rate,
  CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount,
  CAST(COALESCE(sum(amount) FILTER (WHERE state = 'Remitted'), 0) AS DECIMAL(38,6)) AS success_amount
FROM cleaned WHERE merchant_id IS NOT NULL GROUP BY batch_id, merchant_id
"""

BATCH_OVERVIEW_SQL = CLEANED_TXN_CTE + """
SELECT batch_id, count(*) AS rows, count(DISTINCT merchant_id) AS distinct_merchants,
  count(DISTINCT merchant_id) + max(CASE WHEN merchant_id IS NULL THEN 1 ELSE 0 END) AS total_merchants,
  count(*) FILTER (WHERE merchant_id IS NULL) AS unassigned_txns,
  count(*) FILTER (WHERE state = 'Remitted') AS success_txns,
  CAST(count(*) FILTER (WHERE state = 'Remitted') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS success_rate,
  CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount,
  CAST(COALESCE(sum(amount) FILTER (WHERE state = 'Remitted'), 0) AS DECIMAL(38,6)) AS remitted_amount
FROM cleaned GROUP BY batch_id
"""

REQUEST_OVERVIEWS_SQL = CLEANED_TXN_CTE + """
, b AS (
  SELECT batch_id, count(*) AS rows,
    count(DISTINCT merchant_id) + max(CASE WHEN merchant_id IS NULL THEN 1 ELSE 0 END) AS total_merchants,
    count(*) FILTER (WHERE state = 'Remitted') AS success_txns,
    CAST(count(*) FILTER (WHERE state = 'Remitted') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS success_rate,
    CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount,
    CAST(COALESCE(sum(amount) FILTER (WHERE state = 'Remitted'), 0) AS DECIMAL(38,6)) AS remitted_amount
  FROM cleaned GROUP BY batch_id
)
SELECT r.request_id, r.batch_id, COALESCE(b.total_merchants, 0) AS total_merchants, COALESCE(b.rows, 0) AS rows,
  COALESCE(b.success_txns, 0) AS success_txns, COALESCE(b.success_rate, 0.0) AS success_rate,
  COALESCE(b.total_amount, CAST(0 AS DECIMAL(38,6))) AS total_amount,
  COALESCE(b.remitted_amount, CAST(0 AS DECIMAL(38,6))) AS remitted_amount
FROM view_requests r LEFT JOIN b USING (batch_id) WHERE r.view = 'overview'
"""

REQUEST_DRILLDOWNS_SQL = CLEANED_TXN_CTE + """
, bm AS (
  SELECT batch_id, merchant_id, count(*) AS total_txns,
    count(*) FILTER (WHERE state = 'Remitted') AS success_txns,
    CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount,
    CAST(COALESCE(sum(amount) FILTER (WHERE state = 'Remitted'), 0) AS DECIMAL(38,6)) AS success_amount,
    min(issue_ts) AS first_ts, max(issue_ts) AS last_ts
  FROM cleaned WHERE merchant_id IS NOT NULL GROUP BY batch_id, merchant_id
)
SELECT r.request_id, r.merchant_id, COALESCE(bm.total_txns, 0) AS total_txns,
  COALESCE(bm.success_txns, 0) AS success_txns,
  COALESCE(CAST(printf('%.2f', CAST(bm.success_txns AS DOUBLE) / CAST(bm.total_txns AS DOUBLE) * 100) AS DOUBLE), 0.0)
    AS success_rate,
  COALESCE(bm.total_amount, CAST(0 AS DECIMAL(38,6))) AS total_amount,
  COALESCE(bm.success_amount, CAST(0 AS DECIMAL(38,6))) AS success_amount,
  bm.first_ts, bm.last_ts,
  CASE WHEN bm.first_ts IS NULL THEN 'N/A'
       WHEN strftime(bm.first_ts, '%d-%b-%Y') = strftime(bm.last_ts, '%d-%b-%Y') THEN strftime(bm.first_ts, '%d-%b-%Y')
       ELSE strftime(bm.first_ts, '%d-%b-%Y') || ' to ' || strftime(bm.last_ts, '%d-%b-%Y') END AS date_range,
  CAST(floor((epoch_us(bm.last_ts) - epoch_us(bm.first_ts)) / 86400000000) AS BIGINT) + 1 AS days_span,
  CAST(bm.total_txns AS DOUBLE)
    / CAST(CAST(floor((epoch_us(bm.last_ts) - epoch_us(bm.first_ts)) / 86400000000) AS BIGINT) + 1 AS DOUBLE)
    AS daily_average
FROM view_requests r LEFT JOIN bm ON r.batch_id = bm.batch_id AND r.merchant_id = bm.merchant_id
WHERE r.view = 'detail'
"""

CARD_PAGE_REQUESTS_SQL = CLEANED_TXN_CTE + """
, bm AS (
  SELECT batch_id, merchant_id, count(*) AS total_txns,
    count(*) FILTER (WHERE state = 'Remitted') AS success_txns,
    CAST(printf('%.2f', CAST(count(*) FILTER (WHERE state = 'Remitted') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100)
      AS DOUBLE) AS success_rate,
    CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount,
    row_number() OVER (PARTITION BY batch_id ORDER BY min(seq)) AS position
  FROM cleaned WHERE merchant_id IS NOT NULL GROUP BY batch_id, merchant_id
)
SELECT r.request_id, CAST((bm.position - 1) % 6 + 1 AS INT) AS slot, bm.merchant_id, bm.total_txns,
  bm.success_txns, bm.success_rate,
  CASE WHEN bm.success_rate >= 70 THEN 'green' WHEN bm.success_rate >= 50 THEN 'amber' ELSE 'red' END AS band,
  bm.total_amount
FROM view_requests r JOIN bm ON r.batch_id = bm.batch_id AND (bm.position - 1) // 6 = r.page_no
WHERE r.view = 'cards'
"""

RUN_STAMP_SQL = """
SELECT batch_id, strftime(report_requested_at, '%B %d, %Y at %H:%M') AS caption,
  strftime(report_requested_at, '%Y%m%d_%H%M%S') AS run_id
FROM upload_batches WHERE report_requested_at IS NOT NULL
"""

MERCHANT_LABEL_COLLISIONS_SQL = CLEANED_TXN_CTE + """
SELECT substr(merchant_id, 1, 18) AS short_id, count(*) AS merchants, list_sort(list(merchant_id)) AS merchant_ids
FROM totals GROUP BY substr(merchant_id, 1, 18) HAVING count(*) >= 2
"""

WRITE_REPORT_SQL = CLEANED_TXN_CTE + """
SELECT '20250131_120000' AS run_id, row_number() OVER (ORDER BY
    CASE WHEN regexp_full_match(merchant_id, '^[0-9]+$') THEN 0 ELSE 1 END,
    CASE WHEN regexp_full_match(merchant_id, '^[0-9]+$') THEN length(ltrim(merchant_id, '0')) END,
    CASE WHEN regexp_full_match(merchant_id, '^[0-9]+$') THEN ltrim(merchant_id, '0') END,
    merchant_id) AS sort_pos,
  merchant_id, substr(merchant_id, 1, 18) AS merchant_label, date_range,
  CAST(total_txns AS VARCHAR) AS total_txns, CAST(success_txns AS VARCHAR) AS success_txns,
  printf('%.1f', success_rate) || '%' AS sr_pct,
  'Rs ' || format('{:,.0f}', CAST(total_amount AS DOUBLE)) AS total_amount,
  'Rs ' || format('{:,.0f}', CAST(success_amount AS DOUBLE)) AS remitted_amount,
  top_state
FROM figures
"""

PUBLISH_MERCHANT_REPORT_SQL = CLEANED_TXN_CTE + """
, requested AS (
  SELECT batch_id, strftime(report_requested_at, '%Y%m%d_%H%M%S') AS run_id
  FROM upload_batches WHERE report_requested_at IS NOT NULL
), bmsa AS (
  SELECT c.batch_id, merchant_id, state, count(*) AS n, sum(amount) AS amount, min(issue_ts) AS first_ts,
    max(issue_ts) AS last_ts, min(seq) AS first_seq
  FROM cleaned c JOIN requested USING (batch_id) WHERE merchant_id IS NOT NULL
  GROUP BY c.batch_id, merchant_id, state
), bt AS (
  SELECT batch_id, merchant_id, sum(n) AS total_txns,
    COALESCE(sum(n) FILTER (WHERE state = 'Remitted'), 0) AS success_txns,
    sum(amount) AS total_amount, COALESCE(sum(amount) FILTER (WHERE state = 'Remitted'), 0) AS success_amount,
    min(first_ts) AS first_ts, max(last_ts) AS last_ts, arg_min(state, (-n, first_seq)) AS top_state
  FROM bmsa GROUP BY batch_id, merchant_id
)
SELECT bt.batch_id, r.run_id, row_number() OVER (PARTITION BY bt.batch_id ORDER BY
    CASE WHEN regexp_full_match(merchant_id, '^[0-9]+$') THEN 0 ELSE 1 END,
    CASE WHEN regexp_full_match(merchant_id, '^[0-9]+$') THEN length(ltrim(merchant_id, '0')) END,
    CASE WHEN regexp_full_match(merchant_id, '^[0-9]+$') THEN ltrim(merchant_id, '0') END,
    merchant_id) AS sort_pos,
  merchant_id, substr(merchant_id, 1, 18) AS merchant_label,
  CASE WHEN first_ts IS NULL THEN 'N/A'
       WHEN strftime(first_ts, '%d-%b-%Y') = strftime(last_ts, '%d-%b-%Y') THEN strftime(first_ts, '%d-%b-%Y')
       ELSE strftime(first_ts, '%d-%b-%Y') || ' to ' || strftime(last_ts, '%d-%b-%Y') END AS date_range,
  CAST(total_txns AS VARCHAR) AS total_txns, CAST(success_txns AS VARCHAR) AS success_txns,
  printf('%.1f', CAST(printf('%.2f', CAST(success_txns AS DOUBLE) / CAST(total_txns AS DOUBLE) * 100) AS DOUBLE))
    || '%' AS sr_pct,
  'Rs ' || format('{:,.0f}', CAST(total_amount AS DOUBLE)) AS total_amount,
  'Rs ' || format('{:,.0f}', CAST(success_amount AS DOUBLE)) AS remitted_amount,
  top_state
FROM bt JOIN requested r USING (batch_id)
"""

RELOAD_BATCH_MERGE_SQL = CLEAN_TXN_RECORDS_SQL

REPEATED_EXPORT_ROWS_SQL = """
SELECT account, merchant_id, amount, remit_ts, issue_ts, state, count(*) AS copies,
  count(DISTINCT batch_id) AS batches, min(seq) AS first_seq, max(seq) AS last_seq
FROM txn_records GROUP BY account, merchant_id, amount, remit_ts, issue_ts, state HAVING count(*) >= 2
"""

LATE_TRANSACTIONS_SQL = CLEANED_TXN_CTE + """
SELECT c.batch_id, count(*) AS rows, count(c.issue_ts) AS dated_rows,
  count(*) FILTER (WHERE epoch(b.uploaded_at) - epoch(c.issue_ts) > 20 * 86400) AS late_rows,
  CASE WHEN count(c.issue_ts) > 0
       THEN CAST(count(*) FILTER (WHERE epoch(b.uploaded_at) - epoch(c.issue_ts) > 20 * 86400) AS DOUBLE)
            / count(c.issue_ts) * 100 ELSE 0.0 END AS late_share,
  min(c.issue_ts) AS oldest_issue_ts
FROM cleaned c LEFT JOIN upload_batches b USING (batch_id) GROUP BY c.batch_id
"""

MERCHANT_MONTHLY_STATS_SQL = CLEANED_TXN_CTE + """
SELECT merchant_id, strftime(issue_ts, '%Y-%m') AS month, count(*) AS total_txns,
  count(*) FILTER (WHERE state = 'Remitted') AS success_txns,
  CAST(printf('%.2f', CAST(count(*) FILTER (WHERE state = 'Remitted') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100)
    AS DOUBLE) AS success_rate,
  CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount
FROM cleaned WHERE merchant_id IS NOT NULL GROUP BY merchant_id, strftime(issue_ts, '%Y-%m')
"""

# Query name -> reference SQL, for every job above.
REFERENCE_SQL = {
    "clean_txn_records": CLEAN_TXN_RECORDS_SQL,
    "normalize_state": NORMALIZE_STATE_SQL,
    "coerce_amount": COERCE_AMOUNT_SQL,
    "parse_issue_ts": PARSE_ISSUE_TS_SQL,
    "filter_merchant": FILTER_MERCHANT_SQL,
    "filter_success": FILTER_SUCCESS_SQL,
    "unassigned_transactions": UNASSIGNED_TRANSACTIONS_SQL,
    "amount_parse_failures": AMOUNT_PARSE_FAILURES_SQL,
    "issue_ts_parse_failures": ISSUE_TS_PARSE_FAILURES_SQL,
    "unknown_state_values": UNKNOWN_STATE_VALUES_SQL,
    "state_color": STATE_COLOR_SQL,
    "merchant_state_aggregate": MERCHANT_STATE_AGGREGATE_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "overall_stats": OVERALL_STATS_SQL,
    "state_counts": STATE_COUNTS_SQL,
    "state_amounts": STATE_AMOUNTS_SQL,
    "merchant_date_range": MERCHANT_DATE_RANGE_SQL,
    "states_by_count": STATES_BY_COUNT_SQL,
    "states_by_name": STATES_BY_NAME_SQL,
    "state_counts_with_total": STATE_COUNTS_WITH_TOTAL_SQL,
    "top_state": TOP_STATE_SQL,
    "state_share": STATE_SHARE_SQL,
    "success_rate": SUCCESS_RATE_SQL,
    "success_band": SUCCESS_BAND_SQL,
    "days_span": DAYS_SPAN_SQL,
    "daily_average": DAILY_AVERAGE_SQL,
    "date_range_label": DATE_RANGE_LABEL_SQL,
    "currency_label": CURRENCY_LABEL_SQL,
    "number_labels": NUMBER_LABELS_SQL,
    "merchant_labels": MERCHANT_LABELS_SQL,
    "distinct_merchants": DISTINCT_MERCHANTS_SQL,
    "sort_merchants": SORT_MERCHANTS_SQL,
    "merchant_page": MERCHANT_PAGE_SQL,
    "summary_table": SUMMARY_TABLE_SQL,
    "merchant_report": MERCHANT_REPORT_SQL,
    "merchant_detail": MERCHANT_DETAIL_SQL,
    "state_breakdown": STATE_BREAKDOWN_SQL,
    "merchant_directory": MERCHANT_DIRECTORY_SQL,
    "band_counts": BAND_COUNTS_SQL,
    "batch_merchant_stats": BATCH_MERCHANT_STATS_SQL,
    "batch_overview": BATCH_OVERVIEW_SQL,
    "request_overviews": REQUEST_OVERVIEWS_SQL,
    "request_drilldowns": REQUEST_DRILLDOWNS_SQL,
    "card_page_requests": CARD_PAGE_REQUESTS_SQL,
    "run_stamp": RUN_STAMP_SQL,
    "merchant_label_collisions": MERCHANT_LABEL_COLLISIONS_SQL,
    "write_report": WRITE_REPORT_SQL,
    "publish_merchant_report": PUBLISH_MERCHANT_REPORT_SQL,
    "reload_batch_merge": RELOAD_BATCH_MERGE_SQL,
    "repeated_export_rows": REPEATED_EXPORT_ROWS_SQL,
    "late_transactions": LATE_TRANSACTIONS_SQL,
    "merchant_monthly_stats": MERCHANT_MONTHLY_STATS_SQL,
}
