"""The upload ingest against a brute-force reading of the same files in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import rules
from tests.compare import normalize
from txnscope import jobs


def _tables(data_dir):
    def load(name):
        return pq.read_table(data_dir / f"{name}.parquet").to_pylist()

    return load("upload_files"), load("upload_lines"), load("upload_cells")


def _cell_text(cell, epoch):
    v = cell["value"]
    if cell["cell_type"] != "n" or rules.na(v) is None:
        return rules.na(v)
    if cell["date_styled"]:
        from decimal import ROUND_HALF_UP, Decimal

        secs = int((Decimal(v) * 86400).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        base = dt.datetime(1904, 1, 1) if epoch == 1904 else dt.datetime(1899, 12, 30)
        return (base + dt.timedelta(seconds=secs)).strftime("%Y-%m-%d %H:%M:%S")
    return v[:-2] if v.endswith(".0") else v


def expected_scan(data_dir):
    """(records by file, header by file, status by file) computed file by file in Python."""
    files, lines, cells = _tables(data_dir)
    by_file_lines = defaultdict(list)
    for row in lines:
        by_file_lines[row["file_id"]].append((row["line_no"], row["text"]))
    by_file_cells = defaultdict(list)
    for row in cells:
        by_file_cells[row["file_id"]].append(row)
    records, headers, status = {}, {}, {}
    for f in files:
        fid = f["file_id"]
        if f["file_name"].lower().endswith(".csv"):
            text = "\n".join(t for _, t in sorted(by_file_lines.get(fid, [])))
            parsed = rules.csv_records(text) if by_file_lines.get(fid) else None
            if parsed is None or text.count('"') % 2:
                status[fid] = ("rejected", 0)
                continue
            headers[fid], records[fid] = parsed
        else:
            book = by_file_cells.get(fid, [])
            if not book:
                status[fid] = ("rejected", 0)
                continue
            sheet = [x for x in book if x["sheet_no"] == 1]
            rows = defaultdict(dict)
            for x in sheet:
                rows[x["row_no"]][x["col_no"]] = _cell_text(x, f["workbook_epoch"])
            head = rows.get(1, {})
            width = max(head) if head else 0
            headers[fid] = [head.get(i) for i in range(1, width + 1)]
            records[fid] = [
                (r - 1, tuple(rows[r].get(i) for i in range(1, width + 1))) for r in sorted(rows) if r > 1
            ] if head else []
        status[fid] = ("loaded", len(records[fid]))
    return files, records, headers, status


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    data_dir = data_root / request.param
    return data_dir, expected_scan(data_dir)


def test_audit_matches_file_by_file_reading(spark, case):
    data_dir, (files, _, _, status) = case
    got = {r["file_id"]: (r["status"], r["rows"]) for r in jobs.ingest_audit(spark, str(data_dir)).collect()}
    assert got == status
    reasons = {r["file_id"]: r["reason"] for r in jobs.ingest_audit(spark, str(data_dir)).collect()}
    assert all((reasons[k] is None) == (v[0] == "loaded") for k, v in status.items())


@pytest.mark.parametrize("kind", ["csv", "xlsx"])
def test_scanned_records_match(spark, case, kind):
    data_dir, (files, records, _, _) = case
    is_csv = {f["file_id"]: f["file_name"].lower().endswith(".csv") for f in files}
    want = Counter(
        (fid, no, normalize(fields))
        for fid, recs in records.items()
        if is_csv[fid] == (kind == "csv")
        for no, fields in recs
    )
    job = jobs.scan_csv if kind == "csv" else jobs.scan_xlsx
    got = Counter((r["file_id"], r["record_no"], normalize(r["fields"])) for r in job(spark, str(data_dir)).collect())
    assert got == want


def test_ingest_matches_python_cleaning(spark, case):
    data_dir, (files, records, headers, status) = case
    batch_of = {f["file_id"]: f["batch_id"] for f in files}
    supplied = defaultdict(set)
    rows = []
    for fid, recs in records.items():
        if status[fid][0] != "loaded":
            continue
        pos = {}
        for i, h in enumerate(headers[fid]):
            name = rules.canonical(h)
            if name and name not in pos:
                pos[name] = i
        supplied[batch_of[fid]].update(pos)
        for no, fields in recs:
            get = {name: fields[i] for name, i in pos.items()}
            rows.append(
                (
                    batch_of[fid], fid, no,
                    rules.na(get.get("Account")), rules.na(get.get("Merchant ID")),
                    rules.amount(get.get("Amount")), rules.na(get.get("Remit. Timestamp")),
                    rules.na(get.get("Issue Timestamp")), rules.issue_ts(get.get("Issue Timestamp")),
                    rules.state(get.get("State")),
                )
            )
    failed = {b for b, cols in supplied.items() if not {"Merchant ID", "State", "Amount"} <= cols}
    want = Counter(tuple(normalize(v) for v in r) for r in rows if r[0] not in failed)
    got = Counter(tuple(normalize(v) for v in r) for r in jobs.ingest_upload_batch(spark, str(data_dir)).collect())
    assert got == want
    missing = {r["batch_id"]: r["failed"] for r in jobs.missing_required_columns(spark, str(data_dir)).collect()}
    assert {b for b, f in missing.items() if f} == failed


def test_clean_txn_records_matches_python_rules(spark, data_root):
    data_dir = data_root / "odd"
    raw = pq.read_table(data_dir / "txn_records.parquet").to_pylist()
    want = Counter(
        normalize((
            r["seq"], r["batch_id"], r["file_name"], rules.na(r["account"]), rules.na(r["merchant_id"]),
            rules.amount(r["amount"]), rules.na(r["remit_ts"]), rules.na(r["issue_ts"]),
            rules.issue_ts(r["issue_ts"]), rules.state(r["state"]),
        ))
        for r in raw
    )
    got = Counter(normalize(tuple(r)) for r in jobs.clean_txn_records(spark, str(data_dir)).collect())
    assert got == want


def test_batch_summaries_match_python(spark, case):
    data_dir, (files, records, headers, status) = case
    batch_of = {f["file_id"]: f["batch_id"] for f in files}
    summary = {}
    for fid, (st, n) in status.items():
        b = summary.setdefault(batch_of[fid], [0, 0, 0, 0])
        b[0] += 1
        b[1] += st == "loaded"
        b[2] += st == "rejected"
        b[3] += n if st == "loaded" else 0
    got = {r.batch_id: [r.files_processed, r.files_loaded, r.files_rejected, r.rows] for r in jobs.batch_ingest_summary(spark, str(data_dir)).collect()}
    assert got == summary
    split = Counter(r["batch_id"] for r in pq.read_table(data_dir / "txn_records.parquet").to_pylist())
    ingested = Counter(r.batch_id for r in jobs.ingest_upload_batch(spark, str(data_dir)).collect())
    batches = [r["batch_id"] for r in pq.read_table(data_dir / "upload_batches.parquet").to_pylist()]
    want = {b: (split[b] + ingested[b], split[b] + ingested[b] == 0) for b in batches}
    got = {r.batch_id: (r.loaded_rows, r.empty) for r in jobs.empty_input(spark, str(data_dir)).collect()}
    assert got == want


def test_unnarrowed_scan_gives_the_same_results(spark, data_root, monkeypatch):
    from txnscope.operators.restrict import restrict_to
    from txnscope.sources import ingest as ingest_module

    d = str(data_root / "odd")
    normal = Counter(tuple(normalize(v) for v in r) for r in ingest_module.ingest(jobs.scan(spark, d)).collect())
    audit = {r.file_id: (r.status, r.rows) for r in jobs.ingest_audit(spark, d).collect()}
    # Force the fallback taken when there are too many files to broadcast their ids.
    monkeypatch.setattr(ingest_module, "restrict_to", lambda df, keys, on: restrict_to(df, keys, on, max_keys=0))
    scan = jobs.scan(spark, d)
    assert Counter(tuple(normalize(v) for v in r) for r in ingest_module.ingest(scan).collect()) == normal
    assert {r.file_id: (r.status, r.rows) for r in scan.audit.collect()} == audit
