"""Uploaded files read from a folder: worked example files, workbooks, edge cases."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random
import re
import tempfile
import zipfile
from collections import defaultdict

import pytest

from tests.xls_file import xls_bytes
from txnscope import jobs
from txnscope.operators.aggregate import merchant_aggregate, merchant_state_aggregate, overall_stats
from txnscope.operators.ordering import distinct_merchants
from txnscope.plans import publish
from txnscope.plans.reports import merchant_detail, merchant_report, summary_table
from txnscope.sources import ingest
from txnscope.sources.csv_text import assemble_records, mark_lines, text_records
from txnscope.sources.loads import read_loads
from txnscope.functions import success_band

# Invented export files: an extra column, dirty values, a null merchant; reordered,
# padded and re-cased headers with two columns missing; and a file that is not a workbook.
JAN_A = """Account,Merchant ID,Amount,Remit. Timestamp,Issue Timestamp,State,Channel
A1,M2,1000,2024-01-01 23:05:00,2024-01-01 23:00:00,remitted,web
A2,M2,234.5,,2024-01-02 01:00:00,ONHOLD,web
A3,M1,500,2024-01-05 10:01:00,2024-01-05 10:00:00, Remitted ,app
A4,M1,"1,000",,2024-01-07 10:00:00,Rejected,app
A5,M1,250.25,,not a date,REMITTED,app
A6,,75,,2024-01-03 08:00:00,Stuck,web
"""
JAN_B = """ state ,AMOUNT,merchant id,Issue timestamp
pending REVIEW,-20,MERCHANT-LONG-NAME-0003,
N/A,abc,MERCHANT-LONG-NAME-0003,junk
remitted,100,M1,2024-01-06 09:00:00
amlreview,40,M4,2024-02-29 12:00:00
"""


def test_multiline_values_and_chunking_agree(spark):
    lines = ['Merchant ID,State,Amount', 'M1,"Remitted', '",1', '', 'M2,"a ""b""', '', 'c",2', 'M3,Stuck,3']
    df = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(lines)], "file_id bigint, line_no int, text string")
    for chunk in (1, 2, 3, 100):
        got = sorted((r.record_index, r.text) for r in assemble_records(mark_lines(df, chunk)).collect())
        assert got == [
            (1, "Merchant ID,State,Amount"),
            (2, 'M1,"Remitted\n",1'),
            (3, 'M2,"a ""b""\n\nc",2'),
            (4, "M3,Stuck,3"),
        ], chunk


def _xlsx(sheets, shared, date1904=False):
    """A minimal workbook: sheets are lists of (ref, xml attributes, inner xml) cells."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr(
            "xl/workbook.xml",
            f"<workbook {ns} {rns}>{pr}<sheets>"
            + "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, len(sheets) + 1))
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(
                f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                for i in range(1, len(sheets) + 1)
            )
            + "</Relationships>",
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {ns}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
        for i, cells in enumerate(sheets, start=1):
            rows = {}
            for ref, attrs, inner in cells:
                rows.setdefault(int("".join(ch for ch in ref if ch.isdigit())), []).append(
                    f'<c r="{ref}" {attrs}>{inner}</c>'
                )
            z.writestr(
                f"xl/worksheets/sheet{i}.xml",
                f"<worksheet {ns}><sheetData>"
                + "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
                + "</sheetData></worksheet>",
            )
    return buf.getvalue()


def test_quotes_are_special_only_where_a_field_starts_with_one(spark):
    """Made-up lines in random order, against Python's csv reader, over files cut into chunks of few lines."""
    rng = random.Random(3)
    pieces = ['a,b', 'TV 40" shop,7', '"x","y', 'z",1', '"', 'a"b,"c""d"', '""', '"q"r"s,t', "", ',"', '"",x', '" ",""""', 'p,q"']
    texts = [['TV 40" shop,7', "x,1", "y,2"]] + [[rng.choice(pieces) for _ in range(rng.randint(1, 12))] for _ in range(400)]
    lines = [(i, n, line) for i, text in enumerate(texts) for n, line in enumerate(text, 1)]
    df = spark.createDataFrame(lines, "file_id bigint, line_no int, text string")
    got = defaultdict(list)
    for r in text_records(df, chunk_lines=3).orderBy("file_id", "record_index").collect():
        got[r.file_id].append((r.fields, r.open_quote))
    for i, text in enumerate(texts):
        want = [row for row in csv.reader(io.StringIO("\n".join(text), newline="")) if row]
        try:
            list(csv.reader(io.StringIO("\n".join(text), newline=""), strict=True))
            still_open = False
        except csv.Error as error:
            still_open = "unexpected end of data" in str(error)
        own = got[i]
        if own and own[-1][1]:
            assert [fields for fields, _ in own[:-1]] == want[:-1]
        else:
            assert [fields for fields, _ in own] == want and not still_open


def test_a_stray_quote_never_gathers_the_rest_of_its_file(spark):
    lines = [(1, 1, "a,b"), (1, 2, 'x,"stray'), *((1, n, f"{n},1") for n in range(3, 200))]
    df = spark.createDataFrame(lines, "file_id bigint, line_no int, text string")
    got = [(r.record_index, r.fields, r.open_quote) for r in text_records(df, chunk_lines=20).orderBy("record_index").collect()]
    assert [(1, ["a", "b"], False)] == got[:1] and got[1][2] and len(got) == 2 and sum(map(len, got[1][1])) < 10


def test_a_folder_of_mixed_files_becomes_reports(spark, tmp_path):
    """The example files' figures, worked out by hand, from a folder with damaged files made up for this test."""
    folder = tmp_path / "exports of january"
    folder.mkdir()
    for name, data in {"jan_a.csv": JAN_A.encode(), "jan_b.csv": JAN_B.encode(), "jan_c.xlsx": b"broken", "open.csv": b'a,b\n"x'}.items():
        (folder / name).write_bytes(data)
    out = str(tmp_path / "out")
    as_of = dt.datetime(2024, 2, 1, 9, 30)
    want = [
        (1, "20240201_093000", 1, "M1", "M1", "05-Jan-2024 to 07-Jan-2024", "4", "3", "75.0%", "Rs 850", "Rs 850", "Remitted"),
        (1, "20240201_093000", 2, "M2", "M2", "01-Jan-2024 to 02-Jan-2024", "2", "1", "50.0%", "Rs 1,234", "Rs 1,000", "Remitted"),
        (1, "20240201_093000", 3, "M4", "M4", "29-Feb-2024", "1", "0", "0.0%", "Rs 40", "Rs 0", "Aml review"),
        (1, "20240201_093000", 4, "MERCHANT-LONG-NAME-0003", "MERCHANT-LONG-NAME", "N/A", "2", "0", "0.0%", "Rs -20", "Rs 0", "Pending review"),
    ]
    for _ in range(2):  # publishing again replaces the report
        report = jobs.folder_report(spark, str(folder), as_of, out)
        assert [tuple(r) for r in report.orderBy("sort_pos").collect()] == want
    summary, _ = publish.read_batch_reports(spark, f"{out}/reports")
    assert [r.value for r in summary.orderBy("line").collect()] == ["5", "10", "40.00%", "Rs 2,180", "Rs 1,850"]
    audit = read_loads(spark, f"{out}/ingested", "audit", jobs.AUDIT_SCHEMA, "batch_id")
    assert {r.file_name: (r.status, r.rows) for r in audit.collect()} == {
        "jan_a.csv": ("loaded", 6), "jan_b.csv": ("loaded", 4), "jan_c.xlsx": ("rejected", 0), "open.csv": ("rejected", 0)
    }
