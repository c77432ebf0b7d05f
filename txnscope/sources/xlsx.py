"""Decoding of workbooks into cells, for use inside Spark tasks: .xlsx here, binary .xls by ``xls``.

Spark has no Excel source, so workbooks (read whole with the binaryFile source)
are decoded by ``decode_workbooks`` inside ``mapInPandas``: each task decodes its
own files with the standard library (zip + streamed XML), emitting one row per
non-blank cell of the first sheet. A workbook is one zip archive and cannot be
split, so each is decoded by one task, like any unsplittable file format.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd

from txnscope.sources import xls

CELL_SCHEMA = (
    "file_id bigint, sheet_no int, row_no int, col_no int, cell_type string, date_styled boolean, "
    "value string, workbook_epoch int"
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_ROWS_PER_BATCH = 50_000

# cell_type of the marker row emitted for a file that is not a readable workbook.
ERROR_CELL = "error"


def _is_date_format(code: str) -> bool:
    """True when a custom number format shows a date or time (quoted text and [..] parts ignored)."""
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return plain.lower() != "general" and bool(re.search(r"[dmyhs]", plain, re.IGNORECASE))


def _date_styles(book: zipfile.ZipFile) -> list[bool]:
    """For each cell style index, whether it formats numbers as dates."""
    try:
        root = ET.fromstring(book.read("xl/styles.xml"))
    except KeyError:
        return []
    custom = {
        int(f.get("numFmtId")): _is_date_format(f.get("formatCode", ""))
        for f in root.iter(f"{_MAIN}numFmt")
    }
    xfs = root.find(f"{_MAIN}cellXfs")
    out = []
    for xf in [] if xfs is None else xfs.findall(f"{_MAIN}xf"):
        fmt = int(xf.get("numFmtId", "0"))
        out.append(fmt in _BUILTIN_DATE_FORMATS or custom.get(fmt, False))
    return out


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    try:
        data = book.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.findall(f"{_MAIN}si")]


def _first_sheet(book: zipfile.ZipFile) -> tuple[str, int]:
    """Path of the first sheet and the workbook's date system (1900 or 1904)."""
    wb = ET.fromstring(book.read("xl/workbook.xml"))
    pr = wb.find(f"{_MAIN}workbookPr")
    epoch = 1904 if pr is not None and pr.get("date1904", "0").lower() in ("1", "true") else 1900
    sheet = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    return path, epoch


def _column_number(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n


def iter_workbook_cells(content: bytes) -> tuple[Iterator[tuple], int]:
    """Cells of the first sheet, streamed, as (row_no, col_no, cell_type, date_styled, value); and the date system.

    The sheet XML is parsed incrementally; only the shared-string table and the
    style list are held whole.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    sheet_path, epoch = _first_sheet(book)
    strings = _shared_strings(book)
    dates = _date_styles(book)

    def cells() -> Iterator[tuple]:
        row_no, col_no = 1, 0  # cells and rows without a position follow the one before
        with book, book.open(sheet_path) as stream:
            for event, el in ET.iterparse(stream, events=("start", "end")):
                if event == "start":
                    if el.tag == f"{_MAIN}row":
                        row_no = int(el.get("r", row_no))
                    continue
                if el.tag == f"{_MAIN}row":
                    el.clear()
                    row_no, col_no = row_no + 1, 0
                    continue
                if el.tag != f"{_MAIN}c":
                    continue
                ref = el.get("r", "")
                row_no = int(re.sub(r"^[A-Za-z]+", "", ref)) if ref else row_no
                col_no = _column_number(ref) if ref else col_no + 1
                kind = el.get("t", "n")
                v = el.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    value = "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))
                elif v is None or kind == "s" and not v.text:
                    continue
                elif kind == "s":
                    value = strings[int(v.text)]
                else:
                    value = v.text or ""
                style = int(el.get("s", "0"))
                date_styled = kind == "n" and style < len(dates) and dates[style]
                yield (row_no, col_no, kind, bool(date_styled), value)

    return cells(), epoch


def workbook_cells(content: bytes) -> tuple[list[tuple], int]:
    """All cells of the first sheet (see ``iter_workbook_cells``) and the date system."""
    cells, epoch = iter_workbook_cells(content)
    return list(cells), epoch


def decode_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: (file_id, content) rows -> first-sheet cells of each readable workbook.

    Cells are emitted in batches of bounded size while a workbook is being read.
    A file that cannot be read (or breaks off part-way) also yields one marker row
    with cell_type ``ERROR_CELL``, so the scan rejects it whole even if some of
    its cells were already emitted.
    """
    columns = ["file_id", "sheet_no", "row_no", "col_no", "cell_type", "date_styled", "value", "workbook_epoch"]
    out: list[tuple] = []
    for pdf in batches:
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            try:
                content = bytes(content)
                if content.startswith(xls.SIGNATURE):
                    cells, epoch = xls.iter_workbook_cells(content, _is_date_format, _BUILTIN_DATE_FORMATS)
                else:
                    cells, epoch = iter_workbook_cells(content)
                decoded = []
                for r, col, t, d, v in cells:
                    decoded.append((file_id, 1, r, col, t, d, v, epoch))
                    if len(decoded) >= _ROWS_PER_BATCH:
                        yield pd.DataFrame(out + decoded, columns=columns)
                        out, decoded = [], []
            except Exception:  # whatever is wrong with a file, the others still load
                out.append((file_id, 1, 0, 0, ERROR_CELL, False, None, None))
                continue
            out.extend(decoded)
            if len(out) >= _ROWS_PER_BATCH:
                yield pd.DataFrame(out, columns=columns)
                out = []
    if out:
        yield pd.DataFrame(out, columns=columns)
