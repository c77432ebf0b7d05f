"""Writes binary .xls workbooks, as input for what reads them."""

from __future__ import annotations

import struct

SECTOR, MOST_IN_RECORD = 512, 8224


def _record(kind: int, data: bytes = b"") -> bytes:
    return struct.pack("<HH", kind, len(data)) + data


def _shared_texts(texts: list[str]) -> bytes:
    """The table of shared texts, continued in further records where it is too long for one."""
    records = [bytearray(struct.pack("<II", len(texts), len(texts)))]
    for text in texts:
        data = text.encode("utf-16-le", "surrogatepass")
        if len(records[-1]) + 5 > MOST_IN_RECORD:
            records.append(bytearray())
        records[-1] += struct.pack("<HB", len(data) // 2, 1)
        while data:
            here = (MOST_IN_RECORD - len(records[-1])) // 2 * 2
            if not here:
                records.append(bytearray(b"\1"))
                continue
            records[-1] += data[:here]
            data = data[here:]
    return b"".join(_record(0xFC if i == 0 else 0x3C, bytes(r)) for i, r in enumerate(records))


def xls_bytes(sheets: list[list[tuple[int, int, str | float, bool]]], date1904: bool = False) -> bytes:
    """A workbook with the cells ``(row, column, text or number, shown as a date)`` of each sheet, counted from 1."""
    texts = list(dict.fromkeys(value for sheet in sheets for _, _, value, _ in sheet if isinstance(value, str)))
    place = {text: i for i, text in enumerate(texts)}
    bodies = []
    for sheet in sheets:
        body = _record(0x809, struct.pack("<HHHHII", 0x600, 0x10, 0, 0, 0, 0))
        for row, column, value, date in sheet:
            at = struct.pack("<HHH", row - 1, column - 1, int(date))
            body += _record(0xFD, at + struct.pack("<I", place[value])) if isinstance(value, str) else _record(0x203, at + struct.pack("<d", value))
        bodies.append(body + _record(0x0A))
    styles = b"".join(_record(0xE0, struct.pack("<HH16x", 0, number)) for number in (0, 22))
    head = _record(0x809, struct.pack("<HHHHII", 0x600, 5, 0, 0, 0, 0)) + _record(0x22, struct.pack("<H", date1904)) + styles
    names = [f"Sheet{i}".encode() for i in range(1, len(sheets) + 1)]
    shared, start = _shared_texts(texts), len(head) + sum(12 + len(name) for name in names)
    start += len(shared) + 4
    for name, body in zip(names, bodies):
        head += _record(0x85, struct.pack("<IHBB", start, 0, len(name), 0) + name)
        start += len(body)
    return compound_file(head + shared + _record(0x0A) + b"".join(bodies))


def compound_file(stream: bytes) -> bytes:
    """A file that holds one stream, named Workbook."""
    stream = stream.ljust(4096, b"\0")  # shorter ones would be stored in another way
    data = -(-len(stream) // SECTOR)
    tables = 1
    while tables * SECTOR // 4 < data + tables + 1:
        tables += 1
    if tables > 109:
        raise ValueError("too large for this writer")
    end, unused = 0xFFFFFFFE, 0xFFFFFFFF
    chain = [*range(1, data), end, end, *[0xFFFFFFFD] * tables]  # the stream, the directory, the tables
    chain += [unused] * (tables * SECTOR // 4 - len(chain))

    def entry(name: str, kind: int, child: int, start: int, size: int) -> bytes:
        text = name.encode("utf-16-le") + b"\0\0"
        return text.ljust(64, b"\0") + struct.pack("<HBBIII36xII4x", len(text), kind, 1, unused, unused, child, start, size)

    directory = (entry("Root Entry", 5, 1, end, 0) + entry("Workbook", 2, unused, 0, len(stream))).ljust(SECTOR, b"\0")
    header = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + bytes(16) + struct.pack("<HHHHH6xIIIIIIIII", 0x3E, 3, 0xFFFE, 9, 6, 0, tables, data, 0, 4096, end, 0, end, 0)
    header += struct.pack("<109I", *range(data + 1, data + 1 + tables), *[unused] * (109 - tables))
    return header + stream.ljust(data * SECTOR, b"\0") + directory + struct.pack(f"<{len(chain)}I", *chain)
