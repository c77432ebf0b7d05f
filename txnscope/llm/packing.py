"""Pack documents into training sequences of a fixed length with next to no padding.

Each partition is packed in one pass in bounded memory. Whole sequences are cut from the start
of a document as long as it fills them. The rest goes to the open sequence that it fills best.
If it fits nowhere, the fullest open sequence is topped up with its head and closed. What is
open at the end is merged; the last tokens make up sequences whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.tokens import Tokenizer, read_ranks
from txnscope.sources.tables import read_table

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 64
END_ID = 0
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces of documents, given as ``(doc_id, start, ids, doc_tokens)``, into sequences."""

    def __init__(self, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.size, self.most_open = size, most_open
        self.open: list[list] = []  # of pieces
        self.free: list[int] = []
        self.closed: list[list] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        at = len(ids) - len(ids) % self.size
        self.closed += [[(doc_id, i, ids[i : i + self.size], len(ids))] for i in range(0, at, self.size)]
        while at < len(ids):
            rest = len(ids) - at
            fits = [(free, i) for i, free in enumerate(self.free) if free >= rest]
            if fits:
                i, take = min(fits)[1], rest
            elif len(self.open) < self.most_open:
                self.open.append([])
                self.free.append(self.size)
                i, take = len(self.open) - 1, rest
            else:
                i = int(np.argmin(self.free))
                take = self.free[i]
            self.open[i].append((doc_id, at, ids[at : at + take], len(ids)))
            self.free[i] -= take
            at += take
            if not self.free[i]:
                self.closed.append(self.open.pop(i))
                self.free.pop(i)

    def finish(self) -> None:
        """Merge the open sequences into full ones, and the last of them into powers of two."""
        total = self.size * len(self.open) - sum(self.free)
        sizes = [self.size] * (total // self.size) + [1 << i for i in reversed(range(self.size.bit_length())) if total % self.size >> i & 1]
        order = sorted(range(len(self.open)), key=lambda i: self.free[i])
        pieces = [piece for i in order for piece in self.open[i]][::-1]
        for size in sizes:
            sequence = []
            while size:
                doc_id, start, ids, total = pieces.pop()
                if len(ids) > size:
                    pieces.append((doc_id, start + size, ids[size:], total))
                    ids = ids[:size]
                sequence.append((doc_id, start, ids, total))
                size -= len(ids)
            self.closed.append(sequence)
        self.open, self.free = [], []


def pack(documents: DataFrame, ranks: bytes, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document: where it is in the document and in its sequence.

    Every document ends with id 0, and each of its ids is in exactly one piece. ``ids_crc32``
    is the checksum of a piece's ids as little-endian unsigned 32-bit numbers; ``with_ids``
    adds the ids. A null text is empty. Repeated rows are packed as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = Tokenizer(ranks), Packer(size, most_open)
        sequence = TaskContext.get().partitionId() << 33

        def taken() -> pa.RecordBatch:
            nonlocal sequence
            rows, ids = [], []
            for pieces in packer.closed:
                offset = 0
                for doc_id, start, own, total in pieces:
                    rows.append((doc_id, start, len(own), zlib.crc32(own.astype("<u4").tobytes()), total, sequence, offset))
                    ids.append(own)
                    offset += len(own)
                sequence += 1
            packer.closed = []
            columns = [pa.array(list(column), pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 7
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                ends = np.cumsum([0, *map(len, ids)])
                values = np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)))
                names.append("ids")
            return pa.record_batch(columns, names)

        for batch in batches:
            ids, counts = tokenizer.encode_all(batch["text"])
            ends = np.cumsum(counts)
            for i, (doc_id, a, b) in enumerate(zip(batch["doc_id"].to_pylist(), (ends - counts).tolist(), ends.tolist()), 1):
                packer.add(doc_id, np.append(ids[a:b], np.uint32(END_ID)))
                if i % 1000 == 0:
                    yield taken()
        packer.finish()
        yield taken()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 1,024 tokens and list the pieces."""
    return pack(read_table(spark, data_dir, "documents"), read_ranks(), with_ids=False)
