"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Similar fingerprints meet in the middle: two fingerprints at most ``r`` bits apart share a
variant within ``r/2`` bits of each. The ball of all such variants has 2,081 members for 64
bits and 4 bits of difference. So each fingerprint is first cut into halves, one of which
differs by at most ``r/2`` bits, and only the 33 variants within ``r/4`` bits of each half
are shuffled. Fingerprints that meet are then compared in full. Where very many meet in one
variant, they use the whole ball instead, in which meeting is itself the proof.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.components import connected_components
from txnscope.session import checkpoint_dir
from txnscope.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Most fingerprints of one variant that a task compares with each other.
MAX_COMPARED = 10_000
# Most shingles whose bits are spread out at a time; byte counters hold 255.
BLOCK = 255 * 64


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes.

    Words are separated by ASCII white space, A-Z count as a-z. Texts with fewer words than a
    shingle are one shingle; without words the fingerprint is 0.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: len(words) - width].tolist()]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())]), np.uint8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 * BLOCK):
        bits = np.unpackbits(hashes[at : at + 8 * BLOCK]).reshape(-1, 64).view(np.uint64)  # eight counters in each number
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes) // 8).tobytes(), "big")


def fingerprints(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every document; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py() or "", width) for text in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _half_variants(fingerprint: Column) -> Column:
    """Both 32-bit halves of a fingerprint and their variants with one other bit, each marked with its half."""
    flips = [0, *(1 << bit for bit in range(32))]
    low, high = fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(fingerprint, 32)
    return F.array(*[low.bitwiseXOR(F.lit(x)) for x in flips], *[high.bitwiseXOR(F.lit(x | 1 << 32)) for x in flips])


def _compare(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints at most ``max_bits`` apart: one for each that is reached, no more."""
    links, rest = [], prints
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                reached = rest[near]
                links += [(int(x), int(at)) for x in reached]
                frontier += list(reached)
                rest = rest[~near]
    return links


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, max_compared: int = MAX_COMPARED) -> DataFrame:
    """``a, b``: links that connect just the fingerprints reachable in steps of ``max_bits`` bits or less.

    ``distinct`` has every ``fingerprint`` once. ``max_bits`` is 4 or less. Variants that over
    ``max_compared`` fingerprints share are left to ``link_by_whole_ball``.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        held, crowded, last = np.empty(0, np.int64), False, None

        def close() -> list[tuple[int, int | None]]:
            return _compare(held.view(np.uint64), max_bits) if len(held) > 1 and not crowded else []

        def table(links: list) -> pa.RecordBatch:
            a = np.array([x for x, _ in links], np.uint64).view(np.int64)
            b = np.array([y for _, y in links], np.uint64).view(np.int64)
            return pa.record_batch([a, b], schema)

        for batch in batches:
            keys, prints, links = batch["variant"].to_numpy(), batch["fingerprint"].to_numpy(), []
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for i, j in zip(cuts, cuts[1:]):
                if i == j:
                    continue
                if keys[i] != last:
                    links += close()
                    held, crowded, last = prints[i:j], False, keys[i]
                else:
                    held = np.concatenate([held, prints[i:j]])
                if crowded or len(held) > max_compared:  # pass them on
                    yield pa.record_batch([pa.array(held), pa.nulls(len(held), pa.int64())], schema)
                    held, crowded = held[:0], True
            yield table(links)
        yield table(close())

    checkpoint_dir(distinct.sparkSession)
    variants = distinct.select("fingerprint", F.explode(_half_variants(F.col("fingerprint"))).alias("variant"))
    links = variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(run, "a long, b long").checkpoint()
    crowded = links.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    if crowded.isEmpty():
        return links
    return links.where("b is not null").unionAll(link_by_whole_ball(crowded, max_bits))


def link_by_whole_ball(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: as ``link_fingerprints``, by all variants within half of ``max_bits`` (even) of whole fingerprints.

    Any two that share such a variant are near each other, so each is linked to the smallest
    that shares it. That takes no comparison and no list of the others, however many they are.
    """
    if max_bits % 2:
        raise ValueError("an odd number of bits has no middle")
    flips = [1 << i for i in range(64)]
    ball = [0] + (flips if max_bits > 1 else []) + ([x | y for i, x in enumerate(flips) for y in flips[:i]] if max_bits > 3 else [])
    signed = np.array(ball, np.uint64).view(np.int64).tolist()
    variants = distinct.select("fingerprint", F.explode(F.lit(signed)).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")
    )
    least = variants.groupBy("variant").agg(F.min("fingerprint").alias("least"), F.count("*").alias("n")).where("n > 1")
    # Spark's estimates leave out how many variants a fingerprint has, so it might broadcast them all.
    return variants.hint("merge").join(least.hint("merge"), "variant").where("fingerprint != least").select(
        F.col("fingerprint").alias("a"), F.col("least").alias("b")
    ).distinct()


def near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents belong together if a chain of fingerprints with at most ``max_bits`` differing
    bits joins them; ``component_id`` is their smallest ``doc_id``. Texts without words share
    fingerprint 0 and are linked like any other. Repeated rows are repeated in the result; a
    document without an id takes part in no component's name, and an empty table gives no rows.
    """
    checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, width).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first_id"
    )
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.select("fingerprint", "component").join(names, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``documents``, with all their columns, of one document from each group of near-duplicates.

    The document with the smallest ``doc_id`` stays. Rows that share a ``doc_id`` are one
    document; rows without one can't be told apart and stay.
    """
    grouped = near_duplicates(documents, width, max_bits)
    copies = grouped.where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
