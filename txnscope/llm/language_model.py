"""Score texts by an n-gram language model with deleted interpolation.

The probability of a word is a mixture of its relative frequencies after shorter and longer contexts.
How much each counts depends on how often the context was seen. These weights are learned by
expectation-maximisation on a part of the texts that is deleted from the counts; the final counts
include it again.

Texts are kept in coded blocks of about a million words. Each block asks for the counts of its distinct
n-grams: their hashes go, sorted and packed, to the range of hashes that they belong to, and come back
as counts. So an n-gram that is everywhere costs one entry for each block, and no task holds more than
a block or a range.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.words import coded_words, hash_ranges, mixed, packed, unpacked
from txnscope.session import scratch_path
from txnscope.sources.tables import read_table

ORDER = 2
# One in so many of the texts learned from is deleted from the counts while the weights are learned.
DELETED_ONE_IN = 10
LEARNED, DELETED, HELD_OUT = 0, 1, 2
# Bytes of text in a block, and n-grams in a range of hashes.
BLOCK_BYTES = 6_000_000
RANGE_NGRAMS = 1_000_000
EM_STEPS = 100
# Least weight of the equal distribution over all words, which gives unknown words a probability.
LEAST_WEIGHT = 1e-6
BITS = 65  # a count has 0 to 64 bits

BLOCKS = "block long, part int, doc_ids array<long>, words long, codes binary, hashes binary"


def code_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of texts (``doc_id``, ``text`` as bytes, ``part``), each of one part, with words as codes."""

    def coded(part: int, held: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
        codes, words, _ = coded_words([text for _, text in held])
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        row = [uuid.uuid4().int >> 65, part, [doc_id for doc_id, _ in held], len(codes), packed(codes), hashes.tobytes()]
        types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array([value], kind) for value, kind in zip(row, types)], ["block", "part", "doc_ids", "words", "codes", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes = ([], [], []), [0, 0, 0]
        for batch in batches:
            for doc_id, text, part in zip(batch["doc_id"].to_pylist(), batch["text"], batch["part"].to_pylist()):
                held[part].append((doc_id, text.as_py()))
                sizes[part] += len(held[part][-1][1])
                if sizes[part] >= BLOCK_BYTES:
                    yield coded(part, held[part])
                    held[part].clear()
                    sizes[part] = 0
        for part, own in enumerate(held):
            if own:
                yield coded(part, own)

    return texts.mapInArrow(run, BLOCKS)


class Block:
    """A block's words, with the hash of the n-gram that ends at each."""

    def __init__(self, codes: bytes, hashes: bytes, order: int):
        codes, hashes = unpacked(codes), np.frombuffer(hashes, np.uint64)
        self.ends = np.flatnonzero(codes == codes[-1])  # every text is followed by the same mark
        self.starts = np.append(0, self.ends[:-1] + 1)
        self.before = np.arange(-1, len(codes) - 1)
        self.before[self.starts] = self.ends  # a text's first word follows an end
        self.at = np.arange(len(codes)) - np.repeat(self.starts, np.diff(self.ends, prepend=-1))
        own = hashes[codes]
        self.ngrams = [own]
        for _ in range(1, order):
            self.ngrams.append(mixed(self.ngrams[-1][self.before], own))

    def frequencies(self, counts: list[np.ndarray], total: int, known: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word: its relative frequency in contexts of each length; how many of these were seen; bits of the longest one's count.

        The first frequency is that of a word among all ``known`` ones and an unknown one, the second one has no context.
        """
        n = len(self.at)
        result = np.zeros((len(counts) + 1, n))
        result[0] = 1 / (known + 1)
        seen, bits = np.zeros(n, np.int64), np.zeros(n, np.int64)
        context = np.full(n, total, np.uint64)
        for k, count in enumerate(counts, 1):
            context = np.where(self.at >= k - 2, context, 0)
            there = context > 0
            np.divide(count, context, out=result[k], where=there)
            seen[there], bits[there] = k, np.frexp(context[there].astype(np.float64))[1]
            context = count[self.before]
        return result, seen, bits


def count_ngrams(blocks: DataFrame, order: int, range_bits: int) -> DataFrame:
    """For each block and range of hashes (``block, n, range``): counts of the block's distinct n-grams, by hash.

    ``counts`` covers all texts that are learned from; ``kept``, only for deleted blocks, those that aren't
    deleted. Rows without a block have a range's number of distinct n-grams learned from, and of all.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, part, codes, hashes in zip(*(batch[name].to_pylist() for name in ("block", "part", "codes", "hashes"))):
                for n, ngrams in enumerate(Block(codes, hashes, order).ngrams, 1):
                    keys, counts = np.unique(ngrams, return_counts=True)
                    rows = [
                        (n, at, block, part, packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(counts[a:b]) if part != HELD_OUT else None)
                        for at, a, b in hash_ranges(keys, range_bits)
                    ]
                    types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["n", "range", "block", "part", "keys", "own"])

    def answer(asked: pa.Table) -> pa.Table:
        parts = asked["part"].to_pylist()
        keys = [np.cumsum(unpacked(data), dtype=np.uint64) for data in asked["keys"].to_pylist()]
        own = [np.zeros(len(k), np.uint64) if data is None else unpacked(data) for k, data in zip(keys, asked["own"].to_pylist())]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        places = np.split(place, np.cumsum([len(k) for k in keys])[:-1])
        totals = np.zeros((2, len(distinct)), np.uint64)
        for part, at, count in zip(parts, places, own):
            if part != HELD_OUT:
                totals[part, at] += count
        both = totals.sum(0)
        sums = lambda counts: [int((counts > 0).sum()), int(counts.sum())]
        columns = {
            "block": [*asked["block"].to_pylist(), None],
            "n": [asked["n"][0].as_py()] * (len(parts) + 1),
            "range": [asked["range"][0].as_py()] * (len(parts) + 1),
            "counts": [*(packed(both[at]) for at in places), None],
            "kept": [*(packed(totals[LEARNED][at]) if part == DELETED else None for part, at in zip(parts, places)), None],
            "sums": [*[None] * len(parts), sums(both) + sums(totals[LEARNED])],
        }
        types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        return pa.table([pa.array(values, kind) for values, kind in zip(columns.values(), types)], list(columns))

    asked = blocks.select("block", "part", "codes", "hashes").mapInArrow(ask, "n int, range long, block long, part int, keys binary, own binary")
    return asked.groupBy("n", "range").applyInArrow(answer, "block long, n int, range long, counts binary, kept binary, sums array<long>")


def _counted(block: pa.Table, answers: pa.Table, order: int, column: str) -> tuple[Block, list[np.ndarray]]:
    """A block and, for each n-gram length, the count of the n-gram that ends at each word."""
    own = Block(block["codes"][0].as_py(), block["hashes"][0].as_py(), order)
    answers, counts = answers.sort_by([("n", "ascending"), ("range", "ascending")]), []
    for n, ngrams in enumerate(own.ngrams, 1):
        found = [unpacked(data.as_py()) for length, data in zip(answers["n"].to_pylist(), answers[column]) if length == n]
        counts.append(np.concatenate(found)[np.unique(ngrams, return_inverse=True)[1]])
    return own, counts


def learn_weights(blocks: DataFrame, counts: DataFrame, order: int, total: int, known: int) -> np.ndarray:
    """Weights of each context length, by how many lengths were seen and the bits of the longest one's count.

    All words of deleted texts take part. Those whose frequencies agree within a factor of two are one
    row, so there are never many rows, however long the texts are.
    """

    def gather(block: pa.Table, answers: pa.Table) -> pa.Table:
        own, counted = _counted(block, answers, order, "kept")
        frequencies, seen, bits = own.frequencies(counted, total, known)
        cell = seen * BITS + bits
        for row in frequencies[1:]:
            octave = np.where(row > 0, np.round(-np.log2(np.where(row > 0, row, 1))) + 1, 0).astype(np.int64)
            cell = cell * BITS + np.minimum(octave, BITS - 1)
        cells, place = np.unique(cell, return_inverse=True)
        sums = [np.bincount(place, row, len(cells)) for row in frequencies]
        return pa.table([cells, np.bincount(place).astype(float), *sums], ["cell", "words", *names])

    names = [f"p{k}" for k in range(order + 1)]
    deleted = blocks.where(F.col("part") == DELETED).groupBy("block").cogroup(counts.where("kept is not null").groupBy("block"))
    gathered = deleted.applyInArrow(gather, ", ".join(["cell long", "words double", *(f"{name} double" for name in names)]))
    cells = gathered.groupBy("cell").agg(*(F.sum(name).alias(name) for name in ("words", *names))).toArrow().to_pandas().sort_values("cell")
    bucket = cells["cell"].to_numpy() // BITS**order
    words, means = cells["words"].to_numpy(), cells[names].to_numpy() / cells["words"].to_numpy()[:, None]

    weights = np.zeros((order + 1, BITS, order + 1))
    for seen in range(order + 1):
        learned = {}
        for b in np.unique(bucket[bucket // BITS == seen]).tolist():
            learned[b % BITS] = mixture_weights(means[bucket == b, : seen + 1], words[bucket == b])
        for bits in range(BITS):  # a bucket without words takes the weights of the nearest one
            near = min(learned, key=lambda known_bits: abs(known_bits - bits), default=None)
            weights[seen, bits, : seen + 1] = 1 / (seen + 1) if near is None else learned[near]
    return weights


def mixture_weights(frequencies: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights under which the mixtures of each row's frequencies are likeliest, by expectation-maximisation."""
    weights = np.full(frequencies.shape[1], 1 / frequencies.shape[1])
    for _ in range(EM_STEPS):
        shares = frequencies * weights
        weights = (shares / shares.sum(1, keepdims=True) * times[:, None]).sum(0) / times.sum()
        weights[0] = max(weights[0], LEAST_WEIGHT)
        weights /= weights.sum()
    return weights


def score_texts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every text.

    ``texts`` has ``doc_id, text, held_out``; only rows that aren't held out are learned from. A text's
    tokens are its words and an end. ``score`` is the base-10 logarithm of its probability under the model,
    ``base_score`` that under counts of single words, each raised by one half. A null text is empty;
    repeated rows count each time; an empty table gives no rows.
    """
    spark = texts.sparkSession
    deleted = F.pmod(F.xxhash64("doc_id"), F.lit(DELETED_ONE_IN)) == 0
    part = F.when(F.col("held_out"), HELD_OUT).when(deleted, DELETED).otherwise(LEARNED)
    texts = texts.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"), part.alias("part"))
    folder = scratch_path(spark, "language-model")
    code_blocks(texts).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    words = blocks.agg(F.sum("words")).first()[0] or 0
    count_ngrams(blocks, order, (words // RANGE_NGRAMS).bit_length()).write.option("compression", "zstd").parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    sums = counts.where("block is null and n = 1").select(*(F.sum(F.col("sums")[i]) for i in range(4))).first()
    known, total, known_kept, total_kept = (value or 0 for value in sums)
    counts = counts.where("block is not null")
    weights = learn_weights(blocks, counts, order, total_kept, known_kept)

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        own, counted = _counted(block, answers, order, "counts")
        frequencies, seen, bits = own.frequencies(counted, total, known)
        model = np.log10((frequencies * weights[seen, bits].T).sum(0))
        base = np.log10((counted[0] + 0.5) / (total + 0.5 * (known + 1)))
        summed = lambda values: np.add.reduceat(values, own.starts)
        n = len(own.starts)
        columns = {
            "doc_id": block["doc_ids"].combine_chunks().flatten(),
            "held_out": np.full(n, block["part"][0].as_py() == HELD_OUT),
            "n_tokens": summed(np.ones(len(model), np.int64)),
            "n_known": summed((counted[0] > 0).astype(np.int64)),
            "train_tokens": np.full(n, total),
            "base_score": summed(base),
            "score": summed(model),
        }
        return pa.table(columns)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(run, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of all documents but a fifth, which is held out by a checksum of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))
