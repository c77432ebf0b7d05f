"""Phrases whose words occur together far more often than apart.

A phrase is never more frequent than the shorter ones in it. So words are counted first, then pairs of
frequent words, then runs of three words whose two pairs are frequent, and so on. Frequent runs of each
length are numbered. A longer run is the number of its beginning and that of its last word, mixed to a
key from which both can be told again. Only keys are counted over the texts, packed by the range that
they belong to, and each frequent run is spelled once, from its numbers.

If too many runs are frequent to be known to all tasks, overlapping runs form a weighted de Bruijn graph:
each occurrence of a run of the greatest length is an edge from its first words to its last ones. How
often a shorter phrase occurs is the flow through its node: the edges that begin with it, and the runs
that are cut short, at the end of a piece or where they are rare.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnscope.llm.words import PIECES, coded_words, hash_ranges, joined, mixed, packed, parted, unpacked
from txnscope.session import checkpoint_dir
from txnscope.sources.tables import read_table

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
# Bytes of text whose words are counted at a time.
SLICE_BYTES = 8_000_000
# Most frequent runs of one length that are sent to all tasks (8 bytes each). If there are more, runs aren't cut at rare ones.
MAX_KNOWN = 4_000_000
# Hashes of runs that are counted in one range, if all of them differ.
RANGE_RUNS = 1_000_000
# Parts in which a language's phrases are ranked before the first ones of each part are ranked together.
RANKED_PARTS = 64
SEED = 42


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language at a time, about ``SLICE_BYTES`` or the rest of a batch."""
    for batch in batches:
        held, sizes = defaultdict(list), Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            held[lang].append(text)
            sizes[lang] += len(text)
            if sizes[lang] >= SLICE_BYTES:
                yield lang, held.pop(lang)
                del sizes[lang]
        yield from held.items()


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    """Hashes of a language's words, as Spark's ``xxhash64(lang, word)`` gives them."""
    seed = xxhash.xxh64_intdigest(lang.encode(), SEED)
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, n`` over ``texts`` (``lang``, ``text`` as bytes); the null word has a language's number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, own in _slices(batches):
            codes, words, end = coded_words(own, PIECES)
            counts = np.bincount(codes, minlength=len(words))
            counts[end] = 0
            words[end] = None
            counts[end] = counts.sum()
            yield pa.record_batch([pa.array([lang] * len(words)), pa.array(words, pa.binary()).cast(pa.string()), counts], ["lang", "word", "n"])

    return texts.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _known(keys: DataFrame, most: int) -> np.ndarray | None:
    """A column of hashes, sorted, if there are no more than ``most``."""
    if keys.limit(most + 1).count() > most:
        return None
    return np.sort(keys.toArrow().column(0).to_numpy().view(np.uint64))


def _numbers(keys: np.ndarray, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are frequent, and their numbers. If the frequent ones aren't known, all count and keep their keys."""
    if frequent is None:
        return np.ones(len(keys), bool), keys
    if not len(frequent):
        return np.zeros(len(keys), bool), keys
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    return frequent[at] == keys, at.astype(np.uint64)


def _runs(codes: np.ndarray, hashes: np.ndarray, end: int, known: list[np.ndarray | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 2, 3 and more words: where the frequent ones start, and their keys.

    ``known`` has the frequent keys for each length but the last, for which all runs count whose two
    shorter runs are frequent. The key of a word is its hash.
    """
    there, numbers = _numbers(hashes, known[0])
    there[end] = False
    own, starts = numbers[codes], np.flatnonzero(there[codes])
    numbers = own[starts]
    for size, frequent in enumerate([*known[1:], None], 2):
        goes_on = np.diff(starts, append=-1) == 1
        starts = starts[goes_on]
        keys = joined(numbers[goes_on], own[starts + size - 1])
        there, numbers = _numbers(keys, frequent)
        starts, numbers = starts[there], numbers[there]
        yield starts, keys[there]


def frequent_runs(texts: DataFrame, known: list[np.ndarray | None], least: int, range_bits: int) -> DataFrame:
    """``key, n``: the runs of one word more than ``known`` has lengths that occur ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, own in _slices(batches):
            codes, words, end = coded_words(own, PIECES)
            *_, (_, keys) = _runs(codes, _hashes(lang, words), end, known)
            keys, counts = np.unique(keys, return_counts=True)
            rows = [(at, packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(counts[a:b])) for at, a, b in hash_ranges(keys, range_bits)]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))]
            if columns:
                yield pa.record_batch(columns, ["range", "keys", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(unpacked(data), dtype=np.uint64) for data in rows["keys"].to_pylist()])
        order = np.argsort(keys)
        keys, counts = keys[order], np.concatenate([unpacked(data) for data in rows["counts"].to_pylist()])[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        return pa.table({"key": keys[counts >= least].view(np.int64), "n": counts[counts >= least].view(np.int64)})

    return texts.mapInArrow(count, "range long, keys binary, counts binary").groupBy("range").applyInArrow(add, "key long, n long")


def _hashed_words(runs: DataFrame, known: list[np.ndarray]) -> DataFrame:
    """``size, key, n, place, hash``: the words of runs of one word more than ``known`` has lengths."""
    size = len(known) + 1

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = batch["key"].to_numpy().view(np.uint64), []
            for shorter in reversed(known):
                beginning, last = parted(keys)
                hashes.append(known[0][last])
                keys = shorter[beginning]
            hashes = np.concatenate([keys, *reversed(hashes)]).view(np.int64)
            run, n = (np.tile(batch[name].to_numpy(), size) for name in ("key", "n"))
            places = np.repeat(np.arange(size), batch.num_rows)
            yield pa.record_batch([np.full(len(run), size), run, n, places, hashes], ["size", "key", "n", "place", "hash"])

    return runs.mapInArrow(parts, "size long, key long, n long, place long, hash long")


def spell_runs(runs: list[DataFrame], words: DataFrame, known: list[np.ndarray]) -> DataFrame:
    """``lang, phrase, size, n`` for the frequent runs (``key, n``) of 2, 3 and more words."""
    hashed = reduce(DataFrame.unionByName, [_hashed_words(own, known[:last]) for last, own in enumerate(runs, 1)])
    placed = hashed.join(words.select("lang", "word", F.xxhash64("lang", "word").alias("hash")), "hash")
    spelled = placed.groupBy("lang", "size", "key", "n").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    return spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), F.col("size").cast("int"), "n")


def count_edges(texts: DataFrame, known: list[np.ndarray | None]) -> DataFrame:
    """``lang, phrase, size, n``: from each word on, the run of one word more than ``known`` has lengths.

    It is shorter where a piece ends or the run would be rare.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, own in _slices(batches):
            codes, words, end = coded_words(own, PIECES)
            size, key = np.zeros(len(codes), np.int32), np.zeros(len(codes), np.uint64)
            for length, (starts, keys) in enumerate(_runs(codes, _hashes(lang, words), end, known), 2):
                size[starts], key[starts] = length, mixed(keys, np.uint64(length))
            starts = np.flatnonzero(size)
            _, first, counts = np.unique(key[starts], return_index=True, return_counts=True)
            starts = starts[first]
            size = size[starts]
            phrases = [b" ".join([words[code] for code in codes[a:b].tolist()]) for a, b in zip(starts.tolist(), (starts + size).tolist())]
            columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), size, counts]
            yield pa.record_batch(columns, ["lang", "phrase", "size", "n"])

    edges = texts.mapInArrow(run, "lang string, phrase string, size int, n long")
    return edges.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _words_of(phrase: str, size: str) -> Column:
    """So many first words of a phrase, or last ones if ``size`` is negative."""
    return F.expr(f"substring_index({phrase}, ' ', {size})")


def mine_phrases(
    documents: DataFrame, least: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP, most_known: int = MAX_KNOWN
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words of one piece and occurs ``a`` times, ``least`` at least. It is
    cut in two where its parts, which occur ``l`` and ``r`` times, predict it best; ``score`` is
    ``1000 * a * n / (l * r)``, rounded down, with ``n`` words in the language. Phrases that only occur
    within a longer one are left out. Null texts are empty and null languages are ``und``. Repeated rows
    count each time, and an empty table gives no rows.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = count_words(texts).where((F.col("n") >= least) | F.col("word").isNull()).checkpoint()
    totals = words.where("word is null").select("lang", F.col("n").alias("total"))
    words = words.where("word is not null")
    known = [_known(words.select(F.xxhash64("lang", "word")), most_known)]
    range_bits = ((totals.agg(F.sum("total")).first()[0] or 0) // RANGE_RUNS).bit_length()
    runs = []
    while len(known) < longest - 1:
        runs.append(frequent_runs(texts, known, least, range_bits).checkpoint())
        known.append(_known(runs[-1].select("key"), most_known))

    counts = words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")
    if any(frequent is None for frequent in known):
        flow = count_edges(texts, known).withColumn("size", F.explode(F.sequence(F.lit(2), "size")))
        flow = flow.groupBy("lang", _words_of("phrase", "size").alias("phrase"), "size").agg(F.sum("n").alias("n"))
        counts = counts.unionByName(flow.where(F.col("n") >= least))
    else:
        runs.append(frequent_runs(texts, known, least, range_bits))
        counts = counts.unionByName(spell_runs(runs, words, known))
    counts = counts.checkpoint()

    parts = F.array(_words_of("phrase", "size - 1"), _words_of("phrase", "1 - size"))
    longer = counts.where("size > 2").select("lang", F.explode(parts).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    own = counts.where("size > 1").join(longer, ["lang", "phrase"], "left").where("within is null or within < n")

    cut = own.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cut = cut.withColumns({"first": _words_of("phrase", "k"), "rest": _words_of("phrase", "k - size")})
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    exact = {f"{name}_exact": F.col(name).cast("decimal(20,0)") for name in ("a", "l", "r", "total")}
    cut = cut.join(totals, "lang").withColumns(exact).withColumn("score", F.expr("(a_exact * total_exact * 1000) div (l_exact * r_exact)"))
    scored = cut.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    scored = scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that tell most about which words belong together."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
