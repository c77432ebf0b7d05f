"""Compress vectors to short codes: each part of a vector is named by the nearest entry of a codebook.

The codebooks are learned by Lloyd's rounds: assign all parts, then move each entry to the mean of its
parts. Parts and entries are both kept in trees of boxes that are walked together. The least and the
greatest distance between two boxes tell which entries no part in a box can be nearest to. Where one
entry is left, the whole box is assigned at once, by its stored sum. The few parts that stay uncertain
are compared one by one, in whole numbers, so results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.session import checkpoint_dir
from txnscope.sources.tables import read_table

PARTS = 16
ENTRIES = 64
LLOYD_ROUNDS = 2
# A component counts as the whole number below so many times its value.
SCALE = 256
# Most parts in a box that isn't divided any more.
LEAF = 8
LONG_MAX = 2**63 - 1


class BoxTree:
    """For each part position, a balanced tree of boxes over points: ``points`` has positions, points, components.

    The number of points is brought to a multiple of ``2**depth`` by repeating the last one.
    """

    def __init__(self, points: np.ndarray, depth: int):
        positions, n, width = points.shape
        self.depth, self.n = depth, n
        self.index = np.minimum(np.arange(-(-n >> depth) << depth), n - 1)[None].repeat(positions, 0)
        self.points = points[:, self.index[0]]
        self.counted = np.broadcast_to(np.arange(self.index.shape[1]) < n, self.index.shape)
        for level in range(depth):  # halve each box along its longest side
            boxes = self.points.reshape(positions << level, -1, width)
            side = np.argmax(boxes.max(1) - boxes.min(1), 1)
            order = np.argsort(np.take_along_axis(boxes, side[:, None, None], 2)[:, :, 0], 1)
            self.points = np.take_along_axis(boxes, order[:, :, None], 1)
            self.index = np.take_along_axis(self.index.reshape(order.shape), order, 1)
            self.counted = np.take_along_axis(self.counted.reshape(order.shape), order, 1)
        self.points = self.points.reshape(positions << depth, -1, width)
        self.index, self.counted = self.index.reshape(len(self.points), -1), self.counted.reshape(len(self.points), -1)
        self.low, self.high = [self.points.min(1)], [self.points.max(1)]
        self.sums, self.counts = [(self.points * self.counted[:, :, None]).sum(1)], [self.counted.sum(1)]
        for _ in range(depth):
            self.low.insert(0, self.low[0].reshape(-1, 2, width).min(1))
            self.high.insert(0, self.high[0].reshape(-1, 2, width).max(1))
            self.sums.insert(0, self.sums[0].reshape(-1, 2, width).sum(1))
            self.counts.insert(0, self.counts[0].reshape(-1, 2).sum(1))


def nearest(points: BoxTree, entries: BoxTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry to each point, with the sum and the number of the points of each entry.

    Of entries that are equally near, the first counts. ``entries`` has a leaf for each entry.
    """
    positions, width = len(points.low[0]), points.points.shape[2]
    codes = np.full(points.index.shape, -1)
    sums, counts = np.zeros((positions * entries.n, width), np.int64), np.zeros(positions * entries.n, np.int64)

    def add(position: np.ndarray, code: np.ndarray, own_sums: np.ndarray, own_counts: np.ndarray) -> None:
        np.add.at(sums, position * entries.n + code, own_sums)
        np.add.at(counts, position * entries.n + code, own_counts)

    box = other = np.arange(positions)
    for level in range(1 + max(points.depth, entries.depth)):
        at, below = min(level, points.depth), min(level, entries.depth)
        if level:
            if level <= points.depth:
                box, other = np.concatenate([2 * box, 2 * box + 1]), np.concatenate([other, other])
            if level <= entries.depth:
                box, other = np.concatenate([box, box]), np.concatenate([2 * other, 2 * other + 1])
        low, high = points.low[at][box], points.high[at][box]
        other_low, other_high = entries.low[below][other], entries.high[below][other]
        least = (np.maximum(0, np.maximum(low - other_high, other_low - high)) ** 2).sum(1)
        greatest = (np.maximum(high - other_low, other_high - low) ** 2).sum(1)
        bound = np.full(len(points.low[at]), LONG_MAX)
        np.minimum.at(bound, box, greatest)
        possible = least <= bound[box]
        box, other = box[possible], other[possible]
        if below == entries.depth:
            alone = np.bincount(box, minlength=len(bound))[box] == 1
            whole, code = box[alone], entries.index[other[alone], 0]
            add(whole >> at, code, points.sums[at][whole], points.counts[at][whole])
            codes.reshape(len(bound), -1)[whole] = code[:, None]
            box, other = box[~alone], other[~alone]
    if len(box):
        order = np.argsort(box, kind="stable")
        box, other = box[order], entries.index[other[order], 0]
        starts = np.flatnonzero(np.diff(box, prepend=-1))
        group = np.cumsum(np.diff(box, prepend=-1) > 0) - 1
        by_code = np.zeros((positions, entries.n, width), np.int64)
        by_code[np.arange(len(entries.index)) >> entries.depth, entries.index[:, 0]] = entries.points[:, 0]
        distance = ((points.points[box] - by_code[box >> points.depth, other][:, None]) ** 2).sum(2)
        same = distance == np.minimum.reduceat(distance, starts, 0)[group]
        code = np.minimum.reduceat(np.where(same, other[:, None], entries.n), starts, 0)
        leaf = box[starts]
        codes[leaf] = code
        counted = points.counted[leaf]
        position = np.broadcast_to((leaf >> points.depth)[:, None], code.shape)
        add(position[counted], code[counted], points.points[leaf][counted], 1)
    result = np.empty((positions, points.n), np.int64)
    result[np.arange(len(codes))[:, None] >> points.depth, points.index] = codes
    return result, sums.reshape(positions, entries.n, width), counts.reshape(positions, entries.n)


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers, cut into parts: part, vector, component.

    Numbers are held within a limit of about 500 million, so that squared distances fit in 64 bits.
    """
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), parts, -1)
    most = isqrt(2**61 // values.shape[2]) - 1
    return np.clip(np.floor(SCALE * values), -most, most).astype(np.int64).transpose(1, 0, 2)


def _entry_tree(codebooks: np.ndarray) -> BoxTree:
    return BoxTree(codebooks, (codebooks.shape[1] - 1).bit_length())


def _point_tree(points: np.ndarray) -> BoxTree:
    return BoxTree(points, (points.shape[1] // LEAF).bit_length())


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = LLOYD_ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for vectors of one length (``vec_id, embedding``).

    They start as the vectors with the smallest ids. An entry that is nearest to no part stays as it is.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow().column(0).combine_chunks()
    codebooks = whole_numbers(first, parts).copy()

    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            tree, totals = _entry_tree(codebooks), np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
            for batch in batches:
                if len(batch):
                    _, sums, counts = nearest(_point_tree(whole_numbers(batch["embedding"], len(codebooks))), tree)
                    totals += np.dstack([sums, counts])
            used = np.nonzero(totals)
            yield pa.record_batch([*map(pa.array, used), pa.array(totals[used])], ["part", "entry", "at", "total"])

        partial = vectors.select("embedding").mapInArrow(run, "part long, entry long, at long, total long")
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), object)
        for part, entry, at, total in partial.groupBy("part", "entry", "at").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            totals[part, entry, at] = int(total)
        moved = totals[:, :, :-1] // np.maximum(totals[:, :, -1:], 1)
        codebooks = np.where(totals[:, :, -1:] > 0, moved, codebooks).astype(np.int64)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The other columns of ``vectors``, with the ``code`` of each ``embedding`` and its squared ``error``."""
    others = [name for name in vectors.columns if name != "embedding"]
    fields = ", ".join(f"`{name}` {vectors.schema[name].dataType.simpleString()}" for name in others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _entry_tree(codebooks)
        for batch in batches:
            if len(batch):
                points = whole_numbers(batch["embedding"], len(codebooks))
                codes, _, _ = nearest(_point_tree(points), tree)
                chosen = np.take_along_axis(codebooks, codes[:, :, None], 1)
                errors = [min(sum(row), LONG_MAX) for row in ((points - chosen) ** 2).sum(2).T.tolist()]
                written = [bytes(row).hex() for row in codes.T.tolist()]
                yield pa.record_batch([*(batch[name] for name in others), pa.array(written), pa.array(errors)], [*others, "code", "error"])

    return vectors.select(*others, "embedding").mapInArrow(run, f"{fields}, code string, error long")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = LLOYD_ROUNDS) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every vector.

    A code has two hexadecimal digits for each part. ``label_error`` is the summed error of all vectors
    with the same label, null being one. Left out are null vectors, those with a component that is null
    or not finite, and those of another length than the one with the smallest id, as no distance to them
    is defined. Repeated rows count each time, and an empty table gives no rows.
    """
    checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").where(F.col("embedding").isNotNull() & finite)
    first = kept.select("vec_id", F.size("embedding").alias("size")).orderBy("vec_id", "size").first()
    if first is None:
        return kept.selectExpr("vec_id", "'' code", "0L error", "0L label_error", "'' codebooks_sha256")
    if first["size"] == 0 or first["size"] % parts:
        raise ValueError(f"vectors of {first['size']} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == first["size"])
    codebooks = learn_codebooks(kept, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = encode(kept, codebooks).checkpoint()
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LONG_MAX)).cast("long")
    errors = coded.groupBy("label").agg(total.alias("label_error")).withColumnRenamed("label", "of_label")
    joined = coded.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the stored embeddings to codes of 16 bytes."""
    return compress(read_table(spark, data_dir, "embeddings"))
