"""Find benchmark passages in documents, also where a few characters were changed.

A passage may differ from its item by a number of edits that grows with its length. An item
is cut into one piece more than that, so at least one piece occurs unchanged. All pieces are
searched for at once; around each hit, Myers' bit-parallel distance decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.session import checkpoint_dir
from txnscope.sources.tables import read_table

# One edit is allowed for so many characters of an item; pieces are that long at least.
CHARS_PER_EDIT = 16
# Items are searched for in blocks of so many characters, which bounds what each task holds.
BLOCK_CHARS = 4_000_000
# Shorter items occur in ordinary texts, too, so finding one tells nothing. They are left out.
MIN_CHARS = 12
SPACE = re.compile(r"\s")
Found = tuple[int, int, int, int]  # number of the item, start, end, edits


def folded(text: str) -> str:
    """Lower case, with any white space as a plain space; every character keeps its position."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return SPACE.sub(" ", lower)


def closest_end(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """``(edits, end)`` of the best occurrence of ``pattern`` in ``text`` with at most ``most`` edits.

    Myers' algorithm: one step for each character of the text, for all of the pattern at once.
    """
    last, full = 1 << len(pattern) - 1, (1 << len(pattern)) - 1
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    up, down, edits, best = full, 0, len(pattern), None
    for end, char in enumerate(text, 1):
        same = places.get(char, 0)
        zero = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(zero | up)), up & zero
        edits += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1, fall << 1  # a match may start anywhere
        up, down = (fall | ~(zero | rise)) & full, rise & zero & full
        if edits <= most and (best is None or edits < best[0]):
            best = edits, end
    return best


class PassageFinder:
    """Searches texts for a block of items."""

    def __init__(self, items: list[str], chars_per_edit: int = CHARS_PER_EDIT):
        self.items = [folded(item.strip()) for item in items]
        self.edits = [max(0, len(item) // chars_per_edit - 1) for item in self.items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (item, edits) in enumerate(zip(self.items, self.edits)):
            if len(item) < MIN_CHARS:
                continue
            cuts = [round(i * len(item) / (edits + 1)) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    pieces.setdefault(item[a:b], []).append((number, a))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[Found]:
        """Every passage within an item's edits. Overlapping finds of an item are one, the closest."""
        if not text or not len(self.pieces):
            return []
        text, found = folded(text), []
        found_until: dict[int, int] = {}  # by item
        failed_at: dict[int, int] = {}
        for end, (size, places) in self.pieces.iter(text):
            for number, offset in places:
                at = end + 1 - size
                if at < found_until.get(number, 0) or failed_at.get(number) == at - offset:
                    continue  # another piece led to this place before
                match = self._verify(number, text, at - offset)
                if match:
                    found.append(match)
                    found_until[number] = match[2]
                else:
                    failed_at[number] = at - offset
        best: dict[int, list[Found]] = {}
        for match in sorted(found, key=lambda m: (m[3], m[1])):
            own = best.setdefault(match[0], [])
            if all(match[1] >= other[2] or match[2] <= other[1] for other in own):
                own.append(match)
        return sorted(match for own in best.values() for match in own)

    def _verify(self, number: int, text: str, start: int) -> Found | None:
        item, edits = self.items[number], self.edits[number]
        if start >= 0 and text.startswith(item, start):
            end = start + len(item)
            part_of_word = text[start - 1 : start + 1].isalnum() and start > 0 or text[end - 1 : end + 1].isalnum() and end < len(text)
            # With edits, letters around it may belong to a changed word.
            return (number, start, end, 0) if edits or not part_of_word else None
        low = max(0, start - edits)
        near = text[low : start + len(item) + edits]
        match = closest_end(item, near, edits)
        if not match:
            return None
        # The same search from the end backwards finds the start.
        back = closest_end(item[::-1], near[: match[1]][::-1], match[0])
        return number, low + match[1] - back[1], low + match[1], match[0]


def _blocks(items: DataFrame, most: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``most`` characters; the driver holds one at a time."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= most:
            yield block
            block, size = [], 0
    yield block


def find_leaks(documents: DataFrame, items: DataFrame, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` for every passage of an item in a document.

    Positions are code points. Documents without text and items of fewer than ``MIN_CHARS`` characters match
    nothing; items too short for an edit match whole words only. An empty table gives no rows; repeated rows
    give repeated results. The items are the queries of this search: they are taken in
    blocks, and each block is searched for in one pass over the documents.
    """
    checkpoint_dir(documents.sparkSession)

    def search(block: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder([text for _, text in block], chars_per_edit)
            for batch in batches:
                rows = [
                    (doc_id, block[number][0], start, end, edits)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                    for number, start, end, edits in finder.find(text.as_py())
                ]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "end", "edits"])

        rows = documents.select(F.col("doc_id").cast("long"), "text")
        return rows.mapInArrow(run, "doc_id long, item_id long, start long, end long, edits long")

    found = None
    for block in _blocks(items):
        if found is not None:
            found = found.checkpoint().unionAll(search(block))
        else:
            found = search(block)
    return found


def without_leaks(documents: DataFrame, items: DataFrame, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """The rows of ``documents``, with all their columns, in which no passage of an item is found."""

    def kept(documents: DataFrame, block: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder([text for _, text in block], chars_per_edit)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(text.as_py()) for text in batch["text"]], pa.bool_()))

        return documents.mapInArrow(run, documents.schema)

    for block in _blocks(items):
        documents = kept(documents, block)
    return documents


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every benchmark passage in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
