"""Toxicity scores from a learned lexicon, misspellings and the context of each term.

The lexicon is learned from labelled documents: words, and beginnings of words, that occur in
toxic documents far more often than in others. It forms a trie. Each word of a text runs
through that trie as a Levenshtein automaton, so misspelled terms are found, too. A term counts
as abuse or, between quotation marks or near words of speech, as a quotation. A small logistic
model turns both counts into the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.session import checkpoint_dir
from txnscope.sources.tables import read_table

# Most labelled documents that the lexicon and the model are fitted on, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 6000
# A term occurs in this share of the sample's toxic documents at least, and in this many.
MIN_SHARE, MIN_DOCUMENTS = 0.02, 3
# Least natural logarithm of how much likelier a term is in toxic documents.
MIN_LOG_RATIO = 3.0
STEM_LETTERS = (4, 12)
NOT_LETTERS = r"[^\p{L}]+"
END = "$"  # ends whole words; terms without it are beginnings of words
# Characters on either side of a term that decide whether it is quoted, and words of speech.
CONTEXT = 60
QUOTES = (("“", "”"), ("„", "“"), ("«", "»"), ("‘", "’"))  # and straight ones, which open and close alike
APOSTROPHE = re.compile(r"(?<=\w)['’](?=\w)")
SPEECH = re.compile(r"\b(?:said|says|called|quote[ds]?|the word|term|sagte|nannte|dit|appel\w+|dijo|llam\w+)\b", re.I)


def allowed_edits(term: str) -> int:
    """Edits within which a word counts as a misspelling of a term."""
    letters = len(term.removesuffix(END))
    return 0 if letters < 5 or letters < 7 and not term.endswith(END) else 1 if letters < 9 else 2


class Lexicon:
    """A trie of terms that finds the nearest term to a word within the term's allowed edits."""

    def __init__(self, terms: Iterable[str], ordinary: Iterable[str] = ()):
        self.terms, self.ordinary = sorted(terms), frozenset(ordinary)
        self.root: dict = {}
        for term in self.terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        # With e edits, one of e + 1 pieces of a term stays intact and moves by e letters at most.
        tests = set()
        for term in self.terms:
            edits = allowed_edits(term)
            cuts = [round(i * len(term) / (edits + 1)) for i in range(edits + 2)]
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                piece = re.escape(term[a:b].removesuffix(END)) + (END if term[a:b].endswith(END) else "")
                tests.add(f"^.{{{max(0, a - edits)},{a + edits}}}{piece}")
        self.possible = "|".join(sorted(tests)) or r"^\b$"

    def nearest(self, word: str) -> float:
        """How surely a word is a term: 1 for an exact match, less for each edit, 0 for none."""
        word += END
        full, last = (1 << len(word) + 1) - 1, 1 << len(word)
        at: dict[str, int] = {}
        for i, letter in enumerate(word):
            at[letter] = at.get(letter, 0) | 1 << i
        best, stack = 9, [(self.root, (1, 3, 7))]
        while stack:  # reached[e]: the lengths of the word's beginnings that e edits turn into the path in the trie
            node, reached = stack.pop()
            for letter, child in node.items():
                if letter == "":
                    edits = next((e for e in range(allowed_edits(child) + 1) if reached[e] & (last if child[-1] == END else full)), 9)
                    best = min(best, edits)
                    continue
                same = at.get(letter, 0)
                new, before = [], 0
                for e, now in enumerate(reached):
                    step = (now & same) << 1
                    if e:
                        step |= reached[e - 1] << 1 | reached[e - 1] | before << 1
                    before = step & full
                    new.append(before)
                if before:
                    stack.append((child, tuple(new)))
        if best == 9 or best and word[:-1] in self.ordinary:
            return 0.0
        return 1.0 - 0.25 * best


@dataclass
class Model:
    lexicon: Lexicon
    weights: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0])

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text: 1, and the logarithms of how much abuse and how many quoted terms it has."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        words = pc.split_pattern_regex(pc.utf8_lower(texts), NOT_LETTERS)
        coded = words.flatten().dictionary_encode()
        maybe = pc.match_substring_regex(coded.dictionary, self.lexicon.possible).to_numpy(zero_copy_only=False)
        sure = np.zeros(len(coded.dictionary))
        for i in np.flatnonzero(maybe):
            sure[i] = self.lexicon.nearest(coded.dictionary[int(i)].as_py())
        hits = np.flatnonzero(sure[coded.indices.to_numpy(zero_copy_only=False)] > 0)
        rows = np.searchsorted(np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False)), hits, side="right")
        result = np.zeros((len(texts), 3))
        result[:, 0] = 1
        for row in np.unique(rows):
            found = {coded.dictionary[coded.indices[int(i)].as_py()].as_py(): sure[coded.indices[int(i)].as_py()] for i in hits[rows == row]}
            result[row, 1:] = in_context(texts[int(row)].as_py(), found)
        result[:, 1:] = np.log1p(result[:, 1:])
        return result

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def in_context(text: str, found: dict[str, float]) -> tuple[float, float]:
    """How much of the terms ``found`` in a text is abuse, and how much is quoted."""
    abuse = quoted = 0.0
    for match in re.finditer(r"[^\W\d_]+", text):
        sure = found.get(match[0].lower())
        if sure:
            before, after = text[max(0, match.start() - CONTEXT) : match.start()], text[match.end() : match.end() + CONTEXT]
            if between_quotes(before, after) or SPEECH.search(before):
                quoted += sure
            else:
                abuse += sure
    return abuse, quoted


def between_quotes(before: str, after: str) -> bool:
    """Whether a quotation that opens in the text before a term closes in the text after it."""
    before, after = APOSTROPHE.sub("", before), APOSTROPHE.sub("", after)
    if before.count('"') % 2 and '"' in after:
        return True
    return any(before.rfind(opening) > before.rfind(closing) and closing in after for opening, closing in QUOTES)


def choose_terms(counts: dict[str, tuple[int, int]]) -> list[str]:
    """Of beginnings of words with their numbers of toxic and other documents: the most telling ones.

    A longer beginning, or the whole word, is preferred as long as it occurs in nearly as many
    documents. Those that begin with a chosen term are left out.
    """
    longer: dict[str, int] = {}
    for stem, (toxic, _) in counts.items():
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), toxic)
    chosen: set[str] = set()
    for stem in sorted(counts, key=len):
        if longer.get(stem, 0) < 0.9 * counts[stem][0] and not any(stem[:n] in chosen for n in range(1, len(stem))):
            chosen.add(stem)
    return sorted(chosen)


def fit(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn the lexicon and the model from at most ``most`` labelled documents.

    ``labels`` has ``doc_id, toxic`` for the rows that may be learned from. Of repeated
    labels the highest counts; nulls are left out. Without both kinds of documents, nothing is
    learned and every score is 0.
    """
    checkpoint_dir(documents.sparkSession)
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(labels), "doc_id").repartition("doc_id").select("text", "toxic").checkpoint()
    per_label = {bool(r["toxic"]): r["n"] for r in sample.groupBy("toxic").agg(F.countDistinct("text").alias("n")).collect()}
    toxic, other = per_label.get(True, 0), per_label.get(False, 0)
    if not toxic or not other:
        return Model(Lexicon([]), [-30.0, 0.0, 0.0])
    words = F.array_distinct(F.split(F.lower("text"), NOT_LETTERS))
    low, high = STEM_LETTERS
    stems = lambda w: F.transform(F.sequence(F.lit(low), F.greatest(F.lit(low), F.least(F.length(w) + 1, F.lit(high)))), lambda n: F.left(F.concat(w, F.lit(END)), n))
    per_stem = (
        sample.distinct()
        .select("toxic", F.explode(F.array_distinct(F.flatten(F.transform(words, stems)))).alias("stem"))
        .groupBy("stem")
        .agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other"))
    )
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    frequent = F.col("toxic") >= max(MIN_DOCUMENTS, math.ceil(MIN_SHARE * toxic))
    telling = per_stem.where(frequent & (ratio >= MIN_LOG_RATIO) & (F.length("stem") >= low)).collect()
    terms = choose_terms({r["stem"]: (r["toxic"], r["other"]) for r in telling})
    model = Model(Lexicon(terms, _ordinary_words(sample, Lexicon(terms))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, abuse, quoted = model.features(batch["text"]).T
            yield pa.record_batch({"toxic": batch["toxic"].cast(pa.int32()), "abuse": abuse, "quoted": quoted})

    rows = np.array(sample.mapInArrow(measure, "toxic int, abuse double, quoted double").collect(), float).reshape(-1, 3)
    model.weights = logistic(np.column_stack([np.ones(len(rows)), rows[:, 1:]]), rows[:, 0] > 0)
    return model


def _ordinary_words(sample: DataFrame, lexicon: Lexicon) -> list[str]:
    """Words of documents that aren't toxic which look like misspelled terms."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = batch.filter(pc.match_substring_regex(batch["word"], lexicon.possible))
            yield likely.filter(pa.array([0 < lexicon.nearest(word.as_py()) < 1 for word in likely["word"]], pa.bool_()))

    words = sample.where("toxic = 0").select(F.explode(F.array_distinct(F.split(F.lower("text"), NOT_LETTERS))).alias("word"))
    return [r["word"] for r in words.distinct().mapInArrow(similar, "word string").collect()]


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 0.1) -> list[float]:
    """Weights of a logistic model, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), slope)
    return weights.tolist()


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every document; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": model.scores(batch["text"])})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores below one half."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch["text"]) < 0.5))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for testing: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, by a model that is learned from the labels outside the held-out fifth."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score(documents, fit(documents, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
