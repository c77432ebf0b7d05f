"""Phrases, vector codes and the language model against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from txnscope.llm import language_model, phrases, vector_codes
from txnscope.llm.words import joined, parted

# Odd texts made up for these tests.
ODD = [None, "", " \n", "one", "A b. a B! a b", "Größe 日本 語 \0 x y", "the same words here again " * 400, ". . ,"]


def texts_with_passages(rng, n):
    passage = " ".join(f"p{i}" for i in range(9))
    for _ in range(n):
        words = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 40))]
        words.insert(rng.randint(0, len(words)), rng.choice(["x y", "New York city", passage, "q. r\ts", "end,"]))
        yield " ".join(words)


def brute_phrases(rows, least, longest, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    inside = {(key[0], *key[i:j]) for key, a in frequent.items() for i in range(1, len(key)) for j in range(i + 2, len(key) + 1)
              if j - i < len(key) - 1 and counts[(key[0], *key[i:j])] == a}
    result = []
    for key, a in frequent.items():
        if key not in inside:
            lang, n = key[0], totals[key[0]]
            cuts = [(1000 * a * n // (counts[key[: k + 1]] * counts[(lang, *key[k + 1 :])]), k) for k in range(1, len(key) - 1)]
            score, k = min(cuts)
            result.append((lang, -score, -a, " ".join(key[1:]).encode(), counts[key[: k + 1]], counts[(lang, *key[k + 1 :])], n))
    ranks = Counter()
    for lang, score, a, phrase, left, right, n in sorted(result):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, left, right, n, -score


def test_phrases_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["en", "de", None]), text) for text in [*ODD, *texts_with_passages(rng, 150)]]
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, word string")
    want = sorted(brute_phrases(rows, 6, 5, 60))
    assert len(want) > 100
    for most_known in (10**6, 30, 0):  # frequent words and pairs are known; words only; neither
        got = sorted(map(tuple, phrases.mine_phrases(documents, 6, 5, 60, most_known).collect()))
        assert got == want
    assert phrases.mine_phrases(documents.limit(0)).collect() == []


def test_each_frequent_run_is_spelled_once(spark, monkeypatch):
    """However many slices of the texts hold a run, its words are put together once."""
    monkeypatch.setattr(phrases, "SLICE_BYTES", 1)
    monkeypatch.setattr(phrases, "count_edges", None)  # spells runs in every slice
    documents = spark.createDataFrame([("en", "one two three four")] * 40, "lang string, text string").repartition(8)
    got = phrases.mine_phrases(documents, 40, 3).select("phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(map(tuple, got)) == [("one two three", 40, 40, 40, 160, 4000), ("two three four", 40, 40, 40, 160, 4000)]


def test_joined_numbers_are_told_again():
    a, b = np.array([0, 1, 2**32 - 1, 7], np.uint64), np.array([0, 2**32 - 1, 2**32 - 1, 5], np.uint64)
    assert [x.tolist() for x in parted(joined(a, b))] == [a.tolist(), b.tolist()]


def brute_codes(rows, parts, entries, rounds):
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][2]) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for _, _, v in sorted(kept, key=lambda r: r[0])[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda v: [min(range(len(book)), key=lambda e: (far(own, book[e]), e)) for own, book in zip(cut(v), books)]
    for _ in range(rounds):
        codes = [(assign(v), cut(v)) for _, _, v in kept]
        for p, book in enumerate(books):
            for e in range(len(book)):
                own = [part[p] for code, part in codes if code[p] == e]
                book[e] = [sum(xs) // len(own) for xs in zip(*own)] if own else book[e]
    codes = {i: (assign(v), label, sum(far(own, book[c]) for own, book, c in zip(cut(v), books, assign(v)))) for i, label, v in kept}
    by_label = Counter()
    for _, label, error in codes.values():
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {(i, bytes(code).hex(), error, by_label[label], digest) for i, (code, label, error) in codes.items()}


def test_vector_codes_match_brute_force(spark):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)], rng.choice([1, 2, None])) for i in range(700)]
    rows += [(1000 + i, rows[i % 20][1], 3) for i in range(100)]  # copies
    rows += [(-5, None, 1), (-4, [0.5] * 15 + [None], 1), (-3, [math.nan] * 16, 1), (-2, [math.inf] * 16, None), (5000, [1e4] * 16, None)]
    schema = "vec_id long, embedding array<double>, label int, code string, error int"
    frame = lambda rows: spark.createDataFrame([(*row, "x", 1) for row in rows], schema)
    for few, parts, entries in ((rows, 4, 64), (rows, 16, 20), (rows[:30], 8, 64), (rows[:1], 4, 64)):
        got = {tuple(r) for r in vector_codes.compress(frame(few).repartition(3), parts, entries, 2).collect()}
        assert got == brute_codes(few, parts, entries, 2)
    assert vector_codes.compress(frame(rows[-5:-1])).collect() == []
    with pytest.raises(ValueError):
        vector_codes.compress(frame(rows[:3]), 5)


def brute_scores(rows):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for i, text, _ in rows}
    counts = Counter(token for i, _, held_out in rows if not held_out for token in tokens[i])
    total = counts.total()
    base = lambda c: math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
    return {i: (held_out, len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]), total, sum(base(counts[t]) for t in tokens[i])) for i, _, held_out in rows}


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_beats_counts_of_single_words(spark, monkeypatch, order):
    rng = random.Random(7)
    follow = {word: rng.sample("abcdefghijklmnopqrst", 3) for word in "abcdefghijklmnopqrst"}

    def text():
        words = [rng.choice("abcdef")]
        while rng.random() < 0.97:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    rows = [(i, t, i % 5 == 1) for i, t in enumerate([*ODD, *(text() for _ in range(1500))])]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, held_out boolean, words int, codes string")
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(language_model, "RANGE_NGRAMS", 3000)
    got = {r.doc_id: r for r in language_model.score_texts(frame.repartition(4), order).collect()}
    want = brute_scores(rows)
    assert got.keys() == want.keys()
    for i, (*exact, base) in want.items():
        assert [got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens] == exact
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9, abs_tol=1e-9)
    held_out = [r for r in got.values() if r.held_out and r.n_known == r.n_tokens]
    per_token = -sum(r.score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert 0.45 < per_token < 0.55  # log10(3 choices) and whether the text goes on: 0.52
    assert per_token < 0.6 * -sum(r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert language_model.score_texts(frame.limit(0), order).collect() == []
    nothing_learned = language_model.score_texts(frame.limit(5).withColumn("held_out", F.lit(True)), order).collect()
    assert len(nothing_learned) == 5 and all(r.score == r.base_score == 0 for r in nothing_learned)

