"""Documents with known faults on their way through the corpus pipeline. All texts are made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline
from txnscope.llm import tokens

ITEM = "which of the seven lanterns did the miller hang above the frozen river before the first market day"
PHONE = "+1 (826) 555-4081"


def made_up_corpus():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 9))) for _ in range(800)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    insult = lambda: f"{prose(20)} you worthless idiot, nobody wants you pathetic fool {prose(10)}"
    texts = {i: prose(rng.randint(30, 90)) for i in range(150)}
    texts |= {i: insult() for i in range(200, 240)}
    labels = [(i, 1, int(i >= 200)) for i in texts]
    long = prose(1500)
    planted = {
        "toxic": {300: insult(), 301: insult()},  # without a label
        "copies": {310: texts[5], 311: long, 312: long + " end", 313: long},
        "leaks": {320: f"{prose(30)} {ITEM} {prose(30)}", 321: f"{prose(10)} {ITEM.replace('miller', 'muller')} {prose(40)}"},
        "personal": {330: f"{prose(20)} phone {PHONE} {prose(20)}"},
        "clean": {340: prose(3000), 341: f"{prose(30)} about 850 000 000 people", 342: "Größe 日本 語", 343: None},
    }
    for group in planted.values():
        texts |= group
    return texts, labels, planted


def test_planted_documents_through_all_stages(spark, tmp_path):
    texts, labels, planted = made_up_corpus()
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, ITEM), (2, None), (3, "a")], "item_id long, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r.doc_id].append((r.start, r.ids))
    encoding = tokens.Tokenizer(tokens.read_ranks()).encoding
    kept = {i: encoding.decode([x for _, ids in sorted(own) for x in ids][:-1]) for i, own in pieces.items()}

    gone = {*range(200, 240), *planted["toxic"], 310, 312, 313, *planted["leaks"]}
    assert set(texts) - set(kept) == gone
    assert PHONE not in kept[330] and len(kept[330]) == len(texts[330])
    assert {i: kept[i] for i in kept if i != 330} == {i: text or "" for i, text in texts.items() if i not in gone and i != 330}


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    schemas = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
