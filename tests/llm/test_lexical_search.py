"""Ranked search on made-up words, against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re

import pytest

from heliofeat.llm import lexical_search
from heliofeat.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text or "")]


def brute_force(docs, items, top):
    split = {i: own for i, text in docs if (own := terms(text))}
    n_docs, length = len(split), sum(map(len, split.values()))
    found = []
    for item, text in items:
        weights = {}
        for term in set(terms(text)):
            held = sum(term in own for own in split.values())
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        scores = []
        for i, own in split.items():
            m = 50 + 50 * len(own) * n_docs // length
            score = sum(w * (10**9 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t, w in weights.items())
            scores += [(-score, i)] if score > 0 else []
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top])]
    return sorted(found)


@pytest.mark.parametrize("block_chars", [300, 2_000_000])
def test_equals_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(lexical_search, "BUCKET_CELLS", 200)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Éa", "ß", "x_y", "A1-b2"]
    text = lambda n: draw.choice([" ", ", ", "\n"]).join(words[int(draw.random() ** 3 * len(words))] for _ in range(n))
    docs = [(i, text(draw.randrange(1, 60))) for i in range(700)]
    docs += [(700 + i, docs[3][1]) for i in range(40)] + [(800, None), (801, ""), (802, "?!"), (803, text(20_000))]
    items = [(i, text(draw.randrange(1, 30))) for i in range(25)] + [(30, None), (31, "absent"), (32, docs[3][1].upper())]
    table = spark.createDataFrame([(*d, "a", 1) for d in docs], "doc_id long, text string, terms string, length int").repartition(5)
    got = search(table, spark.createDataFrame(items, "item_id long, text string"), top=20).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, items, 20)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "red cat"), (1, "red dog"), (2, "blue dog")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "red"), (5, "cat"), (5, "dog")], "item_id long, text string")
    found = search(docs, items).collect()
    assert {(r.item_id, r.rank, r.id) for r in found} == {(None, 1, 1), (5, 1, 1), (5, 2, 2)}
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
