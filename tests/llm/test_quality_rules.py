"""Quality rules on made-up texts, against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from heliofeat.llm.quality_rules import apply_rules, divergence, fit_references

COMMON = {"en": "the of and to in is that it was for".split(), "de": "der die und in den von zu das mit sich".split()}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    word = lambda lang: draw.choice(COMMON[lang]) if draw.random() < 0.5 else "".join(draw.choice("aeinrst") for _ in range(draw.randrange(3, 9)))
    prose = lambda lang, n: " ".join(word(lang) + draw.choice(["", "", "", ",", ".\n"]) for _ in range(n))
    found = [(lang, prose(lang, draw.randrange(5, 300))) for lang in ("en", "de") for _ in range(150)]
    odd = [None, "", " \n\t", "one two", "a b c d e " * 9, "Row one\nRow one\n \nRow\x0btwo\r\nRow one", "x " * 12, prose("en", 20_000)]
    symbols = " ".join("".join(draw.choice("#$%&*|") for _ in range(4)) for _ in range(200))
    return found + [(None, text) for text in odd] + [("en", symbols), (None, prose("en", 150)), ("xx", "short")]


def counts(text):
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    at = {}
    for i in range(len(words) - 4):
        at.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + j for places in at.values() if len(places) > 1 for i in places for j in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_verdicts(spark, texts):
    docs = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(texts)], "doc_id long, lang string, text string, row int")
    rows = sorted(apply_rules(docs, fit_references(docs), ["doc_id"]).collect())
    expected = [counts(text) for _, text in texts]
    assert [tuple(r)[1:6] for r in rows] == expected
    assert [r.base_failed for r in rows] == [c[0] < 10 or 100 * c[4] > 20 * c[0] for c in expected]
    symbols = len(texts) - 3
    assert [r.doc_id for r in rows if not r.kept and not r.base_failed] == [symbols]


def test_without_labels_or_rows(spark, texts):
    docs = spark.createDataFrame([(i, None, text) for i, (_, text) in enumerate(texts)], "doc_id long, lang string, text string")
    assert fit_references(docs) == fit_references(docs.limit(0)) == []
    assert apply_rules(docs, [], ["doc_id"]).where("kept = base_failed").count() == apply_rules(docs.limit(0), [], ["doc_id"]).count() == 0


def test_divergence():
    shares = np.array([[1.0, 0, 0], [0, 0.5, 0.5], [0.5, 0.25, 0.25]])
    assert divergence(shares, shares[0])[:2].tolist() == [0, 1]
    m = (shares[2] + shares[0]) / 2
    by_hand = sum(p * np.log2(p / q) for row in (shares[2], shares[0]) for p, q in zip(row, m) if p) / 2
    assert divergence(shares, shares[0])[2] == pytest.approx(by_hand**0.5)
