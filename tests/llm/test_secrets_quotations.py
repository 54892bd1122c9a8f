"""Secret spans and quotation links on small built tables."""

from __future__ import annotations

import random
import string
import uuid
from collections import Counter

from pyspark.sql import Row

from heliofeat.llm.quotations import order_replies
from heliofeat.llm.secrets import find_secrets


def test_known_formats_and_random_strings(spark):
    # All credentials here are generated for the test.
    draw = random.Random(5)
    made = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(60)]
    words = ["internationalisationandlocalisation" + "abcdefgh"[i % 8] * 3 for i in range(200)]
    texts = ["Token: abc", "ü api_key = 'Zk4-99_xy'", "", None, "AKIA" + "Q7" * 8 + " " + "0f" * 12] + made + words
    rows = spark.createDataFrame([Row(doc_id=i, text=t, spans="own") for i, t in enumerate(texts)])
    found = {r.doc_id: [(s.kind, s.begin, s.end) for s in r.spans] for r in find_secrets(rows, ["doc_id"]).collect()}
    assert found[0] == found[2] == found[3] == []
    assert found[1] == [("assign", 2, 22)]
    assert found[4] == [("access", 0, 20), ("hex", 21, 45)]
    assert sum(found[5 + i] == [("random", 0, 40)] for i in range(60)) >= 55
    assert not any(found[65 + i] for i in range(200))


def test_random_strings_of_every_alphabet(spark):
    # All credentials here are generated for the test.
    draw = random.Random(11)
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    alphabets = {"a-z0-9": lower + digits, "A-Z0-9": upper + digits, "a-z": lower, "A-Z": upper}
    made = [(kind, "".join(draw.choices(letters, k=size))) for kind, letters in alphabets.items() for size in (24, 32, 40) for _ in range(40)]
    made += [("uuid", str(uuid.UUID(int=draw.getrandbits(128), version=4))) for _ in range(40)]
    made += [("UUID", str(uuid.UUID(int=draw.getrandbits(128), version=4)).upper()) for _ in range(40)]
    words = ["station", "reading", "temperature", "inverter", "maintenance", "schedule", "irradiance", "output", "panel", "cleaning", "voltage", "report"]
    join = ["", "-", "_", "/"]
    plain = [("plain", join[i % 4].join(draw.sample(words, 5))) for i in range(600)]
    plain += [("plain", "".join(draw.sample(words, 5)).upper()) for _ in range(100)]
    plain += [("plain", "".join(draw.sample(words, 4)) + str(2000 + i % 30)) for i in range(100)]
    rows = spark.createDataFrame([Row(doc_id=i, kind=kind, text=text) for i, (kind, text) in enumerate(made + plain)])
    hits = Counter(r.kind for r in find_secrets(rows, ["kind"]).collect() if [s.kind for s in r.spans] == ["random"])
    number = Counter(kind for kind, _ in made)
    assert all(hits[kind] >= 0.85 * number[kind] for kind in number), hits
    assert hits["plain"] <= 0.02 * len(plain), hits


def test_quotations_link_to_the_first_author(spark):
    # Chat turns made up for the test.
    turns = [
        (1, 0, "user", "How long is the cable?\nThanks"),
        (1, 1, "assistant", "Twelve metres."),
        (1, 2, "user", "> how long  is the cable?\nI also need a plug."),
        (1, 3, "assistant", "> I also need a plug.\n> > How long is the cable?\nWe have those."),
        (1, 4, "user", "> never written\nok"),
        (2, 0, "user", None),
        (None, None, None, "> x"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turn): r for r in order_replies(rows).collect()}
    assert len(got) == len(turns)
    assert [(got[1, t].thread, got[1, t].reply_to) for t in range(5)] == [(0, None), (1, None), (0, 0), (0, 2), (4, None)]
    assert got[1, 3].text == "We have those." and got[1, 3].n_linked == 2
    assert got[2, 0].text == ""


def test_quoted_passages_and_sentences(spark):
    # Chat turns made up for the test.
    turns = [
        (1, 0, "user", "The pump stops at noon. It restarts at two, when the panel cools. Why?\n\nmilk\nbread"),
        (1, 1, "assistant", "> The pump stops at noon. It restarts\n> at two, when the panel cools. Why?\nHeat."),
        (1, 2, "assistant", "> It restarts at two, when\n> the panel cools.\nAs designed."),
        (1, 3, "user", "> From the manual: keep dry.\n>>> print(1)\n1"),
        (1, 4, "user", "> Why? Nobody said this.\n\n> bread\nok"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.turn: (r.reply_to, r.text, r.n_quoted, r.n_linked) for r in order_replies(rows).collect()}
    assert got[1] == (0, "Heat.", 2, 2)
    assert got[2] == (0, "As designed.", 2, 2)
    assert got[3] == (None, turns[3][3], 2, 0)
    assert got[4] == (0, "> Why? Nobody said this.\n\nok", 2, 1)


def test_short_lines_are_no_quotations(spark):
    """Invented turns: quoted menu items that happen to equal earlier answers stay; a whole short message still links."""
    turns = ["yes", "no", "Run this:\n> yes\n> no\ndone", "> no\nWhy?", "The red cable is loose again.", "> The red cable is loose again.\n> yes\nFixed."]
    rows = [(1, i, "user", text) for i, text in enumerate(turns)]
    found = {r.turn: (r.reply_to, r.text) for r in order_replies(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found[2] == (None, turns[2]) and found[3] == (1, "Why?") and found[5] == (4, "> yes\nFixed.")
