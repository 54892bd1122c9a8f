"""Operators that compare documents with each other or with a benchmark, against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from heliofeat.llm.decontamination import find_leaks
from heliofeat.llm.exact_dedup import deduplicate
from heliofeat.llm.near_dedup import group_near_duplicates
from heliofeat.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, shingles string, component string, digest int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a frequent one, near copies, a shared passage, and odd rows."""
    draw = random.Random(3)
    words = lambda n: [f"w{draw.randrange(4000)}" for _ in range(n)]
    base, passage = words(120), words(60)
    found = [" ".join(base)] * 30 + ["  ".join(base)] + [None, "", " \n", "one", "ONE", "one two"]
    for _ in range(30):
        near = list(base)
        near[draw.randrange(120)] = "changed"
        found.append(" ".join(near))
    found += [" ".join(words(40) + passage + words(draw.randrange(40))) for _ in range(12)]
    found.append(" ".join(words(30_000)))
    return [" ".join(words(draw.randrange(1, 90))) for _ in range(40)] + found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], SCHEMA)


def test_exact_copies(docs, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault("".join((text or "").split()), []).append(i)
    expected = {}
    for members in groups.values():
        keep = max(members, key=lambda i: (len(texts[i] or ""), -i))
        expected |= {i: (keep, len(members), i == keep) for i in members}
    got = deduplicate(docs, docs["doc_id"] % 2 == 0).collect()
    assert {r.id: (r.keep_id, r.group_size, r.kept) for r in got} == expected and len(got) == len(texts)


def test_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i:i + 3]) for i in range(max(1, len(own) - 2))} if own else set())
    parent = list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    got = group_near_duplicates(docs).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), top(i)) for i, s in enumerate(sets)}


def test_repeated_passages(docs, texts):
    split = [(text or "").split() for text in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    expected = {}
    for row, own in enumerate(split):
        covered = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[row] = (len(covered), " ".join(w for i, w in enumerate(own) if i not in covered))
    assert {r.doc_id: (r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()} == expected


def test_benchmark_leaks(spark, docs):
    draw = random.Random(9)
    items = [" ".join(f"q{draw.randrange(900)}" for _ in range(30)) for _ in range(8)] + ["Just three words", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    edited = items[1].split()
    edited[0] = "other"
    rows = [(1000, f"before {items[0].upper()}, after"), (1001, "x " * 9 + " ".join(edited)), (1002, items[2][:60]), (1003, "just three words")]
    found = find_leaks(docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.begin) for r in found} == {(1000, 0, 1), (1001, 1, 10), (1003, 8, 0)}  # the window without the edited word is the most similar one


def test_benchmark_with_a_common_phrase(spark):
    """All windows of all documents against all items, most of which begin alike."""
    draw = random.Random(12)
    own = lambda n: [f"v{draw.randrange(5000)}" for _ in range(n)]
    prompt = "please answer the following question in one sentence".split()
    items = [prompt + own(draw.randrange(8, 40)) for _ in range(60)]
    texts = [own(20) + prompt + own(30) for _ in range(60)]
    for item in items[:30]:
        edited = list(item)
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(edited))
            edited[at:at + draw.randrange(2)] = own(draw.randrange(2))
        texts.append(own(draw.randrange(30)) + edited + own(draw.randrange(30)))
    runs = lambda words: Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    expected = set()
    for row, text in enumerate(texts):
        for number, item in enumerate(items):
            wanted = runs(item)
            for begin in range(len(text) - 4):
                found = runs(text[begin:begin + len(item)])
                if (found & wanted).total() >= 0.8 * (found | wanted).total():
                    expected.add((row, number))
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], f"{name} long, text string")
    found = find_leaks(table(texts, "doc_id"), table(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 10


def _in_new_order(table):
    """The table's rows, in another order each time they are read."""
    def mix(batches):
        for batch in batches:
            order = list(range(batch.num_rows))
            random.SystemRandom().shuffle(order)
            yield batch.take(pa.array(order))

    return table.coalesce(1).mapInArrow(mix, table.schema)


def test_row_order_may_change_between_reads(spark):
    draw = random.Random(3)
    own = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    shared, item = own(50), own(30)
    rows = [(i, f"{own(i)} {shared} {own(5)}" if i % 4 == 0 else f"{own(i)} {item}" if i % 4 == 1 else own(60)) for i in range(80)]
    rows += [(100, twice := own(40)), (100, twice)]
    docs = _in_new_order(spark.createDataFrame(rows, "doc_id long, text string"))
    cut = remove_repeats(docs.where("doc_id % 4 != 1")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in cut) == [(i, 0 if i % 4 else 50) for i in range(80) if i % 4 != 1] + [(100, 40)] * 2
    found = find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.begin) for r in found) == [(i, i) for i in range(1, 80, 4)]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert deduplicate(none, none["doc_id"] > 0).count() == group_near_duplicates(none).count() == remove_repeats(none).count() == 0
