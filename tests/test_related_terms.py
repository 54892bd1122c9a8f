"""Terms used alike, against comparing all terms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from heliofeat.operators import text
from heliofeat.plans import notes


def test_nearest_terms_equal_comparing_all(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(12, 4))
    vectors[5] = 2 * vectors[4]
    bucket = {f"t{i:02}": int(draw.integers(0, 12)) if i > 20 else 7 for i in range(60)}  # one bucket holds many terms
    terms = spark.createDataFrame([(term, str(b)) for term, b in bucket.items()], "term string, bucket string")
    table = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(vectors)], "bucket string, vector array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = set()
    for term, b in bucket.items():
        others = sorted((-round(float(unit[b] @ unit[c]), 9), other) for other, c in bucket.items() if other != term)
        expected |= {(term, rank + 1, other, -near) for rank, (near, other) in enumerate(others[:4])}
    got = {(r.term, r["rank"], r.related_term, round(r.similarity, 9)) for r in text.nearest_terms(terms, table, 4).collect()}
    assert got == expected
    assert text.nearest_terms(terms.limit(0), table, 4).count() == 0


def test_related_terms_keep_to_their_language(spark, sf001):
    langs = spark.read.parquet(f"{sf001}/station_notes.parquet").select("lang", F.explode(notes.words(F.col("text"))).alias("word"))
    of_word = {r.word: set(r.langs) for r in langs.groupBy("word").agg(F.collect_set("lang").alias("langs")).collect()}
    found = notes.note_related_terms(spark, sf001).where("rank = 1").collect()
    single = [r for r in found if len(of_word[r.term]) == 1]
    assert sum(of_word[r.term] <= of_word[r.related_term] for r in single) >= 0.8 * len(single) > 0
    assert not any(ch.isdigit() for r in found for ch in r.term)


def test_related_terms_of_few_notes(spark):
    """Made-up notes: one word in enough of them, and none at all."""
    table = spark.createDataFrame([(i, "dome") for i in range(6)] + [(7, None), (8, "12")], "note_id long, text string")
    assert notes.related_terms(table).count() == 0 == notes.related_terms(table.limit(0)).count()
