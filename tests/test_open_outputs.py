"""Properties of jobs whose exact output is open: signatures, word vectors,
projection hashes and the seeded random split."""

from __future__ import annotations

from pyspark.sql import functions as F

from heliofeat.plans import impressions, notes, profiles


def test_minhash_signatures_have_five_values_and_follow_the_shingle_set(spark, sf001):
    sig = notes.note_minhash_signatures(spark, sf001)
    rows = sig.join(notes.word_shingles(spark.read.parquet(f"{sf001}/station_notes.parquet")), "note_id").collect()
    assert rows and all(len(r.signature) == 5 for r in rows)
    by_set: dict[tuple, set] = {}
    for r in rows:
        by_set.setdefault(tuple(sorted(r.shingles)), set()).add(tuple(r.signature))
    assert all(len(v) == 1 for v in by_set.values())


def test_word_vectors_are_three_wide_and_equal_for_equal_tokens(spark, sf001):
    vec = notes.note_word_vectors(spark, sf001)
    tokens = notes.note_regex_tokens(spark, sf001)
    rows = vec.join(tokens, "note_id").collect()
    assert rows and all(len(r.vector) == 3 for r in rows)
    seen: dict[tuple, tuple] = {}
    for r in rows:
        key = tuple(r.tokens)
        assert seen.setdefault(key, tuple(r.vector)) == tuple(r.vector)


def test_projection_hashes_equal_for_copied_profiles(spark, sf001):
    hashed = profiles.profile_euclidean_hashes(spark, sf001)
    rows = hashed.join(profiles.complete_profiles(spark, sf001), "profile_id").collect()
    assert rows and all(len(r.hashes) == 3 and all(h == int(h) for h in r.hashes) for r in rows)
    by_profile: dict[tuple, set] = {}
    for r in rows:
        by_profile.setdefault(tuple(r.hourly_wh), set()).add(tuple(r.hashes))
    assert all(len(v) == 1 for v in by_profile.values())


def test_random_split_repeats_on_the_same_layout(spark, sf001):
    a = {(r.impression_id, r.split) for r in impressions.impression_random_split(spark, sf001).collect()}
    b = {(r.impression_id, r.split) for r in impressions.impression_random_split(spark, sf001).collect()}
    assert a == b
    df = impressions.impression_random_split(spark, sf001)
    assert df.filter(~F.col("split").isin("train", "test")).count() == 0
