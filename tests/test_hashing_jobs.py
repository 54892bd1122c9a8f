"""Hashing jobs over the whole sf0.01 tables, recomputed in plain Python with
MurmurHash3 (x86, 32-bit, seed 42) as the bucket rule."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from heliofeat.plans import impressions, notes
from tests.helpers import bucket

WIDTH = 262144
_WS = re.compile(r"[ \t\n\x0b\f\r]")


def java_split_lower(text: str) -> list[str]:
    """Lower-case and split at single white-space characters, trailing empties dropped."""
    parts = _WS.split(text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_feature_hash_entries(spark, sf001):
    got = {(r.impression_id, r.bucket): r.value for r in impressions.impression_feature_hash(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/ad_impressions.parquet").dropDuplicates(["impression_id"]).collect()
    exp: dict[tuple[int, int], float] = defaultdict(float)
    for r in rows:
        if r.bid_price is not None:
            exp[(r.impression_id, bucket("bid_price", WIDTH))] += r.bid_price
        if r.is_returning is not None:
            exp[(r.impression_id, bucket(f"is_returning={'true' if r.is_returning else 'false'}", WIDTH))] += 1.0
        for name in ("campaign", "device"):
            value = getattr(r, name)
            if value is not None:
                exp[(r.impression_id, bucket(f"{name}={value}", WIDTH))] += 1.0
    exp = {k: v for k, v in exp.items() if v != 0.0}
    assert set(got) == set(exp)
    assert all(abs(got[k] - exp[k]) < 1e-9 for k in exp)


def test_hashed_counts_and_tf_idf(spark, sf001):
    texts = {r.note_id: r.text for r in spark.read.parquet(f"{sf001}/station_notes.parquet").collect()}
    counts = {nid: Counter(bucket(t, 20) for t in java_split_lower(text)) for nid, text in texts.items()}
    got_counts = {(r.note_id, r.bucket): r["count"] for r in notes.note_hashed_term_counts(spark, sf001).collect()}
    assert got_counts == {(n, b): float(c) for n, cs in counts.items() for b, c in cs.items()}
    n = len(texts)
    df = Counter(b for cs in counts.values() for b in cs)
    got = {(r.note_id, r.bucket): r.tf_idf for r in notes.note_tf_idf(spark, sf001).collect()}
    exp = {(nid, b): c * math.log((n + 1) / (df[b] + 1)) for nid, cs in counts.items() for b, c in cs.items()}
    assert set(got) == set(exp)
    assert all(abs(got[k] - exp[k]) < 1e-9 for k in exp)
