"""Exact deduplication of an incoming batch against an immutable snapshot.

Texts are equal when they are identical without white space. Every text gets a
digest. The snapshot's distinct digests are kept as static binary fuse filters,
one for each bucket of digests, at about nine bits a text. A filter never misses
a digest it holds, so the incoming digests it rejects are new; the positives, and
digests repeated within either side, go to an exact comparison of the texts'
bytes. Only those texts are looked at again.

Defined results: a null text counts as empty, all empty texts are one group, and
rows that repeat the kept id are all marked as kept.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.llm.storage import repeated_for_salts, salted, saved
from heliofeat.llm.words import BLANKS, mixed
from heliofeat.tables import read_table

KEYS_PER_FILTER = 50_000


def _places(keys: np.ndarray, seed: int, segment: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Three table places in neighbouring segments, and the fingerprint, of each key."""
    hashed = mixed(keys.astype(np.uint64) ^ mixed(np.array([seed]))[0])
    first = ((hashed >> np.uint64(32)) * np.uint64(length // segment - 2)) >> np.uint64(32)
    bits = mixed(hashed)
    places = [((first + np.uint64(i)) * np.uint64(segment) + ((bits >> np.uint64(18 * i)) % np.uint64(segment))).astype(np.int64) for i in range(3)]
    return np.stack(places), (bits >> np.uint64(56)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, bytes]:
    """Seed, segment length and table of a binary fuse filter over distinct 64-bit keys.

    Keys that are alone at some place are taken off round by round; filling the
    table in the opposite order makes the three places of every key XOR to its
    fingerprint. A seed for which some keys stay entangled is replaced.
    """
    n = max(2, len(keys))
    segment = min(1 << 18, 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    length = segment * max(3, math.ceil(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) / segment))
    seed = 0
    while True:
        places, prints = _places(keys, seed, segment, length)
        counts = np.bincount(places.ravel(), minlength=length)
        owners = np.zeros(length, np.int64)
        for row in places:
            np.bitwise_xor.at(owners, row, np.arange(len(keys)))
        rounds, left, touched = [], len(keys), np.arange(length)
        while len(touched):
            alone = touched[counts[touched] == 1]
            taken, first = np.unique(owners[alone], return_index=True)
            if not len(taken):
                break
            rounds.append((taken, alone[first]))
            left -= len(taken)
            for row in places[:, taken]:
                np.subtract.at(counts, row, 1)
                np.bitwise_xor.at(owners, row, taken)
            touched = np.unique(places[:, taken])
        if not left:
            break
        seed += 1
    table = np.zeros(length, np.uint8)
    for taken, own in reversed(rounds):
        at = places[:, taken]
        table[own] = prints[taken] ^ table[at[0]] ^ table[at[1]] ^ table[at[2]]
    return seed, segment, table.tobytes()


def may_hold(keys: np.ndarray, seed: int, segment: int, table: bytes) -> np.ndarray:
    """Whether each key may be in the filter; always true for keys it was built from."""
    cells = np.frombuffer(table, np.uint8)
    places, prints = _places(keys, seed, segment, len(cells))
    return (cells[places[0]] ^ cells[places[1]] ^ cells[places[2]]) == prints


def snapshot_filters(digests: DataFrame) -> DataFrame:
    """One filter row per bucket of a table of distinct digests."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        seed, segment, table = build_filter(part["key"].unique())
        return pd.DataFrame({"bucket": part["bucket"].iloc[:1], "seed": [seed], "segment": [segment], "cells": [table]})

    return digests.select("bucket", "key").groupBy("bucket").applyInPandas(build, "bucket bigint, seed bigint, segment bigint, cells binary")


def screen(digests: DataFrame, filters: DataFrame) -> DataFrame:
    """Rows of ``digests`` that a snapshot's filters do not rule out."""

    def positives(part: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if not len(part) or not len(filters):
            return part[["digest", "second"]].iloc[:0]
        found = filters.iloc[0]
        return part.loc[may_hold(part["key"].to_numpy(), found["seed"], found["segment"], found["cells"]), ["digest", "second"]]

    grouped = digests.groupBy("bucket").cogroup(filters.groupBy("bucket"))
    return grouped.applyInPandas(positives, "digest binary, second bigint")


def solid_text(text: Column) -> Column:
    """The text without white space, by which texts are compared."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS + "+", "")


def deduplicate(docs: DataFrame, in_snapshot: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts of every row.

    ``in_snapshot`` is true for rows of the snapshot, false for the incoming batch.
    Returns ``id``, ``keep_id`` (of the longest original text in the group, then the
    smallest id), ``group_size``, ``kept`` and ``digest``.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(in_snapshot, F.lit(False)).alias("old"), F.length(text).alias("size"), solid_text(text).alias("solid"))
    texts = texts.withColumns({"digest": F.unhex(F.sha2("solid", 256)), "second": F.xxhash64("solid")})
    rows = saved(texts.drop("solid"), "digests")

    buckets = 1 + rows.count() // KEYS_PER_FILTER
    sides = rows.groupBy("old", "digest", "second").agg(F.count(F.lit(1)).alias("n")).withColumn("key", F.xxhash64("digest"))
    sides = sides.withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("long"))
    positives = screen(sides.where(~F.col("old")), snapshot_filters(sides.where("old")))
    suspects = positives.union(sides.where("n > 1").select("digest", "second")).distinct()

    compared = salted(texts, F.col("id")).join(repeated_for_salts(suspects), ["digest", "second", "_salt"])
    groups = compared.groupBy("digest", "second", "solid").agg(F.max(F.struct("size", (-F.col("id")).alias("id"))).alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.where("group_size > 1").select("digest", "second", (-F.col("best.id")).alias("keep_id"), "group_size")

    joined = salted(rows, F.col("id")).join(repeated_for_salts(groups), ["digest", "second", "_salt"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select("id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), keep_id.eqNullSafe(F.col("id")).alias("kept"), "digest")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row that stays for every document, with one half of the ids as the snapshot and the other as the batch."""
    docs = read_table(spark, tables_dir, "documents")
    found = deduplicate(docs, F.pmod(F.xxhash64(docs["doc_id"]), F.lit(2)) == 0)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
