"""Near-duplicate documents by MinHash signatures and an exact check of their word shingles.

1. Every text becomes a set of hashed word shingles. Texts with equal sets form one
   class, so a group of copies takes part once.
2. Each class has a signature of ``SLOTS`` MinHash values of 16 bits, cut into
   ``CHUNKS`` chunks. Signatures that differ in fewer than two values per chunk agree
   in some chunk up to one value, so a class is entered under every chunk with each
   value left out in turn. Classes that meet no other class are done.
3. The others are paired under their rarest shingles. Sets of similarity ``s`` must
   share one of their ``n - ceil(s n) + 1`` rarest, so this loses nothing, while texts
   that only share a common passage do not meet. Members of such a group are compared
   with its first member, and afterwards only across the components found so far, so
   a large group of similar texts needs no comparison of all pairs.
4. Links are confirmed on the full sets, and components are labelled by passing the
   smallest id along the links.

Signatures that differ in fewer than ``2 * CHUNKS`` values always meet. At similarity 0.85 a pair is missed with a
chance of about 6 in a million, and less above it. Six values a chunk keep unrelated texts apart in a large table.

Defined results: a null or empty text has an empty set and stands alone, as does a
row without an id; texts shorter than a shingle are one shingle of all their words.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.llm.batches import map_texts, small
from heliofeat.llm.storage import bucketed, repeated_for_salts, salted, saved, temporary
from heliofeat.llm.words import mixed, runs, split_words
from heliofeat.tables import read_table

SLOTS, CHUNKS = 48, 8
RARITY_BUCKETS = 1 << 22
FACTORS = mixed(np.arange(SLOTS)) | np.uint64(1)


def shingle_sets(texts: list[str], n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's ``n``-word shingles, letters A-Z lower-cased."""
    words = split_words(texts, fold_ascii=True)
    parts = [words.hashes[a:b] for a, b in zip(words.offsets, words.offsets[1:])]
    return [np.unique(runs(part, min(n, len(part)))) if len(part) else part for part in parts]


def chunk_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys under which a signature meets all others with at most one error in some chunk."""
    with np.errstate(over="ignore"):
        values = ((shingles * FACTORS[:, None]).min(1) >> np.uint64(20)) & np.uint64(0xFFFF)
        width = SLOTS // CHUNKS
        weighted = (mixed(values) * FACTORS).reshape(CHUNKS, width)
        return mixed(weighted.sum(1, keepdims=True) - weighted + FACTORS.reshape(CHUNKS, width)).ravel().view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sets(docs: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    def make():
        def columns(texts):
            sets = shingle_sets(texts, n)
            return [pa.array([_digest(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())]

        return columns

    return map_texts(docs, text_col, [id_col], make, {"digest": "binary", "shingles": "binary"})


def _signed(docs: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    def make():
        def columns(texts):
            sets = shingle_sets(texts, n)
            keys = [chunk_keys(s) if len(s) else None for s in sets]
            return [pa.array([_digest(s) for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.list_(pa.int64()))]

        return columns

    return map_texts(docs, text_col, [id_col], make, {"digest": "binary", "n_shingles": "bigint", "keys": "array<bigint>"})


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """The shingles of each set of which similar sets must share one.

    Rarity comes from a table of ``RARITY_BUCKETS`` counts over all sets; any common
    order is exact, a good one keeps the groups small.
    """

    def count(batches):
        total = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in small(batches):
            packed = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            total += np.bincount((packed % np.uint64(RARITY_BUCKETS)).astype(np.int64), minlength=RARITY_BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counted = sets.select("shingles").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(RARITY_BUCKETS, np.uint32)
    rarity[counted["bucket"].to_numpy()] = np.minimum(counted["n"].to_numpy(), np.iinfo(np.uint32).max)
    shared = sets.sparkSession.sparkContext.broadcast(rarity)

    def pick(batches):
        for batch in small(batches):
            nodes, rare = [], []
            for node, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shingles = np.frombuffer(packed, np.uint64)
                order = np.lexsort([shingles, shared.value[(shingles % np.uint64(RARITY_BUCKETS)).astype(np.int64)]])
                picked = shingles[order[: len(shingles) - math.ceil(similarity * len(shingles) - 1e-9) + 1]]
                rare.append(picked.view(np.int64))
                nodes.append(np.full(len(picked), node, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(rare))], ["node", "shingle"])

    return sets.select("node", "shingles").mapInArrow(pick, "node bigint, shingle bigint")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the similarity."""

    def check(batches):
        for batch in small(batches):
            a, b = (batch.column(i).to_pylist() for i in (2, 3))
            good = []
            for x, y in zip(a, b):
                common = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                good.append(100 * common >= percent * ((len(x) + len(y)) // 8 - common))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    size = F.length("shingles")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    sizes = sets.select("node", size.alias("size"))
    sized = pairs.join(sizes.toDF("a", "sa"), "a").join(sizes.toDF("b", "sb"), "b")
    possible = sized.where(100 * F.least("sa", "sb") >= percent * F.greatest("sa", "sb")).select("a", "b")
    return possible.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(check, "a bigint, b bigint")


def _sizes(sets: DataFrame) -> DataFrame:
    """Size of each set and how many of its shingles no other set of the table has."""

    def spread(batches):
        for batch in small(batches):
            nodes, packed = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(nodes, [len(p) // 8 for p in packed])), pa.array(np.frombuffer(b"".join(packed), np.int64))], ["node", "shingle"])

    shared = sets.select("node", "shingles").mapInArrow(spread, "node bigint, shingle bigint").groupBy("shingle").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n"))
    own = shared.where("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    return sets.select("node", (F.length("shingles") / 8).alias("size")).join(own, "node", "left").fillna(0, ["own"])


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: ``node``, ``component``.

    Each round takes the smallest label among the neighbours and then follows the
    label's own label, so the number of rounds grows with the logarithm of the longest path.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = edges.join(labels.toDF("b", "component"), "b").groupBy("a").agg(F.min("component").alias("near")).toDF("node", "near")
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("next"), "component")
        onward = labels.toDF("next", "onward")
        moved = saved(lower.join(onward, "next", "left").select("node", F.least("next", "onward").alias("component"), (F.least("next", "onward") < F.col("component")).alias("moved")), "labels")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels


def _components_of(sets: DataFrame, percent: int) -> DataFrame:
    """Component of every set that is linked with another one."""
    rare = saved(_rare_shingles(sets, percent / 100), "rare")
    groups = rare.groupBy("shingle").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last").drop("last")
    members = saved(rare.join(groups, "shingle"), "groups")
    links = saved(_linked(members.where("a < node").select("a", F.col("node").alias("b")).distinct(), sets, percent), "links")
    found = components(links)

    # Where a group of a rare shingle still spans several components, compare across them.
    labelled = members.select("shingle", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spanning = labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    open_rows = labelled.join(spanning, "shingle")
    # A set with too many shingles that no other open set has cannot be linked with any of them.
    sizes = _sizes(sets.join(open_rows.select("node").distinct(), "node", "left_semi")).where(100 * (F.col("size") - F.col("own")) >= percent * F.col("size"))
    rarest = rare.join(sizes.select("node"), "node").groupBy("node").agg(F.collect_list("shingle").alias("rare"))
    open_rows = open_rows.join(sizes.join(rarest, "node"), "node").withColumn("n_rare", F.size("rare"))
    # A row carries only the rare shingles from its own one upwards.
    open_rows = saved(open_rows.withColumn("rare", F.filter("rare", lambda s: s >= F.col("shingle"))), "open")
    # Two bounds settle most pairs of a large group without their full sets. Shingles that no other set
    # has cannot be shared; and as similar sets differ in few places, they share many of their rarest
    # shingles, not just one. A pair is taken up where exactly the needed number of them is left.
    one, two = open_rows.alias("one"), open_rows.alias("two")
    most = F.least(F.col("one.size") - F.col("one.own"), F.col("two.size") - F.col("two.own"))
    may_link = (F.col("one.component") < F.col("two.component")) & (100 * most >= percent * (F.col("one.size") + F.col("two.size") - most))
    spare = F.least(F.col("one.n_rare") - F.col("one.size"), F.col("two.n_rare") - F.col("two.size"))
    needed = F.greatest(F.lit(1), F.ceil(spare + percent / (100 + percent) * (F.col("one.size") + F.col("two.size")) - 1e-6))
    same = (F.col("one.shingle") == F.col("two.shingle")) & may_link & (F.size(F.array_intersect("one.rare", "two.rare")) == needed)
    crossing = one.join(two, same).select(F.col("one.node").alias("a"), F.col("two.node").alias("b"))
    return components(links.union(_linked(crossing, sets, percent)))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 85) -> DataFrame:
    """The group of every row: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when their shingle sets have at least ``percent`` per cent
    of their union in common; a group is what links connect, named by its smallest id.
    """
    with temporary(_signed(docs, id_col, text_col, words).withColumnRenamed(id_col, "id"), "signatures") as signed:
        rows = saved(signed.drop("keys"), "members")
        distinct = signed.where("n_shingles > 0 and id is not null").groupBy("digest", "keys").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("n"))
        with temporary(distinct, "classes") as keyed:
            classes = saved(keyed.drop("keys"), "classes")
            entries = keyed.select("node", F.explode("keys").alias("key"))
            met = entries.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
            partnered = saved(entries.join(met, "key").select("node").distinct().join(classes.select("node", "digest"), "node"), "partnered")

    texts = docs.select(docs[id_col].alias("node"), docs[text_col].alias("text")).join(partnered.select("node"), "node", "left_semi")
    sets = _sets(texts, "node", "text", words).join(partnered, ["node", "digest"], "left_semi").dropDuplicates(["node"])
    with bucketed(sets.select("node", "shingles"), "node", "shingles") as sets:
        found = _components_of(sets, percent)

    grouped = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component"), "node", "n").where("n > 1 or component < node")
    joined = salted(rows, F.col("id")).join(repeated_for_salts(grouped), ["digest", "_salt"], "left")
    component = F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.coalesce("component", "id")).otherwise(F.col("id"))
    return joined.select("id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, 85 per cent in common."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
