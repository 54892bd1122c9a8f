"""The documents that match each benchmark item best by their words.

A document's score for an item adds up, over the item's terms, the term's weight (rarer is
higher) times its impact in the document, which grows with the term's occurrences and
falls with the document's length. That is the product of two vectors, and most documents are
settled by bounds on it:

1. Each document becomes an impact vector over the items' terms. Weights are shared evenly
   between document and item (each has their square root), which gives the tightest bounds.
2. The longest vectors, one in ``FIRST``, are searched first. The score of each item's last
   result is a threshold that every further result must reach.
3. Every task takes its vectors in order of length, a bucket at a time. By the
   Cauchy-Schwarz inequality a bucket can hold no result for an item where its greatest
   length times the item's is below the threshold.
4. Inside a bucket, terms that less than a third of the documents hold are added up exactly. The
   few others are bounded by the lengths of both vectors over these coordinates.
5. What may still reach the threshold is scored exactly in integers.

Items are read in blocks of at most ``BLOCK_CHARS`` characters, each searched against all
documents, so what is sent to the executors has a fixed limit.

Defined results: terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower
case; a null text has none, and an item without terms has no result; rows that repeat
an item's id are one item with the terms of all; documents without an id count in the statistics
but can't be results; equal scores are ranked by id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliofeat.llm.batches import map_texts
from heliofeat.llm.storage import saved
from heliofeat.tables import read_table

BLOCK_CHARS = 2_000_000
FIRST = 64
BUCKET_CELLS = 1 << 17
COMMON = 1 / 3

# Bytes of a text as they count in terms: A-Z lower-cased, other ASCII than letters and digits blank.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


@dataclass
class Items:
    """A block of items by term number, and the statistics that weigh the terms."""

    ids: list
    terms: list[np.ndarray]
    weight: np.ndarray
    common: np.ndarray
    documents: int
    length: int

    def __post_init__(self):
        # For each term, the items that have it: entries begins[t] to begins[t + 1] of holders.
        flat, item = np.concatenate(self.terms), np.repeat(np.arange(len(self.terms)), [len(t) for t in self.terms])
        order = np.argsort(flat, kind="stable")
        self.holders = item[order]
        self.begins = np.searchsorted(flat[order], np.arange(len(self.weight) + 1))
        self.size = np.array([math.sqrt(self.weight[t].sum()) for t in self.terms])
        self.common_size = np.array([math.sqrt(self.weight[t][self.common[t]].sum()) for t in self.terms])
        self.common_terms = np.flatnonzero(self.common)
        self.has_common = np.array([np.isin(self.common_terms, t) for t in self.terms]).reshape(len(self.terms), -1)

    def impacts(self, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Impact of terms that occur ``counts`` times in documents of ``n`` terms."""
        return 10**9 * counts // (1000 * counts + 20 * (50 + 50 * n * self.documents // self.length))


def _vectors(docs: DataFrame, id_col: str, text_col: str, number: dict[bytes, int]) -> DataFrame:
    """Number of terms of each document, and how often it holds each of the items' terms."""
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def make():
        look_up = shared.value.get

        def columns(texts):
            split = [terms(text) for text in texts]
            sizes = [len(own) for own in split]
            found = np.concatenate([np.fromiter(map(look_up, own, repeat(-1)), np.int64, len(own)) for own in split])
            row = np.repeat(np.arange(len(texts)), sizes)[found >= 0]
            pairs, counts = np.unique(row * len(shared.value) + found[found >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(shared.value)), pa.int32())
            held, times = pairs % len(shared.value), counts
            return [pa.array(sizes, pa.int64()), *(pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (held, times))]

        return columns

    return map_texts(docs, text_col, [id_col], make, {"n": "bigint", "terms": "array<int>", "counts": "array<int>"}).withColumnRenamed(id_col, "id")


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Row, term and count of every entry of the batch's vectors."""
    held, times = batch.column("terms"), batch.column("counts")
    sizes = np.diff(held.offsets.to_numpy())
    return np.repeat(np.arange(batch.num_rows), sizes), held.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)


def _with_length(vectors: DataFrame, items) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term, counts = _entries(batch)
            n = batch.column("n").to_numpy()
            squares = items.value.weight[term] * items.value.impacts(n[row], counts).astype(float) ** 2
            length = np.sqrt(np.bincount(row, squares, batch.num_rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length)], [*batch.schema.names, "length"])

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in vectors.schema.fields)
    return vectors.mapInArrow(measure, f"{kinds}, length double")


class _Results:
    """The best documents of each item that a task has seen."""

    def __init__(self, least: np.ndarray, top: int):
        self.least, self.top, self.limit = least.copy(), top, 2 * top * len(least)
        self.rows = [np.zeros(0, np.int64)] * 3

    def add(self, item: np.ndarray, document: np.ndarray, score: np.ndarray) -> None:
        self.rows = [np.concatenate(pair) for pair in zip(self.rows, (item, document, score))]
        if len(self.rows[0]) > self.limit:
            self.trim()

    def trim(self) -> None:
        item, document, score = self.rows
        order = np.lexsort([document, -score, item])
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.top - 1
        self.least[item[last]] = np.maximum(self.least[item[last]], score[order][last])
        self.rows = [column[order][place < self.top] for column in self.rows]


def _search_bucket(items: Items, batch: pa.RecordBatch, results: _Results) -> None:
    row, term, counts = _entries(batch)
    possible = batch.column("length").to_numpy().max() * items.size * (1 + 1e-9) >= results.least
    if not possible.any():
        return
    shares = items.weight[term] * (impact := items.impacts(batch.column("n").to_numpy()[row], counts))
    common = items.common[term]
    # Rarer terms: add each entry's share to all items that have its term. Sums stay far below 2^53, so doubles are exact.
    rare_term = term[~common]
    holders = items.begins[rare_term + 1] - items.begins[rare_term]
    entry = np.repeat(np.arange(len(rare_term)), holders)
    place = np.arange(len(entry)) - np.repeat(np.cumsum(holders) - holders, holders) + items.begins[rare_term][entry]
    cells = (batch.num_rows, len(items.ids))
    rare = np.bincount(row[~common][entry] * cells[1] + items.holders[place], shares[~common][entry], cells[0] * cells[1]).reshape(cells)
    # Common terms: no more than the lengths of both vectors over them allow.
    rest = np.sqrt(np.bincount(row[common], shares[common] * impact[common].astype(float), cells[0]))
    document, item = np.nonzero((rare + rest[:, None] * items.common_size * (1 + 1e-9) >= results.least) & possible)
    held = np.zeros((cells[0], len(items.common_terms)), np.int64)
    held[row[common], np.searchsorted(items.common_terms, term[common])] = shares[common]
    score = rare[document, item].astype(np.int64) + np.einsum("ij,ij->i", held[document], items.has_common[item])
    good = score >= results.least[item]
    results.add(item[good], batch.column("id").to_numpy()[document[good]], score[good])


def _search(vectors: DataFrame, items, least: np.ndarray, top: int) -> DataFrame:
    """Up to ``top`` documents for each item from every task, none below the item's ``least`` score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _Results(least, top)
        rows = max(1, BUCKET_CELLS // len(least))
        for batch in batches:
            for begin in range(0, batch.num_rows, rows):
                _search_bucket(items.value, batch.slice(begin, rows), results)
        results.trim()
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in results.rows], ["item", "id", "score"])

    ordered = vectors.where("id is not null").sortWithinPartitions(F.desc("length"))
    return ordered.mapInArrow(run, "item bigint, id bigint, score bigint")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _block_results(docs: DataFrame, id_col: str, text_col: str, block: DataFrame, top: int) -> DataFrame | None:
    spark = docs.sparkSession
    own: dict = {}
    for row in block.collect():
        own.setdefault(row["item_id"], set()).update(terms(row["text"] or ""))
    own = {item: sorted(words) for item, words in own.items() if words}
    if not own:
        return None
    number = {word: i for i, word in enumerate(sorted(set().union(*own.values())))}
    vectors = saved(_vectors(docs, id_col, text_col, number), "vectors")
    documents, length = vectors.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(len(number), np.int64)
    counted = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[counted["term"].to_numpy()] = counted["count"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holding.tolist()])
    block_items = Items(list(own), [np.array([number[w] for w in words]) for words in own.values()], weight, holding > COMMON * documents, documents, length or 1)
    items = spark.sparkContext.broadcast(block_items)

    measured = saved(_with_length(vectors, items), "vectors")
    long = measured.agg(F.percentile_approx("length", 1 - 1 / FIRST)).first()[0] or 0.0
    least = np.ones(len(own), np.int64)
    first = saved(_search(measured.where(F.col("length") >= long), items, least, top), "results")
    for row in _ranked(first, top).where(F.col("rank") == top).collect():
        least[row["item"]] = row["score"]
    found = _ranked(first.union(_search(measured.where(F.col("length") < long), items, least, top)), top)
    names = spark.createDataFrame([(i, item) for i, item in enumerate(own)], f"item bigint, item_id {block.schema['item_id'].dataType.simpleString()}")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``top`` documents of each row of ``items`` (``item_id, text``): ``item_id, rank, id, score``.

    Document ids are whole numbers.
    """
    items = items.select("item_id", "text")
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    blocks = [items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part) for part in range(parts)]
    found = [rows for block in blocks if (rows := _block_results(docs, id_col, text_col, block, top)) is not None]
    kind = items.schema["item_id"].dataType.simpleString()
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, id bigint, score bigint")


def document_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    found = search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
