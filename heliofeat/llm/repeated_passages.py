"""Removing word sequences that occur more than once in a corpus.

A passage repeats where the suffixes that begin in it share a long prefix, that is,
below a deep internal node of the corpus's suffix tree. The tree is never built in
one place. Its suffixes are partitioned by prefixes of growing length:

1. Of every window of ``window`` words, the ``PREFIX``-word run with the smallest
   hash is the anchor; equal windows have equal anchors. Suffixes are grouped by the
   anchor, which leaves about one group entry for every fourteen words. An entry
   stands for the stretch of neighbouring windows that chose the anchor.
2. Entries that agree in the whole stretch are below a deep node already. An anchor
   with one entry only is a leaf and is done.
3. Where entries of one anchor differ, as at the ends of a passage, their windows
   are the longer prefix by which they are grouped again; a window with two or more
   occurrences is a deep node.

Every group is counted by partial aggregation, so a passage that a third of all
documents share is no large group anywhere.

``docs`` is read more than once, possibly in another order or split each time, so its
rows are known by two hashes of id and text, 96 bits in all. Rows that share both have
the same passages. Windows are told apart by the hashes of their anchor and of all
their words, 128 bits in all, so that chance matches stay out of very large corpora.

Defined results: words are kept unchanged; a null or empty text has no words;
repeated rows are occurrences of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.llm.batches import pieces
from heliofeat.llm.storage import saved
from heliofeat.llm.words import mixed, runs, split_words
from heliofeat.tables import read_table

PREFIX = 8
ROW = ["row", "twin"]


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, content, first window and number of windows of each stretch in a text of at least ``window`` words."""
    prefixes, windows = runs(words, PREFIX), runs(words, window)
    anchors = np.arange(len(windows)) + sliding_window_view(prefixes, window - PREFIX + 1).argmin(1)
    firsts = np.flatnonzero(np.diff(anchors, prepend=-1))
    counts = np.diff(np.append(firsts, len(windows)))
    with np.errstate(over="ignore"):
        content = mixed(windows[firsts] + mixed(windows[firsts + counts - 1]) * np.uint64(3) + counts.astype(np.uint64))
    return prefixes[anchors[firsts]].view(np.int64), content.view(np.int64), firsts, counts


def _texts(batch: pa.RecordBatch):
    """Place in the batch and words of each row, a limited amount of text at a time."""
    texts = [text or "" for text in batch.column("text").to_pylist()]
    for begin, end in pieces(texts):
        words = split_words(texts[begin:end])
        for i in range(end - begin):
            a, b = words.offsets[i], words.offsets[i + 1]
            yield begin + i, words, a, b


def _batch(batch: pa.RecordBatch, columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """Columns of numbers beside the keys of the rows whose places are the first column."""
    places, *values = [pa.array(np.concatenate([np.zeros(0, np.int64), *column])) for column in columns]
    return pa.RecordBatch.from_arrays([*(batch.column(name).take(places) for name in ROW), *values], [*ROW, *names])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Drop each word covered by a ``window``-word sequence that also begins anywhere else.

    Returns the id, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by single spaces.
    """
    keys = F.xxhash64(docs[id_col], docs[text_col]).alias("row"), F.hash(docs[text_col], docs[id_col]).alias("twin")
    numbered = docs.select(*keys, docs[text_col].alias("text"), docs[id_col].alias("id"))

    def anchor(batches):
        for batch in batches:
            made = [[], [], [], [], []]
            for i, words, a, b in _texts(batch):
                if b - a >= window:
                    found = stretches(words.hashes[a:b], window)
                    for column, values in zip(made, (np.full(len(found[0]), i), *found)):
                        column.append(values)
            yield _batch(batch, made, ["anchor", "content", "first", "count"])

    entries = numbered.drop("id").mapInArrow(anchor, "row bigint, twin int, anchor bigint, content bigint, first bigint, count bigint")
    entries = saved(entries, "suffixes")
    contents = entries.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"))
    anchors = contents.groupBy("anchor").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("kinds")).where("all > 1")
    shared = contents.join(anchors, "anchor").select("anchor", "content", (F.col("n") > 1).alias("repeated"), (F.col("kinds") > 1).alias("differs"))
    inner = saved(entries.join(shared, ["anchor", "content"]).select(*ROW, "anchor", "first", "count", "repeated", "differs"), "suffixes")

    def extend(batches):
        for batch in batches:
            made, spans = [[], [], [], [], []], batch.column("spans").to_pylist()
            for i, words, a, b in _texts(batch):
                windows = runs(words.hashes[a:b], window)
                for span in spans[i]:
                    places = np.arange(span["first"], span["first"] + span["count"])
                    same = [np.full(len(places), int(value)) for value in (i, span["anchor"], span["repeated"])]
                    for column, values in zip(made, (same[0], places, same[1], windows[places].view(np.int64), same[2])):
                        column.append(values)
            yield _batch(batch, made, ["first", "anchor", "window", "repeated"])

    differing = inner.where("differs").groupBy(*ROW).agg(F.collect_set(F.struct("first", "count", "repeated", "anchor")).alias("spans"))
    longer = numbered.drop("id").join(differing, ROW).select(*ROW, "text", "spans")
    longer = saved(longer.mapInArrow(extend, "row bigint, twin int, first bigint, anchor bigint, window bigint, repeated bigint"), "suffixes")
    deep = longer.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    single = longer.where("repeated = 0").join(deep, ["anchor", "window"]).select(*ROW, "first", F.lit(1).cast("long").alias("count"))

    def cut(batches):
        for batch in batches:
            ids, spans = batch.column("id"), batch.column("spans").to_pylist()
            places, totals, removed, kept = [], [], [], []
            for i, words, a, b in _texts(batch):
                marks = np.zeros(b - a + 1, np.int64)
                for span in spans[i] or []:
                    marks[span["first"]] += 1
                    marks[span["first"] + span["count"] + window - 1] -= 1
                left = np.flatnonzero(np.cumsum(marks[:-1]) == 0) + a
                places.append(i)
                totals.append(int(b - a))
                removed.append(int(b - a) - len(left))
                kept.append(_joined(words, left))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(places, pa.int64())), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], [id_col, "n_words", "n_removed", "kept_text"])

    covered = inner.where("repeated").select(*ROW, "first", "count").union(single)
    covered = covered.groupBy(*ROW).agg(F.collect_set(F.struct("first", "count")).alias("spans"))
    texts = numbered.join(covered, ROW, "left").select("text", "spans", "id")
    return texts.mapInArrow(cut, f"`{id_col}` {dict(docs.select(docs[id_col]).dtypes)[id_col]}, n_words bigint, n_removed bigint, kept_text string")


def _joined(words, chosen: np.ndarray) -> str:
    """The chosen words joined by single spaces."""
    if not len(chosen):
        return ""
    begins, sizes = words.begins[chosen], words.ends[chosen] - words.begins[chosen] + 1
    places = np.arange(sizes.sum()) + np.repeat(begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    points = words.points[places].copy()
    points[np.cumsum(sizes) - 1] = 0x20
    return points[:-1].tobytes().decode("utf-32-le")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many belong to repeated passages, and a digest of the others."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
