"""Quality rules: repetition limits, and how far a text is from ordinary text of its language.

Every text gets plain counts (words, symbols, repeated lines, words in repeated runs of five),
and two histograms: its characters by class, and its words by how common words of a language are
used in it. References are the mean histograms of the documents of each language
that pass the plain rules, each document with equal weight, over the whole table. A text is
compared with every language's reference by Jensen-Shannon distance (0 for equal, 1 for disjoint
distributions) and judged by the nearest one, so it needs no language label of its own. It fails
where its characters or its words lie too far away.

Few words say little about a distribution, so short texts lie far from any reference by chance.
Characters are compared from ``LEAST_CHARS`` on and words from ``LEAST_WORDS`` on; shorter texts are
judged by the plain rules alone.

Words are counted in ``BUCKETS`` hashed buckets, and the ``COMMON`` fullest ones of a language are its common
words, so references have a fixed size however many words the documents use.

Defined results: a null text has no words and fails, as do all texts under ten words; without
any language label there is no reference, and the plain rules decide. Kept columns must not be named like a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliofeat.llm.batches import map_texts, pieces
from heliofeat.llm.words import Words, runs, split_words
from heliofeat.tables import read_table

RUN = 5
SYMBOLS = np.frombuffer("#*$%&|<>".encode("utf-32-le"), "<u4")
BUCKETS, COMMON = 1 << 14, 100
LEAST_CHARS, LEAST_WORDS = 250, 50
FARTHEST_CHARS, FARTHEST_WORDS = 0.28, 0.5
# Shares are summed as whole millionths, so that a reference does not depend on the order of the rows.
UNIT = 10**6

# Classes of characters by their first code point: control, space, punctuation, digits, letters,
# Latin letters beyond ASCII, other alphabets, symbols, East Asian scripts, and what lies above.
CLASS_BEGINS = np.array([0, 10, 11, 32, 33, 48, 58, 65, 91, 97, 123, 0xC0, 0x250, 0x2000, 0x2E80, 0x10000])
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _by_text(words: Words, marks: np.ndarray) -> np.ndarray:
    """Number of marked characters of each text."""
    ends = np.append(words.text_begins[1:], len(words.points))
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[ends] - total[words.text_begins]


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside runs of five that occur at least twice."""
    found = runs(hashes, RUN)
    _, which, times = np.unique(found, return_inverse=True, return_counts=True)
    edges = np.zeros(len(hashes) + 1, np.int64)
    begins = np.flatnonzero(times[which] > 1) if len(found) else which
    np.add.at(edges, begins, 1)
    np.add.at(edges, begins + RUN, -1)
    return int((np.cumsum(edges) > 0).sum())


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def plain_counts(texts: list[str], words: Words) -> np.ndarray:
    """The columns ``COUNTS`` of each text."""
    n = np.diff(words.offsets)
    lengths = np.concatenate([[0], np.cumsum(words.ends - words.begins)])[words.offsets]
    repeated = [_repeated_words(words.hashes[a:b]) for a, b in zip(words.offsets, words.offsets[1:])]
    return np.stack([n, np.diff(lengths), _by_text(words, np.isin(words.points, SYMBOLS)), [_repeated_lines(t) for t in texts], repeated], 1)


def fails_plain_rules(counts: np.ndarray) -> np.ndarray:
    """Fewer than ten words, or more than a fifth of them in repeated runs."""
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


def _class_shares(words: Words) -> np.ndarray:
    """Share of each character class in each text."""
    row = np.searchsorted(words.text_begins, np.arange(len(words.points)), "right") - 1
    kind = np.searchsorted(CLASS_BEGINS, words.points, "right") - 1
    size = len(CLASS_BEGINS)
    counts = np.bincount(row * size + kind, minlength=size * len(words.text_begins)).reshape(-1, size)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def _word_shares(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and share of that text for each word."""
    n = np.diff(words.offsets)
    row = np.repeat(np.arange(len(n)), n)
    return row, (words.hashes % np.uint64(BUCKETS)).astype(np.int64), 1 / n[row]


@dataclass
class Reference:
    """Mean histograms of a language: character classes, and its common words beside all others."""

    lang: str
    classes: np.ndarray
    common: np.ndarray
    words: np.ndarray


def fit_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[Reference]:
    """One reference for each language among the labels of ``docs``."""
    classes, documents = BUCKETS, BUCKETS + len(CLASS_BEGINS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for begin, end in pieces(texts):
                words = split_words(texts[begin:end])
                good = ~fails_plain_rules(plain_counts(texts[begin:end], words))
                row, bucket, share = _word_shares(words)
                shares = _class_shares(words)
                own = np.array(langs[begin:end])
                for lang in set(langs[begin:end]):
                    mine = good & (own == lang)
                    total = totals.setdefault(lang, np.zeros(documents + 1, np.int64))
                    entries, times = np.unique(row[mine[row]] * BUCKETS + bucket[mine[row]], return_counts=True)
                    n = np.diff(words.offsets)[entries // BUCKETS]
                    np.add.at(total, entries % BUCKETS, UNIT * times // n)
                    total[classes:documents] += np.rint(UNIT * shares[mine]).astype(np.int64).sum(0)
                    total[documents] += mine.sum()
        for lang, total in totals.items():
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(place), pa.string()), pa.array(place), pa.array(total[place])], ["lang", "place", "total"])

    labelled = docs.where(docs[lang_col].isNotNull() & docs[text_col].isNotNull()).select(docs[lang_col].cast("string"), docs[text_col])
    summed = labelled.mapInArrow(add_up, "lang string, place bigint, total bigint").groupBy("lang", "place").agg(F.sum("total").alias("total"))
    order = Window.partitionBy("lang", F.col("place") < BUCKETS).orderBy(F.desc("total"), "place")
    kept = summed.withColumn("_rank", F.row_number().over(order)).where((F.col("_rank") <= COMMON) | (F.col("place") >= BUCKETS))
    by_lang: dict[str, dict[int, int]] = {}
    for row in kept.collect():
        by_lang.setdefault(row["lang"], {})[row["place"]] = row["total"]
    found = []
    for lang, totals in sorted(by_lang.items()):
        share = lambda places: np.array([totals.get(place, 0) for place in places]) / (UNIT * totals[documents])
        common = np.array(sorted(place for place in totals if place < BUCKETS))
        words = share(common)
        found.append(Reference(lang, share(range(classes, documents)), common, np.append(words, max(0.0, 1 - words.sum()))))
    return found


def divergence(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``shares`` from a reference, to base 2."""
    middle = (shares + reference) / 2
    bits = lambda part: np.where(part > 0, part * np.log2(np.where(part > 0, part, 1) / np.where(middle > 0, middle, 1)), 0).sum(1)
    return np.sqrt(np.clip((bits(shares) + bits(np.broadcast_to(reference, shares.shape))) / 2, 0, 1))


def _nearest(words: Words, references: list[Reference]) -> tuple[np.ndarray, np.ndarray]:
    """Distance of each text's characters and words from the nearest language."""
    classes, (row, bucket, share) = _class_shares(words), _word_shares(words)
    best = np.full((2, len(classes)), np.inf)
    for reference in references:
        column = np.full(BUCKETS, len(reference.common))
        column[reference.common] = np.arange(len(reference.common))
        width = len(reference.words)
        counts = np.bincount(row * width + column[bucket], share, width * len(classes)).reshape(-1, width)
        found = np.stack([divergence(classes, reference.classes), divergence(counts, reference.words)])
        best = np.where(found.sum(0) < best.sum(0), found, best)
    return best[0], best[1]


def apply_rules(docs: DataFrame, references: list[Reference], keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns, the plain counts, ``base_failed``, both distances (null where not compared) and ``kept``."""

    def make():
        def columns(texts):
            words = split_words(texts)
            counts = plain_counts(texts, words)
            failed = fails_plain_rules(counts)
            chars, common = _nearest(words, references)
            few_chars = ~np.isfinite(chars) | (np.array([len(text) for text in texts]) < LEAST_CHARS)
            few_words = ~np.isfinite(common) | (counts[:, 0] < LEAST_WORDS)
            far = (~few_chars & (chars > FARTHEST_CHARS)) | (~few_words & (common > FARTHEST_WORDS))
            distances = [pa.array(chars, mask=few_chars), pa.array(common, mask=few_words)]
            return [*(pa.array(column) for column in counts.T), pa.array(failed), *distances, pa.array(~failed & ~far)]

        return columns

    schema = dict.fromkeys(COUNTS, "bigint") | {"base_failed": "boolean", "chars_distance": "double", "words_distance": "double", "kept": "boolean"}
    return map_texts(docs, text_col, keep, make, schema)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return apply_rules(docs, fit_references(docs), ["doc_id"])
