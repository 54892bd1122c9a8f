"""Languages of a text, span by span.

A word's script narrows the languages it can belong to. Each candidate scores the
word by the letter trigrams it learned, and a Viterbi pass with a penalty for
every change of language labels the whole word sequence, so a quotation in
another language becomes a span of its own and a stray foreign word does not.

The model holds one trigram table of ``BUCKETS`` entries per language. It is
learned from a documented number of rows of each language (``fit_docs``) picked by a
hash of the id, so a rare language is learned from tables of any size; counting is a
distributed aggregation.

Defined results: a null text, or one without any letter, is ``und`` with score 0
and no spans; so is every text when nothing could be learned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.llm.batches import map_texts, pieces
from heliofeat.llm.words import mixed
from heliofeat.tables import read_table

BUCKETS = 1 << 16
# Scripts told apart; letters of any other script count as script 0.
SCRIPTS = ["Latin", "Greek", "Cyrillic", "Armenian", "Hebrew", "Arabic", "Devanagari", "Bengali", "Tamil", "Thai", "Georgian", "Hangul", "Hiragana", "Katakana", "Han"]


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Script number of every letter (-1 for other characters), and its lower-case form."""
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    script, lower = np.full(0x110000, -1, np.int8), np.arange(0x110000, dtype=np.uint32)
    for number, pattern in enumerate([r"[\p{L}\p{M}]+", *(rf"[\p{{Script={name}}}&&\p{{L}}]+" for name in SCRIPTS)]):
        for match in regex.finditer(pattern, every, regex.V1):
            script[match.start():match.end()] = number
    for match in regex.finditer(r"\p{Lu}", every):
        if len(match[0].lower()) == 1:
            lower[match.start()] = ord(match[0].lower())
    return script, lower


@dataclass
class LetterWords:
    begins: np.ndarray  # first code point of each word within its text
    ends: np.ndarray
    scripts: np.ndarray  # script of each word's first letter
    offsets: np.ndarray  # first word of each text, and the number of words
    trigrams: np.ndarray  # bucket of the trigram around each letter
    firsts: np.ndarray  # first trigram of each word


def letter_words(texts: list[str]) -> LetterWords:
    """Maximal runs of letters of all texts, with their hashed trigrams."""
    script, lower = _letters()
    points = np.frombuffer("".join([f" {text} " for text in texts]).encode("utf-32-le"), "<u4")
    kinds = script[points] if len(points) else np.zeros(0, np.int8)
    solid = kinds >= 0
    edges = np.diff(solid.astype(np.int8), prepend=0)
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    letters = np.flatnonzero(solid)
    folded = np.where(solid, lower[points], 0).astype(np.uint64) if len(points) else points
    codes = (folded[letters - 1] << np.uint64(42)) | (folded[letters] << np.uint64(21)) | folded[letters + 1] if len(letters) else np.zeros(0, np.uint64)
    text_begins = np.cumsum([0, *(len(text) + 2 for text in texts)])
    offsets = np.searchsorted(begins, text_begins)
    shift = np.repeat(text_begins[:-1] + 1, np.diff(offsets))
    firsts = np.concatenate([[0], np.cumsum(ends - begins)])[:-1].astype(np.int64)
    return LetterWords(begins - shift, ends - shift, kinds[begins], offsets, (mixed(codes) % np.uint64(BUCKETS)).astype(np.int64), firsts)


@dataclass
class LanguageModel:
    names: list[str]
    trigrams: np.ndarray  # log-probability by bucket and language
    scripts: np.ndarray  # whether a language uses a script, by script and language

    def word_scores(self, words: LetterWords) -> np.ndarray:
        """Log-probability of each word in each language, very low outside its script's languages."""
        scores = np.add.reduceat(self.trigrams[words.trigrams], words.firsts, axis=0)
        return np.where(self.scripts[words.scripts], scores, scores - 1e4)


def best_labels(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Most likely label of each word, all texts advancing together one word at a time.

    ``offsets`` are the texts' first words. Changing the label between two words costs ``penalty``.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = offsets[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    total = np.zeros((len(order), scores.shape[1]))
    came = np.zeros(scores.shape, np.int32)
    own = np.arange(scores.shape[1], dtype=np.int32)
    for at, n in enumerate(active):
        here = begins[:n] + at
        if at:
            top = total[:n].argmax(1)
            change = total[np.arange(n), top][:, None] - penalty
            changed = change > total[:n]
            came[here] = np.where(changed, top[:, None], own)
            total[:n] = np.where(changed, change, total[:n])
        total[:n] += scores[here]
    label, labels = total.argmax(1), np.zeros(len(scores), np.int64)
    for at in range(len(active) - 1, -1, -1):
        here = begins[: active[at]] + at
        labels[here] = label[: active[at]]
        label[: active[at]] = came[here, labels[here]] if at else 0
    return labels


def fit_languages(rows: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn every language of a labelled table; None when it has no letters."""

    def count(batches):
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in set(langs):
                own = [text for text, x in zip(texts, langs) if x == lang]
                for begin, end in pieces(own):
                    words = letter_words(own[begin:end])
                    table = tables.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
                    table += np.bincount(np.concatenate([words.trigrams, BUCKETS + words.scripts.astype(np.int64)]), minlength=len(table))
        for lang, table in tables.items():
            found = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(table[found])], ["lang", "entry", "n"])

    labelled = rows.where(rows[lang_col].isNotNull() & rows[text_col].isNotNull()).select(rows[text_col], rows[lang_col])
    counted = labelled.mapInArrow(count, "lang string, entry bigint, n bigint").groupBy("lang", "entry").agg(F.sum("n").alias("n")).toArrow()
    if not counted.num_rows:
        return None
    names = sorted(set(counted["lang"].to_pylist()))
    table = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(names)))
    table[counted["entry"].to_numpy(), np.searchsorted(names, counted["lang"].to_pylist())] = counted["n"].to_numpy()
    trigrams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    used = scripts >= 0.01 * scripts.sum(0)
    used[~used.any(1)] = True
    return LanguageModel(names, np.log(trigrams / trigrams.sum(0)).astype(np.float32), used)


def label_languages(docs: DataFrame, model: LanguageModel | None, keep: list[str], text_col: str = "text", penalty: float = 12.0) -> DataFrame:
    """``keep`` columns with ``lang_pred``, the language of most letters, its share of the letters as ``score``, and ``spans``.

    Spans hold the first and past-the-end code point of each stretch of one language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(texts: list[str]) -> list[pa.Array]:
        model, words = shared.value, letter_words(texts)
        if model is None or not len(words.begins):
            return [pa.array(["und"] * len(texts)), pa.array([0.0] * len(texts)), pa.array([[]] * len(texts), pa.list_(span))]
        names, owner = np.array(model.names, object), np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        labels = best_labels(model.word_scores(words), words.offsets, penalty)
        letters = np.bincount(owner * len(names) + labels, words.ends - words.begins, len(texts) * len(names)).reshape(-1, len(names))
        some = letters.sum(1) > 0
        changes = np.flatnonzero(np.diff(owner * len(names) + labels, prepend=-1))
        lasts = np.append(changes[1:], len(labels)) - 1
        spans = pa.StructArray.from_arrays([pa.array(words.begins[changes].astype(np.int32)), pa.array(words.ends[lasts].astype(np.int32)), pa.array(names[labels[changes]], pa.string())], fields=list(span))
        offsets = np.searchsorted(changes, words.offsets).astype(np.int32)
        return [
            pa.array(np.where(some, names[letters.argmax(1)], "und"), pa.string()),
            pa.array(letters.max(1) / np.maximum(letters.sum(1), 1)),
            pa.ListArray.from_arrays(pa.array(offsets), spans),
        ]

    schema = {"lang_pred": "string", "score": "double", "spans": "array<struct<begin:int,end:int,lang:string>>"}
    return map_texts(docs, text_col, keep, lambda: label, schema)


def held_out(doc_id: Column) -> Column:
    """Whether the document is kept from the fit, for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sample_by_language(rows: DataFrame, fit_docs: int, id_col: str = "doc_id", lang_col: str = "lang") -> DataFrame:
    """About ``fit_docs`` rows of each language, or all rows of a rarer one."""
    counts = rows.where(rows[lang_col].isNotNull()).groupBy(lang_col).count().collect()
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, min(1.0, fit_docs / n))])
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < shares[F.col(lang_col)] * (1 << 20))


def document_languages(spark: SparkSession, tables_dir: str, fit_docs: int = 2500) -> DataFrame:
    """Predicted language of every document, learned from about ``fit_docs`` labelled ones of each language."""
    docs = read_table(spark, tables_dir, "documents")
    usable = docs.where(docs["doc_id"].isNotNull() & ~held_out(docs["doc_id"]))
    labelled = label_languages(docs, fit_languages(sample_by_language(usable, fit_docs)), ["doc_id"])
    return labelled.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
