"""Document quality by a factorisation machine.

A document is described by hashed words, statistics of its structure and numeric
metadata columns. The factorisation machine gives each feature a weight and a
short vector; the product of two features' vectors is their interaction. The sum
over all pairs is half of (square of the sum minus sum of the squares) in each
dimension, so scoring is linear in the number of features.

The model is fitted on a bounded sample of labelled rows (``fit_rows``), chosen
by a hash of the id, and sent to the executors; every document is then scored on
its whole text.

Defined results: null and empty texts are scored from their statistics alone; a
row without metadata counts as 0 there; without any labelled row every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.llm.batches import pieces
from heliofeat.llm.words import split_words
from heliofeat.tables import read_table

WORD_BUCKETS = 1 << 14
STATISTICS = 14
FACTORS = 8


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word buckets of all texts, text by text, and where each text's begin."""
    words = split_words(texts, fold_ascii=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    distinct = np.unique(owner * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
    return distinct % WORD_BUCKETS, np.searchsorted(distinct, np.arange(len(texts) + 1) * WORD_BUCKETS)


def structure(texts: list[str]) -> np.ndarray:
    """Shares and logarithms, each about 0 to 1, that describe how a text is built."""
    rows = np.zeros((len(texts), STATISTICS))
    for row, text in enumerate(texts):
        size = len(text)
        if not size:
            continue
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        counts = np.bincount(np.minimum(points, 0x80), minlength=0x81)
        upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
        blanks = counts[32] + counts[9:14].sum()
        words, lines = text.split(), text.splitlines()
        n_words, n_lines = max(1, len(words)), max(1, len(lines))
        marks = counts[33:127].sum() - upper - lower - digits
        rows[row] = [
            np.log1p(size) / 12, upper / size, digits / size, marks / size, blanks / size, counts[0x80] / size,
            (marks - counts[[44, 46]].sum()) / n_words, counts[[44, 46]].sum() / n_words, min(1, size / n_words / 20),
            len(set(words)) / n_words, len(set(lines)) / n_lines, np.log1p(n_lines) / 8, np.log1p(n_words / n_lines) / 8,
            float(text[-1] in ".!?"),
        ]
    return np.minimum(rows, 4)


class FactorisationMachine:
    """Weights and interaction vectors over word buckets, statistics and metadata."""

    def __init__(self, dense: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.dense = dense
        self.bias = np.zeros(1)
        self.weights = np.zeros(WORD_BUCKETS + dense)
        self.vectors = draw.normal(0, 0.02, (WORD_BUCKETS + dense, FACTORS))
        self.centre, self.scale = np.zeros(dense), np.ones(dense)

    def margins(self, buckets: np.ndarray, offsets: np.ndarray, dense: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log-odds of each row, its summed interaction vector and each word's value."""
        sizes = np.diff(offsets)
        values = np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)
        tables = np.column_stack([self.weights, self.vectors, self.vectors**2])
        rows = tables[buckets]
        rows[:, : 1 + FACTORS] *= values[:, None]
        rows[:, 1 + FACTORS :] *= values[:, None] ** 2
        sums = np.add.reduceat(np.vstack([rows, np.zeros(rows.shape[1])]), offsets[:-1], axis=0)
        sums[sizes == 0] = 0
        sums[:, : 1 + FACTORS] += dense @ tables[WORD_BUCKETS:, : 1 + FACTORS]
        sums[:, 1 + FACTORS :] += dense**2 @ tables[WORD_BUCKETS:, 1 + FACTORS :]
        inner = sums[:, 1 : 1 + FACTORS]
        return self.bias + sums[:, 0] + 0.5 * (inner**2 - sums[:, 1 + FACTORS :]).sum(1), inner, values

    def score(self, buckets: np.ndarray, offsets: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Probability of label 1. A missing value (NaN) counts as the usual one."""
        dense = np.where(np.isfinite(dense), dense, self.centre)
        margins, _, _ = self.margins(buckets, offsets, (dense - self.centre) / self.scale)
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))

    def fit(self, rows: list[np.ndarray], dense: np.ndarray, labels: np.ndarray, epochs: int = 15, step: float = 0.02, decay: float = 1e-4) -> None:
        """Minimise the logistic loss with Adam over small batches in a fixed random order."""
        known = np.isfinite(dense)
        self.centre = np.where(known, dense, 0).sum(0) / np.maximum(known.sum(0), 1)
        dense = np.where(known, dense, self.centre)
        self.scale = dense.std(0) + 1e-3
        dense = (dense - self.centre) / self.scale
        draw, state, turn = np.random.default_rng(11), {}, 0
        for _ in range(epochs):
            order = draw.permutation(len(rows))
            for begin in range(0, len(rows), 256):
                part, turn = order[begin:begin + 256], turn + 1
                buckets = np.concatenate([rows[i] for i in part])
                offsets = np.cumsum([0, *(len(rows[i]) for i in part)])
                margins, inner, values = self.margins(buckets, offsets, dense[part])
                error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[part]) / len(part)
                spread, summed = np.repeat(error, np.diff(offsets)) * values, np.repeat(inner, np.diff(offsets), axis=0)
                count = lambda weights: np.bincount(buckets, weights, WORD_BUCKETS)
                squares = count(spread * values)
                words = np.column_stack([count(spread * summed[:, f]) for f in range(FACTORS)]) - squares[:, None] * self.vectors[:WORD_BUCKETS]
                others = dense[part].T @ (error[:, None] * inner) - (dense[part] ** 2).T @ error[:, None] * self.vectors[WORD_BUCKETS:]
                slopes = {"bias": error.sum(keepdims=True), "weights": np.concatenate([count(spread), dense[part].T @ error]), "vectors": np.vstack([words, others])}
                for name, slope in slopes.items():
                    value = getattr(self, name)
                    slope = slope + decay * value * (name != "bias")
                    mean, square = state.get(name, (0, 0))
                    state[name] = mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
                    value -= step * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)


def _metadata(docs: DataFrame, columns: list[str]) -> Column:
    """Logarithms of the columns, NaN for a null."""
    values = [F.when(docs[c].isNull(), F.lit(float("nan"))).otherwise(F.log1p(F.greatest(docs[c].cast("double"), F.lit(0.0))) / 12) for c in columns]
    return F.array(*values).cast("array<double>").alias("_metadata")


def _dense(texts: list[str], metadata: list[list[float]]) -> np.ndarray:
    return np.column_stack([structure(texts), np.array(metadata, float).reshape(len(texts), -1)])


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "label", metadata: list[str] = []) -> FactorisationMachine | None:
    """Fit on a bounded table of texts with a 0/1 label; None when it has no rows."""

    def describe(batches):
        for batch in batches:
            texts, extra, labels = (column.to_pylist() for column in batch.columns)
            buckets, offsets = word_features(texts)
            rows = [buckets[a:b].astype("<u2").tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(_dense(texts, extra).tolist(), pa.list_(pa.float64())), pa.array(labels, pa.float64())], ["words", "dense", "label"])

    source = labelled.select(F.coalesce(labelled[text_col], F.lit("")).alias("_text"), _metadata(labelled, metadata), labelled[label_col].cast("double"))
    rows = source.mapInArrow(describe, "words binary, dense array<double>, label double").toArrow().sort_by([("words", "ascending"), ("label", "ascending")])
    if not rows.num_rows:
        return None
    dense = np.array(rows["dense"].to_pylist())
    model = FactorisationMachine(dense.shape[1])
    model.fit([np.frombuffer(words, "<u2").astype(np.int64) for words in rows["words"].to_pylist()], dense, np.array(rows["label"].to_pylist()))
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine | None, keep: list[str], text_col: str = "text", metadata: list[str] = []) -> DataFrame:
    """``keep`` columns with ``score``, the probability that the document is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"_m{i}" for i in range(len(metadata))]
    source = docs.select(*[docs[c] for c in keep], docs[text_col].alias("_text"), *[_metadata(docs, [c])[0].alias(n) for c, n in zip(metadata, names)])

    def run(batches):
        fitted = shared.value
        for batch in batches:
            texts = [text or "" for text in batch.column(len(keep)).to_pylist()]
            extra = np.column_stack([batch.column(len(keep) + 1 + i).to_numpy() for i in range(len(names))]) if names else np.zeros((len(texts), 0))
            for begin, end in pieces(texts):
                part = texts[begin:end]
                scores = np.full(len(part), 0.5) if fitted is None else fitted.score(*word_features(part), _dense(part, extra[begin:end]))
                kept = [batch.column(i).slice(begin, end - begin) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(scores)], [*keep, "score"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[: len(keep)]]
    return source.mapInArrow(run, ", ".join([*kinds, "score double"]))


def labelled_sample(docs: DataFrame, labels: DataFrame, fit_rows: int) -> DataFrame:
    """Texts with their quality label: at most ``fit_rows`` label rows, picked by a hash of the id.

    Ids whose CRC-32 (of the id as text) is divisible by 5 are held out. The picked
    label rows are bounded by ``fit_rows``, so they are broadcast to the documents.
    """
    usable = labels.where(labels["quality"].isNotNull() & ~held_out(labels["doc_id"]))
    picked = usable.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(fit_rows)
    return docs.join(F.broadcast(picked), "doc_id").select(docs["text"], docs["n_chars"], picked["label"])


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept from the fit, for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str, fit_rows: int = 8000, threshold: float = 0.3) -> DataFrame:
    """Quality score and predicted label of every document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_quality(labelled_sample(docs, labels, fit_rows), metadata=["n_chars"])
    scored = score_quality(docs, model, ["doc_id"], metadata=["n_chars"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
