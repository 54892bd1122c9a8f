"""Cleaning a document corpus and encoding it for training.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that its predecessor
kept: documents of poor quality go, then exact copies, near copies and documents
that contain a benchmark item; the rest is encoded. ``run`` writes every stage's
result to the shared checkpoint folder before the next one reads it.

Columns beyond those of ``documents`` are dropped. Rows without an id pass the
comparing stages, because nothing can refer to them; rows that repeat an id stay
or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.llm.decontamination import find_leaks
from heliofeat.llm.exact_dedup import deduplicate
from heliofeat.llm.near_dedup import group_near_duplicates
from heliofeat.llm.piece_encoding import encode_pieces
from heliofeat.llm.quality import fit_quality, labelled_sample, score_quality
from heliofeat.llm.storage import saved
from heliofeat.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose chance of good quality is under 0.3."""
    model = fit_quality(labelled_sample(docs, read_table(spark, tables_dir, "labels"), fit_rows=8000), metadata=["n_chars"])
    return score_quality(docs, model, COLUMNS, metadata=["n_chars"]).where("score >= 0.3").select(COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the longest original of texts that are equal without white space."""
    found = deduplicate(docs, F.pmod(F.xxhash64(docs["doc_id"]), F.lit(2)) == 0)
    return _without(docs, found.where("not kept").select(F.col("id").alias("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 per cent of common five-word shingles."""
    found = group_near_duplicates(docs, words=5, percent=80)
    return _without(docs, found.where("not kept").select(F.col("id").alias("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, exactly or nearly."""
    return _without(docs, find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids with their byte spans in the text."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ["doc_id", "text"]).drop("decoded")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.select(COLUMNS).join(dropped.distinct(), "doc_id", "left_anti").select(COLUMNS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "corpus")
    return docs
