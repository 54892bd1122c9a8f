"""Text features: tokenizers, stop words, n-grams, hashed and vocabulary counts,
TF-IDF and word vectors.

Tokenizers are per-row JVM transforms. Hashed counts need no dictionary, so
they scale to any vocabulary; the vocabulary counter learns its few terms with
a two-level word count (per note, then per term) that is combined map-side
before the shuffle, and only the chosen terms reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    HashingTF,
    NGram,
    RegexTokenizer,
    StopWordsRemover,
    Tokenizer,
    Word2Vec,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliofeat.tables import stored


def whitespace_tokens(df: DataFrame, col: str, out: str) -> DataFrame:
    """Lower-case and split at each single white-space character.

    Empty tokens at the start and between adjacent separators stay; trailing
    empty tokens go.
    """
    return Tokenizer(inputCol=col, outputCol=out).transform(df)


def regex_tokens(df: DataFrame, col: str, out: str, pattern: str = "\\W") -> DataFrame:
    """Lower-case and cut at every match of ``pattern``, dropping empty tokens.

    With the default ``\\W`` every character other than an ASCII letter, digit
    or underscore separates tokens, accented letters included.
    """
    return RegexTokenizer(inputCol=col, outputCol=out, pattern=pattern, gaps=True, minTokenLength=1).transform(df)


# The default English stop-word list of Spark's StopWordsRemover (181 words),
# in its own order.
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
herself it its itself they them their theirs themselves what which who whom this that these those am is
are was were be been being have has had having do does did doing a an the and but if or because as until
while of at by for with about against between into through during before after above below to from up
down in out on off over under again further then once here there when where why how all any both each few
more most other some such no nor not only own same so than too very s t can will just don should now i'll
you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't
won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
there's what's when's where's who's why's would
""".split()


def english_stop_words() -> list[str]:
    """The 181-word default English stop-word list."""
    return list(ENGLISH_STOP_WORDS)


# Language codes of the notes and the names of Spark's stop-word lists.
STOP_WORD_LISTS = {"en": "english", "de": "german", "es": "spanish", "fr": "french"}


def stop_words_by_language(spark: SparkSession) -> DataFrame:
    """``(lang, term)``: Spark's default stop words of each language."""
    rows = [(lang, word) for lang, name in STOP_WORD_LISTS.items() for word in StopWordsRemover.loadDefaultStopWords(name)]
    return spark.createDataFrame(rows, "lang string, term string").distinct()


def remove_stop_words(df: DataFrame, col: str, out: str) -> DataFrame:
    """Remove English stop words, ignoring case; order and spelling of the rest stay."""
    return StopWordsRemover(inputCol=col, outputCol=out, stopWords=english_stop_words(), caseSensitive=False).transform(df)


def ngrams(df: DataFrame, col: str, out: str, n: int = 2) -> DataFrame:
    """Space-joined runs of ``n`` adjacent tokens; empty when there are fewer tokens."""
    return NGram(n=n, inputCol=col, outputCol=out).transform(df)


def hashed_counts(df: DataFrame, col: str, out: str, num_features: int = 262144, binary: bool = False) -> DataFrame:
    """Count tokens per MurmurHash3 bucket (seed 42, UTF-8); collisions add."""
    return HashingTF(inputCol=col, outputCol=out, numFeatures=num_features, binary=binary).transform(df)


def fit_idf(df: DataFrame, col: str, out: str):
    """Learn ``ln((docs + 1) / (docFreq + 1))`` per bucket from ``df``."""
    return IDF(inputCol=col, outputCol=out).fit(df)


def top_terms(df: DataFrame, id_col: str, tokens_col: str, size: int, min_docs: int) -> list[str]:
    """The ``size`` terms with the largest total count among terms found in at
    least ``min_docs`` documents, ties by term in code-point order."""
    per_doc = (
        df.select(id_col, F.explode(tokens_col).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_term = per_doc.groupBy("term").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("docs"))
    chosen = (
        per_term.filter(F.col("docs") >= min_docs)
        .orderBy(F.col("total").desc(), F.col("term").asc())
        .limit(size)
        .collect()
    )
    return [r["term"] for r in chosen]


def vocabulary_counts(df: DataFrame, id_col: str, tokens_col: str, out: str, size: int, min_docs: int) -> DataFrame:
    """Count the terms of a learned vocabulary per document (see :func:`top_terms`)."""
    vocab = top_terms(df, id_col, tokens_col, size, min_docs)
    model = CountVectorizerModel.from_vocabulary(vocab, inputCol=tokens_col, outputCol=out)
    return model.transform(df)


def token_buckets(tokens: Column, buckets: int) -> Column:
    """Each token as the name of its hash bucket, which bounds the vocabulary of a model at ``buckets`` entries."""
    return F.transform(tokens, lambda token: F.pmod(F.xxhash64(token), F.lit(buckets)).cast("string"))


def fit_word_vectors(df: DataFrame, col: str, size: int = 3, min_count: int = 0, seed: int = 42, partitions: int | None = None, iterations: int = 1):
    """Train skip-gram word vectors over token arrays.

    Training runs on ``partitions`` partitions (default: the input's), instead
    of MLlib's single-partition default.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return Word2Vec(vectorSize=size, minCount=min_count, inputCol=col, outputCol="_w2v", seed=seed, numPartitions=n, maxIter=iterations).fit(df)


def nearest_terms(terms: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` other terms with the highest cosine similarity to each term, ties by term.

    ``terms`` has ``term`` and ``bucket``, ``vectors`` one ``vector`` for each bucket. Terms of a bucket
    share its vector, so the search runs once per bucket, against the first ``k + 1`` terms of
    every bucket: its cost is bounded by the number of buckets, however many terms there are.
    """
    firsts = F.slice(F.array_sort(F.collect_list("term")), 1, k + 1)
    numbered = F.row_number().over(Window.partitionBy("bucket").orderBy("term"))
    buckets = terms.withColumn("_place", numbered).where(F.col("_place") <= k + 1).groupBy("bucket").agg(firsts.alias("names")).join(vectors, "bucket")
    entries = stored(buckets)
    table = entries.toArrow()
    if not table.num_rows:
        return terms.select("term", F.lit(1).alias("rank"), F.col("term").alias("related_term"), F.lit(0.0).alias("similarity")).limit(0)
    names = [(name, i) for i, own in enumerate(table["names"].to_pylist()) for name in own]
    names.sort()
    every = np.array(table["vector"].to_pylist())
    every /= np.maximum(np.linalg.norm(every, axis=1, keepdims=True), 1e-300)
    shared = terms.sparkSession.sparkContext.broadcast(([name for name, _ in names], every[[i for _, i in names]]))

    def search(batches):
        names, every = shared.value
        for batch in batches:
            found = []
            for vector in batch.column("vector").to_pylist():
                own = np.array(vector) / max(np.linalg.norm(vector), 1e-300)
                near = -np.round(every @ own, 12)
                last = np.partition(near, min(k, len(near) - 1))[min(k, len(near) - 1)]
                places = np.flatnonzero(near <= last)
                places = places[np.argsort(near[places], kind="stable")][: k + 1]
                found.append([{"related_term": names[i], "similarity": -near[i]} for i in places])
            kind = pa.list_(pa.struct([("related_term", pa.string()), ("similarity", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("bucket"), pa.array(found, kind)], ["bucket", "near"])

    near = entries.select("bucket", "vector").repartition("bucket").mapInArrow(search, "bucket string, near array<struct<related_term string, similarity double>>")
    others = F.slice(F.filter("near", lambda other: other["related_term"] != F.col("term")), 1, k)
    ranked = terms.join(near, "bucket").select("term", F.posexplode(others).alias("_place", "_other"))
    return ranked.select("term", (F.col("_place") + 1).alias("rank"), "_other.*")
