"""Jobs over technician notes: tokenisation, stop words, n-grams, hashed and
vocabulary counts, TF-IDF, word vectors, near-duplicate search and the
sensor-fault text classifier.

Each job takes ``(spark, tables_dir)`` and reads ``station_notes``. ``fault`` is
1 when a checked note was marked as reporting a sensor fault, 0 when not, and
null while the note is unchecked (unreviewed).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    HashingTF,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    Tokenizer,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliofeat.functions.arrays import to_array, vector_entries
from heliofeat.functions.keys import key_in_train
from heliofeat.functions.text import shingles, words
from heliofeat.functions.udf import token_count
from heliofeat.operators import models, set_joins, similarity, stats, text
from heliofeat.tables import read_table, stored

SPLIT_SEED = 100
TRAIN_SHARE = 0.7
HASH_BUCKETS = 262144
# A phrase technicians use for a failed desiccant and a wet dome.
FAULT_PHRASE = "moisture inside the dome desiccant saturated pink"
NEAR_COPY_DISTANCE = 0.3
SHINGLE_WORDS = 3


def _notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_notes")


def _stop_words_sql_list() -> str:
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in text.ENGLISH_STOP_WORDS)
    return f"[{quoted}]"


# Lower-cased text split at single white-space characters, trailing empties dropped.
_WS_TOKENS_SQL = (
    "CASE WHEN rtrim(lower(text), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' "
    "AND text <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rtrim(lower(text), ' ' || chr(9) || chr(10) "
    "|| chr(11) || chr(12) || chr(13)), '[ \\t\\n\\x0B\\f\\r]') END"
)
_REGEX_TOKENS_SQL = "regexp_extract_all(lower(text), '[a-z0-9_]+')"


# ---------------------------------------------------------------- tokens

def whitespace_tokens(notes: DataFrame) -> DataFrame:
    return text.whitespace_tokens(notes, "text", "tokens")


def regex_tokens(notes: DataFrame) -> DataFrame:
    return text.regex_tokens(notes, "text", "tokens")


def note_whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case tokens of each note split at single white-space characters."""
    return whitespace_tokens(_notes(spark, tables_dir)).select("note_id", "tokens")


WHITESPACE_TOKENS_SQL = f"SELECT note_id, {_WS_TOKENS_SQL} AS tokens FROM station_notes"


def note_regex_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of each note cut at every non-word character."""
    return regex_tokens(_notes(spark, tables_dir)).select("note_id", "tokens")


REGEX_TOKENS_SQL = f"SELECT note_id, {_REGEX_TOKENS_SQL} AS tokens FROM station_notes"


def note_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each note under both tokenisations."""
    notes = _notes(spark, tables_dir).select("note_id", "text")
    ws = text.whitespace_tokens(notes, "text", "_ws")
    both = text.regex_tokens(ws, "text", "_rx")
    return both.select(
        "note_id",
        token_count(F.col("_ws")).alias("n_whitespace"),
        token_count(F.col("_rx")).alias("n_regex"),
    )


TOKEN_COUNTS_SQL = (
    f"SELECT note_id, len({_WS_TOKENS_SQL})::INTEGER AS n_whitespace, "
    f"len({_REGEX_TOKENS_SQL})::INTEGER AS n_regex FROM station_notes"
)


def note_stop_words_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White-space tokens of each note without English stop words."""
    tokens = whitespace_tokens(_notes(spark, tables_dir)).select("note_id", "tokens")
    return text.remove_stop_words(tokens, "tokens", "filtered").select("note_id", "filtered")


STOP_WORDS_REMOVED_SQL = (
    f"SELECT note_id, list_filter({_WS_TOKENS_SQL}, lambda t: NOT list_contains({_stop_words_sql_list()}, lower(t))) "
    "AS filtered FROM station_notes"
)


def note_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent pairs of regex tokens of each note."""
    tokens = regex_tokens(_notes(spark, tables_dir)).select("note_id", "tokens")
    return text.ngrams(tokens, "tokens", "bigrams", 2).select("note_id", "bigrams")


BIGRAMS_SQL = f"""
WITH r AS (SELECT note_id, {_REGEX_TOKENS_SQL} AS t FROM station_notes)
SELECT note_id, CASE WHEN len(t) < 2 THEN []::VARCHAR[]
                     ELSE list_transform(range(len(t) - 1), lambda i: t[i + 1] || ' ' || t[i + 2]) END AS bigrams
FROM r
"""


# ---------------------------------------------------------------- counts and weights

def _hashed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = whitespace_tokens(_notes(spark, tables_dir)).select("note_id", "tokens")
    return text.hashed_counts(tokens, "tokens", "counts", num_features=20)


def note_hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each note in 20 hash buckets, as sparse entries."""
    counts = _hashed_counts(spark, tables_dir)
    return vector_entries(counts, "counts", ["note_id"], "bucket", "count", drop_zeros=True)


def note_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts weighted by inverse document frequency over all notes."""
    counts = _hashed_counts(spark, tables_dir)
    weighted = text.fit_idf(counts, "counts", "weights").transform(counts)
    return vector_entries(weighted, "weights", ["note_id"], "bucket", "tf_idf", drop_zeros=False)


def note_count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of a learned three-term vocabulary in each note."""
    tokens = regex_tokens(_notes(spark, tables_dir)).select("note_id", "tokens")
    vocab = text.top_terms(tokens, "note_id", "tokens", size=3, min_docs=2)
    model = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="_counts")
    entries = vector_entries(model.transform(tokens), "_counts", ["note_id"], "_pos", "count", drop_zeros=True)
    terms = F.array(*[F.lit(t) for t in vocab])
    return entries.select("note_id", terms[F.col("_pos")].alias("term"), "count")


COUNT_VECTORS_SQL = f"""
WITH t AS (SELECT note_id, unnest({_REGEX_TOKENS_SQL}) AS term FROM station_notes),
c AS (SELECT note_id, term, count(*) AS n FROM t GROUP BY note_id, term),
v AS (SELECT term FROM c GROUP BY term HAVING count(*) >= 2 ORDER BY sum(n) DESC, term LIMIT 3)
SELECT c.note_id, c.term, c.n::DOUBLE AS count FROM c JOIN v USING (term)
"""


def note_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-dimensional skip-gram vectors; each note gets the mean of its tokens' vectors."""
    tokens = regex_tokens(_notes(spark, tables_dir)).select("note_id", text.token_buckets(F.col("tokens"), HASH_BUCKETS).alias("tokens"))
    model = text.fit_word_vectors(tokens, "tokens", size=3, min_count=0, seed=42)
    return model.transform(tokens).select("note_id", to_array("_w2v").alias("vector"))


TERM_NOTES = 5


def related_terms(notes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` terms used most like each term, by word vectors.

    A term is a word without digits found in at least ``TERM_NOTES`` notes. The vectors belong to hash
    buckets of the words, so the model's size does not depend on the number of words.
    """
    spelled = F.filter(words(F.col("text")), lambda word: ~word.rlike(r"\p{N}"))
    rows = stored(notes.select(spelled.alias("_words")).where(F.size("_words") > 0))
    found = rows.select(F.explode(F.array_distinct("_words")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    terms = found.where(F.col("n") >= TERM_NOTES).select("term", text.token_buckets(F.array("term"), HASH_BUCKETS)[0].alias("bucket"))
    if rows.isEmpty():
        return terms.selectExpr("term", "1 AS rank", "term AS related_term", "0.0D AS similarity")
    model = text.fit_word_vectors(rows.select(text.token_buckets(F.col("_words"), HASH_BUCKETS).alias("_buckets")), "_buckets", size=32, iterations=5)
    vectors = model.getVectors().select(F.col("word").alias("bucket"), to_array("vector").alias("vector"))
    return text.nearest_terms(stored(terms), vectors, k)


def note_related_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words used alike in the notes, so that a search for a fault also finds its other names."""
    return related_terms(_notes(spark, tables_dir))


# ---------------------------------------------------------------- similarity

def word_shingles(notes: DataFrame) -> DataFrame:
    """``(note_id, shingles)``: distinct word triples of notes with at least three words."""
    w = notes.select("note_id", words(F.col("text")).alias("_w"))
    return w.filter(F.size("_w") >= SHINGLE_WORDS).select("note_id", shingles(F.col("_w"), SHINGLE_WORDS).alias("shingles"))


def note_minhash_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five MinHash values per note over its set of word three-shingles."""
    sh = word_shingles(_notes(spark, tables_dir))
    return similarity.minhash_signatures(sh, "shingles", "signature", tables=5).select("note_id", "signature")


def note_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of notes whose word three-shingle sets are closer than 0.3 in Jaccard distance."""
    sh = word_shingles(_notes(spark, tables_dir))
    return similarity.jaccard_threshold_join(sh, "note_id", "shingles", NEAR_COPY_DISTANCE, "note_id_a", "note_id_b")


_WORDS_SQL = "regexp_extract_all(lower(text), '[\\pL\\pN]+')"

NEAR_DUPLICATES_SQL = f"""
WITH w AS (SELECT note_id, {_WORDS_SQL} AS w FROM station_notes),
s AS (SELECT note_id, list_distinct(list_transform(range(len(w) - 2),
        lambda i: w[i + 1] || ' ' || w[i + 2] || ' ' || w[i + 3])) AS s FROM w WHERE len(w) >= 3),
d AS (SELECT a.note_id AS note_id_a, b.note_id AS note_id_b,
             1.0 - len(list_intersect(a.s, b.s)) / (len(a.s) + len(b.s) - len(list_intersect(a.s, b.s)))::DOUBLE
               AS distance
      FROM s a JOIN s b ON a.note_id < b.note_id)
SELECT * FROM d WHERE distance < 0.3
"""


def note_nearest_phrase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two notes whose word sets are closest to the fault phrase."""
    notes = _notes(spark, tables_dir).select("note_id", F.array_distinct(words(F.col("text"))).alias("_w"))
    key = F.array_distinct(words(F.lit(FAULT_PHRASE)))
    return similarity.nearest(notes, "note_id", similarity.jaccard_distance(F.col("_w"), key), 2)


NEAREST_PHRASE_SQL = f"""
WITH w AS (SELECT note_id, list_distinct({_WORDS_SQL}) AS w FROM station_notes),
k AS (SELECT list_distinct(regexp_extract_all('{FAULT_PHRASE}', '[\\pL\\pN]+')) AS k),
d AS (SELECT note_id, 1.0 - len(list_intersect(w, k)) / (len(w) + len(k) - len(list_intersect(w, k)))::DOUBLE
        AS distance FROM w CROSS JOIN k)
SELECT note_id, distance FROM d ORDER BY distance, note_id LIMIT 2
"""


# ---------------------------------------------------------------- reviewed and unreviewed notes

# Distance between word sets from which two notes have nothing to do with each other.
RELATED_NOTE_DISTANCE = 0.6


def carry_over_reviews(notes: DataFrame) -> DataFrame:
    """For each unreviewed note, the verdicts of all reviewed near copies and the nearest of them."""
    rows = stored(set_joins.with_elements(word_shingles(notes), "shingles").join(notes.select("note_id", "fault"), "note_id"))
    new, reviewed_rows = rows.where("fault is null"), rows.where("fault is not null")
    groups = stored(new.groupBy("elements").agg(F.min("note_id").alias("new_group")))
    totals = [F.min("note_id").alias("archive_group"), F.count(F.lit(1)).alias("n"), F.sum("fault").alias("n_fault")]
    archive = stored(reviewed_rows.groupBy("elements").agg(*totals))
    near = set_joins.closer_than(groups, archive, "new_group", "archive_group", NEAR_COPY_DISTANCE).join(archive.drop("elements"), "archive_group")
    nearest = F.min(F.struct("distance", "archive_group"))
    verdicts = near.groupBy("new_group").agg(F.sum("n").alias("n_matches"), (F.sum("n_fault") / F.sum("n")).alias("fault_share"), nearest.alias("nearest"))
    # Copies of a note get the result of their group.
    results = new.join(groups.join(verdicts, "new_group"), "elements").drop("elements", "fault")
    return notes.where("fault is null").select("note_id").join(results, "note_id", "left").select(
        "note_id",
        F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
        "fault_share",
        F.col("nearest.archive_group").alias("nearest_note_id"),
        F.col("nearest.distance").alias("nearest_distance"),
    )


def note_review_carry_over(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts that reviewers gave to near copies of each unreviewed note."""
    return carry_over_reviews(_notes(spark, tables_dir).select("note_id", "text", "fault"))


REVIEW_CARRY_OVER_SQL = f"""
WITH w AS (SELECT note_id, fault, {_WORDS_SQL} AS w FROM station_notes),
s AS (SELECT note_id, fault, list_distinct(list_transform(range(len(w) - 2),
        lambda i: w[i + 1] || ' ' || w[i + 2] || ' ' || w[i + 3])) AS s FROM w WHERE len(w) >= 3),
d AS (SELECT a.note_id, b.note_id AS other, b.fault,
             1.0 - len(list_intersect(a.s, b.s)) / (len(a.s) + len(b.s) - len(list_intersect(a.s, b.s)))::DOUBLE
               AS distance
      FROM s a JOIN s b ON a.fault IS NULL AND b.fault IS NOT NULL),
m AS (SELECT note_id, count(*) AS n, avg(fault) AS share, min((distance, other)) AS nearest
      FROM d WHERE distance < {NEAR_COPY_DISTANCE} GROUP BY note_id)
SELECT note_id, coalesce(n, 0) AS n_matches, share AS fault_share, nearest[2] AS nearest_note_id, nearest[1] AS nearest_distance
FROM station_notes LEFT JOIN m USING (note_id) WHERE fault IS NULL
"""


def fault_neighbours(notes: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` unreviewed notes nearest to each fault note by their sets of words."""
    rows = notes.select("note_id", "fault", words(F.col("text")).alias("_words"))
    faults = set_joins.with_elements(rows.where("fault = 1"), "_words")
    groups = stored(faults.groupBy("elements").agg(F.min("note_id").alias("fault_group")))
    unreviewed = set_joins.with_elements(rows.where("fault is null"), "_words")
    first = F.row_number().over(Window.partitionBy("elements").orderBy("note_id"))
    archive = unreviewed.withColumn("_place", first).where(F.col("_place") <= k).groupBy("elements").agg(F.array_sort(F.collect_list("note_id")).alias("members"))
    near = set_joins.nearest_sets(groups, archive, "fault_group", k, RELATED_NOTE_DISTANCE)
    members = faults.join(groups, "elements").select(F.col("note_id").alias("fault_note_id"), "fault_group")
    return members.join(near, "fault_group").select("fault_note_id", "rank", F.col("member").alias("note_id"), "distance")


def note_fault_phrase_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two unreviewed notes that read most like each fault note."""
    return fault_neighbours(_notes(spark, tables_dir))


def fault_terms(notes: DataFrame) -> DataFrame:
    """Per language, the notes with and without a fault that hold each word, and how much the two are linked."""
    rows = notes.where("fault is not null").select("lang", "fault", words(F.col("text")).alias("_words"))
    found = stats.term_chi_square(rows, "lang", "_words", "fault", text.stop_words_by_language(notes.sparkSession))
    return found.withColumnsRenamed({"n_positive": "n_fault", "n_negative": "n_other"})


def fault_terms_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that set fault notes apart from others, without the language's stop words."""
    return fault_terms(_notes(spark, tables_dir))


# ---------------------------------------------------------------- fault classifier

def fault_pipeline() -> Pipeline:
    """White-space tokens, 262,144 hashed counts and a 10-iteration logistic model."""
    return Pipeline(
        stages=[
            Tokenizer(inputCol="text", outputCol="_tokens"),
            HashingTF(inputCol="_tokens", outputCol="features", numFeatures=HASH_BUCKETS),
            models.logistic(max_iter=10, reg_param=0.001),
        ]
    )


def reviewed(notes: DataFrame) -> DataFrame:
    return notes.filter(F.col("fault").isNotNull()).select("note_id", "text", F.col("fault").cast("double").alias("label"))


def unreviewed(notes: DataFrame) -> DataFrame:
    return notes.filter(F.col("fault").isNull()).select("note_id", "text")


def fit_fault_classifier(notes: DataFrame) -> PipelineModel:
    """Fit the fault classifier on every reviewed note."""
    train = reviewed(notes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fault_pipeline().fit(train)
    finally:
        train.unpersist()


AUDIT_PARTS = 5


def audit_labels(notes: DataFrame) -> DataFrame:
    """Chance of a fault for every reviewed note, by a classifier that saw neither its label nor those of notes with the same words.

    Notes are dealt into parts by a hash of their words; each part is scored by a model of the other parts.
    ``probability`` is null where all reviewed notes have the same words.
    """
    tokens = F.coalesce(words(F.col("text")), F.array().cast("array<string>"))
    rows = notes.where("fault is not null").select("note_id", "fault", F.col("fault").cast("double").alias("label"), tokens.alias("_words"))
    rows = stored(rows.withColumn("_hash", F.xxhash64("_words")).withColumn("_part", F.pmod("_hash", F.lit(AUDIT_PARTS))))
    found = rows.agg(F.collect_set("_part"), F.max("_hash")).head()
    parts = found[0]
    if len(parts) == 1:
        # Few different notes can all fall into one part; one of them then makes its own.
        rows = rows.withColumn("_part", (F.col("_hash") == found[1]).cast("long"))
        parts = [0, 1]
    stages = [NGram(n=2, inputCol="_words", outputCol="_pairs"), SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")]
    counts = HashingTF(inputCol="_terms", outputCol="features", numFeatures=HASH_BUCKETS, binary=True)
    features = stored(Pipeline(stages=[*stages, counts]).fit(rows).transform(rows).select("note_id", "fault", "label", "features", "_part"))
    if not parts:
        return features.select("note_id", "fault", F.col("label").alias("probability"), F.col("label").alias("doubt"))

    def score(part: int) -> DataFrame:
        own, others = features.where(F.col("_part") == part), features.where(F.col("_part") != part)
        labels = {row.label for row in others.select("label").distinct().collect()}
        if len(labels) > 1:
            return models.logistic(max_iter=20, reg_param=0.01).fit(others).transform(own).withColumn("probability", models.positive_probability())
        return own.withColumn("probability", F.lit(labels.pop() if labels else None).cast("double"))

    with ThreadPoolExecutor(AUDIT_PARTS) as fits:
        scored = [rows.select("note_id", "fault", "probability") for rows in fits.map(score, sorted(parts))]
    return reduce(DataFrame.union, scored).withColumn("doubt", F.abs(F.col("fault") - F.col("probability")))


def note_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed notes with the doubt about their fault label; the most doubtful deserve a second look."""
    return audit_labels(_notes(spark, tables_dir))


def score_notes(model: PipelineModel, notes: DataFrame) -> DataFrame:
    """``(note_id, probability, prediction)`` of a fitted fault classifier."""
    scored = model.transform(notes)
    return scored.select(
        "note_id",
        models.positive_probability().alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def note_fault_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault probability of every unreviewed note from a classifier fitted on reviewed notes."""
    notes = _notes(spark, tables_dir)
    model = fit_fault_classifier(notes)
    return score_notes(model, unreviewed(notes))


def _keyed_split(notes: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = reviewed(notes).withColumn("_train", key_in_train(F.col("note_id"), SPLIT_SEED, TRAIN_SHARE))
    return rows.filter("_train").drop("_train"), rows.filter(~F.col("_train")).drop("_train")


def _held_out_auc(spark: SparkSession, pipeline: Pipeline, notes: DataFrame) -> DataFrame:
    train, test = _keyed_split(notes)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train, n_test = train.count(), test.count()
        model = pipeline.fit(train)
        scored = model.transform(test).select(models.positive_probability().alias("score"), "label")
        auc = models.roc_auc(scored, "score", "label")
    finally:
        train.unpersist()
    return spark.createDataFrame([(n_train, n_test, auc)], "n_train bigint, n_test bigint, auc double")


def note_fault_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ROC AUC of the fault classifier on a keyed 30 percent of reviewed notes."""
    return _held_out_auc(spark, fault_pipeline(), _notes(spark, tables_dir))


def tfidf_fault_pipeline() -> Pipeline:
    """Regex tokens without stop words plus their bigrams, hashed, IDF-weighted, logistic."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="_tokens", pattern="\\W", gaps=True, minTokenLength=1),
            StopWordsRemover(inputCol="_tokens", outputCol="_words", stopWords=text.english_stop_words()),
            NGram(n=2, inputCol="_words", outputCol="_bigrams"),
            SQLTransformer(statement="SELECT *, concat(_words, _bigrams) AS _terms FROM __THIS__"),
            HashingTF(inputCol="_terms", outputCol="_counts", numFeatures=HASH_BUCKETS),
            IDF(inputCol="_counts", outputCol="features"),
            models.logistic(max_iter=10, reg_param=0.001),
        ]
    )


def note_tfidf_fault_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ROC AUC of a fault classifier on word and bigram TF-IDF features."""
    return _held_out_auc(spark, tfidf_fault_pipeline(), _notes(spark, tables_dir))
