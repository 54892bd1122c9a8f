"""Jobs over the portal's promotion impressions: categorical encoding, feature
hashing, vector preparation, train/test splits, chi-square tests and click
models.

Each job takes ``(spark, tables_dir)`` and reads ``ad_impressions``. Rows that
are equal in ``impression_id`` are repeated log lines of one impression; jobs
say whether they keep the repeats or count each impression once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.functions.arrays import is_finite, is_finite_width, is_present, to_array, to_vector
from heliofeat.functions.keys import key_hash32, key_split_label
from heliofeat.operators import encoders, models, numeric, stats, vectors
from heliofeat.tables import fresh_dir, read_table

SPLIT_SEED = 100
TRAIN_SHARE = 0.7
# Weights of sessions last week, mean dwell minutes and evening share.
USER_FEATURE_WEIGHTS = [0.0, 1.0, 2.0]
CATEGORICAL = ["country", "device", "campaign"]
NUMERIC = ["hour", "mobile", "bid_price"]


def _impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_impressions")


def _one_hot_sql(source: str, col: str, extra_select: str = "") -> str:
    """SQL for frequency-ordered indices and drop-last indicators of one column."""
    return f"""
WITH r AS ({source}),
c AS (
  SELECT {col}, row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS idx, count(*) OVER () AS k
  FROM r GROUP BY {col}
)
SELECT r.impression_id{extra_select}, c.idx::DOUBLE AS {col}_index,
       list_transform(range(c.k - 1), lambda i: CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS {col}_vec
FROM r JOIN c USING ({col})
"""


# ---------------------------------------------------------------- categories

def country_string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country category index, most frequent country first."""
    df = _impressions(spark, tables_dir).filter(F.col("country").isNotNull()).select("impression_id", "country")
    model = encoders.fit_indexer(df, "country", "country_index")
    return model.transform(df)


COUNTRY_INDEX_SQL = """
WITH r AS (SELECT impression_id, country FROM ad_impressions WHERE country IS NOT NULL),
c AS (SELECT country, (row_number() OVER (ORDER BY count(*) DESC, country) - 1)::DOUBLE AS country_index
      FROM r GROUP BY country)
SELECT r.impression_id, r.country, c.country_index FROM r JOIN c USING (country)
"""


def country_index_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country strings recovered from their indices through the indexer's labels."""
    indexed = country_string_index(spark, tables_dir)
    restored = encoders.restore_categories(indexed, "country_index", "country_restored")
    return restored.select("impression_id", "country_index", "country_restored")


COUNTRY_RESTORE_SQL = """
WITH r AS (SELECT impression_id, country FROM ad_impressions WHERE country IS NOT NULL),
c AS (SELECT country, (row_number() OVER (ORDER BY count(*) DESC, country) - 1)::DOUBLE AS country_index
      FROM r GROUP BY country)
SELECT r.impression_id, c.country_index, r.country AS country_restored FROM r JOIN c USING (country)
"""


def device_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device index and its drop-last indicator vector."""
    df = _impressions(spark, tables_dir).select("impression_id", "device")
    model = encoders.fit_one_hot(df, ["device"])
    return model.transform(df).select(
        "impression_id", "device_index", to_array("device_vec").alias("device_vec")
    )


DEVICE_ONE_HOT_SQL = _one_hot_sql("SELECT impression_id, device FROM ad_impressions", "device")


def impression_feature_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nonzero buckets of the hashed bid, returning flag, campaign and device."""
    df = _impressions(spark, tables_dir).dropDuplicates(["impression_id"])
    return encoders.hashed_feature_entries(df, "impression_id", ["bid_price", "is_returning", "campaign", "device"])


def click_formula_design(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Design matrix of ``clicked ~ country + hour``."""
    df = _impressions(spark, tables_dir).filter(F.col("country").isNotNull()).select(
        "impression_id", "country", "hour", "clicked"
    )
    return encoders.formula_design(df, "clicked ~ country + hour", ["impression_id"])


CLICK_FORMULA_SQL = """
WITH r AS (SELECT impression_id, country, hour, clicked FROM ad_impressions WHERE country IS NOT NULL),
c AS (SELECT country, row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS idx, count(*) OVER () AS k
      FROM r GROUP BY country)
SELECT r.impression_id, r.clicked AS label,
       list_concat(list_transform(range(c.k - 1), lambda i: CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END::DOUBLE),
                   [r.hour::DOUBLE]) AS features
FROM r JOIN c USING (country)
"""


# ---------------------------------------------------------------- prepared features

def preparation_pipeline() -> Pipeline:
    """Indexers, one-hot encoders and assembly of the click features, as one unit."""
    stages = encoders.one_hot_pipeline(CATEGORICAL) + [
        VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features", handleInvalid="keep")
    ]
    return Pipeline(stages=stages)


def preparable(impressions: DataFrame) -> DataFrame:
    """Impressions with every column the click features need."""
    return impressions.filter(
        F.col("country").isNotNull() & F.col("mobile").isNotNull() & F.col("bid_price").isNotNull()
    )


def prepare(impressions: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the preparation once and return it with the prepared rows.

    The rows keep the source columns beside ``label`` and ``features``.
    """
    kept = preparable(impressions)
    model = preparation_pipeline().fit(kept)
    prepared = model.transform(kept).withColumn("label", F.col("clicked"))
    drop = [f"{c}_index" for c in CATEGORICAL] + [f"{c}_vec" for c in CATEGORICAL]
    return model, prepared.drop(*drop)


def write_prepared(prepared: DataFrame, path: str) -> DataFrame:
    """Write the prepared table (source columns, ``label`` and ``features``) and read it back."""
    prepared.write.mode("error").parquet(path)
    return prepared.sparkSession.read.parquet(path)


def impression_features_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and numeric feature vector of each impression, from the written prepared table."""
    _, prepared = prepare(_impressions(spark, tables_dir))
    table = write_prepared(prepared, fresh_dir(spark, "prepared-impressions"))
    return table.select("impression_id", "label", to_array("features").alias("features"))


def _indicator_cte(col: str) -> str:
    return (
        f"c_{col} AS (SELECT {col}, row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS idx, "
        f"count(*) OVER () AS k FROM r GROUP BY {col})"
    )


def _indicator_list(col: str) -> str:
    return (
        f"list_transform(range(c_{col}.k - 1), lambda i: CASE WHEN i = c_{col}.idx THEN 1.0 ELSE 0.0 END::DOUBLE)"
    )


PREPARED_FEATURES_SQL = (
    "WITH r AS (SELECT * FROM ad_impressions WHERE country IS NOT NULL AND mobile IS NOT NULL "
    "AND bid_price IS NOT NULL),\n"
    + ",\n".join(_indicator_cte(c) for c in CATEGORICAL)
    + "\nSELECT r.impression_id, r.clicked AS label, list_concat("
    + ", ".join(_indicator_list(c) for c in CATEGORICAL)
    + ", [r.hour::DOUBLE, r.mobile, r.bid_price]) AS features\nFROM r "
    + " ".join(f"JOIN c_{c} USING ({c})" for c in CATEGORICAL)
)


# ---------------------------------------------------------------- splits

def impression_key_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test side of each impression by a keyed hash of its id."""
    ids = _impressions(spark, tables_dir).select("impression_id").dropDuplicates()
    return ids.select("impression_id", key_split_label(F.col("impression_id"), SPLIT_SEED, TRAIN_SHARE).alias("split"))


KEY_SPLIT_SQL = """
SELECT DISTINCT impression_id,
  CASE WHEN ('0x' || substr(md5('100:' || impression_id::VARCHAR), 1, 8))::BIGINT < 0.7 * 4294967296
       THEN 'train' ELSE 'test' END AS split
FROM ad_impressions
"""


def impression_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random 70/30 split of impression rows, seed 100."""
    df = _impressions(spark, tables_dir).select("impression_id")
    train, test = df.randomSplit([TRAIN_SHARE, 1 - TRAIN_SHARE], seed=SPLIT_SEED)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def split_by_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of ``df`` by the keyed hash of ``key``."""
    side = key_split_label(F.col(key), SPLIT_SEED, TRAIN_SHARE)
    marked = df.withColumn("_side", side)
    return (
        marked.filter(F.col("_side") == "train").drop("_side"),
        marked.filter(F.col("_side") == "test").drop("_side"),
    )


# ---------------------------------------------------------------- vectors

def impression_vector_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, mobile flag and user features concatenated into one vector."""
    df = _impressions(spark, tables_dir).filter(
        is_present(F.col("mobile"))
        & F.col("user_features").isNotNull()
        & ~F.exists("user_features", lambda x: x.isNull() | F.isnan(x))
    ).select("impression_id", "hour", "mobile", to_vector(F.col("user_features")).alias("uf"))
    out = vectors.assemble(df, ["hour", "mobile", "uf"], "_features")
    return out.select("impression_id", to_array("_features").alias("features"))


ASSEMBLED_VECTOR_SQL = """
SELECT impression_id, list_concat([hour::DOUBLE, mobile], user_features) AS features
FROM ad_impressions
WHERE mobile IS NOT NULL AND NOT isnan(mobile) AND user_features IS NOT NULL
  AND len(list_filter(user_features, lambda x: x IS NULL OR isnan(x))) = 0
"""

_WIDTH3_FILTER = (
    "user_features IS NOT NULL AND len(user_features) = 3 "
    "AND len(list_filter(user_features, lambda x: x IS NULL OR isnan(x))) = 0"
)


def _width3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions whose user features are complete and of the declared width, as vectors."""
    df = _impressions(spark, tables_dir).filter(
        F.col("user_features").isNotNull()
        & ~F.exists("user_features", lambda x: x.isNull() | F.isnan(x))
    ).select("impression_id", "user_features", to_vector(F.col("user_features")).alias("uf"))
    return vectors.keep_width(df, "uf", 3)


def user_features_width_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions with exactly three complete user features, vectors unchanged."""
    return _width3(spark, tables_dir).select("impression_id", "user_features")


WIDTH_FILTER_SQL = f"SELECT impression_id, user_features FROM ad_impressions WHERE {_WIDTH3_FILTER}"


def user_features_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dwell minutes (position 1) of each user feature vector."""
    df = _impressions(spark, tables_dir).filter(F.size("user_features") >= 2)
    return df.select("impression_id", vectors.slice_array(F.col("user_features"), [1]).alias("sliced"))


SLICE_SQL = """
SELECT impression_id, [user_features[2]] AS sliced FROM ad_impressions
WHERE user_features IS NOT NULL AND len(user_features) >= 2
"""


def user_features_max_abs_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User features divided per position by their largest absolute value."""
    df = _width3(spark, tables_dir)
    out = numeric.max_abs_scale(df, "uf", "_scaled")
    return out.select("impression_id", to_array("_scaled").alias("scaled"))


MAX_ABS_SQL = f"""
WITH r AS (SELECT impression_id, user_features AS u FROM ad_impressions WHERE {_WIDTH3_FILTER}),
m AS (SELECT max(abs(u[1])) AS m1, max(abs(u[2])) AS m2, max(abs(u[3])) AS m3 FROM r)
SELECT impression_id, [CASE WHEN m1 = 0 THEN 0.0 ELSE u[1] / m1 END,
                       CASE WHEN m2 = 0 THEN 0.0 ELSE u[2] / m2 END,
                       CASE WHEN m3 = 0 THEN 0.0 ELSE u[3] / m3 END] AS scaled
FROM r CROSS JOIN m
"""


def user_features_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User features weighted by 0, 1 and 2."""
    df = _width3(spark, tables_dir)
    out = vectors.weight(df, "uf", "_w", USER_FEATURE_WEIGHTS)
    return out.select("impression_id", to_array("_w").alias("weighted"))


WEIGHT_SQL = f"""
SELECT impression_id, [0.0 * user_features[1], 1.0 * user_features[2], 2.0 * user_features[3]] AS weighted
FROM ad_impressions WHERE {_WIDTH3_FILTER}
"""


# ---------------------------------------------------------------- chi-square

def _chi_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _impressions(spark, tables_dir).filter(F.col("mobile").isNotNull()).select(
        "impression_id", F.col("hour").cast("double").alias("hour"), "mobile", "clicked"
    )


def click_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square independence of clicks from the hour and from the mobile flag."""
    return stats.chi_square(_chi_rows(spark, tables_dir), ["hour", "mobile"], "clicked")


def click_chi_square_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one of hour or mobile that depends most on clicks, kept per impression."""
    df = vectors.assemble(_chi_rows(spark, tables_dir), ["hour", "mobile"], "_features")
    out = stats.select_by_chi_square(df, "_features", "clicked", "_selected", 1)
    return out.select("impression_id", to_array("_selected").alias("selected"))


# ---------------------------------------------------------------- click models

def click_score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the bid price as a click score."""
    df = (
        _impressions(spark, tables_dir)
        .filter(F.col("bid_price").isNotNull())
        .select("impression_id", "bid_price", "clicked")
        .dropDuplicates(["impression_id"])
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        counts = df.agg(
            F.sum((F.col("clicked") == 1.0).cast("long")).alias("n_pos"),
            F.sum((F.col("clicked") != 1.0).cast("long")).alias("n_neg"),
        ).head()
        auc = models.roc_auc(df, "bid_price", "clicked")
    finally:
        df.unpersist()
    return spark.createDataFrame(
        [(int(counts["n_pos"] or 0), int(counts["n_neg"] or 0), auc)], "n_pos bigint, n_neg bigint, auc double"
    )


BID_AUC_SQL = """
WITH r AS (SELECT DISTINCT impression_id, bid_price, clicked FROM ad_impressions WHERE bid_price IS NOT NULL),
k AS (SELECT clicked, rank() OVER (ORDER BY bid_price) + (count(*) OVER (PARTITION BY bid_price) - 1) / 2.0 AS rk
      FROM r),
s AS (SELECT count(*) FILTER (WHERE clicked = 1.0) AS n_pos, count(*) FILTER (WHERE clicked <> 1.0) AS n_neg,
             sum(rk) FILTER (WHERE clicked = 1.0) AS rank_sum FROM k)
SELECT n_pos, n_neg, (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) AS auc FROM s
"""


def _prepared_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    _, prepared = prepare(_impressions(spark, tables_dir))
    rows = prepared.select("impression_id", "label", "features")
    return split_by_key(rows, "impression_id")


def _evaluate(model, test: DataFrame) -> float:
    scored = model.transform(test).select(models.positive_probability().alias("score"), "label")
    return models.roc_auc(scored, "score", "label")


def click_logistic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ROC AUC of a default logistic click model on a keyed 70/30 split."""
    train, test = _prepared_split(spark, tables_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train, n_test = train.count(), test.count()
        model = models.logistic().fit(train)
        auc = _evaluate(model, test)
    finally:
        train.unpersist()
    return spark.createDataFrame([(n_train, n_test, auc)], "n_train bigint, n_test bigint, auc double")


def compare_classifiers(spark: SparkSession, train: DataFrame, test: DataFrame, balance_tree: bool = False) -> DataFrame:
    """Fit logistic regression, a depth-3 tree and a 20-tree forest on the same
    training rows (persisted once) and report each model's held-out ROC AUC.

    ``balance_tree`` trains the tree with balancing class weights, for labels of
    which one class is rare (see :func:`heliofeat.operators.models.balancing_weights`).
    """
    if balance_tree:
        train = train.withColumn("_weight", models.balancing_weights(train, "label"))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train, n_test = train.count(), test.count()
        estimators = {
            "logistic": models.logistic(max_iter=10),
            "decision_tree": models.decision_tree(max_depth=3, weight_col="_weight" if balance_tree else None),
            "random_forest": models.random_forest(num_trees=20),
        }
        rows = [(name, n_train, n_test, _evaluate(est.fit(train), test)) for name, est in estimators.items()]
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, auc double")


def click_classifier_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic, tree and forest click models compared by held-out ROC AUC."""
    train, test = _prepared_split(spark, tables_dir)
    return compare_classifiers(spark, train, test, balance_tree=True)


CLICK_PENALTIES = [0.0, 0.001, 0.1]
FOLDS = 3


def penalty_search(impressions: DataFrame, model_path: str) -> DataFrame:
    """Mean held-out AUC of each penalty; saves the model refitted on all rows with the best one.

    Folds follow a keyed hash of the impression. Categories are learned from the training folds only: one that
    first occurs in the tested fold has no indicator and changes nothing.
    """
    usable = F.col("country").isNotNull() & is_finite(F.col("mobile")) & is_finite(F.col("bid_price"))
    fold = (key_hash32(F.col("impression_id"), SPLIT_SEED) % FOLDS).cast("int")
    rows = impressions.where(usable).dropDuplicates(["impression_id"]).select(*CATEGORICAL, *NUMERIC, F.col("clicked").alias("label"), fold.alias("fold"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        click_model = models.logistic()
        indexer, encoder, assembler = preparation_pipeline().getStages()
        estimator = Pipeline(stages=[indexer.setHandleInvalid("keep"), encoder, assembler, click_model])
        grid = ParamGridBuilder().addGrid(click_model.regParam, CLICK_PENALTIES).build()
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability", metricName="areaUnderROC", numBins=0)
        search = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=auc, numFolds=FOLDS, foldCol="fold", parallelism=len(grid))
        found = search.fit(rows)
        found.bestModel.write().save(model_path)
        n_rows = rows.count()
    finally:
        rows.unpersist()
    scores = [float(score) for score in found.avgMetrics]
    best = scores.index(max(scores))
    result = [(penalty, n_rows, score, i == best) for i, (penalty, score) in enumerate(zip(CLICK_PENALTIES, scores))]
    return impressions.sparkSession.createDataFrame(result, "reg_param double, n_rows bigint, mean_auc double, best boolean")


def click_penalty_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalty of the click model by three-fold cross-validation."""
    return penalty_search(_impressions(spark, tables_dir), fresh_dir(spark, "click-model"))


def impression_user_feature_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two principal components of complete user features."""
    rows = _impressions(spark, tables_dir).where(is_finite_width(F.col("user_features"), 3))
    return vectors.principal_components(rows.select("impression_id", to_vector(F.col("user_features")).alias("uf")), "uf", 2).select("impression_id", "pc1", "pc2")


def logistic_fit_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click model fitted on all prepared rows, summarised per probability band."""
    _, prepared = prepare(_impressions(spark, tables_dir))
    rows = prepared.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = models.logistic(max_iter=300, tol=1e-10).fit(rows)
        scored = model.transform(rows)
        # At most ten bands: a model-sized result.
        bands = models.probability_bands(scored, models.positive_probability(), "label").collect()
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [tuple(b) for b in bands],
        "bin int, n_rows bigint, mean_probability double, mean_label double, mean_residual double",
    )
