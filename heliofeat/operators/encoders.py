"""Categorical encoders: indexing, one-hot indicators, feature hashing, formulas.

Indexing follows MLlib's ``frequencyDesc`` order: index 0 is the most frequent
value, ties go to the smaller string in code-point order, and values compare
exactly as stored, so ``"DE"``, ``"de"`` and ``" DE"`` are three categories.
The learned labels are model-sized (one entry per category) and travel in the
column metadata, so an index can be turned back into its value later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    FeatureHasher,
    IndexToString,
    OneHotEncoder,
    RFormula,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame

from heliofeat.functions.arrays import to_array, vector_entries


def fit_indexer(df: DataFrame, col: str, out: str, handle_invalid: str = "error") -> StringIndexerModel:
    """Learn the category order of ``col`` over ``df``: most frequent first."""
    return StringIndexer(
        inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    ).fit(df)


def restore_categories(df: DataFrame, index_col: str, out: str, labels: list[str] | None = None) -> DataFrame:
    """Turn a category index back into its value.

    Uses the labels carried in the index column's metadata, or ``labels`` when the
    metadata has been lost by a computed column.
    """
    stage = IndexToString(inputCol=index_col, outputCol=out)
    if labels is not None:
        stage = stage.setLabels(labels)
    return stage.transform(df)


def one_hot_pipeline(cols: list[str], drop_last: bool = True) -> list:
    """Indexer and one-hot stages for each column, outputs ``<col>_index`` and ``<col>_vec``."""
    # One multi-column indexer learns every column's categories in a single pass.
    stages: list = [
        StringIndexer(
            inputCols=list(cols),
            outputCols=[f"{c}_index" for c in cols],
            stringOrderType="frequencyDesc",
        )
    ]
    stages.append(
        OneHotEncoder(
            inputCols=[f"{c}_index" for c in cols],
            outputCols=[f"{c}_vec" for c in cols],
            dropLast=drop_last,
        )
    )
    return stages


def fit_one_hot(df: DataFrame, cols: list[str], drop_last: bool = True) -> PipelineModel:
    """Fit indexers and one-hot encoders for ``cols`` as one reusable model."""
    return Pipeline(stages=one_hot_pipeline(cols, drop_last)).fit(df)


def hash_features(df: DataFrame, cols: list[str], out: str = "features", num_features: int = 262144) -> DataFrame:
    """Hash mixed columns into one sparse vector of ``num_features`` buckets.

    A numeric column adds its value at the bucket of its name; a string or
    boolean column adds 1.0 at the bucket of ``name=value``. Nulls add nothing,
    and colliding entries add up.
    """
    return FeatureHasher(inputCols=cols, outputCol=out, numFeatures=num_features).transform(df)


def hashed_feature_entries(df: DataFrame, id_col: str, cols: list[str], num_features: int = 262144) -> DataFrame:
    """``(id, bucket, value)`` rows for the nonzero buckets of :func:`hash_features`."""
    hashed = hash_features(df.select(id_col, *cols), cols, "_hashed", num_features)
    return vector_entries(hashed, "_hashed", [id_col], position="bucket", value="value", drop_zeros=True)


def formula_design(df: DataFrame, formula: str, keep: list[str]) -> DataFrame:
    """Label and design matrix of an R-style formula such as ``y ~ a + b``.

    String terms are indexed by frequency and one-hot encoded without their last
    level; numeric terms pass through. The features come back as an array.
    """
    model = RFormula(
        formula=formula,
        featuresCol="_features",
        labelCol="_label",
        stringIndexerOrderType="frequencyDesc",
    ).fit(df)
    return model.transform(df).select(
        *keep, "_label", to_array("_features").alias("features")
    ).withColumnRenamed("_label", "label")
