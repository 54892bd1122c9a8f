"""Numeric cleaning, thresholds, binning, imputation and scaling.

All of these learn at most a handful of numbers per column (a mean, a median,
quantile edges, a minimum and maximum) in one distributed aggregate, then apply
them row by row, so they scale with the table and shuffle nothing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    Binarizer,
    Bucketizer,
    Imputer,
    MaxAbsScaler,
    MinMaxScaler,
    QuantileDiscretizer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeat.functions.arrays import to_array, to_vector


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop every row with a null in any column or a NaN in any float column."""
    return df.na.drop(how="any")


def binarize(df: DataFrame, col: str, out: str, threshold: float) -> DataFrame:
    """1.0 where ``col`` is strictly above ``threshold``, else 0.0 (also for null and NaN)."""
    return Binarizer(threshold=threshold, inputCol=col, outputCol=out).transform(df)


def bucketize(df: DataFrame, col: str, out: str, splits: list[float]) -> DataFrame:
    """Index of the ``[lo, hi)`` bin holding ``col``; the last bin includes its upper edge."""
    return Bucketizer(splits=splits, inputCol=col, outputCol=out).transform(df)


def quantile_bins(
    df: DataFrame, col: str, out: str, num_bins: int, relative_error: float = 0.001
) -> DataFrame:
    """Bin ``col`` at approximate quantiles learned from ``df``.

    Edges are values of the column whose rank is within ``relative_error * n`` of
    the exact quantile rank. Equal edges collapse, leaving fewer bins.
    """
    model = QuantileDiscretizer(
        numBuckets=num_bins, inputCol=col, outputCol=out, relativeError=relative_error
    ).fit(df)
    return model.transform(df)


def impute(df: DataFrame, cols: list[str], strategy: str = "mean", relative_error: float = 0.001) -> DataFrame:
    """Replace null and NaN in ``cols`` by each column's mean or approximate median.

    The fill value is learned from the column's other values; columns keep their
    names.
    """
    tmp = [f"_{c}_filled" for c in cols]
    model = Imputer(inputCols=cols, outputCols=tmp, strategy=strategy, relativeError=relative_error).fit(df)
    out = model.transform(df)
    for c, t in zip(cols, tmp):
        out = out.withColumn(c, F.col(t)).drop(t)
    return out


def min_max_scale(df: DataFrame, vec_col: str, out: str) -> DataFrame:
    """Rescale each vector position to ``[0, 1]`` by its minimum and maximum.

    A constant position maps to 0.5.
    """
    return MinMaxScaler(inputCol=vec_col, outputCol=out).fit(df).transform(df)


def max_abs_scale(df: DataFrame, vec_col: str, out: str) -> DataFrame:
    """Divide each vector position by its largest absolute value, without centring."""
    return MaxAbsScaler(inputCol=vec_col, outputCol=out).fit(df).transform(df)


def impute_scale_assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Mean-impute ``cols``, assemble them into one vector and min-max scale it."""
    filled = [f"_{c}_filled" for c in cols]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=cols, outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="_assembled"),
            MinMaxScaler(inputCol="_assembled", outputCol="_scaled"),
        ]
    )
    scaled = pipeline.fit(df).transform(df)
    return scaled.withColumn(out, to_array("_scaled")).drop("_assembled", "_scaled", *filled)


def scale_array(df: DataFrame, arr_col: str, out: str, how: str) -> DataFrame:
    """Scale an array column per position with ``how`` in ``{"min_max", "max_abs"}``."""
    vec = df.withColumn("_vec", to_vector(F.col(arr_col)))
    fn = {"min_max": min_max_scale, "max_abs": max_abs_scale}[how]
    return fn(vec, "_vec", "_scaled").withColumn(out, to_array("_scaled")).drop("_vec", "_scaled")
