"""Model fitting, scoring and evaluation.

Fits run on MLlib: each iteration is one distributed pass and only the
coefficients or tree nodes reach the driver. Scoring is a per-row transform.
Evaluation metrics are computed as distributed aggregates; the ROC AUC uses
every distinct score as a threshold (no binning), so tied scores count half.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LineFit:
    """A fitted straight line ``y = intercept + slope * x``."""

    reg_param: float
    slope: float
    intercept: float


def fit_lines(df: DataFrame, features_col: str, label_col: str, reg_params: list[float]) -> list[LineFit]:
    """Least-squares fits of a one-feature model, one per L2 penalty.

    Uses the normal-equation solver on standardised data, so with one feature
    the ridge slope is ``ols_slope / (1 + reg_param / stddev_pop(y))``. Cache
    ``df`` first when fitting several penalties.
    """
    lr = LinearRegression(featuresCol=features_col, labelCol=label_col, elasticNetParam=0.0, solver="normal")
    maps = [{lr.regParam: float(r)} for r in reg_params]
    models = lr.fit(df, maps)
    return [
        LineFit(float(r), float(m.coefficients[0]), float(m.intercept)) for r, m in zip(reg_params, models)
    ]


def line_errors(df: DataFrame, x_col: str, y_col: str, fits: list[LineFit]) -> tuple[int, list[float]]:
    """Row count and root mean squared error of each line, in one pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(fits):
        resid = F.col(y_col) - F.lit(f.intercept) - F.lit(f.slope) * F.col(x_col)
        aggs.append(F.sqrt(F.avg(resid * resid)).alias(f"rmse{i}"))
    row = df.agg(*aggs).head()
    return int(row["n"]), [float(row[f"rmse{i}"]) for i in range(len(fits))]


def logistic(max_iter: int = 100, reg_param: float = 0.0, tol: float = 1e-6, features_col: str = "features", label_col: str = "label") -> LogisticRegression:
    """Logistic regression with an intercept (binomial for two classes)."""
    return LogisticRegression(featuresCol=features_col, labelCol=label_col, maxIter=max_iter, regParam=reg_param, tol=tol)


def decision_tree(
    max_depth: int = 3, seed: int = 42, features_col: str = "features", label_col: str = "label",
    weight_col: str | None = None,
) -> DecisionTreeClassifier:
    """Gini decision tree over 32 bins per feature, optionally with row weights."""
    tree = DecisionTreeClassifier(featuresCol=features_col, labelCol=label_col, maxDepth=max_depth, seed=seed)
    if weight_col:
        tree = tree.setWeightCol(weight_col)
    return tree


def balancing_weights(rows: DataFrame, label_col: str = "label") -> F.Column:
    """Inverse-frequency class weights.

    MLlib merges sibling leaves that predict the same class. When one class is
    rare every leaf predicts the common one, so an unweighted tree collapses to
    its root and scores every row alike. Weighting each class by
    ``rows / (classes * class rows)`` keeps the splits; within a fitted tree a leaf's
    weighted class-1 probability orders leaves exactly as their plain
    class-1 rate does.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    total = sum(counts.values())
    weight = F.lit(1.0)
    for value, n in counts.items():
        weight = F.when(F.col(label_col) == value, total / (len(counts) * n)).otherwise(weight)
    return weight


def random_forest(num_trees: int = 20, seed: int = 42, features_col: str = "features", label_col: str = "label") -> RandomForestClassifier:
    """Forest of bootstrapped trees that averages their class probabilities."""
    return RandomForestClassifier(featuresCol=features_col, labelCol=label_col, numTrees=num_trees, seed=seed)


def positive_probability(prob_col: str = "probability") -> F.Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(F.col(prob_col))[1]


def roc_auc(scored: DataFrame, score_col: str, label_col: str = "label") -> float:
    """Exact area under the ROC curve of a numeric score against a 0/1 label.

    Every distinct score is a threshold, so tied scores share their average
    rank, as in the rank-sum formula.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.select(F.col(score_col).cast("double").alias(score_col), F.col(label_col).cast("double").alias(label_col))))


def probability_bands(scored: DataFrame, prob: F.Column, label_col: str, bands: int = 10) -> DataFrame:
    """Per band of predicted probability: rows, mean probability, observed rate, residual."""
    band = F.least(F.floor(prob * bands), F.lit(bands - 1)).cast("int")
    return (
        scored.select(band.alias("bin"), prob.alias("_p"), F.col(label_col).alias("_y"))
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("_p").alias("mean_probability"),
            F.avg("_y").alias("mean_label"),
        )
        .withColumn("mean_residual", F.col("mean_label") - F.col("mean_probability"))
    )


def leaf_profile(tree_model, rows: DataFrame, label_col: str = "label") -> DataFrame:
    """Per tree leaf: rows routed there, the leaf's class and its accuracy on them."""
    scored = tree_model.setLeafCol("_leaf").transform(rows)
    return (
        scored.groupBy(F.col("_leaf").cast("int").alias("leaf_id"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.first(tree_model.getPredictionCol()).alias("predicted_class"),
            F.avg((F.col(label_col) == F.col(tree_model.getPredictionCol())).cast("double")).alias("accuracy"),
        )
    )
