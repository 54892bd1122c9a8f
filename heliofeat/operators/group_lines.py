"""Straight-line fits for many groups at once.

A line needs only the count, means and second moments of its rows. They are aggregated for
all groups in one pass, combined before the shuffle, and moments of small groups merge
into those of larger ones without another look at the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows, means, summed squares and products of the deviations, and the ranges of x and y.
MOMENTS = ["n", "mean_x", "mean_y", "xx", "xy", "yy", "low_x", "high_x", "low_y", "high_y"]


def moments(rows: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """The ``MOMENTS`` of ``y`` against ``x`` in each group; both are finite numbers."""
    n = F.count(F.lit(1))
    return rows.groupBy(*keys).agg(
        n.alias("n"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"),
        (n * F.var_pop(x)).alias("xx"), (n * F.covar_pop(x, y)).alias("xy"), (n * F.var_pop(y)).alias("yy"),
        F.min(x).alias("low_x"), F.max(x).alias("high_x"), F.min(y).alias("low_y"), F.max(y).alias("high_y"),
    )


def merge(groups: DataFrame, keys: list[str]) -> DataFrame:
    """The ``MOMENTS`` of larger groups, from those of their parts."""
    whole = Window.partitionBy(*keys)
    mean = lambda name: F.sum(F.col("n") * F.col(name)).over(whole) / F.sum("n").over(whole)
    away = groups.withColumns({"_x": F.col("mean_x") - mean("mean_x"), "_y": F.col("mean_y") - mean("mean_y"), "_mean_x": mean("mean_x"), "_mean_y": mean("mean_y")})
    spread = lambda name, a, b: F.sum(F.col(name) + F.col("n") * F.col(a) * F.col(b)).alias(name)
    return away.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.first("_mean_x").alias("mean_x"), F.first("_mean_y").alias("mean_y"),
        spread("xx", "_x", "_x"), spread("xy", "_x", "_y"), spread("yy", "_y", "_y"),
        F.min("low_x").alias("low_x"), F.max("high_x").alias("high_x"), F.min("low_y").alias("low_y"), F.max("high_y").alias("high_y"),
    )


def ridge_slope(penalty: float) -> Column:
    """Slope of ``y`` on ``x`` with an intercept, for an L2 penalty on standardised data.

    It is null where ``x`` has fewer than two values, and 0 where ``y`` is constant.
    """
    deviation = F.sqrt(F.col("yy") / F.col("n"))
    fitted = F.col("xy") / F.col("xx") / (1 + penalty / deviation)
    return F.when(F.col("low_x") == F.col("high_x"), None).when(F.col("low_y") == F.col("high_y"), 0.0).otherwise(fitted)
