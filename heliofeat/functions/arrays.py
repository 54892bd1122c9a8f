"""Column expressions for array and vector columns.

Feature vectors travel between MLlib stages as ``VectorUDT`` and leave a job as
plain ``array<double>`` columns or ``(position, value)`` rows, which any SQL
engine can read. Everything here is a JVM-side expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_no_missing(arr: Column) -> Column:
    """True when no element of the array is null or NaN (false for a null array)."""
    return arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull() | F.isnan(x))


def is_complete_width(arr: Column, width: int) -> Column:
    """True for a non-null array of exactly ``width`` elements, none null or NaN."""
    return (F.size(arr) == width) & has_no_missing(arr)


def is_finite(c: Column) -> Column:
    """True when a double value is a number other than NaN and the infinities."""
    return F.coalesce(F.abs(c) < float("inf"), F.lit(False))


def is_finite_width(arr: Column, width: int) -> Column:
    """True for a non-null array of exactly ``width`` finite numbers."""
    return (F.size(arr) == width) & F.forall(arr, is_finite)


def is_present(c: Column) -> Column:
    """True when a double value is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def to_vector(arr: Column) -> Column:
    """Dense vector from an array of doubles; null when the array or an element is null.

    The guard is part of the expression, so it holds even where the optimizer
    evaluates the conversion before a filter written earlier in the plan.
    """
    ok = arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull())
    return F.when(ok, array_to_vector(arr))


def to_array(vec: Column) -> Column:
    """Array of doubles from a dense or sparse vector; null for a null vector."""
    if isinstance(vec, str):
        vec = F.col(vec)
    return F.when(vec.isNotNull(), vector_to_array(vec))


def jaccard_distance(a: Column, b: Column) -> Column:
    """``1 - |A ∩ B| / |A ∪ B|`` for two arrays of distinct elements."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - inter
    return F.lit(1.0) - inter / union


def vector_entries(
    df: DataFrame,
    vec_col: str,
    keep: list[str],
    position: str = "position",
    value: str = "value",
    drop_zeros: bool = True,
) -> DataFrame:
    """Explode a vector column into ``(keep..., position, value)`` rows.

    Works on the stored form of the vector, so a 262,144-wide sparse vector is
    never densified: sparse vectors yield their stored entries, dense vectors
    every position. With ``drop_zeros`` entries equal to 0.0 are dropped (NaN is
    kept, as it is not zero).
    """
    raw = F.unwrap_udt(F.col(vec_col))
    sparse = F.arrays_zip(raw["indices"].alias("i"), raw["values"].alias("v"))
    is_sparse = raw["type"] == 0
    entries = F.when(
        is_sparse, F.transform(sparse, lambda e: F.struct(e["i"].alias("i"), e["v"].alias("v")))
    ).otherwise(
        F.transform(raw["values"], lambda v, i: F.struct(i.alias("i"), v.alias("v")))
    )
    out = df.select(*keep, F.explode(entries).alias("_e")).select(
        *keep,
        F.col("_e.i").cast("int").alias(position),
        F.col("_e.v").alias(value),
    )
    if drop_zeros:
        out = out.filter(F.col(value) != 0.0)
    return out
