"""Vector maths: assembly, width checks, slicing, norms, weights, expansions,
cosine transform and principal components.

Inputs and outputs are ``array<double>`` columns; the MLlib stages in between
work on vectors. Each operator is a per-row transform, except principal
components, which learn a width-by-width covariance matrix in one distributed
aggregate.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import (
    DCT,
    PCA,
    ElementwiseProduct,
    Normalizer,
    PolynomialExpansion,
    VectorAssembler,
    VectorSizeHint,
    VectorSlicer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeat.functions.arrays import to_array, to_vector


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Concatenate numeric and vector columns, in order, into one vector."""
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)


def keep_width(df: DataFrame, vec_col: str, size: int) -> DataFrame:
    """Keep rows whose vector has exactly ``size`` positions; null vectors are dropped.

    Never pads or cuts a vector. The width is recorded in the column metadata for
    later stages.
    """
    return VectorSizeHint(inputCol=vec_col, size=size, handleInvalid="skip").transform(df)


def slice_vector(df: DataFrame, vec_col: str, out: str, indices: list[int]) -> DataFrame:
    """Keep the given zero-based positions of dense or sparse vectors."""
    return VectorSlicer(inputCol=vec_col, outputCol=out, indices=indices).transform(df)


def slice_array(arr, indices: list[int]):
    """Keep the given zero-based positions of an array column, elements as stored."""
    return F.array(*[F.get(arr, i) for i in indices])


def normalize(df: DataFrame, vec_col: str, out: str, p: float) -> DataFrame:
    """Divide each vector by its p-norm; a zero vector stays zero."""
    return Normalizer(inputCol=vec_col, outputCol=out, p=p).transform(df)


def weight(df: DataFrame, vec_col: str, out: str, weights: list[float]) -> DataFrame:
    """Multiply each position by a constant weight."""
    return ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol=vec_col, outputCol=out
    ).transform(df)


def polynomial_terms(df: DataFrame, vec_col: str, out: str, degree: int) -> DataFrame:
    """All monomials of degree 1 to ``degree``; for (x, y) at degree 3:
    x, x², x³, y, xy, x²y, y², xy², y³."""
    return PolynomialExpansion(degree=degree, inputCol=vec_col, outputCol=out).transform(df)


def cosine_transform(df: DataFrame, vec_col: str, out: str, inverse: bool = False) -> DataFrame:
    """Orthonormal DCT-II of each vector (or its inverse); keeps Euclidean length."""
    return DCT(inverse=inverse, inputCol=vec_col, outputCol=out).transform(df)


def principal_components(df: DataFrame, vec_col: str, k: int, prefix: str = "pc") -> DataFrame:
    """Project each (uncentred) vector on the ``k`` leading principal components.

    Components are unit eigenvectors of the covariance matrix, by falling
    eigenvalue, each signed so that its entry of largest absolute value is
    positive. Adds columns ``<prefix>1`` .. ``<prefix>k``.
    """
    model = PCA(k=k, inputCol=vec_col, outputCol="_pca").fit(df)
    pc = model.pc.toArray()
    signs = [1.0 if pc[int(np.argmax(np.abs(pc[:, j]))), j] >= 0 else -1.0 for j in range(k)]
    projected = model.transform(df).withColumn("_pca_arr", to_array("_pca"))
    for j in range(k):
        projected = projected.withColumn(f"{prefix}{j + 1}", F.lit(signs[j]) * F.col("_pca_arr")[j])
    return projected.drop("_pca", "_pca_arr")


def array_stage(df: DataFrame, arr_col: str, out: str, stage_fn, *args, **kwargs) -> DataFrame:
    """Run a vector operator on an array column and return the result as an array."""
    vec = df.withColumn("_vec_in", to_vector(F.col(arr_col)))
    res = stage_fn(vec, "_vec_in", "_vec_out", *args, **kwargs)
    return res.withColumn(out, to_array("_vec_out")).drop("_vec_in", "_vec_out")
