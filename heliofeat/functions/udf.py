"""Caller-supplied Python functions as vectorized column functions.

Built-in expressions stay inside whole-stage code generation and are always
preferred (token counts, for one, are ``F.size``). When a caller's own logic
has no built-in equivalent, it runs as a pandas UDF: rows cross to Python in
Arrow batches rather than one at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def token_count(tokens: Column) -> Column:
    """Number of tokens in an array column, as an integer."""
    return F.size(tokens).cast("int")


def vectorized(fn: Callable[[object], object], return_type: str) -> Callable[[Column], Column]:
    """Wrap a per-value Python function as a pandas UDF applied batch by batch."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(fn)

    return apply
