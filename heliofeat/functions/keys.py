"""Keyed, layout-independent row assignment.

A random split changes when the input is cut into partitions differently, even
under one seed. A keyed split hashes the row's key instead, so a row keeps its
side across reruns, repartitioning and appended data, and repeated rows of one
key always land together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def key_hash32(key: Column, seed: int) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as an unsigned 32-bit number."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def key_in_train(key: Column, seed: int, train_share: float) -> Column:
    """True when the key's hash falls in the first ``train_share`` of the 32-bit range."""
    return key_hash32(key, seed) < F.lit(train_share * TWO_POW_32)


def key_split_label(key: Column, seed: int = 100, train_share: float = 0.7) -> Column:
    """``'train'`` or ``'test'`` for each row by its key."""
    return F.when(key_in_train(key, seed, train_share), F.lit("train")).otherwise(F.lit("test"))
