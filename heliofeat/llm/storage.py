"""Intermediate tables, and joins that spread a frequent key.

``saved`` writes a table to the shared checkpoint folder and reads it back: the
plan behind it is cut, later steps do not compute it again, and a lost executor
costs only the tasks it ran.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliofeat.tables import fresh_dir

SALTS = 16


def saved(table: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read from a new Parquet table in the shared folder."""
    path = fresh_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def temporary(table: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """The same rows as from ``saved``, deleted behind the ``with`` block.

    What is made of them must be written inside the block, so that nothing reads them later.
    """
    spark, path = table.sparkSession, fresh_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    try:
        yield spark.read.schema(table.schema).parquet(path)
    finally:
        own = spark._jvm.org.apache.hadoop.fs.Path(path)
        own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)


@contextmanager
def bucketed(table: DataFrame, key: str, purpose: str) -> Iterator[DataFrame]:
    """The same rows, stored in buckets of ``key``, so that joins on it do not shuffle them again.

    The catalog knows the table inside the ``with`` block only.
    """
    spark, name = table.sparkSession, f"{purpose}_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table.write.bucketBy(buckets, key).option("path", fresh_dir(spark, purpose)).saveAsTable(name, format="parquet")
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def salted(rows: DataFrame, spread_by: Column) -> DataFrame:
    """Rows of the side in which one key may be frequent, spread over ``SALTS`` parts of each key."""
    return rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))


def repeated_for_salts(rows: DataFrame) -> DataFrame:
    """Rows of the other side, once for each part."""
    return rows.withColumn("_salt", F.explode(F.array(*[F.lit(i) for i in range(SALTS)])))
