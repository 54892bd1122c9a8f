"""A curated readings table: one row per measurement, latest delivery wins.

A measurement is a ``(sensor_id, pk)`` pair. The gateway delivers some
measurements more than once: repeated transmissions (same ``reading_id``) and
resends under a new ``reading_id`` that may correct a value. Merging a batch
keeps, per measurement, the delivery with the latest ``received_at`` and, among
equal arrival times, the larger ``reading_id``; every column is that delivery's
stored value.

The latest delivery of a batch is found by an aggregate keyed by ``(sensor_id, pk)`` with ``max_by`` over the
arrival order, so it combines map-side before the shuffle and never gathers a
key's deliveries into a list. Because "latest wins" is associative,
commutative and idempotent, the result does not depend on row order or on how
deliveries are cut into batches, and re-applying a batch changes nothing.
Stored rows are compared by key and arrival only; those that stay are copied without a shuffle.

Storage: each merge that changes a row writes a complete new snapshot into a folder of its own
under ``<root>/snapshots`` and then appends one row (version, folder) to
``<root>/commits``. Readers take the highest committed version, so a merge that
fails half-way leaves the previous snapshot in force and its partial folder is
never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.tables import stored

KEY = ["sensor_id", "pk"]
COLUMNS = [
    "sensor_id", "pk", "reading_id", "station_id", "read_at", "time",
    "temperature", "solarpower", "rawdata", "received_at",
]


def latest_per_measurement(deliveries: DataFrame) -> DataFrame:
    """One row per ``(sensor_id, pk)``: the latest delivery by ``(received_at, reading_id)``."""
    others = [c for c in COLUMNS if c not in KEY]
    order = F.struct(F.col("received_at"), F.col("reading_id"))
    latest = deliveries.groupBy(*KEY).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return latest.select(*KEY, *[F.col(f"_row.{c}").alias(c) for c in others])


def _commits(root: str) -> str:
    return f"{root}/commits"


def _snapshots(root: str) -> str:
    return f"{root}/snapshots"


def _head(spark: SparkSession, root: str):
    try:
        commits = spark.read.parquet(_commits(root))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return commits.orderBy(F.col("version").desc()).limit(1).head()


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version of the table at ``root``, or None for a new table."""
    head = _head(spark, root)
    return None if head is None else int(head["version"])


def read_curated(spark: SparkSession, root: str) -> DataFrame | None:
    """The current snapshot, or None when nothing has been merged yet."""
    head = _head(spark, root)
    if head is None:
        return None
    return spark.read.parquet(head["path"]).select(*COLUMNS)


def _same_measurement(a: str, b: str) -> Column:
    return F.col(f"{a}.sensor_id").eqNullSafe(F.col(f"{b}.sensor_id")) & F.col(f"{a}.pk").eqNullSafe(F.col(f"{b}.pk"))


def newer_deliveries(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The latest incoming delivery of each measurement that is new or newer than the stored one; ``replaces`` tells which."""
    new = latest_per_measurement(incoming).alias("new")
    old = current.select(*KEY, "received_at", "reading_id", F.lit(True).alias("stored")).alias("old")
    order = lambda side: F.struct(F.col(f"{side}.received_at"), F.col(f"{side}.reading_id"))
    replaces = F.coalesce(F.col("old.stored"), F.lit(False))
    joined = new.join(old, _same_measurement("new", "old"), "left").where(~replaces | (order("old") < order("new")))
    return joined.select("new.*", replaces.alias("replaces"))


# Replaced rows up to this number are sent to every executor, so that the stored rows stay where they are.
FEW_REPLACED = 500_000


def _without_replaced(current: DataFrame, changes: DataFrame) -> DataFrame:
    replaced = changes.where("replaces").select(*KEY)
    if replaced.count() <= FEW_REPLACED:
        replaced = F.broadcast(replaced)
    return current.alias("old").join(replaced.alias("new"), _same_measurement("old", "new"), "left_anti")


def merge_deliveries(spark: SparkSession, root: str, batch: DataFrame) -> int:
    """Merge a batch of deliveries into the table at ``root``; returns the version then in force.

    An incoming delivery replaces the stored one only when it is newer; older
    deliveries and exact repeats leave the stored row as it is. A batch that
    changes nothing writes nothing.
    """
    version = current_version(spark, root)
    incoming = batch.select(*COLUMNS)
    if version is None:
        merged = latest_per_measurement(incoming)
    else:
        current = read_curated(spark, root)
        changes = stored(newer_deliveries(current, incoming))
        if changes.isEmpty():
            return version
        merged = _without_replaced(current, changes).unionByName(changes.drop("replaces"))
    new_version = 1 if version is None else version + 1
    path = f"{_snapshots(root)}/v{new_version:08d}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("error").parquet(path)
    commit = spark.createDataFrame([(new_version, path)], "version int, path string")
    commit.write.mode("append").parquet(_commits(root))
    return new_version


LATEST_DELIVERY_SQL = """
SELECT sensor_id, pk, reading_id, station_id, read_at, time, temperature, solarpower, rawdata, received_at
FROM (SELECT DISTINCT * FROM readings)
QUALIFY row_number() OVER (PARTITION BY sensor_id, pk ORDER BY received_at DESC, reading_id DESC) = 1
"""
