"""Loading the monitoring tables and finding shared storage.

Every job reads its input from a folder of Parquet tables, one file or folder
per table named ``<table>.parquet``. Jobs that write intermediate tables or
stream checkpoints put them under the cluster's shared checkpoint folder,
which the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the monitoring data set from ``tables_dir``."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor, because jobs write tables and
    stream checkpoints there that outlive a single task or executor.

    In local mode every executor runs on this machine, so when the setting is
    missing a new local folder is taken for the session; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="heliofeat-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared folder for one run of a job."""
    return posixpath.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder: later steps read them instead of computing them again."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
