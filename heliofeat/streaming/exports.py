"""Streaming ingestion and validation of export files as they land.

The landing folder is read as a stream of whole files (``wholetext``), so every
file is processed entirely within one micro-batch: line numbers, the header
rule and the per-file duplicate rule never depend on how files are grouped
into batches. The file source records processed files in the checkpoint, so a
restart never re-reads a finished file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from heliofeat.sources import exports

# Spark lists the files of a micro-batch before reading them, by default in a task for each of up to 10,000 files.
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 64


def export_file_stream(spark: SparkSession, landing: str, glob: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """``(file_name, value)`` of each export file landing in ``landing``.

    A micro-batch takes up files of ``batch_bytes`` together. Exports are small, so a
    bound on their number would spend nearly all time on starting batches. For the same
    reason, the session lists files in no more than ``LISTING_TASKS`` tasks from then on.
    """
    spark.conf.set(LISTING, min(LISTING_TASKS, int(spark.conf.get(LISTING))))
    stream = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .option("maxBytesPerTrigger", batch_bytes)
        .load(landing)
    )
    return exports.file_texts(stream)


def declared_ingest_writer(
    spark: SparkSession, landing: str, output_dir: str, checkpoint_dir: str, file_ids: DataFrame | None = None
) -> DataStreamWriter:
    """Append typed five-field rows of newly landed ``pyr_*`` files to ``output_dir``."""
    files = export_file_stream(spark, landing, exports.FIVE_FIELD_GLOB)
    rows = exports.five_field_rows(exports.file_lines(files, file_ids))
    return (
        rows.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )


def validation_writer(
    spark: SparkSession,
    landing: str,
    stations: DataFrame,
    clean_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    file_ids: DataFrame | None = None,
) -> DataStreamWriter:
    """Validate newly landed files of all layouts; ok lines go to ``clean_dir`` as
    typed readings and other lines with their status to ``quarantine_dir``.

    Each micro-batch overwrites its own ``batch_id=<n>`` folder in both tables,
    so a replayed batch replaces its earlier output and no line lands twice.
    """
    files = export_file_stream(spark, landing, exports.ALL_GLOB)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            validated = exports.line_status(exports.file_lines(batch, file_ids), stations)
            validated = validated.persist(StorageLevel.MEMORY_AND_DISK)
            exports.clean_readings(validated).write.mode("overwrite").parquet(f"{clean_dir}/batch_id={batch_id}")
            exports.quarantined_lines(validated).write.mode("overwrite").parquet(
                f"{quarantine_dir}/batch_id={batch_id}"
            )
            validated.unpersist()
        finally:
            batch.unpersist()

    return files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
