"""Score technician notes as they are written.

The fault classifier is fitted once, before the stream starts, on every
reviewed note; each arriving unreviewed note is scored by the same fitted
pipeline, a stateless per-row transform. The Parquet file sink commits each
micro-batch once, so a restart neither loses nor repeats a score.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from heliofeat.plans.notes import score_notes, unreviewed


def note_scoring_writer(
    spark: SparkSession,
    model: PipelineModel,
    source_dir: str,
    schema: StructType,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 100,
) -> DataStreamWriter:
    """Append ``(note_id, probability, prediction)`` of each new unreviewed note to ``output_dir``."""
    notes = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    scored = score_notes(model, unreviewed(notes))
    return (
        scored.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
