"""Streaming jobs over gateway deliveries.

Deliveries arrive as Parquet files in a landing folder, roughly in arrival
(``received_at``) order; a file may land late. Repeated deliveries of one
transmission share every value, arrival time included, so each micro-batch is
compared with what was recorded for its own arrival dates. That finds every repeat
however late it lands, without state that grows with the stream. Progress lives in
the checkpoint folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from heliofeat.functions.arrays import is_present

# Most files that a micro-batch writes for one arrival date.
FILES_PER_DATE = 8
# Rows arriving more than this long after their window's end are discarded.
LATENESS = "6 hours"
TEMPERATURE_ERROR_CODE = -9999.0


def delivery_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 100) -> DataFrame:
    """Deliveries landing in ``source_dir`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _recorded(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, empty before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_transmissions(batch: DataFrame, recorded: DataFrame) -> DataFrame:
    """One row per transmission of ``batch`` that is not in ``recorded``.

    ``batch`` has the arrival date in ``arrived_on``, by which ``recorded`` is
    partitioned; only the dates of the batch are read.
    """
    dates = [row.arrived_on for row in batch.select("arrived_on").distinct().collect()]
    same_dates = F.col("arrived_on").isin([date for date in dates if date is not None])
    if None in dates:
        same_dates = same_dates | F.col("arrived_on").isNull()
    earlier = recorded.where(same_dates).select(F.col("reading_id").alias("_earlier"))
    return batch.dropDuplicates(["reading_id"]).join(earlier, F.col("reading_id").eqNullSafe(F.col("_earlier")), "left_anti")


def readings_dedup_writer(deliveries: DataFrame, output_dir: str, checkpoint_dir: str) -> DataStreamWriter:
    """Write each distinct transmission once to a Parquet table at ``output_dir``.

    The table is partitioned by arrival date (``arrived_on``). A micro-batch that is
    replayed after a failure adds only the transmissions its first run did not write.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("arrived_on", F.to_date("received_at"))
        new = new_transmissions(dated, _recorded(batch.sparkSession, output_dir, dated.schema))
        spread = F.pmod(F.xxhash64("reading_id"), F.lit(FILES_PER_DATE))
        new.repartition("arrived_on", spread).write.mode("append").partitionBy("arrived_on").parquet(output_dir)

    return (
        deliveries.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per station and clock hour of ``read_at``: mergeable partial aggregates of the
    rows that arrived no more than ``LATENESS`` after the hour ended."""
    t = F.col("read_at")
    # Built from the wall-clock fields, so no session time zone is involved.
    start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    end = start + F.expr("INTERVAL 1 HOUR")
    kept = batch.withColumn("window_start", start).filter(
        F.col("received_at") <= end + F.expr(f"INTERVAL {LATENESS}")
    )
    solar_ok = is_present(F.col("solarpower"))
    temp_ok = is_present(F.col("temperature")) & (F.col("temperature") != TEMPERATURE_ERROR_CODE)
    return kept.groupBy("station_id", "window_start").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.when(solar_ok, F.col("solarpower"))).alias("sum_solarpower"),
        F.count(F.when(solar_ok, F.lit(1))).alias("n_solarpower"),
        F.max(F.when(solar_ok, F.col("solarpower"))).alias("max_solarpower"),
        F.sum(F.when(temp_ok, F.col("temperature"))).alias("sum_temperature"),
        F.count(F.when(temp_ok, F.lit(1))).alias("n_temperature"),
    )


def hourly_writer(deliveries: DataFrame, partials_dir: str, checkpoint_dir: str) -> DataStreamWriter:
    """Stream distinct transmissions into per-batch partial aggregates.

    Each micro-batch overwrites its own ``batch_id=<n>`` folder, so a batch that
    is replayed after a failure replaces, never doubles, its contribution. The ids
    of counted transmissions are kept by arrival date in the checkpoint folder.
    """
    ids_dir = f"{checkpoint_dir}/transmissions"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumns({"arrived_on": F.to_date("received_at"), "batch": F.lit(batch_id).cast("long")})
        ids = dated.select("reading_id", "batch", "arrived_on")
        earlier = _recorded(batch.sparkSession, ids_dir, ids.schema).where(F.col("batch") < batch_id)
        hourly_partials(new_transmissions(dated, earlier)).write.mode("overwrite").parquet(f"{partials_dir}/batch_id={batch_id}")
        ids.write.mode("append").partitionBy("arrived_on").parquet(ids_dir)

    return (
        deliveries.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )


def hourly_irradiance(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Hourly per-station windows rolled up from the partial aggregates."""
    parts = spark.read.parquet(partials_dir)
    total = parts.groupBy("station_id", "window_start").agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("sum_solarpower").alias("_ss"),
        F.sum("n_solarpower").alias("_ns"),
        F.max("max_solarpower").alias("max_solarpower"),
        F.sum("sum_temperature").alias("_st"),
        F.sum("n_temperature").alias("_nt"),
    )
    return total.select(
        "station_id",
        "window_start",
        F.col("n_readings").cast("bigint").alias("n_readings"),
        F.when(F.col("_ns") > 0, F.col("_ss") / F.col("_ns")).alias("avg_solarpower"),
        "max_solarpower",
        F.when(F.col("_nt") > 0, F.col("_st") / F.col("_nt")).alias("avg_temperature"),
    )


HOURLY_IRRADIANCE_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings),
w AS (SELECT *, date_trunc('hour', read_at) AS window_start FROM r),
k AS (SELECT * FROM w WHERE received_at <= window_start + INTERVAL 7 HOUR)
SELECT station_id, window_start, count(*) AS n_readings,
       avg(solarpower) FILTER (WHERE solarpower IS NOT NULL AND NOT isnan(solarpower)) AS avg_solarpower,
       max(solarpower) FILTER (WHERE solarpower IS NOT NULL AND NOT isnan(solarpower)) AS max_solarpower,
       avg(temperature) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)
                                AND temperature <> -9999.0) AS avg_temperature
FROM k GROUP BY station_id, window_start
"""

DISTINCT_DELIVERIES_SQL = """
SELECT DISTINCT reading_id, sensor_id, station_id, pk, read_at, time, temperature, solarpower, rawdata, received_at
FROM readings
"""
