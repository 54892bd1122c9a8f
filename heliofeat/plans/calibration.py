"""Jobs on sensors that were compared with a reference instrument.

Technicians log irradiance by a reference pyranometer beside the output of the sensor,
once a minute (``reference_checks``). A sensor's gain is its output in mV for each W/m².
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliofeat.functions.arrays import is_finite
from heliofeat.operators import group_lines
from heliofeat.sources.curated import latest_per_measurement
from heliofeat.tables import read_table

RIDGE_PENALTY = 0.001
# Relative change of the gain from which a sensor counts as drifted.
DRIFT_LIMIT = 0.02


def reference_samples(checks: DataFrame) -> DataFrame:
    """Each logged pair of finite values once."""
    return checks.where(is_finite(F.col("solarpower")) & is_finite(F.col("rawdata"))).dropDuplicates(["check_id"])


def certified_gain(sensitivity_uv: Column) -> Column:
    """Gain by the sensor's certificate, null where that is not a positive number."""
    return F.when(is_finite(sensitivity_uv) & (sensitivity_uv > 0), sensitivity_uv / 1000)


def calibrate(checks: DataFrame, sensors: DataFrame) -> DataFrame:
    """Fitted gain of every sensor and of its model, and the drift from the certificate.

    One pass over the samples gives the moments of each sensor; those of a model are merged from them.
    """
    samples = reference_samples(checks).select("sensor_id", "solarpower", "rawdata")
    moments = group_lines.moments(samples, ["sensor_id"], "solarpower", "rawdata")
    of_sensors = sensors.select("sensor_id", "model", "sensitivity_uv").join(moments, "sensor_id", "left")
    of_models = group_lines.merge(of_sensors.where("model is not null and n > 0"), ["model"])
    slope = group_lines.ridge_slope(RIDGE_PENALTY)
    fitted = of_sensors.withColumn("slope", slope).drop(*group_lines.MOMENTS[1:]).join(of_models.select("model", slope.alias("model_slope")), "model", "left")
    drift = F.col("slope") / certified_gain(F.col("sensitivity_uv")) - 1
    return fitted.select(
        "sensor_id", "model", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_samples"), "slope", "model_slope",
        (F.col("sensitivity_uv") / 1000).alias("certificate"), drift.alias("drift"), (F.abs(drift) > DRIFT_LIMIT).alias("drifted"),
    )


def sensor_output_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors whose output has drifted from their certified sensitivity."""
    return calibrate(read_table(spark, tables_dir, "reference_checks"), read_table(spark, tables_dir, "sensors"))


SENSOR_CALIBRATION_SQL = f"""
WITH s AS (SELECT DISTINCT check_id, sensor_id, solarpower AS x, rawdata AS y FROM reference_checks
           WHERE isfinite(solarpower) AND isfinite(rawdata)),
fit AS (SELECT c.sensor_id, c.model, s.x, s.y FROM sensors c JOIN s USING (sensor_id)),
line AS (SELECT sensor_id, model, count(*) AS n, CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 0
           ELSE regr_slope(y, x) / (1 + {RIDGE_PENALTY} / stddev_pop(y)) END AS slope
         FROM fit GROUP BY GROUPING SETS ((sensor_id), (model))),
r AS (SELECT c.sensor_id, c.model, coalesce(a.n, 0) AS n_samples, a.slope, CASE WHEN c.model IS NOT NULL THEN b.slope END AS model_slope,
             c.sensitivity_uv / 1000 AS certificate
      FROM sensors c LEFT JOIN line a ON a.sensor_id = c.sensor_id
      LEFT JOIN line b ON b.sensor_id IS NULL AND b.model = c.model)
SELECT *, CASE WHEN isfinite(certificate) AND certificate > 0 THEN slope / certificate - 1 END AS drift, abs(drift) > {DRIFT_LIMIT} AS drifted FROM r
"""


def visits(checks: DataFrame) -> DataFrame:
    """Gain found at each visit to a sensor, from the visit's last sample on."""
    samples = reference_samples(checks).where("solarpower > 0 and rawdata > 0")
    by_day = samples.groupBy("sensor_id", F.to_date("taken_at").alias("day"))
    return by_day.agg(F.max("taken_at").alias("calibrated_at"), (F.sum("rawdata") / F.sum("solarpower")).alias("gain")).drop("day")


def recalibrate(deliveries: DataFrame, checks: DataFrame, sensors: DataFrame) -> DataFrame:
    """Irradiance of each measurement by the gain that was in force when it was taken.

    Each visit is in force until the next one, so a measurement meets at most one of its sensor's visits.
    """
    next_visit = F.lead("calibrated_at").over(Window.partitionBy("sensor_id").orderBy("calibrated_at"))
    valid = visits(checks).withColumn("until", next_visit).withColumnRenamed("sensor_id", "_sensor")
    rows = latest_per_measurement(deliveries).select("sensor_id", "pk", "reading_id", "read_at", "rawdata")
    in_force = (F.col("sensor_id") == F.col("_sensor")) & (F.col("read_at") >= F.col("calibrated_at")) & (F.col("until").isNull() | (F.col("read_at") < F.col("until")))
    certificates = sensors.select("sensor_id", certified_gain(F.col("sensitivity_uv")).alias("_certified"))
    gain = F.coalesce("gain", "_certified")
    joined = rows.join(valid, in_force, "left").join(certificates, "sensor_id", "left")
    return joined.select("sensor_id", "pk", "reading_id", "calibrated_at", gain.alias("gain"), F.when(is_finite(F.col("rawdata")), F.col("rawdata") / gain).alias("irradiance"))


def readings_recalibrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Irradiance of every measurement, recomputed from the sensor's output."""
    return recalibrate(*(read_table(spark, tables_dir, name) for name in ("readings", "reference_checks", "sensors")))


RECALIBRATED_SQL = """
WITH m AS (SELECT * FROM (SELECT DISTINCT * FROM readings)
           QUALIFY row_number() OVER (PARTITION BY sensor_id, pk ORDER BY received_at DESC, reading_id DESC) = 1),
s AS (SELECT DISTINCT check_id, sensor_id, taken_at, solarpower, rawdata FROM reference_checks
      WHERE isfinite(solarpower) AND isfinite(rawdata) AND solarpower > 0 AND rawdata > 0),
v AS (SELECT sensor_id, max(taken_at) AS calibrated_at, sum(rawdata) / sum(solarpower) AS gain FROM s GROUP BY sensor_id, taken_at::DATE),
g AS (SELECT m.sensor_id, m.pk, m.reading_id, m.rawdata, v.calibrated_at, v.gain
      FROM m ASOF LEFT JOIN v ON m.sensor_id = v.sensor_id AND m.read_at >= v.calibrated_at),
c AS (SELECT g.sensor_id, pk, reading_id, calibrated_at, rawdata,
             coalesce(gain, CASE WHEN isfinite(sensitivity_uv) AND sensitivity_uv > 0 THEN sensitivity_uv / 1000 END) AS gain
      FROM g LEFT JOIN sensors USING (sensor_id))
SELECT sensor_id, pk, reading_id, calibrated_at, gain, CASE WHEN isfinite(rawdata) THEN rawdata / gain END AS irradiance FROM c
"""
