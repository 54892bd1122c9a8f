"""Jobs over the gateway readings: cleaning, binning, imputation, feature
expansion, correlation and the temperature-to-irradiance regression.

Each job takes ``(spark, tables_dir)``, reads ``readings`` from ``tables_dir`` and
returns a DataFrame. SQL constants beside a job state the same result for any
SQL engine that has the tables registered under their names, so results can be
cross-checked.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.functions.arrays import is_finite, is_present, to_array
from heliofeat.operators import models, numeric, stats, vectors
from heliofeat.sources.curated import latest_per_measurement
from heliofeat.tables import fresh_dir, read_table

READING_COLUMNS = [
    "reading_id", "sensor_id", "station_id", "pk", "read_at", "time",
    "temperature", "solarpower", "rawdata", "received_at",
]
MEASURES = ["temperature", "solarpower", "rawdata"]
# Temperature the logger writes when a read fails.
TEMPERATURE_ERROR_CODE = -9999.0
PENALTIES = [0.0, 100.0]


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def half_day_label(time_col: F.Column) -> F.Column:
    """0.0 for AM, 1.0 for PM after trimming and upper-casing; null otherwise."""
    t = F.upper(F.trim(time_col))
    return F.when(t == "AM", F.lit(0.0)).when(t == "PM", F.lit(1.0))


# ---------------------------------------------------------------- holdout by time

# Readings from this day on are tested with models of the earlier ones; what is older than the first is a reset clock.
FIRST_DAY, TEST_FROM = "2026-04-01", "2026-09-01"
HARMONICS = 4


def holdout_rows(deliveries: DataFrame) -> DataFrame:
    """Usable measurements with the time of day and year as waves, and whether they train."""
    ok = is_finite(F.col("temperature")) & is_finite(F.col("solarpower")) & (F.col("temperature") != TEMPERATURE_ERROR_CODE)
    rows = latest_per_measurement(deliveries).where(ok & (F.col("read_at") >= F.lit(FIRST_DAY).cast("timestamp_ntz")))
    day = 2 * math.pi * (F.hour("read_at") + F.minute("read_at") / 60) / 24
    year = 2 * math.pi * F.dayofyear("read_at") / 366
    waves = [f(k * day) for k in range(1, HARMONICS + 1) for f in (F.sin, F.cos)]
    seasons = [F.lit(1.0), F.sin(year), F.cos(year), F.col("temperature") / 10]
    times = F.array(*[a * b for a in [F.lit(1.0), *waves] for b in seasons][1:])
    train = F.col("read_at") < F.lit(TEST_FROM).cast("timestamp_ntz")
    return rows.select("sensor_id", "pk", "temperature", "solarpower", F.col("station_id").cast("string").alias("station"), array_to_vector(times).alias("times"), train.alias("train"))


def holdout_pipelines() -> dict[str, Pipeline]:
    """A line through the temperature, and a regression that also knows the time and the station.

    A station that no training row has gets the effect of none.
    """
    line = LinearRegression(labelCol="solarpower", featuresCol="features", predictionCol="predicted")
    return {
        "temperature_only": Pipeline(stages=[VectorAssembler(inputCols=["temperature"], outputCol="features"), line]),
        "full": Pipeline(stages=[
            StringIndexer(inputCol="station", outputCol="_station", handleInvalid="keep"),
            OneHotEncoder(inputCol="_station", outputCol="_stations"),
            VectorAssembler(inputCols=["temperature", "times", "_stations"], outputCol="features"),
            line.copy({line.regParam: 0.01}),
        ]),
    }


def compare_on_holdout(deliveries: DataFrame, predictions_path: str) -> DataFrame:
    """Error of each model on the rows after its training; writes the predictions of all models to a table."""
    spark = deliveries.sparkSession
    rows = holdout_rows(deliveries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = rows.where("train"), rows.where("not train")
        n_train = train.count()
        for name, pipeline in holdout_pipelines().items():
            scored = pipeline.fit(train).transform(test).select(F.lit(name).alias("model"), "sensor_id", "pk", "solarpower", "predicted")
            scored.write.mode("append").parquet(predictions_path)
    finally:
        rows.unpersist()
    error = F.sqrt(F.avg((F.col("solarpower") - F.col("predicted")) ** 2))
    by_model = spark.read.parquet(predictions_path).groupBy("model")
    return by_model.agg(F.lit(n_train).cast("bigint").alias("n_train"), F.count(F.lit(1)).alias("n_test"), error.alias("rmse"))


def solar_power_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error in September of irradiance models that were trained on the months before."""
    return compare_on_holdout(_readings(spark, tables_dir), fresh_dir(spark, "solar-predictions"))


# ---------------------------------------------------------------- regression

def regression_rows(readings: DataFrame) -> DataFrame:
    """One row per transmission with a usable temperature and irradiance."""
    ok = (
        is_present(F.col("temperature"))
        & (F.col("temperature") != TEMPERATURE_ERROR_CODE)
        & is_present(F.col("solarpower"))
    )
    return (
        readings.filter(ok)
        .select("reading_id", "temperature", "solarpower")
        .dropDuplicates(["reading_id"])
    )


def fit_summary(spark: SparkSession, rows: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Slope, intercept, rows and training RMSE per penalty of a one-feature line."""
    assembled = vectors.assemble(rows, [x_col], "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = models.fit_lines(assembled, "features", y_col, PENALTIES)
        n, errors = models.line_errors(assembled, x_col, y_col, fits)
    finally:
        assembled.unpersist()
    data = [(f.reg_param, n, f.slope, f.intercept, e) for f, e in zip(fits, errors)]
    return spark.createDataFrame(
        data, "reg_param double, n_rows bigint, slope double, intercept double, rmse double"
    )


def linear_fit_penalties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Irradiance against air temperature, with L2 penalties 0 and 100."""
    rows = regression_rows(_readings(spark, tables_dir))
    return fit_summary(spark, rows, "temperature", "solarpower")


def regression_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's temperature, measured irradiance and both models' predictions."""
    rows = regression_rows(_readings(spark, tables_dir))
    assembled = vectors.assemble(rows, ["temperature"], "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ols, ridge = models.fit_lines(assembled, "features", "solarpower", PENALTIES)
    finally:
        assembled.unpersist()
    x = F.col("temperature")
    return rows.select(
        "reading_id",
        "temperature",
        F.col("solarpower").alias("label"),
        (F.lit(ols.intercept) + F.lit(ols.slope) * x).alias("pred_ols"),
        (F.lit(ridge.intercept) + F.lit(ridge.slope) * x).alias("pred_ridge"),
    )


OLS_AND_RIDGE_FIT_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, temperature AS x, solarpower AS y FROM readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature <> -9999.0
    AND solarpower IS NOT NULL AND NOT isnan(solarpower)
), s AS (
  SELECT count(*) AS n, regr_slope(y, x) AS b, avg(x) AS mx, avg(y) AS my, stddev_pop(y) AS sy FROM r
), f AS (
  SELECT 0.0::DOUBLE AS reg_param, b AS slope FROM s
  UNION ALL SELECT 100.0::DOUBLE AS reg_param, b / (1 + 100.0 / sy) AS slope FROM s
)
SELECT f.reg_param, s.n AS n_rows, f.slope, s.my - f.slope * s.mx AS intercept,
       sqrt(avg(pow(r.y - (s.my - f.slope * s.mx) - f.slope * r.x, 2))) AS rmse
FROM f CROSS JOIN s CROSS JOIN r
GROUP BY f.reg_param, s.n, f.slope, s.my, s.mx
"""

REGRESSION_SERIES_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, temperature AS x, solarpower AS y FROM readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature <> -9999.0
    AND solarpower IS NOT NULL AND NOT isnan(solarpower)
), s AS (
  SELECT regr_slope(y, x) AS b, avg(x) AS mx, avg(y) AS my, stddev_pop(y) AS sy FROM r
)
SELECT r.reading_id, r.x AS temperature, r.y AS label,
       (s.my - s.b * s.mx) + s.b * r.x AS pred_ols,
       (s.my - s.b / (1 + 100.0 / s.sy) * s.mx) + s.b / (1 + 100.0 / s.sy) * r.x AS pred_ridge
FROM r CROSS JOIN s
"""


# ---------------------------------------------------------------- cleaning

def readings_drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with no null in any column and no NaN in any measurement."""
    return numeric.drop_missing(_readings(spark, tables_dir).select(*READING_COLUMNS))


COMPLETE_READINGS_SQL = """
SELECT reading_id, sensor_id, station_id, pk, read_at, time, temperature, solarpower, rawdata, received_at
FROM readings
WHERE reading_id IS NOT NULL AND sensor_id IS NOT NULL AND station_id IS NOT NULL
  AND pk IS NOT NULL AND NOT isnan(pk) AND read_at IS NOT NULL AND time IS NOT NULL
  AND temperature IS NOT NULL AND NOT isnan(temperature)
  AND solarpower IS NOT NULL AND NOT isnan(solarpower)
  AND rawdata IS NOT NULL AND NOT isnan(rawdata) AND received_at IS NOT NULL
"""


def readings_sql_sum_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and product of temperature and irradiance, appended by a SQL stage."""
    stage = SQLTransformer(
        statement="SELECT *, (temperature + solarpower) AS v3, (temperature * solarpower) AS v4 FROM __THIS__"
    )
    return stage.transform(_readings(spark, tables_dir))


SUM_AND_PRODUCT_SQL = "SELECT *, temperature + solarpower AS v3, temperature * solarpower AS v4 FROM readings"


def solar_binarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daylight flag: 1.0 when irradiance is strictly above 0.5 W/m²."""
    df = _readings(spark, tables_dir).select("reading_id", "solarpower")
    return numeric.binarize(df, "solarpower", "daylight", 0.5)


DAYLIGHT_FLAG_SQL = """
SELECT reading_id, solarpower,
       CASE WHEN solarpower > 0.5 AND NOT isnan(solarpower) THEN 1.0 ELSE 0.0 END::DOUBLE AS daylight
FROM readings
"""

# Irradiance bin edges in W/m²: night, dusk noise, faint light, daylight.
IRRADIANCE_SPLITS = [float("-inf"), -0.5, 0.0, 0.5, float("inf")]


def solar_bucketize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Irradiance bucket over fixed edges -inf, -0.5, 0, 0.5, inf."""
    df = _readings(spark, tables_dir).select("reading_id", "solarpower").filter(is_present(F.col("solarpower")))
    # Adding 0.0 turns -0.0 into 0.0, which belongs to the bin starting at 0.
    binned = numeric.bucketize(df.withColumn("_x", F.col("solarpower") + 0.0), "_x", "bucket", IRRADIANCE_SPLITS)
    return binned.drop("_x")


IRRADIANCE_BUCKET_SQL = """
SELECT reading_id, solarpower,
       CASE WHEN solarpower < -0.5 THEN 0.0 WHEN solarpower < 0.0 THEN 1.0
            WHEN solarpower < 0.5 THEN 2.0 ELSE 3.0 END::DOUBLE AS bucket
FROM readings WHERE solarpower IS NOT NULL AND NOT isnan(solarpower)
"""


def temperature_rows(readings: DataFrame) -> DataFrame:
    return readings.filter(is_present(F.col("temperature")))


def temperature_quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature tertile bin of each reading, from approximate quantiles."""
    df = temperature_rows(_readings(spark, tables_dir)).select("reading_id", "temperature")
    return numeric.quantile_bins(df, "temperature", "bin", 3)


def temperature_bins_vs_halfday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of temperature tertile against the AM/PM flag."""
    df = temperature_rows(_readings(spark, tables_dir)).select("temperature", "time")
    binned = numeric.quantile_bins(df, "temperature", "bin", 3)
    labelled = binned.select("bin", half_day_label(F.col("time")).alias("label")).filter(F.col("label").isNotNull())
    return stats.chi_square(labelled, ["bin"], "label").select("statistic", "dof", "p_value")


def readings_impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and NaN temperature and irradiance filled with each column's mean."""
    df = _readings(spark, tables_dir).select("reading_id", "temperature", "solarpower")
    return numeric.impute(df, ["temperature", "solarpower"], "mean")


MEAN_FILL_SQL = """
WITH m AS (
  SELECT avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS mt,
         avg(solarpower) FILTER (WHERE NOT isnan(solarpower)) AS ms FROM readings
)
SELECT reading_id,
       CASE WHEN temperature IS NULL OR isnan(temperature) THEN mt ELSE temperature END AS temperature,
       CASE WHEN solarpower IS NULL OR isnan(solarpower) THEN ms ELSE solarpower END AS solarpower
FROM readings CROSS JOIN m
"""


def readings_impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and NaN temperature and irradiance filled with an approximate median."""
    df = _readings(spark, tables_dir).select("reading_id", "temperature", "solarpower")
    return numeric.impute(df, ["temperature", "solarpower"], "median")


def readings_impute_scale_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input: mean-filled measurements assembled and scaled to 0..1 per position."""
    df = _readings(spark, tables_dir).select("reading_id", *MEASURES)
    return numeric.impute_scale_assemble(df, MEASURES, "features").select("reading_id", "features")


FILLED_SCALED_SQL = """
WITH m AS (
  SELECT avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS mt,
         avg(solarpower) FILTER (WHERE NOT isnan(solarpower)) AS ms,
         avg(rawdata) FILTER (WHERE NOT isnan(rawdata)) AS mr FROM readings
), f AS (
  SELECT reading_id,
         CASE WHEN temperature IS NULL OR isnan(temperature) THEN mt ELSE temperature END AS t,
         CASE WHEN solarpower IS NULL OR isnan(solarpower) THEN ms ELSE solarpower END AS s,
         CASE WHEN rawdata IS NULL OR isnan(rawdata) THEN mr ELSE rawdata END AS r
  FROM readings CROSS JOIN m
), b AS (
  SELECT min(t) AS lt, max(t) AS ht, min(s) AS ls, max(s) AS hs, min(r) AS lr, max(r) AS hr FROM f
)
SELECT reading_id, [
  CASE WHEN ht = lt THEN 0.5 ELSE (t - lt) / (ht - lt) END,
  CASE WHEN hs = ls THEN 0.5 ELSE (s - ls) / (hs - ls) END,
  CASE WHEN hr = lr THEN 0.5 ELSE (r - lr) / (hr - lr) END] AS features
FROM f CROSS JOIN b
"""


# ---------------------------------------------------------------- features and statistics

def reading_polynomial_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monomials of degree 1 to 3 of temperature and irradiance."""
    df = _readings(spark, tables_dir).filter(
        is_present(F.col("temperature")) & is_present(F.col("solarpower"))
    ).select("reading_id", "temperature", "solarpower")
    vec = vectors.assemble(df, ["temperature", "solarpower"], "_xy")
    out = vectors.polynomial_terms(vec, "_xy", "_terms", 3)
    return out.select("reading_id", to_array("_terms").alias("terms"))


POLYNOMIAL_TERMS_SQL = """
SELECT reading_id, [temperature, temperature * temperature, temperature * temperature * temperature,
  solarpower, temperature * solarpower, temperature * temperature * solarpower,
  solarpower * solarpower, temperature * solarpower * solarpower, solarpower * solarpower * solarpower] AS terms
FROM readings
WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND solarpower IS NOT NULL AND NOT isnan(solarpower)
"""


def measure_rows(readings: DataFrame) -> DataFrame:
    ok = is_present(F.col("temperature")) & is_present(F.col("solarpower")) & is_present(F.col("rawdata"))
    return readings.filter(ok).select(*MEASURES)


def reading_pearson_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of temperature, irradiance and raw sensor output."""
    return stats.correlation_matrix(measure_rows(_readings(spark, tables_dir)), MEASURES, "pearson")


def reading_spearman_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman rank correlation of temperature, irradiance and raw sensor output."""
    return stats.correlation_matrix(measure_rows(_readings(spark, tables_dir)), MEASURES, "spearman")


def _matrix_sql(source: str) -> str:
    pairs = []
    names = {"temperature": "t", "solarpower": "s", "rawdata": "w"}
    for a, x in names.items():
        for b, y in names.items():
            if a == b:
                pairs.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, 1.0::DOUBLE AS value")
            else:
                pairs.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr({x}, {y}) AS value FROM {source}")
    return "\nUNION ALL ".join(pairs)


_MEASURE_FILTER = (
    "temperature IS NOT NULL AND NOT isnan(temperature) AND solarpower IS NOT NULL "
    "AND NOT isnan(solarpower) AND rawdata IS NOT NULL AND NOT isnan(rawdata)"
)

PEARSON_MATRIX_SQL = (
    "WITH r AS (SELECT temperature AS t, solarpower AS s, rawdata AS w FROM readings WHERE "
    + _MEASURE_FILTER
    + ")\n"
    + _matrix_sql("r")
)

SPEARMAN_MATRIX_SQL = (
    "WITH r AS (SELECT\n"
    "  rank() OVER (ORDER BY temperature) + (count(*) OVER (PARTITION BY temperature) - 1) / 2.0 AS t,\n"
    "  rank() OVER (ORDER BY solarpower) + (count(*) OVER (PARTITION BY solarpower) - 1) / 2.0 AS s,\n"
    "  rank() OVER (ORDER BY rawdata) + (count(*) OVER (PARTITION BY rawdata) - 1) / 2.0 AS w\n"
    "  FROM readings WHERE " + _MEASURE_FILTER + ")\n" + _matrix_sql("r")
)
