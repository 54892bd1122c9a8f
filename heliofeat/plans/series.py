"""Jobs that put measurements on a common time line.

Loggers whose clock had reset report times long before the network was built; those
measurements are dated by their neighbours. Hours that the gateway missed are filled from
the CSV files that the loggers wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliofeat.functions.arrays import is_finite
from heliofeat.plans.exports import DECLARED_ROWS_SQL, FIVE_FIELD_TABLE
from heliofeat.sources import exports
from heliofeat.sources.curated import KEY, LATEST_DELIVERY_SQL, latest_per_measurement
from heliofeat.tables import read_table

# Times outside these bounds come from a clock that had reset or ran wild.
FIRST_TIME, END_TIME = "2026-04-01 00:00:00", "2027-01-01 00:00:00"
# Code and date in the name of a daily export.
DAILY_EXPORT = r"^pyr_([^_]+)_(\d{8})_"
SECONDS_PER_RECORD = 600


def _time(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def repair_clocks(deliveries: DataFrame) -> DataFrame:
    """Each measurement with its own time, or an estimate where the logger's clock had reset.

    The estimate is the first arrival, held between the times of the nearest good measurements
    of the sensor before and after it. Sorting is by sensor: a sensor takes one measurement in ten
    minutes, about 50,000 a year, and its rows stream through the windows.
    """
    latest = F.max_by(F.struct("reading_id", "read_at"), F.struct("received_at", "reading_id")).alias("_row")
    rows = deliveries.groupBy(*KEY).agg(latest, F.min("received_at").alias("_arrived")).select(*KEY, "_row.*", "_arrived")
    rows = rows.withColumn("clock_reset", F.coalesce(F.col("read_at") < _time(FIRST_TIME), F.lit(False)))
    good = F.when(~F.col("clock_reset"), F.struct("read_at"))
    # Both windows only look back, which takes one pass each; one of them runs from the last record to the first.
    nearest = lambda order: F.last(good, ignorenulls=True).over(Window.partitionBy("sensor_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))["read_at"]
    rows = rows.withColumn("_before", nearest(F.col("pk").asc())).withColumn("_after", nearest(F.col("pk").desc()))
    estimate = F.greatest(F.least("_arrived", "_after"), "_before")
    return rows.select(*KEY, "reading_id", "read_at", F.when(F.col("clock_reset"), estimate).otherwise(F.col("read_at")).alias("measured_at"), "clock_reset")


def readings_clock_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time of every measurement, estimated where the logger's clock had reset."""
    return repair_clocks(read_table(spark, tables_dir, "readings"))


CLOCK_REPAIR_SQL = f"""
WITH c AS ({LATEST_DELIVERY_SQL}),
f AS (SELECT sensor_id, pk, min(received_at) AS arrived FROM readings GROUP BY sensor_id, pk),
r AS (SELECT c.*, f.arrived, coalesce(c.read_at < TIMESTAMP '{FIRST_TIME}', false) AS clock_reset
      FROM c JOIN f ON c.sensor_id IS NOT DISTINCT FROM f.sensor_id AND c.pk IS NOT DISTINCT FROM f.pk),
g AS (SELECT sensor_id, pk, read_at FROM r WHERE NOT clock_reset),
n AS (SELECT r.*, (SELECT arg_min(read_at, pk) FROM g WHERE g.sensor_id = r.sensor_id AND g.pk > r.pk) AS after,
             (SELECT arg_max(read_at, pk) FROM g WHERE g.sensor_id = r.sensor_id AND g.pk < r.pk) AS before
      FROM r WHERE clock_reset)
SELECT sensor_id, pk, reading_id, read_at, read_at AS measured_at, clock_reset FROM r WHERE NOT clock_reset
UNION ALL SELECT sensor_id, pk, reading_id, read_at, greatest(least(arrived, after), before), clock_reset FROM n
"""


def dated_exports(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """``(station_id, time, solarpower)`` of daily exports, one record in ten minutes from midnight on.

    ``rows`` have ``file_name``, ``line_no``, ``pk`` and ``solarpower``. Of repeated records
    the first line counts. A file is one day of one station, so it fits into a task.
    """
    part = lambda group: F.regexp_extract("file_name", DAILY_EXPORT, group)
    records = rows.where(F.col("file_name").rlike(DAILY_EXPORT) & is_finite(F.col("pk")))
    records = records.groupBy("file_name", "pk").agg(F.min_by("solarpower", "line_no").alias("solarpower"))
    first = F.min("pk").over(Window.partitionBy("file_name"))
    seconds = (F.col("pk") - first) * SECONDS_PER_RECORD
    # Records more than ten years from the first one have no time.
    records = records.withColumn("_seconds", seconds).where(F.col("_seconds") < 10 * 366 * 86400)
    midnight = F.try_to_timestamp(part(2), F.lit("yyyyMMdd")).cast("timestamp_ntz")
    time = midnight + F.make_dt_interval(secs=F.col("_seconds").cast("decimal(18,6)"))
    codes = stations.groupBy(F.lower("station_code").alias("_code")).agg(F.min("station_id").alias("station_id"))
    return records.withColumn("_code", F.lower(part(1))).join(codes, "_code").select("station_id", time.alias("time"), "solarpower")


def hourly_series(deliveries: DataFrame, export_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean irradiance per station and hour: from the gateway, or from exports where the gateway has no value."""
    gateway = latest_per_measurement(deliveries).select("station_id", F.col("read_at").alias("time"), "solarpower", F.lit(True).alias("_gateway"))
    values = gateway.union(dated_exports(export_rows, stations).withColumn("_gateway", F.lit(False)))
    usable = is_finite(F.col("solarpower")) & (F.col("time") >= _time(FIRST_TIME)) & (F.col("time") < _time(END_TIME))
    # Built from the fields of the local time, which no session time zone can shift.
    t = F.col("time")
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    by_source = [
        agg(F.when(F.col("_gateway") == own, F.col("solarpower"))).alias(f"{name}_{source}")
        for own, source in ((True, "gateway"), (False, "export"))
        for agg, name in ((F.count, "n"), (F.avg, "avg"))
    ]
    hours = values.where(usable).groupBy("station_id", hour.alias("hour_start")).agg(*by_source)
    covered = F.col("n_gateway") > 0
    pick = lambda name: F.when(covered, F.col(f"{name}_gateway")).otherwise(F.col(f"{name}_export"))
    source = F.when(covered, "gateway").otherwise("export").alias("source")
    return hours.select("station_id", "hour_start", source, pick("n").alias("n_values"), pick("avg").alias("avg_solarpower"))


def station_hourly_series(spark: SparkSession, folder: str, tables_dir: str) -> DataFrame:
    """Hourly irradiance of every station, from gateway readings and the exports in ``folder``."""
    rows = exports.register_declared_exports(spark, FIVE_FIELD_TABLE, folder)
    return hourly_series(read_table(spark, tables_dir, "readings"), rows, read_table(spark, tables_dir, "stations"))


STATION_HOURS_SQL = f"""
WITH c AS ({LATEST_DELIVERY_SQL}), x AS ({DECLARED_ROWS_SQL}),
n AS (SELECT DISTINCT file_id, file_name FROM export_lines WHERE regexp_matches(file_name, '{DAILY_EXPORT}')),
f AS (SELECT file_name, pk, arg_min_null(solarpower, line_no) AS solarpower FROM x JOIN n USING (file_id) WHERE isfinite(pk) GROUP BY file_name, pk),
s AS (SELECT lower(station_code) AS code, min(station_id) AS station_id FROM stations GROUP BY code),
o AS (SELECT *, pk - min(pk) OVER (PARTITION BY file_name) AS place FROM f),
v AS (SELECT 'gateway' AS source, station_id, read_at AS t, solarpower FROM c
      UNION ALL SELECT 'export', station_id, strptime(regexp_extract(file_name, '{DAILY_EXPORT}', 2), '%Y%m%d')
                       + to_microseconds((place * {SECONDS_PER_RECORD} * 1000000)::BIGINT), solarpower
      FROM o JOIN s ON s.code = lower(regexp_extract(file_name, '{DAILY_EXPORT}', 1)) WHERE place < 500000),
h AS (SELECT station_id, date_trunc('hour', t) AS hour_start, source, count(*) AS n_values, avg(solarpower) AS avg_solarpower
FROM v WHERE isfinite(solarpower) AND t >= TIMESTAMP '{FIRST_TIME}' AND t < TIMESTAMP '{END_TIME}'
GROUP BY ALL)
SELECT * FROM h QUALIFY source = 'gateway' OR count(*) OVER (PARTITION BY station_id, hour_start) = 1
"""
