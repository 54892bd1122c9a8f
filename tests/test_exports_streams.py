"""Export files written by the tests (with deliberately dirty lines), read through
the registered tables, validated in batch and as streams, plus small streaming
and plan checks."""

from __future__ import annotations

import os
import time
from datetime import datetime

from pyspark.sql import functions as F

from heliofeat.plans import exports as export_jobs
from heliofeat.plans import readings as reading_jobs
from heliofeat.streaming import exports as export_streams
from heliofeat.streaming import readings as reading_streams
from tests.helpers import norm

BOM = "\ufeff"

# Made-up logger exports with dirty fields and lines, for the tests only.
FILES = {
    "pyr_PYR-1001_20260601_a1.csv": [
        BOM + "temperature,solarpower,rawdata,time,pk\r",
        "20.5,1.5,0.010,AM,100\r",
        ' 21.0 ,"12,7",0.020,am ,101.0\r',
        "1.234e+01,n/a,0.030,PM,102\r",
        "\r",
        "# logger dump 0000000000000000000000000000\r",
        "temperature,solarpower,rawdata,time,pk\r",
        "20.5,1.5,0.010,AM,100\r",
        "22.0,2.0,0.040,XX,103\r",
        "23.0,2.5,0.050,PM\r",
        "24.0,3.0,0.060,PM,104,extra\r",
        "NaN,-,0.070,,105",
    ],
    "pyr_PYR-1002_20260601_b2_noheader.csv": [
        "19.0,0.5,0.001,AM,7",
        "19.5,0.6,0.002,AM,8.0",
        "abc,0.7,0.003,AM,9",
    ],
    "pyranometer_pyr-1003_202606_c3.csv": [
        "station code,temp,solarpower,raw data,time,pk",
        "PYR-1003 ,18.5,0.5,0.010,AM,50.0",
        "PYR-1003,,0.6,0.011,PM,51",
        "station code,temp,solarpower,raw data,time,pk",
    ],
    "pyr_PYR-0999_20260601_d4.csv": [
        "temperature,solarpower,rawdata,time,pk",
        "20.0,1.0,0.010,AM,1",
    ],
    "readme.csv": ["", "hello"],
    "station_log.txt": ["# made-up free text", "not an export"],
}
FILE_IDS = {name: i + 1 for i, name in enumerate(sorted(FILES))}


def write_files(folder: str, names=None) -> None:
    os.makedirs(folder, exist_ok=True)
    for name in names or FILES:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(FILES[name]))


def ids_frame(spark):
    return spark.createDataFrame(list(FILE_IDS.items()), "file_name string, file_id long")


def stations_frame(spark):
    return spark.createDataFrame([(i, f"PYR-{i}") for i in (1001, 1002, 1003)], "station_id long, station_code string")


def test_declared_rows_skip_header_only_where_present(spark, workdir):
    write_files(workdir)
    rows = export_jobs.export_declared_ingest(spark, workdir, ids_frame(spark))
    got = {(r.file_id, r.line_no): r for r in rows.collect()}
    a, b = FILE_IDS["pyr_PYR-1001_20260601_a1.csv"], FILE_IDS["pyr_PYR-1002_20260601_b2_noheader.csv"]
    assert (a, 1) not in got and (a, 7) not in got and (a, 5) not in got and (a, 6) not in got
    assert got[(a, 2)].temperature == 20.5 and got[(a, 2)].pk == 100.0
    assert got[(a, 3)].temperature == 21.0 and got[(a, 3)].solarpower is None and got[(a, 3)].time == "am "
    assert got[(a, 4)].temperature == 12.34 and got[(a, 4)].solarpower is None
    assert got[(a, 10)].pk is None and got[(a, 11)].pk == 104.0
    assert str(got[(a, 12)].temperature) == "nan" and got[(a, 12)].time is None
    assert got[(b, 1)].temperature == 19.0 and got[(b, 3)].temperature is None
    assert (a, 8) in got  # a repeated data line is a repeated row


def test_inferred_rows_named_by_header(spark, workdir):
    write_files(workdir)
    rows = export_jobs.export_inferred_ingest(spark, workdir, ids_frame(spark))
    assert rows.columns == ["file_id", "line_no", "station_code", "temp", "solarpower", "raw_data", "time", "pk"]
    got = sorted((r.line_no, r.station_code, r.temp, r.pk) for r in rows.collect())
    assert got == [(2, "PYR-1003 ", 18.5, 50.0), (3, "PYR-1003", None, 51.0)]


def expected_status():
    a = "pyr_PYR-1001_20260601_a1.csv"
    return {
        (a, 1): "header", (a, 2): "ok", (a, 3): "bad_number", (a, 4): "missing_value", (a, 5): "empty",
        (a, 6): "junk", (a, 7): "header", (a, 8): "duplicate", (a, 9): "bad_time", (a, 10): "field_count",
        (a, 11): "field_count", (a, 12): "missing_value",
        ("pyr_PYR-1002_20260601_b2_noheader.csv", 1): "ok", ("pyr_PYR-1002_20260601_b2_noheader.csv", 2): "ok",
        ("pyr_PYR-1002_20260601_b2_noheader.csv", 3): "bad_number",
        ("pyranometer_pyr-1003_202606_c3.csv", 1): "header", ("pyranometer_pyr-1003_202606_c3.csv", 2): "ok",
        ("pyranometer_pyr-1003_202606_c3.csv", 3): "missing_value",
        ("pyranometer_pyr-1003_202606_c3.csv", 4): "header",
        ("pyr_PYR-0999_20260601_d4.csv", 1): "header", ("pyr_PYR-0999_20260601_d4.csv", 2): "unknown_station",
        ("readme.csv", 1): "empty", ("readme.csv", 2): "unknown_layout",
        ("station_log.txt", 1): "unknown_layout", ("station_log.txt", 2): "unknown_layout",
    }


def _drain(writer_factory):
    q = writer_factory().trigger(availableNow=True).start()
    q.awaitTermination()


def test_streams_over_groups_with_restart_match_batch(spark, workdir):
    landing = f"{workdir}/landing"
    names = sorted(FILES)
    ingest_out, ingest_cp = f"{workdir}/ingest", f"{workdir}/ingest_cp"
    clean, bad, val_cp = f"{workdir}/clean", f"{workdir}/bad", f"{workdir}/val_cp"
    for group in (names[:2], names[2:]):
        write_files(landing, group)
        time.sleep(0.05)
        _drain(lambda: export_streams.declared_ingest_writer(spark, landing, ingest_out, ingest_cp, ids_frame(spark)))
        _drain(lambda: export_streams.validation_writer(
            spark, landing, stations_frame(spark), clean, bad, val_cp, ids_frame(spark)))
    # A restart with nothing new changes nothing.
    _drain(lambda: export_streams.declared_ingest_writer(spark, landing, ingest_out, ingest_cp, ids_frame(spark)))
    streamed = sorted(tuple(r) for r in spark.read.parquet(ingest_out).collect())
    batch = sorted(tuple(r) for r in export_jobs.export_declared_ingest(spark, landing, ids_frame(spark)).collect())
    assert [tuple(map(str, r)) for r in streamed] == [tuple(map(str, r)) for r in batch]
    names_by_id = {v: k for k, v in FILE_IDS.items()}
    ok = spark.read.parquet(clean).select("file_id", "line_no", F.lit("ok").alias("status"))
    others = spark.read.parquet(bad).select("file_id", "line_no", "status")
    got = {(names_by_id[r.file_id], r.line_no): r.status for r in ok.unionByName(others).collect()}
    assert got == expected_status()


def test_many_small_files_make_one_batch(spark, workdir):
    """Sixty made-up exports of one line each."""
    landing = f"{workdir}/small"
    os.makedirs(landing)
    for i in range(60):
        with open(f"{landing}/pyr_PYR-1001_20260601_{i}_noheader.csv", "w") as out:
            out.write("20.5,1.5,0.1,AM,1")
    stations = spark.createDataFrame([("PYR-1001",)], "station_code string")
    clean, bad, cp = (f"{workdir}/{name}" for name in ("small-clean", "small-bad", "small-cp"))
    export_streams.validation_writer(spark, landing, stations, clean, bad, cp).trigger(availableNow=True).start().awaitTermination()
    found = spark.read.parquet(clean)
    assert found.count() == 60 and found.select("batch_id").distinct().count() == 1


def test_small_files_are_listed_together(spark, workdir):
    """No step of the stream takes a task for each file; made-up exports of one line each."""
    landing, files = f"{workdir}/listed", 2 * export_streams.LISTING_TASKS
    os.makedirs(landing)
    for i in range(files):
        with open(f"{landing}/pyr_PYR-1001_20260601_{i}_noheader.csv", "w") as out:
            out.write("20.5,1.5,0.1,AM,1")
    query = export_streams.declared_ingest_writer(spark, landing, f"{workdir}/listed-out", f"{workdir}/listed-cp").trigger(availableNow=True).start()
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(stage).numTasks for stage in stages) <= export_streams.LISTING_TASKS
    assert spark.read.parquet(f"{workdir}/listed-out").count() == files


def test_dedup_stream_keeps_one_row_per_transmission(spark, workdir):
    # Made-up deliveries: transmission 2 repeated, 3 a resend of 1's measurement.
    rows = [
        (1, 10, 1001, 1.0, "2026-06-01 10:00:00", "AM", 20.0, 5.0, 0.1, "2026-06-01 10:00:05"),
        (2, 10, 1001, 2.0, "2026-06-01 10:10:00", "AM", 21.0, 6.0, 0.1, "2026-06-01 10:10:04"),
        (2, 10, 1001, 2.0, "2026-06-01 10:10:00", "AM", 21.0, 6.0, 0.1, "2026-06-01 10:10:04"),
        (3, 10, 1001, 1.0, "2026-06-01 10:00:00", "AM", 20.0, 5.5, 0.1, "2026-06-02 09:00:00"),
    ]
    schema = ("reading_id long, sensor_id long, station_id long, pk double, read_at string, time string, "
              "temperature double, solarpower double, rawdata double, received_at string")
    df = spark.createDataFrame(rows, schema)
    df = df.withColumn("read_at", F.to_timestamp_ntz("read_at")).withColumn("received_at", F.to_timestamp_ntz("received_at"))
    landing, out, cp = f"{workdir}/land", f"{workdir}/out", f"{workdir}/cp"
    df.limit(3).coalesce(1).write.parquet(landing, mode="append")
    _drain(lambda: reading_streams.readings_dedup_writer(reading_streams.delivery_stream(spark, landing, df.schema), out, cp))
    df.filter("reading_id = 3").coalesce(1).write.parquet(landing, mode="append")
    _drain(lambda: reading_streams.readings_dedup_writer(reading_streams.delivery_stream(spark, landing, df.schema), out, cp))
    assert sorted(r.reading_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_streams_keep_files_that_land_late(spark, workdir):
    # Made-up deliveries: the second file arrived two hours before the first and repeats in the third.
    schema = ("reading_id long, station_id long, read_at timestamp_ntz, temperature double, solarpower double, received_at timestamp_ntz")
    at = lambda hour: datetime(2026, 6, 1, hour, 0, 5)
    first, late = (1, 1001, at(12), 20.0, 100.0, at(12)), (2, 1001, at(10), 21.0, 50.0, at(10))
    landing = f"{workdir}/land"
    for rows in ([first], [late], [late, first, (3, 1001, at(13), 22.0, 70.0, at(13))], [late]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(landing, mode="append")
        deliveries = lambda: reading_streams.delivery_stream(spark, landing, spark.read.parquet(landing).schema)
        _drain(lambda: reading_streams.readings_dedup_writer(deliveries(), f"{workdir}/out", f"{workdir}/cp"))
        _drain(lambda: reading_streams.hourly_writer(deliveries(), f"{workdir}/parts", f"{workdir}/hourly-cp"))
    assert sorted(r.reading_id for r in spark.read.parquet(f"{workdir}/out").collect()) == [1, 2, 3]
    hours = reading_streams.hourly_irradiance(spark, f"{workdir}/parts").collect()
    assert sorted((r.window_start.hour, r.n_readings, r.avg_solarpower) for r in hours) == [(10, 1, 50.0), (12, 1, 100.0), (13, 1, 70.0)]


def test_plans_stay_in_the_jvm(spark, sf001):
    jobs = [reading_jobs.regression_series, reading_jobs.solar_bucketize, reading_jobs.readings_impute_mean]
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hourly_stream_drops_only_rows_over_six_hours_late(spark, workdir):
    # Made-up deliveries for one station in the 10:00 hour (window ends 11:00).
    rows = [
        (1, 10, 1001, 1.0, "2026-06-01 10:00:00", 20.0, 100.0, "2026-06-01 10:00:05"),
        (2, 10, 1001, 2.0, "2026-06-01 10:10:00", -9999.0, 300.0, "2026-06-01 17:00:00"),
        (3, 10, 1001, 3.0, "2026-06-01 10:20:00", 22.0, float("nan"), "2026-06-01 17:00:01"),
        (2, 10, 1001, 2.0, "2026-06-01 10:10:00", -9999.0, 300.0, "2026-06-01 17:00:00"),
    ]
    schema = ("reading_id long, sensor_id long, station_id long, pk double, read_at string, "
              "temperature double, solarpower double, received_at string")
    df = spark.createDataFrame(rows, schema)
    df = (df.withColumn("read_at", F.to_timestamp_ntz("read_at"))
            .withColumn("received_at", F.to_timestamp_ntz("received_at"))
            .withColumn("time", F.lit("AM")).withColumn("rawdata", F.lit(0.1)))
    landing, parts, cp = f"{workdir}/land", f"{workdir}/parts", f"{workdir}/cp"
    df.limit(2).coalesce(1).write.parquet(landing, mode="append")
    _drain(lambda: reading_streams.hourly_writer(reading_streams.delivery_stream(spark, landing, df.schema), parts, cp))
    spark.createDataFrame(df.tail(2), df.schema).coalesce(1).write.parquet(landing, mode="append")
    _drain(lambda: reading_streams.hourly_writer(reading_streams.delivery_stream(spark, landing, df.schema), parts, cp))
    out = reading_streams.hourly_irradiance(spark, parts).collect()
    assert len(out) == 1
    r = out[0]
    assert r.n_readings == 2 and r.avg_solarpower == 200.0 and r.max_solarpower == 300.0 and r.avg_temperature == 20.0
