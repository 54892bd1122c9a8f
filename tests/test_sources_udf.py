"""CSV tables through Spark's reader, and vectorized caller functions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from heliofeat.functions.udf import token_count, vectorized
from heliofeat.sources.csv import read_csv_inferred, register_csv_table


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_inferred_scan_renames_spaced_columns(spark, workdir):
    # Made-up six-field export with a missing value.
    _write(workdir, "a.csv", ["station code,temp,solarpower,raw data,time,pk", "PYR-1,20.5,1.5,0.01,AM,1", "PYR-1,,2.5,0.02,PM,2"])
    df = read_csv_inferred(spark, workdir)
    assert df.columns == ["station_code", "temp", "solarpower", "raw_data", "time", "pk"]
    assert dict(df.dtypes)["temp"] == "double"
    assert df.dropna().count() == 1


def test_declared_table_rerun_and_header_flag(spark, workdir):
    _write(workdir, "b.csv", ["temperature,solarpower,rawdata,time,pk", "20.5,1.5,abc,AM,1"])
    ddl = "temperature DOUBLE, solarpower DOUBLE, rawdata DOUBLE, time STRING, pk DOUBLE"
    register_csv_table(spark, "declared_probe", ddl, workdir, header=False)
    t = register_csv_table(spark, "declared_probe", ddl, workdir, header=True)
    rows = t.collect()
    assert len(rows) == 1 and rows[0].temperature == 20.5 and rows[0].rawdata is None
    assert spark.table("declared_probe").columns == ["temperature", "solarpower", "rawdata", "time", "pk"]
    spark.sql("DROP TABLE declared_probe")
    assert os.listdir(workdir) == ["b.csv"]


def test_token_count_and_vectorized_function(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],)], "t array<string>")
    assert [r.n for r in df.select(token_count(F.col("t")).alias("n")).collect()] == [2, 0]
    longest = vectorized(lambda toks: max((len(x) for x in toks), default=0), "int")
    assert [r.m for r in df.select(longest(F.col("t")).alias("m")).collect()] == [1, 0]
