"""Calibration, holdout, penalty search and term statistics against independent computations."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from heliofeat.operators import group_lines, models
from heliofeat.plans import calibration, impressions, notes, readings
from heliofeat.tables import fresh_dir, read_table
from tests.helpers import assert_same_rows


def test_line_per_group(spark):
    draw = np.random.default_rng(1)
    rows = [(k % 7, k % 2, float(x), float(2 * x + k % 7 + e)) for k, (x, e) in enumerate(draw.normal(1e4, 5, (300, 2)))]
    rows += [(7, 1, 3.0, 1.0), (7, 1, 3.0, 2.0), (8, 0, 1.0, 5.0), (8, 0, 2.0, 5.0)]
    table = spark.createDataFrame(rows, "part long, half long, x double, y double")
    parts = group_lines.moments(table, ["part", "half"], "x", "y")
    for groups, key in ((parts.where("part < 9 and half = part % 2 or part > 6"), "part"), (group_lines.merge(parts, ["half"]), "half")):
        got = {r[key]: r.slope for r in groups.withColumn("slope", group_lines.ridge_slope(0.5)).collect()}
        for group, slope in got.items():
            own = np.array([r[2:] for r in rows if r[["part", "half"].index(key)] == group and (key == "half" or group > 6 or r[1] == group % 2)])
            if len(set(own[:, 0])) == 1:
                assert slope is None
            elif len(set(own[:, 1])) == 1:
                assert slope == 0
            else:
                assert slope == pytest.approx(np.polyfit(*own.T, 1)[0] / (1 + 0.5 / own[:, 1].std()), rel=1e-6)


def test_calibration_jobs(spark, sf001, duck):
    assert_same_rows(calibration.sensor_output_calibration(spark, sf001), duck, calibration.SENSOR_CALIBRATION_SQL)
    assert_same_rows(calibration.readings_recalibrated(spark, sf001), duck, calibration.RECALIBRATED_SQL)


def test_holdout_by_time(spark, sf001, duck):
    path = fresh_dir(spark, "predictions")
    found = {r.model: r for r in readings.compare_on_holdout(read_table(spark, sf001, "readings"), path).collect()}
    rows = duck.sql("""SELECT temperature, solarpower, read_at < '2026-09-01' FROM (SELECT * FROM (SELECT DISTINCT * FROM readings)
        QUALIFY row_number() OVER (PARTITION BY sensor_id, pk ORDER BY received_at DESC, reading_id DESC) = 1)
        WHERE isfinite(temperature) AND isfinite(solarpower) AND temperature <> -9999 AND read_at >= '2026-04-01'""").fetchall()
    x, y, train = (np.array(column) for column in zip(*rows))
    line = np.polyfit(x[train], y[train], 1)
    simple, full = found["temperature_only"], found["full"]
    assert (simple.n_train, simple.n_test) == (full.n_train, full.n_test) == (train.sum(), (~train).sum())
    assert simple.rmse == pytest.approx(np.sqrt(np.mean((np.polyval(line, x[~train]) - y[~train]) ** 2)))
    assert full.rmse < 0.6 * simple.rmse
    assert spark.read.parquet(path).count() == 2 * full.n_test


def test_penalty_search_saves_the_best_model(spark, sf001):
    path = fresh_dir(spark, "click-model")
    rows = read_table(spark, sf001, "ad_impressions")
    # A country that only one fold has.
    rows = rows.withColumn("country", F.when(F.col("impression_id") == rows.agg(F.max("impression_id")).first()[0], "ZZ").otherwise(F.col("country")))
    found = impressions.penalty_search(rows, path).collect()
    usable = impressions.preparable(rows).where(~F.isnan("mobile") & ~F.isnan("bid_price")).dropDuplicates(["impression_id"])
    assert {r.n_rows for r in found} == {usable.count()} and [r.reg_param for r in found] == [0.0, 0.001, 0.1]
    assert [r.best for r in found].count(True) == 1 and max(found, key=lambda r: r.mean_auc).best and min(r.mean_auc for r in found) > 0.6
    scored = PipelineModel.load(path).transform(usable.withColumn("label", F.col("clicked")))
    assert models.roc_auc(scored.select(models.positive_probability().alias("p"), "label"), "p") > 0.65


def test_fault_terms(spark, sf001):
    rows = read_table(spark, sf001, "station_notes").where("fault is not null").collect()
    lists = {"en": "english", "de": "german", "es": "spanish", "fr": "french"}
    stops = {lang: set(StopWordsRemover.loadDefaultStopWords(name)) for lang, name in lists.items()}
    total, held = Counter(), Counter()
    for row in rows:
        total[row.lang, row.fault] += 1
        held.update((row.lang, term, row.fault) for term in set(re.findall(r"[^\W_]+", row.text.lower())) - stops[row.lang])
    found = notes.fault_terms_by_language(spark, sf001).collect()
    assert {(r.lang, r.term) for r in found} == {key[:2] for key in held}
    for r in found:
        table = np.array([[held[r.lang, r.term, f] for f in (1, 0)], [total[r.lang, f] - held[r.lang, r.term, f] for f in (1, 0)]], float)
        assert (r.n_fault, r.n_other) == tuple(table[0])
        expected = table.sum(1, keepdims=True) * table.sum(0) / table.sum()
        assert r.statistic == (pytest.approx(((table - expected) ** 2 / expected).sum()) if expected.all() else None)
