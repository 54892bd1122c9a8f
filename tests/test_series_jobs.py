"""Repaired clocks, hourly series, alarm rules, day types and the audit of fault labels."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliofeat.operators import associations, models
from heliofeat.plans import notes, profiles, series
from tests.helpers import assert_same_rows
from tests.test_curated_and_note_stream import deliveries


def test_clock_repair_equals_sql(spark, sf001, duck):
    assert_same_rows(series.readings_clock_repair(spark, sf001), duck, series.CLOCK_REPAIR_SQL)


def test_reset_clocks_take_times_between_their_neighbours(spark):
    """Made-up deliveries of two sensors: number, sensor, record, logger time, arrival."""
    rows = [
        (1, 7, 1.0, "2026-05-01 10:00:00", "2026-05-01 10:00:05"),
        (2, 7, 2.0, "2000-01-01 00:00:00", "2026-05-01 09:00:00"),  # arrived before the last good record was taken
        (3, 7, 3.0, "2000-01-01 00:10:00", "2026-05-09 12:00:00"),  # arrived days late
        (4, 7, 4.0, "2026-05-01 10:30:00", "2026-05-01 10:30:05"),
        (5, 7, float("nan"), "2000-01-01 00:20:00", "2026-05-02 00:00:00"),
        (6, 7, float("nan"), "2000-01-01 00:20:00", "2026-05-03 00:00:00"),  # sent again; the first arrival counts
        (7, 8, 1.0, "2000-01-01 00:00:00", "2026-06-01 00:00:00"),
    ]
    table = deliveries(spark, [(i, sensor, 1, pk, read, "AM", 1.0, 1.0, 1.0, arrived) for i, sensor, pk, read, arrived in rows])
    got = {r.reading_id: str(r.measured_at)[5:16] for r in series.repair_clocks(table).collect()}
    assert got == {1: "05-01 10:00", 2: "05-01 10:00", 3: "05-01 10:30", 4: "05-01 10:30", 6: "05-02 00:00", 7: "06-01 00:00"}
    assert series.repair_clocks(table.limit(0)).count() == 0


def test_exports_fill_only_hours_without_gateway_values(spark):
    """Made-up readings of one station and lines of its exports."""
    readings = deliveries(spark, [
        (1, 7, 1001, 1.0, "2026-05-01 00:10:00", "AM", 1.0, 100.0, 1.0, "2026-05-01 00:10:05"),
        (2, 7, 1001, 2.0, "2026-05-01 01:10:00", "AM", 1.0, float("nan"), 1.0, "2026-05-01 01:10:05"),
        (3, 7, 1001, 3.0, "2000-01-01 00:00:00", "AM", 1.0, 5.0, 1.0, "2026-05-01 01:20:05"),
    ])
    name = "pyr_pyr-1_20260501_a.csv"
    lines = [(name, line, float(pk), value) for line, pk, value in [(1, 50, 7.0), (2, 56, 10.0), (3, 57, 20.0), (4, 57, 99.0), (5, 58, None), (6, 62, 3.0)]]
    lines += [(name, 7, float("nan"), 1.0), (name, 8, None, 1.0), (name, 9, 1e18, 1.0), ("pyr_OTHER_20260501_a.csv", 1, 1.0, 1.0), ("pyr_PYR-1_20261399_a.csv", 1, 1.0, 1.0), ("x.csv", 1, 1.0, 1.0)]
    exported = spark.createDataFrame(lines, "file_name string, line_no int, pk double, solarpower double")
    stations = spark.createDataFrame([(1002, "PYR-1"), (1001, "Pyr-1"), (1003, None)], "station_id long, station_code string")
    got = sorted((r.station_id, r.hour_start.hour, r.source, r.n_values, r.avg_solarpower) for r in series.hourly_series(readings, exported, stations).collect())
    assert got == [(1001, 0, "gateway", 1, 100.0), (1001, 1, "export", 2, 15.0), (1001, 2, "export", 1, 3.0)]


def test_alarm_rules_equal_sql(spark, sf001, duck):
    assert_same_rows(profiles.alarm_code_rules(spark, sf001), duck, profiles.ALARM_RULES_SQL)


def test_rules_at_their_limits_equal_counting(spark):
    draw = random.Random(5)
    sets = [[draw.choice([1, 2, 3, 4, 50, None]) for _ in range(draw.randrange(6))] for _ in range(60)]
    table = spark.createDataFrame([(s,) for s in sets], "codes array<int>")
    got = {(tuple(r.antecedent), r.consequent): (r.n, r.lift) for r in associations.rules(table, "codes", (1, 10), (1, 2)).collect()}
    held = lambda items: sum(set(items) <= set(s) for s in sets)
    expected = {}
    for left in [c for n in (1, 2) for c in combinations([1, 2, 3, 4, 50], n)]:
        for right in {1, 2, 3, 4, 50} - set(left):
            both = held([*left, right])
            if 10 * both >= 60 and 2 * both >= held(left):
                expected[left, right] = (both, pytest.approx(both * 60 / held(left) / held([right])))
    assert got == expected and got
    assert associations.rules(table.limit(0), "codes", (1, 10), (1, 2)).count() == 0


def test_day_types(spark, sf001):
    curves = {r.profile_id: r.hourly_wh for r in profiles.complete_profiles(spark, sf001).collect()}
    found = {r.profile_id: (r.day_type, r.distance) for r in profiles.profile_day_types(spark, sf001).collect()}
    assert found.keys() == curves.keys()
    values, types = np.array([curves[i] for i in found]), np.array([kind for kind, _ in found.values()])
    means = np.array([values[types == kind].mean(0) for kind in range(5)])
    distances = np.linalg.norm(values[:, None] - means, axis=2)
    assert (np.diff(means.sum(1)) > 0).all() and (distances.argmin(1) != types).mean() <= 0.02
    assert [distance for _, distance in found.values()] == pytest.approx(distances[range(len(types)), types])
    assert (distances.min(1) ** 2).sum() <= 0.3 * ((values - values.mean(0)) ** 2).sum()


def test_day_types_of_few_curves(spark):
    table = spark.createDataFrame([(i, [float(i % 2)] * 24) for i in range(6)] + [(8, None), (9, [1.0])], "profile_id long, hourly_wh array<double>")
    assert {r.profile_id: (r.day_type, r.distance) for r in profiles.sort_days(table).collect()} == {i: (i % 2, 0.0) for i in range(6)}
    assert profiles.sort_days(table.where("profile_id > 7")).count() == 0


def test_label_audit_finds_faults_it_was_not_told(spark, sf001):
    found = notes.note_label_audit(spark, sf001).withColumn("label", F.col("fault").cast("double")).cache()
    assert models.roc_auc(found, "probability", "label") >= 0.8
    assert found.where("probability between 0 and 1 and abs(doubt - abs(fault - probability)) < 1e-12").count() == found.count()


def test_label_audit_of_few_notes(spark):
    """Made-up notes: copies never score each other, and one label alone is enough."""
    audit = lambda rows: {r.note_id: r.probability for r in notes.audit_labels(spark.createDataFrame(rows, "note_id long, fault int, text string")).collect()}
    assert audit([(1, 1, "Dome wet"), (2, 0, "dome, wet"), (3, None, "fine")]) == {1: None, 2: None}
    assert audit([(1, 1, "dome wet"), (2, 1, "all fine"), (3, 1, None)]) == {1: 1.0, 2: 1.0, 3: 1.0}
    assert audit([(1, None, "dome wet")]) == {}
