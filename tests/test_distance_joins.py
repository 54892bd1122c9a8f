"""Joins of two tables by distance, and the jobs on them, against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from heliofeat.operators import vector_cells, vector_joins
from heliofeat.plans import notes, profiles
from heliofeat.tables import fresh_dir
from tests.helpers import assert_same_rows


def jaccard(a, b):
    return 1 - len(a & b) / len(a | b)


@pytest.fixture(scope="module")
def sets():
    """Sets over a few frequent and many rare elements, with near copies."""
    draw = random.Random(4)
    element = lambda: f"e{int(draw.random() ** 3 * 120)}"
    found = [{element() for _ in range(draw.randrange(1, 25))} for _ in range(150)]
    return found + [set(s) ^ {element()} or {"x"} for s in found[:60]] + [{"e0"}] * 2


@pytest.fixture(scope="module")
def points():
    """Clustered vectors, copies among them, and one far away."""
    draw = np.random.default_rng(8)
    centres = draw.uniform(0, 500, (12, 9))
    found = centres[draw.integers(0, 12, 300)] + draw.normal(0, 15, (300, 9))
    return np.concatenate([found, found[:20], np.zeros((2, 9)), [[-1e5] * 9]])


def _vector_table(spark, points, first, names):
    return spark.createDataFrame([(first + i, p.tolist()) for i, p in enumerate(points)], f"{names[0]} long, {names[1]} array<double>")


def test_vector_join_finds_all_pairs(spark, points):
    left, right = _vector_table(spark, points[:80], 0, ["a", "v"]), _vector_table(spark, points[80:], 80, ["b", "v"])
    got = {(r.a, r.b): r.distance for r in vector_joins.closer_than(left, right, "a", "b", "v", [0, 3, 6, 9], 60.0).collect()}
    distance = np.linalg.norm(points[:80, None] - points[None, 80:], axis=2)
    assert got == pytest.approx({(i, 80 + j): distance[i, j] for i, j in np.argwhere(distance < 60)}) and got


def _steps(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_near_vectors_leave_the_comparison(spark, points):
    """Nothing is shuffled behind the comparison: neither candidates nor found pairs."""
    left, right = _vector_table(spark, points[:80], 0, ["a", "v"]), _vector_table(spark, points[80:], 80, ["b", "v"])
    plan = _steps(vector_joins.closer_than(left, right, "a", "b", "v", [0, 3, 6, 9], 60.0))
    assert "Exchange" not in plan[:plan.index("MapInArrow")]


def test_pairs_within_one_table(spark, points):
    """Also where an array has infinite values, and where all rows fall into one cell."""
    odd = np.concatenate([points, [[np.inf] * 9, [np.inf] * 9, [1e200] * 9]])
    distance = np.linalg.norm(points[:, None] - points[None], axis=2)
    expected = {(i, j): distance[i, j] for i, j in np.argwhere(distance < 60) if i < j} | {(len(points), len(points) + 1): 0}
    for width in (60.0, 1e9):
        pairs = vector_joins.pairs_within(_vector_table(spark, odd, 0, ["id", "v"]), "id", "v", [0, 3, 6, 9], 60.0, ["a", "b"], width)
        assert {(r.a, r.b): r.distance for r in pairs.collect()} == pytest.approx(expected)


def test_index_grows_by_batches(spark, points):
    index = vector_joins.VectorIndex(spark, fresh_dir(spark, "index"), [0, 3, 6, 9], 10.0)
    queries = _vector_table(spark, points[-60:], 0, ["query_id", "query"])
    for end, batch in ((4, "a"), (150, "b"), (150, "b"), (200, "c")):
        index.add(_vector_table(spark, points[{"a": 0, "b": 4, "c": 150}[batch]:end], {"a": 0, "b": 4, "c": 150}[batch], ["id", "vector"]), batch)
        got = {(r.query_id, r["rank"]): r.distance for r in index.nearest(queries, 5).collect()}
        distance = np.sort(np.linalg.norm(points[-60:, None] - points[None, :end], axis=2), axis=1)[:, :5]
        assert got == pytest.approx({(i, j + 1): distance[i, j] for i in range(60) for j in range(distance.shape[1])})


def test_index_returns_the_number_of_each_row(spark, points):
    """Nothing is joined behind the search, which leaves only the nearest rows of each query."""
    index = vector_joins.VectorIndex(spark, fresh_dir(spark, "index"), [0, 3, 6, 9], 10.0)
    rows = _vector_table(spark, points[:100], 0, ["id", "vector"]).withColumn("energy", F.col("id") * 2.0)
    index.add(rows, "a", "energy")
    found = index.nearest(_vector_table(spark, points[:100], 0, ["query_id", "query"]), 1).collect()
    assert {(r.query_id, r.id, r.number, r.distance) for r in found} == {(i, i, 2.0 * i, 0.0) for i in range(100)}


def _nearest_rows(points, queries, ids, k):
    """The nearest ids of each query by comparing all, ties by smaller id."""
    distance = np.sqrt(((queries[:, None] - points[None]) ** 2).sum(axis=2))
    return [[int(ids[j]) for j in np.lexsort([ids, row])[:k]] for row in distance]


@pytest.mark.parametrize("few", [0, 1000])
def test_cell_index_is_exact(spark, points, few):
    """Also with many copies, with cells that hold less than wanted, and far from all centres."""
    points = np.concatenate([points, np.repeat(points[5:6], 40, axis=0)])
    table = _vector_table(spark, points, 0, ["id", "vector"]).withColumn("energy", F.col("id") * 2.0)
    index = vector_cells.CellIndex(spark, fresh_dir(spark, "cells"), vector_cells.pick_centres(table, "id", "vector", cell=12), few)
    queries = table.select(F.col("id").alias("query_id"), F.col("vector").alias("query"))
    for end, batch in ((3, "a"), (200, "b"), (200, "b"), (len(points), "c")):
        index.add(table.where(F.col("id").between({"a": 0, "b": 3, "c": 200}[batch], end - 1)), batch, "energy")
        got = {r.query_id: r.near for r in index.nearest(queries, 5).collect()}
        assert [[x.id for x in got[i]] for i in range(len(points))] == _nearest_rows(points[:end], points, np.arange(end), 5)
        assert all(x.number == 2.0 * x.id for near in got.values() for x in near)


def test_queries_visit_few_cells(spark):
    """However many rows there are, a query meets the rows of its own surroundings only."""
    draw = np.random.default_rng(3)
    visits = []
    for rows in (4_000, 16_000):
        points = draw.uniform(0, 100, (rows, 3))
        centres = points[:rows // 100]
        squares = vector_cells._squares(points[:300], points)
        reach = np.sqrt(np.maximum(np.partition(squares, 5, axis=1)[:, 5], 0))
        seen = vector_cells._squares(points[:300], centres).argmin(axis=1)
        batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(reach), pa.array(seen), pa.array(points[:300].tolist())], ["query_id", "reach", "seen", "query"])
        visits.append(sum(b.num_rows for b in vector_cells._cells_within_reach(centres, np.arange(len(centres)))([batch])) / 300)
    assert max(visits) < 8


def test_notes_near_reviewed_ones(spark, sf001, duck):
    assert_same_rows(notes.note_review_carry_over(spark, sf001), duck, notes.REVIEW_CARRY_OVER_SQL)


def test_notes_near_fault_notes(spark):
    """Invented notes, one a copy under another id."""
    texts = [(1, 1, "Cable cut"), (2, None, "cable CUT!"), (3, None, "cut cable, cable"), (4, None, "cable cut again"), (5, 0, "cable cut"), (6, 1, "°"), (7, 1, "all fine"), (8, 1, "CABLE, CUT")]
    got = notes.fault_neighbours(spark.createDataFrame(texts, "note_id long, fault int, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (8, 1, 2, 0.0), (8, 2, 3, 0.0)]


def test_days_like_fault_days(spark, sf001, duck):
    assert_same_rows(profiles.fault_day_lookalikes(spark, sf001), duck, profiles.FAULT_LOOKALIKES_SQL)


def test_afternoon_forecast(spark):
    day = lambda morning, afternoon: [0.0] * 6 + [float(morning)] * 6 + [float(afternoon)] + [0.0] * 11
    rows = [(1, "2026-04-02", day(10, 100)), (2, "2026-04-20", day(30, 300)), (3, "2026-05-01", day(12, 1)), (4, "2026-05-01", None), (5, "2027-04-01", day(500, 7))]
    table = spark.createDataFrame(rows, "profile_id long, day string, hourly_wh array<double>").withColumn("day_start", F.col("day").cast("timestamp_ntz"))
    got = {r.profile_id: (r.analogue_ids, r.forecast_wh, r.actual_wh) for r in profiles.forecast_afternoons(table).collect()}
    assert got == {1: ([], None, 100), 2: ([], None, 300), 3: ([1, 2], 200, 1), 5: ([2, 3, 1], pytest.approx(401 / 3), 7)}
    assert profiles.forecast_afternoons(table.limit(0)).count() == 0
