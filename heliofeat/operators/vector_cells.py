"""A stored index of vectors that finds the exact nearest ones of many queries.

Every vector belongs to the cell of the nearest of some hundred centres, which are rows of the data. A query first
looks into the nearest cell that holds enough vectors. The last distance found there rules out every cell that is
farther away than that, so few are left to visit. Cells hold a like number of vectors however large
the table is, which keeps the work of one query nearly the same. Queries and vectors meet by cell in a shuffle.

Batches can be added at any time: a vector gets its cell once, when it is added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliofeat.tables import stored

# Vectors of a usual cell, and most centres: beyond, cells grow, as finding the nearest centre would take longest.
CELL, CENTRES = 2000, 2048
# With so few vectors stored, each query is compared with all of them, in so many tasks.
FEW, TASKS = 20_000, 32
# Queries that are compared at once.
SLICE = 512
# Rounding errors of squared distances, as a share of the squared norms.
ERROR = 1e-11
# Equal vectors are counted in so many parts, so that no task holds all copies of a frequent one.
COPY_PARTS = 16


def pick_centres(rows: DataFrame, id_col: str, vector_col: str, cell: int = CELL) -> np.ndarray:
    """Different vectors of rows drawn by a hash of their id: one for every ``cell`` rows, at least one and at most ``CENTRES``."""
    number = min(CENTRES, max(1, rows.count() // cell))
    drawn = rows.orderBy(F.xxhash64(id_col), id_col).limit(number).select(vector_col).collect()
    return np.unique(np.array([row[0] for row in drawn]), axis=0)


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def _nearest_cell(centres: np.ndarray, allowed: np.ndarray) -> Callable:
    """For Arrow batches whose last column is a vector: the same rows with the nearest allowed cell."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(all="ignore")
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE):
                part = batch.slice(begin, SLICE)
                squares = _squares(_matrix(part.columns[-1], part.num_rows), centres[allowed])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(allowed[squares.argmin(axis=1)])], [*part.schema.names, "cell"])

    return assign


def _cells_within_reach(centres: np.ndarray, filled: np.ndarray) -> Callable:
    """For Arrow batches of ``query_id, reach, seen, query``: one row for each filled cell but ``seen`` that can hold a vector within ``reach``."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(all="ignore")
        apart = np.sqrt(np.maximum(_squares(centres, centres), 0))
        norms = (centres * centres).sum(axis=1)
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE):
                part = batch.slice(begin, SLICE)
                queries, reach, seen = _matrix(part["query"], part.num_rows), part["reach"].to_numpy(), part["seen"].to_numpy()
                squares = _squares(queries, centres)
                nearest = squares.argmin(axis=1)
                # The plane between two centres parts their cells; this is the query's distance to it, times twice that of the centres.
                beyond = squares - squares.min(axis=1, keepdims=True)
                error = ERROR * ((queries * queries).sum(axis=1)[:, None] + norms)
                rows, cells = np.nonzero(~(beyond > 2 * apart[nearest] * reach[:, None] + error)[:, filled])
                cells = filled[cells]
                new = cells != seen[rows]
                rows, cells = rows[new], cells[new]
                yield pa.RecordBatch.from_arrays([*(part[name].take(pa.array(rows)) for name in ("query_id", "reach", "query")), pa.array(cells)], ["query_id", "reach", "query", "cell"])

    return visit


def _search(k: int) -> Callable:
    """For the queries and the vectors of one cell: the ``k`` nearest vectors of each query within its reach."""

    def search(queries: pa.Table, cell: pa.Table) -> pa.Table:
        np.seterr(all="ignore")
        if not queries.num_rows or not cell.num_rows:
            return result(queries.slice(0, 0), np.zeros(1, dtype=np.int32), *[np.zeros(0)] * 3)
        a, b = _matrix(queries["query"], queries.num_rows), _matrix(cell["vector"], cell.num_rows)
        reach, ids, numbers = queries["reach"].to_numpy(), cell["id"].to_numpy(), cell["number"].to_numpy()
        largest, found = (b * b).sum(axis=1).max(), []
        for begin in range(0, len(a), SLICE):
            part, limit = a[begin:begin + SLICE], reach[begin:begin + SLICE, None]
            squares = _squares(part, b)
            last = limit**2
            if k < len(b) and np.isinf(limit).any():
                last = np.fmin(last, np.partition(squares, k - 1, axis=1)[:, k - 1:k])
            i, j = np.nonzero(~(squares > last + 2 * ERROR * ((part * part).sum(axis=1)[:, None] + largest)))
            distance = np.sqrt(((part[i] - b[j]) ** 2).sum(axis=1))
            order = np.lexsort([ids[j], distance, i])
            i, j, distance = i[order], j[order], distance[order]
            first = np.arange(len(i)) - np.searchsorted(i, i) < k
            within = first & (distance <= limit[i, 0])
            found.append((begin + i[within], j[within], distance[within]))
        i, j, distance = (np.concatenate(column) for column in zip(*found))
        rows, counts = np.unique(i, return_counts=True)
        return result(queries.take(pa.array(rows)), np.concatenate([[0], counts.cumsum()]), distance, ids[j], numbers[j])

    def result(queries: pa.Table, ends: np.ndarray, distance: np.ndarray, ids: np.ndarray, numbers: np.ndarray) -> pa.Table:
        columns = [pa.array(distance), pa.array(ids.astype(np.int64)), pa.array(numbers.astype(float))]
        near = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(columns, ["distance", "id", "number"]))
        return pa.table([queries["query_id"], queries["cell"], queries["query"], near], ["query_id", "seen", "query", "near"])

    return search


class CellIndex:
    """Vectors of one length, stored with their cells in the folder ``path``, to which batches are added.

    ``centres`` should be spread like the vectors (:func:`pick_centres`); any give the same results.
    """

    def __init__(self, spark: SparkSession, path: str, centres: np.ndarray, few: int = FEW):
        self.spark, self.path, self.centres, self.few = spark, path, centres, few

    def add(self, rows: DataFrame, batch: str, number_col: str) -> None:
        """Store rows with ``id``, ``vector`` and a number to return with them; a batch that is added again replaces itself."""
        known = rows.where("id is not null").select("id", F.col(number_col).cast("double").alias("number"), "vector")
        in_cells = known.mapInArrow(_nearest_cell(self.centres, np.arange(len(self.centres))), "id long, number double, vector array<double>, cell long")
        copies = Window.partitionBy("vector", F.pmod(F.xxhash64("id"), F.lit(COPY_PARTS))).orderBy("id")
        in_cells.withColumn("copy", F.row_number().over(copies)).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """The ``k`` nearest stored rows of each ``(query_id, query)``, ties by id: ``(query_id, near)``, an array of ``(distance, id, number)``."""
        # Of equal vectors, only the k with the smallest ids can be among the nearest.
        archive = self.spark.read.parquet(self.path).where(F.col("copy") <= k).select("cell", "id", "number", "vector")
        sizes = {row["cell"]: row["count"] for row in archive.groupBy("cell").count().collect()}
        filled = np.array(sorted(sizes), dtype=np.int64)
        queries = queries.where("query_id is not null").select("query_id", F.lit(float("inf")).alias("reach"), "query")
        if sum(sizes.values()) <= self.few:
            spread = archive.withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(TASKS - 1).cast("long"))))
            return self._ranked(self._met(queries.withColumn("cell", F.pmod(F.xxhash64("query_id"), F.lit(TASKS))), spread, k), k)
        enough = np.array([cell for cell in filled if sizes[cell] >= k], dtype=np.int64)
        columns = "query_id long, reach double, query array<double>, cell long"
        first = stored(self._met(queries.mapInArrow(_nearest_cell(self.centres, enough if len(enough) else filled), columns), archive, k))
        reach = F.when(F.size("near") == k, F.element_at("near", -1)["distance"]).otherwise(float("inf"))
        others = first.select("query_id", reach.alias("reach"), "seen", "query").mapInArrow(_cells_within_reach(self.centres, filled), columns)
        return self._ranked(first.union(self._met(others, archive, k)), k)

    def _met(self, queries: DataFrame, archive: DataFrame, k: int) -> DataFrame:
        near = "query_id long, seen long, query array<double>, near array<struct<distance: double, id: long, number: double>>"
        return queries.groupBy("cell").cogroup(archive.groupBy("cell")).applyInArrow(_search(k), near)

    def _ranked(self, found: DataFrame, k: int) -> DataFrame:
        near = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k)
        return stored(found.groupBy("query_id").agg(near.alias("near")))
