"""Joining tables of vectors by Euclidean distance, and a stored index of vectors.

Vectors are kept in blocks of some thousand that lie close together. A block knows the range of its vectors along
a few orthogonal projections: a vector is cut into parts, and each part's sum is divided by the root of the part's length.
Two vectors differ along the projections by no more than their distance, so blocks whose ranges lie farther apart hold no
near pair and never meet. Blocks that meet are compared in one matrix product, and only near pairs leave the
task: blocks are shuffled, never candidate pairs. The closer the parts are to varying equally, the fewer blocks meet.

``VectorIndex`` keeps its blocks in a table in the shared folder, partitioned by batch. New
rows are added as a batch of their own; the old ones are not sorted or moved again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliofeat.tables import stored

# Vectors that are compared with a block at once, and near pairs that are measured at once.
SLICE, PAIRS = 256, 100_000
# Neighbouring vectors of a block that are passed over together.
RUN = 128
# Squared norms are taken this much smaller, so that rounding never hides a near pair.
LESS = 1 - 1e-12
# Bits of a cell's place along each projection.
PLACE_BITS = 16
BLOCK = "ids array<long>, numbers array<double>, vectors array<double>, low array<double>, high array<double>"


def _curve(projections: list[Column], width: float) -> Column:
    """Place on a Z-order curve through cells of ``width``: most rows near each other on it are near along all projections."""
    middle = 1 << (PLACE_BITS - 1)
    places = [F.greatest(F.lit(-middle), F.least(F.lit(middle - 1), F.floor(p / width))) + middle for p in projections]
    bits = [
        F.shiftleft(F.shiftright(place, bit).bitwiseAND(F.lit(1)).cast("long"), bit * len(places) + i)
        for i, place in enumerate(places)
        for bit in range(PLACE_BITS)
    ]
    return reduce(Column.bitwiseOR, bits)


def in_blocks(rows: DataFrame, id_col: str, vector_col: str, edges: list[int], width: float, number_col: str | None = None) -> DataFrame:
    """The rows in blocks of near vectors, whose three parts lie between the four ``edges``; rows without an id are left out."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers, vectors, *along in (batch.columns for batch in batches if batch.num_rows):
            ranges = [[[end(p.to_numpy()) for p in along]] for end in (np.min, np.max)]
            columns = [pa.array([ids.to_numpy()]), pa.array([numbers.to_numpy(zero_copy_only=False)]), pa.array([vectors.flatten().to_numpy()]), *map(pa.array, ranges)]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "numbers", "vectors", "low", "high"])

    parts = zip(edges, edges[1:])
    along = [reduce(Column.__add__, [F.get(vector_col, F.lit(i)) for i in range(a, b)]) / (b - a) ** 0.5 for a, b in parts]
    number = F.col(number_col).cast("double") if number_col else F.lit(None).cast("double")
    table = rows.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), number.alias("number"), F.col(vector_col).alias("vector"),
        *[p.alias(f"along_{i}") for i, p in enumerate(along)], _curve(along, width).alias("place"),
    )
    return table.repartitionByRange("place", "id").sortWithinPartitions("place", "id").drop("place").mapInArrow(pack, BLOCK)


def _numbered(blocks: DataFrame) -> DataFrame:
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()))


def _meetings(left: DataFrame, right: DataFrame, distance: float, once: bool = False) -> DataFrame:
    """Left and right blocks side by side, sorted by left block, if their ranges allow a pair within ``distance``.

    With ``once``, both sides are the same table and two blocks meet once.
    """
    a, b = (side.select("block", "low", "high").alias(name) for side, name in ((left, "a"), (right, "b")))
    apart = F.zip_with(F.zip_with("a.low", "b.high", lambda x, y: x - y), F.zip_with("b.low", "a.high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    gap = F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, x: total + x * x))
    possible = (gap <= distance * (1 + 1e-9)) | F.isnan(gap)
    if once:
        possible = possible & (F.col("a.block") <= F.col("b.block"))
    met = a.join(b, possible).select(F.col("a.block").alias("left_block"), F.col("b.block").alias("right_block"))
    sides = [side.select(F.col("block").alias(f"{name}_block"), *[F.col(c).alias(f"{name}_{c}") for c in ("ids", "numbers", "vectors")]) for side, name in ((left, "left"), (right, "right"))]
    # Merge joins, as a broadcast would leave all comparisons to the few tasks that hold the pairs of block numbers.
    return met.join(sides[1].hint("merge"), "right_block").join(sides[0].hint("merge"), "left_block").select(
        "left_block", "right_block", "left_ids", "left_vectors", "right_ids", "right_numbers", "right_vectors"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Both block numbers, then ids and vectors of the left and ids, numbers and vectors of the right block."""
    for batch in batches:
        for row in range(batch.num_rows):
            left, right, *arrays = (column[row] for column in batch.columns)
            a, v, b, n, w = (x.values.to_numpy(zero_copy_only=False) for x in arrays)
            yield left.as_py(), right.as_py(), a, v.reshape(len(a), -1), b, n, w.reshape(len(b), -1)


class _Others:
    """Vectors of a block, prepared for finding those near to a few given ones."""

    def __init__(self, vectors: np.ndarray, edges: list[int]):
        self.vectors, self.edges = vectors, edges
        self.ranges = self._ranges(vectors, RUN)
        self.matrix = np.vstack([vectors.T, np.ones(len(vectors)), (vectors * vectors).sum(axis=1) * LESS])

    def _ranges(self, vectors: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
        along = np.add.reduceat(vectors, self.edges[:-1], axis=1) / np.sqrt(np.diff(self.edges))
        begin = np.arange(0, len(vectors), run)
        return np.minimum.reduceat(along, begin), np.maximum.reduceat(along, begin)

    def squares(self, part: np.ndarray, distance: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the runs that can lie within ``distance``, and squared distances to them, or a little less."""
        (low, high), (other_low, other_high) = self._ranges(part, len(part)), self.ranges
        gaps = np.maximum(np.maximum(other_low - high, low - other_high), 0)
        near = np.flatnonzero(np.repeat(~((gaps * gaps).sum(axis=1) > distance**2 * (1 + 1e-9)), RUN)[:len(self.vectors)])
        left = np.hstack([-2 * part, (part * part).sum(axis=1, keepdims=True) * LESS, np.ones((len(part), 1))])
        return near, left @ self.matrix[:, near]


def _measured(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each vector to the one beside it; equal ones are at 0."""
    found = np.sqrt(((a - b) ** 2).sum(axis=1))
    found[(a == b).all(axis=1)] = 0.0
    return found


def _near_pairs(left: DataFrame, right: DataFrame, names: list[str], edges: list[int], distance: float, once: bool) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(all="ignore")
        for left_block, right_block, a, v, b, _, w in _rows(batches):
            others = _Others(w, edges)
            for begin in range(0, len(a), SLICE):
                part, ids = v[begin:begin + SLICE], a[begin:begin + SLICE]
                near, squares = others.squares(part, distance)
                i, j = np.nonzero(~(squares >= distance**2))
                j = near[j]
                for at in range(0, len(i), PAIRS):
                    x, y = i[at:at + PAIRS], j[at:at + PAIRS]
                    found, first, second = _measured(part[x], w[y]), ids[x], b[y]
                    kept = found < distance
                    if once:
                        kept &= first < second if left_block == right_block else first != second
                        first, second = np.minimum(first, second), np.maximum(first, second)
                    yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (first, second, found)], [*names, "distance"])

    return _meetings(left, right, distance, once).mapInArrow(compare, f"`{names[0]}` long, `{names[1]}` long, distance double")


def closer_than(left: DataFrame, right: DataFrame, left_id: str, right_id: str, vector_col: str, edges: list[int], distance: float) -> DataFrame:
    """``(left_id, right_id, distance)`` of all pairs of rows whose vectors lie strictly closer than ``distance``."""
    sides = [_numbered(in_blocks(side, name, vector_col, edges, distance)) for side, name in ((left, left_id), (right, right_id))]
    return _near_pairs(*sides, [left_id, right_id], edges, distance, once=False)


def pairs_within(rows: DataFrame, id_col: str, vector_col: str, edges: list[int], distance: float, names: list[str], width: float | None = None) -> DataFrame:
    """All pairs of rows of one table that lie strictly closer than ``distance``, the smaller id first."""
    blocks = _numbered(in_blocks(rows, id_col, vector_col, edges, width or distance))
    return _near_pairs(blocks, blocks, names, edges, distance, once=True)


def _nearest(k: int, edges: list[int], reach: float):
    """For Arrow batches of meetings: the ``k`` nearest right rows of each left one within ``reach``."""

    def merge(best: list[np.ndarray], begin: int, part: np.ndarray, b: np.ndarray, n: np.ndarray, others: _Others) -> None:
        distances, ids, numbers = (x[begin:begin + SLICE] for x in best)
        limits = np.minimum(distances[:, -1:], reach)
        near, squares = others.squares(part, limits.max())
        inside = ~(squares > limits**2)
        if k < len(near) and inside.sum() > 50 * k * len(part):
            # Rounding may swap vectors that are this close to the last place.
            slack = 1e-11 * ((part * part).sum(axis=1).max() + others.matrix[-1].max())
            inside &= ~(squares > np.partition(squares, k - 1, axis=1)[:, k - 1:k] + slack)
        i, j = np.nonzero(inside)
        if not len(i):
            return
        j, w = near[j], others.vectors
        found = np.concatenate([_measured(part[i[at:at + PAIRS]], w[j[at:at + PAIRS]]) for at in range(0, len(i), PAIRS)])
        within = found <= reach
        old = np.repeat(np.arange(len(part)), k)
        row = np.concatenate([old, i[within]])
        columns = [np.concatenate([x.ravel(), y[within]]) for x, y in ((distances, found), (ids, b[j]), (numbers, n[j]))]
        order = np.lexsort([columns[1], columns[0], row])
        first = np.searchsorted(row[order], np.arange(len(part)))
        kept = order[(first[:, None] + np.arange(k)).ravel()]
        for x, column in zip((distances, ids, numbers), columns):
            x[:] = column[kept].reshape(-1, k)

    def result(queries: np.ndarray, best: list[np.ndarray]) -> pa.RecordBatch:
        known = np.isfinite(best[0]).ravel()
        columns = [np.repeat(queries, k), best[1].ravel(), best[2].ravel(), best[0].ravel()]
        return pa.RecordBatch.from_arrays([pa.array(c[known]) for c in columns], ["query_id", "id", "number", "distance"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(all="ignore")
        current, queries, best = None, None, None
        for left_block, _, a, v, b, n, w in _rows(batches):
            if left_block != current:
                if current is not None:
                    yield result(queries, best)
                current, queries = left_block, a.copy()
                best = [np.full((len(a), k), np.inf), np.zeros((len(a), k), dtype=np.int64), np.zeros((len(a), k))]
            others = _Others(w, edges)
            for begin in range(0, len(a), SLICE):
                merge(best, begin, v[begin:begin + SLICE], b, n, others)
        if current is not None:
            yield result(queries, best)

    return search


class VectorIndex:
    """Vectors of one length, stored in blocks, to which batches are added.

    ``width`` is the distance searched first. It should be about that of the results: too small costs more
    rounds, too large more comparisons.
    """

    def __init__(self, spark: SparkSession, path: str, edges: list[int], width: float):
        self.spark, self.path, self.edges, self.width = spark, path, edges, width

    def add(self, rows: DataFrame, batch: str, number_col: str | None = None) -> None:
        """Store rows with ``id``, ``vector`` and maybe a number to return with them; a batch that is added again replaces itself."""
        in_blocks(rows, "id", "vector", self.edges, self.width, number_col).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def blocks(self) -> DataFrame:
        return self.spark.read.schema(BLOCK).option("basePath", self.path).parquet(self.path)

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """The ``k`` nearest stored rows of each ``(query_id, query)``: ``(query_id, rank, id, number, distance)``, ties by id.

        Every round searches twice as far, for the queries that have fewer than ``k`` results yet; the last one has no limit.
        """
        archive, waiting, found = _numbered(self.blocks()), queries.select("query_id", "query"), []
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
        for reach in (self.width, 2 * self.width, 4 * self.width, float("inf")):
            blocks = _numbered(in_blocks(waiting, "query_id", "query", self.edges, self.width))
            near = _meetings(blocks, archive, reach).mapInArrow(_nearest(k, self.edges, reach), "query_id long, id long, number double, distance double")
            ranked = stored(near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "number", "distance"))
            if reach == float("inf"):
                return reduce(DataFrame.union, found, ranked)
            full = ranked.where(F.col("rank") == k).select("query_id")
            found.append(ranked.join(full, "query_id", "left_semi"))
            waiting = stored(waiting.join(full, "query_id", "left_anti"))
            if waiting.isEmpty():
                return reduce(DataFrame.union, found)
