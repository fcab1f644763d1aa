"""Exact top-k search by inner product over integer vectors.

Vectors are cut into segments, and each segment is summarised by its mean and
deviation.  For a segment of length ``n`` the inner product of two vectors is at
most ``n * (mean * mean + deviation * deviation)``.  Only pairs whose bound, first over
few long segments and then over more and shorter ones, still reaches the query's
k-th best score so far are multiplied out.  The result is exact.

Queries and candidates are dealt to the cells of a grid.  A task reads the queries
of its cell, then streams the candidates past them, so each vector is sent once per
row or column of the grid and no side is held or broadcast whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096  # candidates that are compared at once
QUERY_BLOCK = 512  # queries that are compared at once
LEVELS = (4, 16)
PIECE_BYTES = 2**14  # vectors travel in pieces of about this size
GROUP_BYTES = 2**25  # queries that one task holds, at 8 bytes a component
CELL_PAIRS = 2**32  # pairs that one task compares
LOWEST = np.iinfo(np.int64).min + 1


def quantised(vector: Column, scale: float = 256.0) -> Column:
    """``floor(scale * x)`` per component; null for vectors with a null or non-finite component."""
    x = F.transform(vector, lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(1e15)))
    return F.when(vector.isNotNull() & F.coalesce(fine, F.lit(False)), F.transform(x, lambda v: F.floor(v * F.lit(scale))))


def _pieces(rows: DataFrame) -> DataFrame:
    """``part, dim, width, ids, matrix``: vectors of one part and length, packed as integers of ``width`` bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, column = np.asarray(batch.column(0)), np.asarray(batch.column(1)), batch.column(2)
            flat, ends = np.asarray(column.flatten()), np.asarray(column.offsets) - column.offsets[0].as_py()
            dims = np.diff(ends)
            width = next((w for w in (2, 4) if not len(flat) or max(-int(flat.min()), int(flat.max()) + 1) <= 2 ** (8 * w - 1)), 8)
            found = []
            order = np.lexsort((dims, parts))
            changes = np.flatnonzero((np.diff(parts[order]) != 0) | (np.diff(dims[order]) != 0)) + 1
            for same in np.split(order, changes) if len(order) else ():
                dim = int(dims[same[0]])
                size = max(1, PIECE_BYTES // max(1, dim * width))
                for start in range(0, len(same), size):
                    rows = same[start : start + size]
                    matrix = flat[ends[rows][:, None] + np.arange(dim)].astype(f"<i{width}")
                    found.append((int(parts[same[0]]), dim, width, ids[rows].astype("<i8").tobytes(), matrix.tobytes()))
            columns = list(zip(*found)) or [()] * 5
            types = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "dim", "width", "ids", "matrix"])

    return rows.mapInArrow(run, "part int, dim int, width int, ids binary, matrix binary")


def _summary(x: np.ndarray, parts: int) -> np.ndarray:
    """Means and deviations of ``parts`` segments, scaled so that their inner product bounds that of the rows."""
    if not x.shape[1]:
        return np.zeros((len(x), 1))
    cuts = np.linspace(0, x.shape[1], min(parts, x.shape[1]) + 1).astype(int)
    length = np.diff(cuts)
    mean = np.add.reduceat(x, cuts[:-1], axis=1) / length
    square = np.add.reduceat(x * x, cuts[:-1], axis=1) / length
    deviation = np.sqrt(np.maximum(square - mean * mean, 0.0))
    return np.hstack([mean * np.sqrt(length), deviation * np.sqrt(length)])


def _longest(x: np.ndarray) -> float:
    return float(np.sqrt(np.einsum("ij,ij->i", x, x).max(initial=0.0)))


class _Best:
    """The ``k`` best candidates so far of each query, while candidates pass in blocks."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.score = np.full((len(ids), k), LOWEST)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        # Doubles for the summaries, one block at a time: the group may be large.
        blocks = [vectors[i : i + QUERY_BLOCK].astype(float) for i in range(0, len(ids), QUERY_BLOCK)]
        self.longest = max(map(_longest, blocks))
        self.sides = [np.vstack([_summary(b, parts).astype("f4") for b in blocks]) for parts in LEVELS]

    def add(self, c_ids: np.ndarray, c: np.ndarray) -> None:
        x = c.astype(float)
        most = 1.001 * self.longest * _longest(x)
        # No partial sum exceeds ``most``, and floats hold integers exactly up to these sizes.
        kind = "f4" if most < 2**24 else "f8" if most < 2**53 else "i8"
        sides = [_summary(x, parts).astype("f4") for parts in LEVELS]
        c = c.astype(kind)
        for start in range(0, len(self.ids), QUERY_BLOCK):
            self._compare(slice(start, start + QUERY_BLOCK), c_ids, c, sides, slack=1e-4 * most + 1.0)

    def _compare(self, rows: slice, c_ids: np.ndarray, c: np.ndarray, sides: list[np.ndarray], slack: float) -> None:
        ids, q, least = self.ids[rows], self.vectors[rows].astype(c.dtype), self.score[rows, -1]
        reach = (least - slack).astype("f4")
        alive = self.sides[0][rows] @ sides[0].T >= reach[:, None]
        if np.count_nonzero(alive) * 64 < alive.size:
            i, j = np.nonzero(alive)
            for mine, theirs in zip(self.sides[1:], sides[1:]):
                near = np.einsum("ij,ij->i", mine[rows][i], theirs[j]) >= reach[i]
                i, j = i[near], j[near]
            score = np.einsum("ij,ij->i", q[i], c[j])
        else:
            # Most pairs remain: one product of matrices is cheaper than many of vectors.
            product = q @ c.T
            alive &= product >= least.astype(c.dtype)[:, None]
            if np.count_nonzero(alive) > 16 * self.k * len(ids) and len(c) > self.k:
                for own in np.flatnonzero(np.isin(c_ids, ids)):
                    product[ids == c_ids[own], own] = LOWEST
                alive &= product >= np.partition(product, -self.k, axis=1)[:, -self.k, None]
            i, j = np.nonzero(alive)
            score = product[i, j]
        score = score.astype(np.int64)
        better = (score > least[i]) | ((score == least[i]) & (c_ids[j] < self.found[rows][i, -1]))
        better &= ids[i] != c_ids[j]
        i, j, score = i[better], j[better], score[better]
        if not len(i):
            return
        touched = np.unique(i)
        owner = np.concatenate([np.repeat(touched, self.k), i])
        found = np.concatenate([self.found[rows][touched].ravel(), c_ids[j]])
        score = np.concatenate([self.score[rows][touched].ravel(), score])
        order = np.lexsort((found, -score, owner))
        first = np.searchsorted(owner[order], touched)
        best = order[first[:, None] + np.arange(self.k)]
        self.score[rows.start + touched], self.found[rows.start + touched] = score[best], found[best]

    def result(self) -> pa.RecordBatch:
        i, rank = np.nonzero(self.score > LOWEST)
        columns = [pa.array(x) for x in (self.ids[i], self.found[i, rank], self.score[i, rank])]
        return pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])


def _search(batches: Iterable[pa.RecordBatch], k: int, block: int) -> Iterator[pa.RecordBatch]:
    """The best candidates of every query in its cell; each cell's queries come before its candidates."""
    cell, best, held, n_held = None, None, [], 0

    def taken() -> tuple[np.ndarray, np.ndarray]:
        nonlocal held, n_held
        ids, vectors = (np.concatenate(side) for side in zip(*held))
        held, n_held = [], 0
        return ids, vectors

    def finished() -> Iterator[pa.RecordBatch]:
        if best is not None:
            if held:
                best.add(*taken())
            yield best.result()

    for batch in batches:
        for at, dim, is_candidate, width, ids, matrix in zip(*(column.to_pylist() for column in batch.columns)):
            if (at, dim) != cell:
                yield from finished()
                cell, best, held, n_held = (at, dim), None, [], 0
            if is_candidate and best is None:
                if not held:
                    continue  # no query of this length
                best = _Best(*taken(), k)
            ids = np.frombuffer(ids, "<i8")
            held.append((ids, np.frombuffer(matrix, f"<i{width}").reshape(len(ids), dim)))
            n_held += len(ids)
            if is_candidate and n_held >= block:
                best.add(*taken())
    yield from finished()


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long, as from
    :func:`quantised`).  Ties go to the smaller id.  Null vectors take no part;
    vectors of different lengths are not compared; a query with fewer than ``k``
    candidates gets them all.  Rows that repeat an id are never candidates for
    that id, and repeat as candidates for others; a repeated query is searched once.

    Only counts reach the driver.  A task holds its cell's queries, at most about
    ``GROUP_BYTES``, and one block of candidates, whatever the table's size.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "vector").where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    asked = rows.where(is_query).distinct()
    n_asked = asked.count()
    n_rows, dim = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    high = -(-n_asked * 8 * dim // GROUP_BYTES) or 1
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wide = max(-(-n_rows * n_asked // (high * CELL_PAIRS)), min(-(-tasks // high), -(-n_rows // BLOCK)), 1)

    def dealt(side: DataFrame, parts: int, copies: int, cell: Column, is_candidate: bool) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
        copied = _pieces(side.select("vec_id", part, "vector")).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        return copied.select(cell.cast("int").alias("cell"), "dim", F.lit(is_candidate).alias("is_candidate"), "width", "ids", "matrix")

    queries = dealt(asked, high, wide, F.col("part") * wide + F.col("copy"), False)
    candidates = dealt(rows, wide, high, F.col("copy") * wide + F.col("part"), True)
    cells = queries.unionByName(candidates).repartitionById(high * wide, F.col("cell")).sortWithinPartitions("cell", "dim", "is_candidate")
    block = BLOCK
    found = cells.mapInArrow(lambda batches: _search(batches, k, block), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
