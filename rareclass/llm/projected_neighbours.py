"""Approximate nearest neighbours from a few stable projections indexed by a k-d tree.

A projection on Gaussian directions keeps distances in expectation: the squared distance of two
projected vectors over their true one is chi-square distributed. So the neighbours of a projected
query are verified in order of their projected distance, and once the next one lies so far out that
a vector nearer than the k-th best would almost surely have come earlier, the search stops.

The largest inner product becomes the least distance by one more coordinate, which brings all
vectors to the same length. The upper levels of the tree are split at medians of a sample and deal
every vector to a cell, the lower ones are built inside each block of a cell. A query first searches
its own block, then the blocks of all cells that its chi-square bound reaches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

DIMENSIONS = 8
BLOCK = 4096
LEAF = 64
MOST_CELLS = 1024
SAMPLE = 16_384
SLICE = 256


def chi_square(value: np.ndarray | float, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The chi-square distribution function for an even number of dimensions."""
    half = np.minimum(np.asarray(value, float) / 2, 700.0)
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(dimensions // 2))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def project(vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Projections of ``vectors`` with the further coordinate ``last``, the same in every task."""
    directions = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
    return vectors @ directions[:-1] + last[:, None] * directions[-1]


def split_cells(points: np.ndarray, cells: int) -> list[list[tuple[int, float]]]:
    """Levels of a k-d tree over ``points``: for each node its widest coordinate and the median there."""
    levels, groups = [], [points]
    while len(groups) < cells:
        planes, halves = [], []
        for group in groups:
            axis = int(np.ptp(group, 0).argmax()) if len(group) else 0
            cut = float(np.median(group[:, axis])) if len(group) else 0.0
            planes.append((axis, cut))
            halves += [group[group[:, axis] < cut], group[group[:, axis] >= cut]]
        levels.append(planes)
        groups = halves
    return levels


def cell_of(points: np.ndarray, levels: list[list[tuple[int, float]]]) -> np.ndarray:
    cell = np.zeros(len(points), np.int64)
    for planes in levels:
        axis, cut = np.array([p[0] for p in planes]), np.array([p[1] for p in planes])
        cell = 2 * cell + (points[np.arange(len(points)), axis[cell]] >= cut[cell])
    return cell


def gap_to_boxes(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from every point to every box."""
    gaps = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        at = points[:, axis, None]
        gaps += np.maximum(np.maximum(low[:, axis] - at, at - high[:, axis]), 0) ** 2
    return gaps


class ProjectedTree:
    """Vectors of one block below a k-d tree over their projections."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, points: np.ndarray):
        groups = [np.arange(len(rows))]
        while len(groups[0]) > LEAF:
            groups = [half for group in groups for half in self._halves(group, points)]
        order = np.concatenate(groups)
        self.rows, self.vectors = rows[order], vectors[order]
        self.starts = np.cumsum([0, *map(len, groups)])
        filled = [points[group] for group in groups]
        self.low, self.high = np.array([p.min(0) for p in filled]), np.array([p.max(0) for p in filled])

    @staticmethod
    def _halves(group: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
        axis = np.ptp(points[group], 0).argmax()
        half = len(group) // 2
        order = np.argpartition(points[group, axis], half)
        return [group[order[:half]], group[order[half:]]]

    def search(self, queries: np.ndarray, points: np.ndarray, own: np.ndarray, bounds: np.ndarray, k: int, most: float,
               confidence: float) -> np.ndarray:
        """Inner products of every query with every vector, minus infinity where it was not verified.

        Leaves open in order of their projected distance, twice as many in each round. A query stops
        once the next leaf lies too far out for a vector within its bound; ``bounds`` are the squared
        distances known to hold ``k`` neighbours, ``own`` the places of the queries themselves
        (-1: elsewhere) and ``most`` the length that all vectors have been brought to.
        """
        gaps = gap_to_boxes(points, self.low, self.high)
        order, lengths = np.argsort(gaps, axis=1), np.sqrt((queries ** 2).sum(1))
        gaps, turn = np.take_along_axis(gaps, order, 1), np.argsort(order, axis=1)
        scores = np.full((len(queries), len(self.rows)), -np.inf)
        active, bounds, opened, step = np.arange(len(queries)), bounds.copy(), 0, max(2, gaps.shape[1] // 8)
        while opened < gaps.shape[1]:
            active = active[chi_square(gaps[active, opened] / bounds[active]) < confidence]
            if not len(active):
                break
            close = min(opened + step, gaps.shape[1])
            for leaf in range(gaps.shape[1]):
                which = active[(turn[active, leaf] >= opened) & (turn[active, leaf] < close)]
                low, high = self.starts[leaf], self.starts[leaf + 1]
                scores[which, low:high] = queries[which] @ self.vectors[low:high].T
            here = active[own[active] >= 0]
            scores[here, own[here]] = -np.inf
            if scores.shape[1] >= k:
                kth = np.partition(scores[active], -k, axis=1)[:, -k]
                bounds[active] = np.minimum(bounds[active], distance_bound(kth, lengths[active], most))
            opened, step = close, 2 * step
        return scores


def distance_bound(score: np.ndarray, length: np.ndarray, most: float) -> np.ndarray:
    """Squared distance at a given inner product, a little above it for rounding."""
    return np.maximum(2 * most * (most - score / length), 0) + 1e-9 * most * most


def _points_of_queries(vectors: np.ndarray, most: float) -> np.ndarray:
    lengths = np.sqrt((vectors ** 2).sum(1))
    return project(vectors * (most / lengths)[:, None], np.zeros(len(vectors)))


def _stored_points(vectors: np.ndarray, most: float) -> np.ndarray:
    return project(vectors, np.sqrt(np.maximum(most * most - (vectors ** 2).sum(1), 0)))


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` in which all vectors have one length."""
    lengths = batch.column("length").to_numpy()
    for length in np.unique(lengths):
        yield batch if (lengths == length).all() else batch.filter(pa.array(lengths == length))


def nearest_by_projection(vectors: DataFrame, is_query: Column, folder: str, k: int = 20, id_col: str = "vec_id",
                          vector_col: str = "embedding", confidence: float = 0.95) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` rows found with the greatest inner product.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product of the
    vectors as given; equal scores go to the smaller id. A neighbour is missed with a probability of
    at most 1 - ``confidence``. A row never finds itself; other rows with its id or its vector
    count. Null and empty vectors, vectors of zeros and those with null or non-finite elements take no
    part, and only vectors of equal length meet. An empty table gives none.

    Every row is indexed; only the medians that deal rows to at most 1,024 cells come from a sample
    of about 16,384. ``folder`` is a new folder that all executors share; the index stays there.
    """
    spark, kind = vectors.sparkSession, vectors.schema[vector_col].dataType.simpleString()
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")).where(fit).withColumn("length", F.size("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    most, count, asked = rows.agg(F.sqrt(F.max(squares)), F.count(F.lit(1)), F.count_if("asks")).first()
    most, cells = (most or 1.0) * (1 + 1e-12), 1
    while cells * BLOCK < count and cells < MOST_CELLS:
        cells *= 2
    reach = 1.0
    while chi_square(reach) < confidence:
        reach *= 1.01

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_length(batch) if len(batch) else []:
                yield pa.RecordBatch.from_arrays([pa.array(list(_stored_points(_matrix(part.column("vector")), most)))], ["point"])

    sample = rows.sample(min(1.0, SAMPLE / max(count, 1)), 7).select("vector", "length") if cells > 1 else rows.select("vector", "length").limit(0)
    levels = split_cells(np.array([r[0] for r in sample.mapInArrow(points, "point array<double>").collect()]).reshape(-1, DIMENSIONS), cells)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_length(batch) if len(batch) else []:
                at = _stored_points(_matrix(part.column("vector")), most)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell_of(at, levels)), pa.array(list(at))],
                                                 [*part.schema.names, "cell", "point"])

    row = f"row long, id long, vector {kind}, asks boolean, length int"
    rows.mapInArrow(deal, f"{row}, cell long, point array<double>").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    at = [F.col("point")[n] for n in range(DIMENSIONS)]
    boxes = index.groupBy("length", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.array(*map(F.min, at)).alias("low"),
                                                F.array(*map(F.max, at)).alias("high"))
    index = index.join(boxes.select("length", "cell", "blocks"), ["length", "cell"]).withColumn(
        "block", F.pmod(F.xxhash64("row"), F.col("blocks"))).drop("blocks")
    by_length: dict[int, list] = {}
    for box in boxes.collect():
        by_length.setdefault(box["length"], []).append(box)

    def find(queries: pa.Table, there: pa.Table, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        vectors, ids = _matrix(there["vector"]), there["id"].fill_null(-2 ** 63).to_numpy()
        tree = ProjectedTree(np.arange(len(vectors)), vectors, _matrix(there["point"]))
        place = {r: n for n, r in enumerate(there["row"].to_numpy()[tree.rows].tolist())}
        own = np.array([place.get(r, -1) for r in queries["row"].to_pylist()])
        wanted = _matrix(queries["vector"])
        for low in range(0, len(wanted), SLICE):
            part = slice(low, low + SLICE)
            scores = tree.search(wanted[part], _points_of_queries(wanted[part], most), own[part], bounds[part], k, most, confidence)
            least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf)
            slack = 1e-9 * most * np.sqrt((wanted[part] ** 2).sum(1))
            for n, found in enumerate(scores):
                near = np.flatnonzero((found >= least[n] - slack[n]) & (found > -np.inf))
                exact = (tree.vectors[near] * wanted[low + n]).sum(1)
                near = tree.rows[near]
                best = np.lexsort((ids[near], -exact))[:k]
                yield low + n, near[best], exact[best]

    def first_bounds(block: pa.Table) -> pa.Table:
        asking = block.filter(block["asks"])
        bounds = np.full(len(asking), np.inf)
        if len(asking):
            lengths = np.sqrt((_matrix(asking["vector"]) ** 2).sum(1))
            for n, _, scores in find(asking, block, bounds):
                if len(scores) == k:
                    bounds[n] = distance_bound(scores[-1], lengths[n], most)
        return asking.select(["row", "id", "vector", "length"]).append_column("bound", pa.array(bounds, pa.float64()))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_length(batch) if len(batch) else []:
                there = by_length[part.column("length")[0].as_py()]
                gaps = gap_to_boxes(_points_of_queries(_matrix(part.column("vector")), most), np.array([b["low"] for b in there]),
                                    np.array([b["high"] for b in there]))
                query, box = np.nonzero(gaps <= reach * part.column("bound").to_numpy()[:, None])
                for low in range(0, len(query), 8192):
                    q, b = query[low:low + 8192], box[low:low + 8192]
                    yield pa.RecordBatch.from_arrays(
                        [*part.take(pa.array(q)).columns, pa.array([there[n]["cell"] for n in b], pa.int64()),
                         pa.array([there[n]["blocks"] for n in b], pa.int64())], [*part.schema.names, "cell", "blocks"])

    def search(queries: pa.Table, there: pa.Table) -> pa.Table:
        found = list(find(queries, there, queries["bound"].to_numpy())) if len(queries) and len(there) else []
        sizes = [len(f[1]) for f in found]
        which = pa.array(np.repeat([f[0] for f in found], sizes).astype(np.int64))
        near = pa.array(np.concatenate([f[1] for f in found] or [np.zeros(0)]).astype(np.int64))
        return pa.table([queries["row"].take(which), queries["id"].take(which), there["id"].take(near),
                         pa.array(np.concatenate([f[2] for f in found] or [np.zeros(0)]))], ["row", "query_id", "vec_id", "score"])

    place, parts = ["length", "cell", "block"], -(-asked // (2 * BLOCK)) or 1
    bounded = index.groupBy(*place).applyInArrow(first_bounds, f"row long, id long, vector {kind}, length int, bound double")
    routed = bounded.mapInArrow(route, f"row long, id long, vector {kind}, length int, bound double, cell long, blocks long")
    queries = routed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn(
        "part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))
    candidates = index.select("row", "id", "vector", "point", *place, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    pairs = queries.groupBy(*place, "part").cogroup(candidates.groupBy(*place, "part")).applyInArrow(
        search, "row long, query_id long, vec_id long, score double")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
