"""Exact search for the vectors with the greatest inner products, by columnar branch and bound.

Candidates lie in blocks in vertical layout: one row per dimension, one column per vector.
Some queries at a time add up their products a few dimensions at a time. What the remaining
dimensions can add is bounded by the product of the two remaining lengths, so after each step
a candidate whose best case is below the k-th best worst case of all these queries is dropped
and the survivors are compacted. No candidate that could be among the k best is ever dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
STEP = 16
TOGETHER = 128
MOST_TASKS = 20_000


class VerticalBlock:
    """Integer vectors stored by dimension, with what each has left after every step."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T, np.float64)
        self.edges = [*range(0, len(self.columns), STEP), len(self.columns)]
        self.rest = [np.sqrt((self.columns[e:] ** 2).sum(0)) for e in self.edges[1:]]

    def best(self, queries: np.ndarray, k: int, skip: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, positions and scores of a superset of the k best, without its position in ``skip``."""
        alive = np.arange(self.columns.shape[1])
        score = np.zeros((len(queries), len(alive)))
        own = np.flatnonzero(skip >= 0)
        score[own, skip[own]] = -np.inf
        for low, high, rest in zip(self.edges, self.edges[1:], self.rest):
            part = self.columns[low:high]
            score += queries[:, low:high] @ (part if len(alive) == part.shape[1] else part[:, alive])
            if high < len(self.columns) and len(alive) > k + 1:
                slack = np.outer(np.sqrt((queries[:, high:] ** 2).sum(1)), rest[alive] * (1 + 1e-9))
                keep = (score + slack >= _kth_best(score - slack, k) - 1e-3).any(0)
                if not keep.all():
                    alive, score = alive[keep], score[:, keep]
        least = _kth_best(score, k) if len(alive) > k + 1 else -np.inf
        return [(alive[at], own_score[at]) for own_score, at in zip(score, (score >= least) & (score > -np.inf))]


def _kth_best(score: np.ndarray, k: int) -> np.ndarray:
    return np.partition(score, score.shape[1] - k, axis=1)[:, score.shape[1] - k, None]


def _unpacked(block: pa.ListScalar) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row numbers, ids and vectors of a block whose vectors have one length."""
    rows = block.values
    vectors = rows.field("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return rows.field("row").to_numpy(), rows.field("id"), vectors.reshape(len(rows), len(vectors) // len(rows))


def top_inner_products(vectors: DataFrame, is_query: F.Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "vector") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` rows with the greatest inner product.

    ``vector_col`` holds arrays of integers. Columns: ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``; equal scores go to the smaller id. A row never finds itself; other
    rows with its id count. Rows with a null vector or a null element take no part, and only
    vectors of equal length meet.
    """
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where(F.col("vector").isNotNull() & ~F.coalesce(F.exists("vector", F.isnull), F.lit(True)))
    rows = rows.withColumn("length", F.size("vector"))
    asking, total = rows.agg(F.count_if("asks"), F.count(F.lit(1))).first()
    blocks, slots = max(1, -(-asking // QUERY_BLOCK)), max(1, -(-total // CANDIDATE_BLOCK))
    one = F.struct("row", "id", "vector")
    queries = rows.where("asks").groupBy("length", (F.col("row") % blocks).alias("block")).agg(
        F.collect_list(one).alias("queries")).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    candidates = rows.groupBy("length", F.floor(F.col("row") / CANDIDATE_BLOCK).alias("place")).agg(
        F.collect_list(one).alias("candidates")).withColumn("slot", F.pmod(F.hash("place"), F.lit(slots))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, there in zip(batch.column(0), batch.column(1)):
                (query_rows, query_ids, queries), (rows, ids, vectors) = _unpacked(asked), _unpacked(there)
                block, known = VerticalBlock(vectors), ids.fill_null(-1).to_numpy()
                place = {row: n for n, row in enumerate(rows.tolist())}
                skip = np.array([place.get(row, -1) for row in query_rows.tolist()])
                found = []
                for first in range(0, len(queries), TOGETHER):
                    some = slice(first, first + TOGETHER)
                    for at, score in block.best(queries[some], k, skip[some]):
                        order = np.lexsort((known[at], -score))[:k]
                        found.append((at[order], score[order]))
                source = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
                yield pa.RecordBatch.from_arrays([
                    pa.array(query_rows[source]), query_ids.take(pa.array(source)),
                    ids.take(pa.array(np.concatenate([at for at, _ in found]))),
                    pa.array(np.concatenate([score for _, score in found]).astype(np.int64))],
                    ["row", "query_id", "vec_id", "score"])

    # Each pair of blocks has a key of about its own, so no task gets all candidates of a query.
    # A pair is little data but much work, so the number of tasks follows the pairs. Queries are
    # repeated for every slot, so they are shuffled: as a broadcast, all copies would meet in the driver.
    key = ["length", "block", "slot"]
    pairs = queries.hint("merge").join(candidates.repartition(min(blocks * slots, MOST_TASKS), *key), key).select("queries", "candidates")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return pairs.mapInArrow(search, "row long, query_id long, vec_id long, score long").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
