"""Approximate neighbours held to brute force, on vectors built here, odd ones included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rareclass.llm import projected_neighbours as search


@pytest.mark.parametrize("block, unit", [(4096, True), (150, True), (150, False)])
def test_most_neighbours_are_found(spark, scratch_dir, monkeypatch, block, unit):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "LEAF", 32)
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1500, 24)) + 2 * rng.standard_normal((12, 24))[rng.integers(0, 12, 1500)]
    vectors[300:700] = vectors[300]
    if unit:
        vectors /= np.sqrt((vectors ** 2).sum(1))[:, None]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [None] + [1.0] * 23), (5004, [float("nan")] * 24),
           (5005, [float("inf")] + [0.0] * 23), (5010, [1.0, 2.0]), (5020, [3.0, 1.0])]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({c: F.lit(0) for c in ("row", "cell", "length")})
    got = search.nearest_by_projection(table.repartition(4), F.col("vec_id") % 10 == 0, f"{scratch_dir}/n", 20).collect()
    by_query = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        by_query.setdefault(r.query_id, []).append(r)
    assert by_query.keys() == {*range(0, 1500, 10), 5010, 5020}
    assert [(r.vec_id, r.score) for r in by_query[5010] + by_query[5020]] == [(5020, 5.0), (5010, 5.0)]
    scores, hits = vectors @ vectors.T, 0
    for q in range(0, 1500, 10):
        found = by_query[q]
        assert [r["rank"] for r in found] == list(range(1, 21)) and len({r.vec_id for r in found} - {q}) == 20
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        assert np.allclose([r.score for r in found], scores[q, [r.vec_id for r in found]], rtol=1e-13)
        others = np.delete(scores[q], q)
        hits += sum(r.score >= np.sort(others)[-20] - 1e-9 for r in found)
    assert hits >= 0.95 * 20 * 150


def test_few_rows_and_no_row(spark, scratch_dir):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = search.nearest_by_projection(table, F.lit(True), f"{scratch_dir}/few").collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 1, 1.0), (1, 1, 1, 1.0), (1, 2, 2, 0.0), (1, 2, 2, 0.0), (2, 1, 1, 0.0), (2, 2, 1, 0.0)]
    assert search.nearest_by_projection(table.limit(0), F.lit(True), f"{scratch_dir}/none").count() == 0


def test_chi_square_and_projection():
    assert abs(search.chi_square(15.507) - 0.95) < 1e-4
    vectors = np.random.default_rng(1).standard_normal((4000, 16))
    apart = (search.project(vectors, np.zeros(4000)) ** 2).sum(1) / (vectors ** 2).sum(1)
    assert abs(np.mean(search.chi_square(apart) < 0.95) - 0.95) < 0.02
