"""Small exact cases of profiling, quantiles, drift and the keyed hash."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rareclass.functions.columns import keyed_hash
from rareclass.operators import drift, profile, quantiles


def test_keyed_hash_values(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "id bigint")
    got = [r[0] for r in df.select(keyed_hash("split", F.col("id"))).orderBy("id").collect()]
    assert got == [135324484, 3401100279, 660210996]


def _x(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "x double").repartition(3)


def test_iqr_fences_and_outliers(spark):
    r = quantiles.iqr_outliers(_x(spark, list(range(1, 9)) + [100]), ["x"]).collect()[0]
    assert (r.q1, r.q3, r.lower, r.upper, r.outliers) == (3.0, 7.0, -3.0, 13.0, 1)
    r = quantiles.iqr_outliers(_x(spark, list(range(1, 9)) + [13]), ["x"]).collect()[0]
    assert r.outliers == 0


def test_exact_quantiles_interpolate(spark):
    long_df = _x(spark, [1, 2, 3, 4]).withColumn("g", F.lit("a"))
    got = {r.p: r.value for r in quantiles.exact_quantiles(long_df, ["g"], "x", (0.0, 0.25, 0.5, 1.0)).collect()}
    assert got == {0.0: 1.0, 0.25: 1.75, 0.5: 2.5, 1.0: 4.0}


@pytest.mark.parametrize("kind", ["spread", "narrow", "tied"])
def test_exact_quantiles_of_many_values(spark, kind):
    """Enough values that brackets leave most of them out; numpy's linear quantiles decide."""
    x = np.random.default_rng(5).standard_normal(60_000)
    x = {"spread": np.exp(4 * x), "narrow": 1 + 1e-9 * x, "tied": np.round(x)}[kind]
    probs = (0.0, 0.0003, 0.01, 0.25, 0.5, 0.77, 0.9998, 1.0)
    long_df = spark.createDataFrame(pd.DataFrame({"g": np.arange(len(x)) % 2, "x": x})).repartition(7)
    got = {(r.g, r.p): r.value for r in quantiles.exact_quantiles(long_df, ["g"], "x", probs).collect()}
    assert got == {(g, p): pytest.approx(np.quantile(x[g::2], p), rel=1e-14) for g in (0, 1) for p in probs}


def test_quantiles_ignore_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x double")
    r = quantiles.iqr_outliers(df, ["x"]).collect()[0]
    assert r.n == 2 and r.q1 == 1.5 and r.q3 == 2.5


def test_bin_edges_of_each_column_meet_in_a_task_of_their_own(spark):
    rows = spark.range(100).selectExpr("double(id) as a", "double(id % 5) as b", "cast(null as double) as c")
    edges = drift._edge_quantiles(rows, ["a", "b", "c"], 4)
    assert "SinglePartition" not in edges._jdf.queryExecution().executedPlan().toString()
    assert {r["column"]: r["edges"] for r in edges.collect()} == {"a": [24.0, 49.0, 74.0], "b": [1.0, 2.0, 3.0], "c": None}


def test_ks_example(spark):
    a = _x(spark, [1, 2, 3, 4])
    b = _x(spark, [3, 4, 5, 6])
    r = drift.ks_two_samples(a, b, ["x"]).collect()[0]
    assert r.d == pytest.approx(0.5) and r.critical == pytest.approx(0.9603, abs=1e-4)
    assert not r.drift


def test_ks_against_baseline_matches_pairwise(spark):
    rows = [("base", float(v)) for v in [1, 2, 2, 3, 7, 9]] + \
           [("f1", float(v)) for v in [2, 2, 4, 8]] + [("f2", float(v)) for v in [10, 11]]
    df = spark.createDataFrame(rows, "source_file string, x double")
    got = {r.source_file: r.d for r in drift.ks_against_baseline(df, "source_file", "base", ["x"]).collect()}
    for f in ("f1", "f2"):
        pair = drift.ks_two_samples(df.filter("source_file = 'base'"),
                                    df.filter(f"source_file = '{f}'"), ["x"]).collect()[0]
        assert got[f] == pytest.approx(pair.d)


def test_ks_equals_brute_force_with_ties_gaps_and_infinities(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    parts = {"base": np.round(rng.normal(size=3000), 2), "tied": np.repeat([0.0, 0.5], [900, 100]),
             "near": rng.normal(0.02, 1.0, size=2500), "far": np.array([-np.inf, 50.0, 51.0, np.inf]),
             "one": np.array([0.1])}
    rows = [(f, float(v)) for f, values in parts.items() for v in values]
    rows += [("near", None), ("base", float("nan")), ("empty", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "source_file string, x double").repartition(5)
    got = {r.source_file: (r.n, r.m, r.d) for r in drift.ks_against_baseline(df, "source_file", "base", ["x"]).collect()}
    want = {}
    for f in ("tied", "near", "far", "one"):
        at = np.concatenate([parts["base"], parts[f]])
        share = lambda p: (parts[p][None, :] <= at[:, None]).mean(axis=1)
        want[f] = (3000, len(parts[f]), pytest.approx(np.abs(share("base") - share(f)).max(), abs=1e-12))
    assert got == want


def test_correlation_constant_and_pairwise(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.5, 5.0),
                                (None, 1.0, 5.0), (float("nan"), 3.0, 5.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.r, r.n) for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    import numpy as np
    expected = float(np.corrcoef([1.0, 2.0, 3.0], [2.0, 4.0, 6.5])[0, 1])
    assert got[("a", "b")][1] == 3 and got[("a", "b")][0] == pytest.approx(expected, rel=1e-12)
    assert got[("a", "c")][0] is None and got[("b", "c")][0] is None


def test_column_profile_counts(spark):
    df = spark.createDataFrame([(1.0, 1), (None, 0), (float("nan"), None)], "V1 double, Class int")
    got = {r.column: r for r in profile.column_profile(df, ["V1", "Class"]).collect()}
    assert (got["V1"]["count"], got["V1"].nulls, got["V1"].nans) == (1, 1, 1)
    assert got["V1"].stddev is None and got["Class"].nans == 0 and got["Class"]["count"] == 2


def test_class_balance_shares(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,), (None,), (2,)], "Class int")
    got = {r.Class: r for r in profile.class_balance(df).collect()}
    assert got[0].imbalance_ratio == 1.0 and got[None].n == 1
    assert math.isclose(sum(r.share for r in got.values()), 1.0)


def test_approx_distinct_exact_for_small_files(spark):
    rows = [("a", i % 40) for i in range(300)] + [("b", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "source_file string, id bigint")
    got = {r.source_file: r for r in profile.approx_distinct_ids_by_file(df).collect()}
    assert got["a"].approx_ids == 40 and got["a"].rows == 300
    assert abs(got["b"].approx_ids - 5000) <= 250


def test_approx_ks_counts_ties_at_the_edges_and_sorts_no_values(spark):
    rows = ([("base", float(v)) for v in (1, 2, 2, 2, 3, 4)] + [("ties", 2.0), ("ties", 2.0), ("ties", None)]
            + [("below", 0.0), ("between", 2.5), ("between", float("nan")), ("empty", None), (None, 1.0)])
    df = spark.createDataFrame(rows, "source_file string, x double")
    result = drift.approx_ks_against_baseline(df, "source_file", "base", ["x"])
    got = {r.source_file: (r.n, r.m, round(r.d, 6)) for r in result.collect()}
    assert got == {"ties": (6, 2, 0.333333), "below": (6, 1, 1.0), "between": (6, 1, 0.666667)}
    assert "percentile_approx" not in result._jdf.queryExecution().optimizedPlan().toString()
