"""Current rows, audits and fixed-model laws on tables built by the tests and on the
odd table set."""

import math

import pytest
from pyspark.sql import functions as F

from rareclass.operators import current, drift, quantiles
from rareclass.plans import jobs
from tests.conftest import data_dir


def test_current_rows_rules(spark):
    t1, t2 = "2026-03-01 00:00:00", "2026-04-01 00:00:00"
    rows = [(1, 1.0, float("nan"), "a", t1), (1, 1.0, float("nan"), "a", t1),   # repeat
            (2, 1.0, 0.0, "a", t1), (2, 2.0, 0.0, "b", t2),                     # correction
            (3, 1.0, 0.0, "a", t2), (3, 2.0, 0.0, "b", t2),                     # conflict
            (4, None, 0.0, "c", t1)]
    df = spark.createDataFrame(rows, "id bigint, x double, y double, source_file string, "
                                     "ingested_at string").withColumn(
        "ingested_at", F.to_timestamp("ingested_at")).withColumn(
        "Class", (F.col("x") > 1.5).cast("int"))
    cur, conflicts = current.current_txns_with_conflicts(df.repartition(3))
    got = {r.id: r for r in cur.collect()}
    assert sorted(got) == [1, 2, 4] and got[2].x == 2.0 and got[4].x is None
    assert [(r.id, r.rows) for r in conflicts.collect()] == [(3, 2)]
    audit = {r.id: r for r in current.duplicate_audit(df).collect()}
    assert audit[1].kind == "repeat" and audit[2].kind == "correction" and audit[3].kind == "conflict"
    assert audit[2].files == ["a", "b"] and 4 not in audit


def test_quarantine_partitions_input(spark):
    base = data_dir("odd")
    txns = spark.read.parquet(base + "/card_txns.parquet")
    valid, bad = current.split_invalid_rows(txns)
    assert valid.count() + bad.count() == txns.count()
    assert bad.filter(F.size("reasons") == 0).count() == 0


def test_contributions_add_up_to_margin(spark):
    base = data_dir("sf0.01")
    margins = {(r.model, r.id): r.margin for r in jobs.score_fixed_linear(spark, base).collect()}
    sums = (jobs.linear_contributions(spark, base).groupBy("model", "id")
            .agg((F.sum("contribution") + F.max("base")).alias("m")).collect())
    assert len(sums) == len(margins)
    for r in sums:
        assert r.m == pytest.approx(margins[(r.model, r.id)], abs=1e-9)


def test_noise_robustness_shape(spark):
    out = {r.sigma: r for r in jobs.noise_robustness(spark, data_dir("sf0.01")).collect()}
    assert sorted(out) == [0.0, 0.01, 0.05, 0.1, 0.2] and out[0.0].ap_change == 0.0
    assert out[0.01].ap == pytest.approx(out[0.0].ap, abs=0.02)


def test_approx_quantiles_rank_error(spark):
    base = data_dir("sf0.01")
    txns = spark.read.parquet(base + "/card_txns.parquet")
    pdf = txns.select("V1", "Amount").toPandas()
    for r in quantiles.approx_column_quantiles(txns, ["V1", "Amount"]).collect():
        vals = sorted(v for v in pdf[r.column] if v is not None and not math.isnan(v))
        n = len(vals)
        target = math.ceil(r.p * n)
        lo = sum(1 for v in vals if v < r.value) + 1
        hi = sum(1 for v in vals if v <= r.value)
        assert r.n == n and lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_approx_drift_close_to_exact(spark):
    txns = spark.read.parquet(data_dir("sf0.01") + "/card_txns.parquet")
    exact = {(r.source_file, r.column): r.d for r in
             drift.ks_against_baseline(txns, "source_file", "cards_full_export.csv").collect()}
    approx = {(r.source_file, r.column): r.d for r in
              drift.approx_ks_against_baseline(txns, "source_file", "cards_full_export.csv").collect()}
    assert set(exact) == set(approx)
    assert max(abs(exact[k] - approx[k]) for k in exact) <= 0.01


def test_approx_iqr_outliers_counts_exact_from_fences(spark):
    txns = spark.read.parquet(data_dir("sf0.01") + "/card_txns.parquet")
    out = quantiles.approx_iqr_outliers(txns, ["V2"]).collect()[0]
    pdf = txns.select("V2").toPandas()["V2"].dropna()
    assert out.outliers == int(((pdf < out.lower) | (pdf > out.upper)).sum())
    assert out.lower == pytest.approx(out.q1 - 1.5 * (out.q3 - out.q1))


def test_iqr_flags_agree_with_counts(spark):
    base = data_dir("sf0.01")
    flags = jobs.iqr_outlier_flags(spark, base)
    per_col = flags.select(F.explode("outlier_columns").alias("c")).groupBy("c").count().collect()
    counts = {r.column: r.outliers for r in jobs.iqr_outliers(spark, base).collect()}
    assert {r.c: r["count"] for r in per_col} == {k: v for k, v in counts.items() if v}

