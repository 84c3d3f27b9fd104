"""Profiling of a transaction table: class balance, column statistics, correlations.

Each profile is one aggregation pass over the wide table (partial aggregates combine
map-side), then a reshape of the single result row into long form with ``inline``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, LABEL, nan_to_null


def class_balance(df: DataFrame, target: str = LABEL) -> DataFrame:
    """Per distinct label value (null included): n, share of all rows, and the largest
    class count divided by this class's count."""
    counts = df.groupBy(target).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    # The window runs over the per-class table, one row per distinct label value.
    return counts.select(
        F.col(target), "n",
        (F.col("n") / F.sum("n").over(whole)).alias("share"),
        (F.max("n").over(whole) / F.col("n")).alias("imbalance_ratio"))


def _long(stats_row: DataFrame, entries) -> DataFrame:
    return stats_row.select(F.inline(F.array(*entries)))


def long_values(df: DataFrame, columns, keep=(), name: str = "column",
                value: str = "value") -> DataFrame:
    """``(keep..., column, value)``: one row per input row and column, values as double.

    Aggregating this long form by column keeps every aggregate small (and inside
    whole-stage code generation); the partial aggregate runs right after the expansion,
    so only one row per column and task reaches the shuffle.
    """
    entries = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
               for c in columns]
    return df.select(*keep, F.inline(F.array(*entries)))


def column_profile(df: DataFrame, columns=None, target: str = LABEL) -> DataFrame:
    """Count (neither null nor NaN), nulls, NaNs, min, max, mean and sample stddev per column."""
    columns = list(columns) if columns is not None else FEATURES + [target]
    v = nan_to_null(F.col("value"))
    out = long_values(df, columns).groupBy("column").agg(
        F.count(v).alias("count"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.isnan("value")).alias("nans"), F.min(v).alias("min"),
        F.max(v).alias("max"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"))
    return _every_column(out, columns, ["count", "nulls", "nans"])


def _every_column(stats: DataFrame, columns, counts) -> DataFrame:
    """``stats`` with a row for each of ``columns``, counts 0 where no row was aggregated."""
    names = stats.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(stats, "column", "left").select(
        *[F.coalesce(c, F.lit(0)).alias(c) if c in counts else c for c in stats.columns])


def _gram_partials(columns, shifts):
    """Per partition, the Gram matrix of [x, x^2, present] with x shifted and zeroed
    where missing, emitted as (i, j, value) rows for an exact distributed sum."""
    shift = np.array([shifts[c] for c in columns], dtype=float)
    k = len(columns)

    def run(batches):
        acc = np.zeros((3 * k, 3 * k))
        for pdf in batches:
            x = pdf[list(columns)].to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            xz = np.where(present, x - shift, 0.0)
            v = np.hstack([xz, xz * xz, present.astype(float)])
            acc += v.T @ v
        ii, jj = np.indices(acc.shape)
        yield pd.DataFrame({"i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
                            "v": acc.ravel()})
    return run


def correlation_matrix(df: DataFrame, columns=FEATURES) -> DataFrame:
    """Pearson r for every unordered pair over rows where both values are present.

    ``col_a`` is the earlier column in ``columns``. r is null when fewer than two rows
    qualify or either column is constant over them. Each task adds up the Gram matrix of
    ``[x, x^2, present]`` over its rows (values shifted by an approximate median, which
    is a value of the column, so a constant column becomes exactly zero); Spark sums the
    per-task matrices by cell. Every pairwise-complete sum is a cell of that matrix.
    """
    columns = list(columns)
    k = len(columns)
    med = df.agg(*[F.percentile_approx(nan_to_null(F.col(c)), 0.5, 100).alias(c)
                   for c in columns]).collect()[0]
    shifts = {c: (float(med[c]) if med[c] is not None else 0.0) for c in columns}
    cells = (df.select(*[F.col(c).cast("double") for c in columns])
             .mapInPandas(_gram_partials(columns, shifts), "i int, j int, v double")
             .groupBy("i", "j").agg(F.sum("v").alias("v")))
    # The summed matrix has (3k)^2 cells, a size fixed by the column count.
    g = np.zeros((3 * k, 3 * k))
    for r in cells.collect():
        g[r["i"], r["j"]] = r["v"]
    rows = []
    for a in range(k):
        for b in range(a + 1, k):
            n = g[2 * k + a, 2 * k + b]
            sa, sb = g[a, 2 * k + b], g[b, 2 * k + a]
            qa, qb = g[k + a, 2 * k + b], g[k + b, 2 * k + a]
            p = g[a, b]
            r = None
            if n >= 2:
                va, vb = n * qa - sa * sa, n * qb - sb * sb
                if va > 1e-12 * n * qa and vb > 1e-12 * n * qb:
                    r = float(min(1.0, max(-1.0, (n * p - sa * sb) / np.sqrt(va * vb))))
            rows.append((columns[a], columns[b], r, int(round(n))))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double, n bigint")


def correlated_pairs(df: DataFrame, columns=FEATURES, threshold: float = 0.75) -> DataFrame:
    """Pairs whose |r| reaches ``threshold``; exactly the matching rows of the matrix."""
    return correlation_matrix(df, columns).filter(F.abs("r") >= threshold)


def profile_by_class(df: DataFrame, columns=FEATURES, target: str = LABEL) -> DataFrame:
    """Per column: counts, means and sample deviations for class 0 and 1, and the
    standardised mean difference ``(mean1 - mean0) / sqrt((sd0^2 + sd1^2) / 2)``."""
    rows = df.filter(F.col(target).isin(0, 1))
    v = nan_to_null(F.col("value"))
    aggs = []
    for cls in (0, 1):
        vc = F.when(F.col(target) == cls, v)
        aggs += [F.count(vc).alias(f"n{cls}"), F.avg(vc).alias(f"mean{cls}"),
                 F.stddev_samp(vc).alias(f"sd{cls}")]
    out = _every_column(long_values(rows, columns, keep=[target]).groupBy("column").agg(*aggs),
                        columns, ["n0", "n1"])
    denom = F.sqrt((F.col("sd0") * F.col("sd0") + F.col("sd1") * F.col("sd1")) / 2)
    smd = F.when(denom > 0, (F.col("mean1") - F.col("mean0")) / denom)
    return out.select("column", "n0", "n1", "mean0", "mean1", "sd0", "sd1", smd.alias("smd"))


def approx_distinct_ids_by_file(txns: DataFrame, rsd: float = 0.01,
                                exact_up_to: int = 1000) -> DataFrame:
    """Per ``source_file``: exact row count and a HyperLogLog estimate of distinct ids.

    With ``rsd`` 0.01 the estimate is within 5% far beyond five standard errors. Files
    whose estimate is at most 1.1 * ``exact_up_to`` (ten standard errors above the limit)
    are recounted exactly, so counts up to ``exact_up_to`` are exact. The recount reads
    only those files' rows and collapses repeated (file, id) pairs map-side.
    """
    per = txns.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).alias("est")).cache()
    small = per.filter(F.col("est") <= int(exact_up_to * 1.1)).select("source_file")
    exact = (txns.join(small, "source_file", "left_semi")
             .groupBy("source_file").agg(F.count_distinct("id").alias("exact")))
    return per.join(exact, "source_file", "left").select(
        "source_file", "rows", F.coalesce(F.col("exact"), F.col("est")).cast("bigint")
        .alias("approx_ids"))


def score_coverage(model_scores: DataFrame, txns: DataFrame) -> DataFrame:
    """Per model: rows, null scores, exact repeats, orphan ids, scored and unscored ids."""
    distinct_rows = model_scores.groupBy("model", "txn_id", "score", "scored_at").agg(
        F.count(F.lit(1)).alias("c"))
    per_pair = distinct_rows.groupBy("model", "txn_id").agg(
        F.sum("c").alias("rows"), F.sum(F.when(F.col("score").isNull(), F.col("c"))
                                        .otherwise(0)).alias("nulls"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.col("score").isNotNull()).alias("has_score"))
    ids = txns.select(F.col("id").alias("txn_id")).distinct().withColumn("_known", F.lit(True))
    n_ids = ids.count()
    joined = per_pair.join(ids, "txn_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    per_model = joined.groupBy("model").agg(
        F.sum("rows").alias("score_rows"), F.sum("nulls").alias("null_scores"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.count_if(~known).alias("orphan_ids"),
        F.count_if(known & F.col("has_score")).alias("scored_ids"))
    return per_model.select(
        "model", F.col("score_rows").cast("bigint"), F.col("null_scores").cast("bigint"),
        F.col("repeated_rows").cast("bigint"), "orphan_ids", "scored_ids",
        (F.lit(n_ids) - F.col("scored_ids")).cast("bigint").alias("unscored_ids"))
