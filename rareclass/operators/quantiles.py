"""Exact and approximate quantiles, and interquartile-range outlier fences.

Exact quantiles never gather a column into one buffer. Approximate quantiles first bracket
each wanted position, with a margin of several times their error. Values below a bracket are
only counted, and those inside it are collapsed to distinct values with their multiplicity
(map-side combine, so a value held by a third of all rows is one row). Running counts over
these few values tell which one covers the position. A quantile at ``p`` interpolates
linearly between the values at the 0-based sorted positions ``floor(p*(n-1))`` and
``ceil(p*(n-1))``.

Approximate quantiles use ``percentile_approx`` with a rank error of ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, LABEL, is_present, nan_to_null
from rareclass.functions.ordering import running_totals

# Resolution of the log-scale bucket code: buckets per unit of sign(x)*log1p(|x|).
VALUE_BUCKETS_PER_UNIT = 4096
# percentile_approx accuracy; the rank error is at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000
# Half width of the bracket around a wanted quantile, as a share of the values.
BRACKET = 5 / APPROX_ACCURACY


def value_bucket(c, per_unit: int = VALUE_BUCKETS_PER_UNIT) -> F.Column:
    """An integer code that never decreases as the double value grows.

    ``per_unit`` buckets per unit of sign(x)*log1p(|x|): finer codes spread one key's
    values over more tasks, coarser ones keep the offsets table small when there are
    many keys.
    """
    return F.floor(F.signum(c) * F.log1p(F.abs(c)) * per_unit).cast("bigint")


def unpivot(df: DataFrame, columns, keep=(), name: str = "column", value: str = "value"):
    """Long form ``(keep..., column, value)`` of the given double columns."""
    entries = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
               for c in columns]
    return df.select(*keep, F.inline(F.array(*entries)))


def exact_quantiles(long_df: DataFrame, groups, value: str, probs) -> DataFrame:
    """``(groups..., p, value, n)`` for each group with values and each ``p`` in ``probs``.

    Null and NaN values are ignored; repeats count. ``groups`` must tell few groups apart,
    such as columns or classes: a table of their brackets is sent to every task.
    """
    groups = list(groups)
    probs = [float(p) for p in probs]
    vals = long_df.filter(is_present(value)).select(*groups, F.col(value).alias("_v"))
    ends = [end for p in probs for end in (max(0.0, p - BRACKET), min(1.0, p + BRACKET))]
    sketch = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"),
                                       F.percentile_approx("_v", ends, APPROX_ACCURACY).alias("_q"))
    # Rounding moves a position by up to two, which only a bracket of enough values allows for.
    wide = F.col("n") * BRACKET > 10
    brackets = sketch.select(*groups, "n", F.inline(F.array(*[
        F.struct(F.lit(p).alias("p"),
                 F.when(wide & F.lit(p > BRACKET), F.col("_q")[2 * i]).otherwise(float("-inf")).alias("_lo"),
                 F.when(wide & F.lit(p < 1 - BRACKET), F.col("_q")[2 * i + 1]).otherwise(float("inf")).alias("_hi"))
        for i, p in enumerate(probs)])))
    # Values below a bracket only count, as one null that sorts first.
    near = vals.join(F.broadcast(brackets), groups).filter(F.col("_v") <= F.col("_hi")).select(
        *groups, "p", "n", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_v"))
    counts = near.groupBy(*groups, "p", "n", "_v").agg(F.count(F.lit(1)).alias("_w"))
    cum = running_totals(counts, [*groups, "p"], ["_v"], {"w": F.col("_w")}, prefix="_",
                         bucket=F.coalesce(value_bucket(F.col("_v")), F.lit(-(1 << 63))))
    pos = F.col("p") * (F.col("n") - 1).cast("double")
    covers = lambda j: (j >= F.col("_cum_w") - F.col("_w")) & (j < F.col("_cum_w"))
    per_p = cum.groupBy(*groups, "p", "n").agg(
        F.max(F.when(covers(F.floor(pos)), F.col("_v"))).alias("lo"),
        F.max(F.when(covers(F.ceil(pos)), F.col("_v"))).alias("hi"))
    frac = pos - F.floor(pos)
    q = F.when(frac == 0, F.col("lo")).otherwise(F.col("lo") + frac * (F.col("hi") - F.col("lo")))
    return per_p.select(*groups, "p", q.alias("value"), F.col("n").cast("bigint").alias("n"))


def amount_quantiles_by_class(txns: DataFrame, probs=(0.01, 0.25, 0.5, 0.75, 0.99),
                              amount: str = "Amount", target: str = LABEL) -> DataFrame:
    """Exact amount quantiles per class 0 and 1, over amounts neither null nor NaN."""
    rows = txns.filter(F.col(target).isin(0, 1)).select(target, F.col(amount).alias("v"))
    out = exact_quantiles(rows, [target], "v", probs)
    return out.select(F.col(target).cast("int").alias(target), "p", "value", "n")


def _fences(q1, q3, k):
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def iqr_fences(df: DataFrame, columns=FEATURES, k: float = 1.5) -> DataFrame:
    """``(column, n, q1, q3, lower, upper)`` from exact linearly interpolated quartiles."""
    long_df = unpivot(df, columns)
    q = exact_quantiles(long_df, ["column"], "value", (0.25, 0.75))
    wide = q.groupBy("column").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
        F.max("n").alias("n"))
    lower, upper = _fences(F.col("q1"), F.col("q3"), k)
    return wide.select("column", "n", "q1", "q3", lower.alias("lower"), upper.alias("upper"))


def approx_iqr_fences(df: DataFrame, columns=FEATURES, k: float = 1.5,
                      accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Fences from ``percentile_approx`` quartiles; one aggregation pass."""
    v = nan_to_null(F.col("value"))
    q = unpivot(df, columns).groupBy("column").agg(
        F.count(v).alias("n"), F.percentile_approx(v, [0.25, 0.75], accuracy).alias("q"))
    q = q.filter(F.col("n") >= 1).select("column", "n", F.col("q")[0].alias("q1"),
                                         F.col("q")[1].alias("q3"))
    lower, upper = _fences(F.col("q1"), F.col("q3"), k)
    return q.select("column", "n", "q1", "q3", lower.alias("lower"), upper.alias("upper"))


def _collect_fences(fences: DataFrame) -> dict:
    # One row per column: a bounded parameter table read back to build column expressions.
    return {r["column"]: (r["lower"], r["upper"]) for r in fences.collect()}


def _outside(c, lower, upper):
    return is_present(c) & ((F.col(c) < F.lit(lower)) | (F.col(c) > F.lit(upper)))


def count_outliers(df: DataFrame, fences: DataFrame, columns=FEATURES) -> DataFrame:
    """Add ``outliers``: values strictly outside each column's fences.

    The fences table has one row per column, so it is broadcast to the long form of
    ``df`` and the counts are one aggregation by column.
    """
    fences = fences.cache()
    bounds = F.broadcast(fences.select("column", F.col("lower").alias("_lo"),
                                       F.col("upper").alias("_hi")))
    long_df = unpivot(df, columns).filter(is_present("value"))
    counts = long_df.join(bounds, "column").groupBy("column").agg(
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")))
        .alias("outliers"))
    return fences.join(counts, "column", "left").withColumn(
        "outliers", F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint"))


def iqr_outliers(df: DataFrame, columns=FEATURES, k: float = 1.5) -> DataFrame:
    """Exact fences per column and the count of values strictly outside them."""
    return count_outliers(df, iqr_fences(df, columns, k), columns).select(
        "column", "n", "q1", "q3", "lower", "upper", "outliers")


def approx_iqr_outliers(df: DataFrame, columns=FEATURES, k: float = 1.5) -> DataFrame:
    """Approximate quartiles, exact fences from them and exact outlier counts."""
    return count_outliers(df, approx_iqr_fences(df, columns, k), columns).select(
        "column", "n", "q1", "q3", "lower", "upper", "outliers")


def iqr_outlier_flags(df: DataFrame, columns=FEATURES, k: float = 1.5,
                      keep=("id", "source_file", "ingested_at")) -> DataFrame:
    """Per input row, the columns whose value lies outside that column's exact fences."""
    bounds = _collect_fences(iqr_fences(df, columns, k).cache())
    flags = [F.when(_outside(c, *bounds[c]), F.lit(c)) for c in columns if c in bounds]
    arr = (F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags
           else F.array().cast("array<string>"))
    return df.select(*keep, arr.alias("outlier_columns")).withColumn(
        "n_outliers", F.size("outlier_columns").cast("int"))


def approx_column_quantiles(df: DataFrame, columns=FEATURES,
                            probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                            accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """``(column, p, value, n)`` with a rank error of at most ``n / accuracy``; n exact."""
    probs = [float(p) for p in probs]
    v = nan_to_null(F.col("value"))
    q = unpivot(df, columns).groupBy("column").agg(
        F.count(v).alias("n"), F.percentile_approx(v, probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))
    return q.select("column", "n", F.inline(pairs)).select("column", "p", "value", "n")


DECILES = tuple(i / 10 for i in range(1, 10))


def amount_band_fraud_rate(txns: DataFrame, probs=DECILES, amount: str = "Amount",
                           target: str = LABEL) -> DataFrame:
    """Fraud rate per amount band, the bands cut at exact quantiles of the amount.

    Rows: labelled rows (class 0 or 1) whose amount is neither null nor NaN. Band ``b``
    holds the amounts above exactly ``b`` of the cut points (so a tie with a cut point goes
    to the lower band). One row per non-empty band: ``band``, ``lower`` and ``upper`` (the
    cut points around it, null at the ends), ``n``, ``positives`` and ``fraud_rate``.
    """
    rows = txns.filter(F.col(target).isin(0, 1) & is_present(amount)).select(
        F.lit("all").alias("_g"), F.col(amount).alias("v"), F.col(target).alias("_y"))
    # The cut points are a handful of aggregates, read back to build the band expression.
    cuts = [r["value"] for r in sorted(exact_quantiles(rows, ["_g"], "v", probs).collect(),
                                       key=lambda r: r["p"])]
    band = sum((F.when(F.col("v") > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    per = rows.withColumn("band", band.cast("int")).groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_y") == 1).alias("positives"))
    edges = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    lower = F.when(F.col("band") > 0, F.element_at(edges, F.greatest(F.col("band"), F.lit(1))))
    upper = F.when(F.col("band") < len(cuts), F.element_at(edges, F.col("band") + 1))
    return per.select("band", lower.alias("lower"), upper.alias("upper"), "n", "positives",
                      (F.col("positives") / F.col("n")).alias("fraud_rate"))
