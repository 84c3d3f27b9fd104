"""Two-sample Kolmogorov-Smirnov drift statistics per feature column.

``D = max_x |F_a(x) - F_b(x)|`` with ``F`` a sample's share of values <= x. Only few values can
hold the largest gap, so not all are sorted. Tasks first count the values in bins of even size.
The counts give both CDFs at the ends of each bin and bound the gap inside it, and only the
values of bins whose bound exceeds the largest gap found so far are read in full.

A gap shrinks with the square root of a sample's size, so the bins grow with it: they stay
narrow enough to rule most of each other out, and a bin never holds more distinct values than
one task can sort.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, nan_to_null
from rareclass.operators.quantiles import APPROX_ACCURACY, unpivot
from rareclass.session import ensure_checkpoint_dir


def critical_value(n, m, alpha) -> F.Column:
    """sqrt(-ln(alpha / 2) * (n + m) / (2 * n * m)) as a column expression."""
    c = -math.log(alpha / 2.0)
    return F.sqrt(F.lit(c) * (n + m) / (F.lit(2.0) * n * m))


def _with_flags(df: DataFrame, alpha: float, n_tests: int, corrected: bool = True):
    out = df.withColumn("critical", critical_value(F.col("n").cast("double"),
                                                   F.col("m").cast("double"), alpha))
    out = out.withColumn("drift", F.col("d") > F.col("critical"))
    if corrected:
        crit_c = critical_value(F.col("n").cast("double"), F.col("m").cast("double"),
                                alpha / n_tests)
        out = out.withColumn("drift_corrected", F.col("d") > crit_c)
    return out


def ks_two_samples(a: DataFrame, b: DataFrame, columns=FEATURES,
                   alpha: float = 0.05) -> DataFrame:
    """``(column, n, m, d, critical, drift, drift_corrected)`` for samples ``a`` and ``b``."""
    columns = list(columns)
    both = a.select(*columns, F.lit("a").alias("_sample")).unionByName(
        b.select(*columns, F.lit("b").alias("_sample")))
    return ks_against_baseline(both, "_sample", "a", columns, alpha).drop("_sample")


def _edge_quantiles(rows: DataFrame, columns, bins: int) -> DataFrame:
    """``(column, edges)``. Sketches grow with the bins, so those of each column meet in a task of their own."""
    shares = [i / bins for i in range(1, bins)]
    return unpivot(rows, columns, keep=[]).groupBy("column").agg(
        F.percentile_approx("value", shares, max(1000, 4 * bins)).alias("edges"))


def _bin_edges(rows: DataFrame, columns) -> dict:
    """Per column the upper edges of about ``2 * sqrt(rows)`` bins that hold equally many values."""
    bins = max(2, math.ceil(2 * math.sqrt(rows.count())))
    found = {r["column"]: r["edges"] for r in _edge_quantiles(rows, columns, bins).collect()}
    return {c: np.unique(np.array(found.get(c) or [], dtype=float)) for c in columns}


def _counted(rows: DataFrame, group: str, edges: dict, wanted: dict | None = None) -> DataFrame:
    """``(group, column, bin, w)``: how many values each bin holds. With ``wanted``, a flag per
    bin of each column, ``(group, column, bin, value, w)`` for the values of these bins."""
    keys = ["bin"] if wanted is None else ["bin", "value"]
    schema = rows.select(group).schema.add("column", "string").add("bin", "long")
    if wanted is not None:
        schema = schema.add("value", "double")
    schema = schema.add("w", "long")

    def count(batches):
        for batch in batches:
            parts = []
            codes, names = pd.factorize(batch[group])
            for column, cuts in edges.items():
                long = pd.DataFrame({"group": codes, "value": batch[column]})
                long = long[long["value"].notna()]
                long["bin"] = np.searchsorted(cuts, long["value"].to_numpy(float))
                if wanted is not None:
                    long = long[wanted[column][long["bin"].to_numpy()]]
                sizes = long.groupby(["group", *keys], sort=False).size().reset_index(name="w")
                sizes["group"] = names.take(sizes["group"])
                sizes.insert(1, "column", column)
                parts.append(sizes)
            yield pd.concat(parts, ignore_index=True).set_axis(schema.names, axis=1)

    counts = rows.mapInPandas(count, schema)
    return counts.groupBy(*schema.names[:-1]).agg(F.sum("w").alias("w"))


def _gaps(a, a_before, b, b_before) -> F.Column:
    """The larger distance of the two CDFs at a place and just before it."""
    return F.greatest(F.abs(a - b), F.abs(a_before - b_before))


def ks_against_baseline(df: DataFrame, group: str, baseline, columns=FEATURES,
                        alpha: float = 0.05) -> DataFrame:
    """KS of every other ``group`` value's rows against the baseline group's rows.

    A sample's CDF only rises at its own values, so the largest gap is reached at one of them
    or just before it. The same holds for bins: a sample needs the baseline's CDF only at the
    ends of bins in which it has values. Rows without a group, nulls and NaN are left out.
    """
    columns = list(columns)
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.filter(F.col(group).isNotNull()).select(
        group, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    edges = _bin_edges(rows, columns)
    bins = _counted(rows, group, edges).checkpoint()
    is_base = F.col(group) == F.lit(baseline)
    of_base = F.sum(F.when(is_base, F.col("w")).otherwise(0))

    # These windows span the bins of one column.
    base = bins.groupBy("column", "bin").agg(of_base.alias("wa")).select(
        "column", "bin", "wa", F.sum("wa").over(Window.partitionBy("column").orderBy("bin")).alias("a"),
        F.sum("wa").over(Window.partitionBy("column")).alias("n"))
    sample = Window.partitionBy(group, "column")
    own = bins.filter(~is_base).select(
        group, "column", "bin", F.col("w").alias("wb"), F.sum("w").over(sample.orderBy("bin")).alias("b"),
        F.sum("w").over(sample).alias("m"))
    a, b = F.col("a") / F.col("n"), F.col("b") / F.col("m")
    a_before, b_before = (F.col("a") - F.col("wa")) / F.col("n"), (F.col("b") - F.col("wb")) / F.col("m")
    ends = own.join(base.filter(F.col("n") > 0), ["column", "bin"]).withColumn(
        "d", F.max(_gaps(a, a_before, b, b_before)).over(sample)).withColumn(
        "open", F.greatest(a - b_before, b - a_before) > F.col("d")).checkpoint()

    inside = ends.filter("open").select(group, "column", "bin", "n", "m", (F.col("a") - F.col("wa")).alias("a0"),
                                        (F.col("b") - F.col("wb")).alias("b0"))
    wanted = {c: np.zeros(len(cuts) + 1, dtype=bool) for c, cuts in edges.items()}
    for column, number in inside.select("column", "bin").distinct().collect():
        wanted[column][number] = True
    values = _counted(rows, group, edges, wanted).checkpoint()
    in_bin = Window.partitionBy("column", "bin").orderBy("value")
    base_values = values.groupBy("column", "bin", "value").agg(of_base.alias("wa")).withColumn(
        "a", F.sum("wa").over(in_bin))
    own_values = values.filter(~is_base).withColumnRenamed("w", "wb").join(inside, [group, "column", "bin"]).withColumn(
        "b", F.col("b0") + F.sum("wb").over(Window.partitionBy(group, "column", "bin").orderBy("value")))
    met = own_values.join(base_values, ["column", "bin", "value"]).withColumn("a", F.col("a0") + F.col("a"))
    found = met.groupBy(group, "column").agg(F.max(_gaps(a, a_before, b, b_before)).alias("_inside"))
    out = ends.groupBy(group, "column").agg(F.max("n").alias("n"), F.max("m").alias("m"), F.max("d").alias("d")).join(
        found, [group, "column"], "left").withColumn("d", F.greatest("d", "_inside"))
    return _with_flags(out, alpha, len(columns)).select(
        group, "column", "n", "m", "d", "critical", "drift", "drift_corrected")


def _histograms(rows: DataFrame, group: str, edges: dict) -> DataFrame:
    """``(group, place, columns...)``: how many values of each column lie at a place of its edges.

    Edge ``i`` itself is place ``2 * i + 1``, and the values between two edges share the place between theirs.
    """
    schema = rows.select(group).schema.add("place", "long")
    for column in edges:
        schema = schema.add(column, "long")

    def count(batches):
        for batch in batches:
            codes, names = pd.factorize(batch[group])
            keys, columns = [], []
            for at, (column, cuts) in enumerate(edges.items()):
                value = batch[column].to_numpy(float)
                held = ~np.isnan(value)
                place = np.searchsorted(cuts, value[held]) + np.searchsorted(cuts, value[held], "right")
                keys.append(codes[held] << 32 | place)
                columns.append(np.full(len(place), at))
            found, row = np.unique(np.concatenate(keys), return_inverse=True)
            counts = np.bincount(row * len(edges) + np.concatenate(columns), minlength=len(found) * len(edges))
            out = pd.DataFrame(counts.reshape(len(found), len(edges)), columns=list(edges))
            out.insert(0, "place", found & 0xFFFFFFFF)
            out.insert(0, group, names.take(found >> 32))
            yield out

    return rows.mapInPandas(count, schema).groupBy(group, "place").agg(*[F.sum(c).alias(c) for c in edges])


def approx_ks_against_baseline(df: DataFrame, group: str, baseline, columns=FEATURES,
                               alpha: float = 0.05, grid: int = 500,
                               accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """KS screening at ``grid`` quantiles of the baseline, taken from one sketch per column.

    Every sample is counted at and between these quantiles, so its CDF and the baseline's are
    known there. In between the baseline rises by at most 1 / grid + 2 / accuracy, and ``d`` is
    at most that much (0.0022 by default) below the exact statistic. ``n`` and ``m`` are exact.
    """
    columns = list(columns)
    rows = df.filter(F.col(group).isNotNull()).select(
        group, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    is_base = F.col(group) == F.lit(baseline)
    shares = [i / grid for i in range(grid + 1)]
    found = {r["column"]: r["edges"] for r in unpivot(rows.filter(is_base), columns).groupBy("column").agg(
        F.percentile_approx("value", shares, accuracy).alias("edges")).collect()}
    edges = {c: np.unique(np.array(found.get(c) or [], dtype=float)) for c in columns}

    def spread(counts: pd.DataFrame) -> np.ndarray:
        """Running counts at every place, one column of the result per column."""
        full = np.zeros((2 * grid + 3, len(columns)), dtype=np.int64)
        full[counts["place"].to_numpy()] = counts[columns].to_numpy()
        return full.cumsum(axis=0)

    # The baseline's histogram has at most 2 * grid + 3 rows, as has that of every sample.
    base = spread(_histograms(rows.filter(is_base), group, edges).toPandas())

    def compare(counts: pd.DataFrame) -> pd.DataFrame:
        own = spread(counts)
        n, m = base[-1], own[-1]
        gaps = np.abs(base / np.maximum(n, 1) - own / np.maximum(m, 1)).max(axis=0)
        out = pd.DataFrame({"group": counts[group].iloc[0], "column": columns, "n": n, "m": m, "d": gaps})
        return out[(n > 0) & (m > 0)]

    schema = rows.select(F.col(group).alias("group")).schema.add("column", "string").add("n", "long").add(
        "m", "long").add("d", "double")
    # Rows of a sample lie together, so that a batch counts few samples; Spark splits large ones.
    others = rows.filter(~is_base).hint("rebalance", group).sortWithinPartitions(group)
    out = _histograms(others, group, edges).groupBy(group).applyInPandas(compare, schema).withColumnRenamed("group", group)
    return _with_flags(out, alpha, len(columns), corrected=False).select(
        group, "column", "n", "m", "d", "critical", "drift")
