"""Repeatable stratified splits, folds, caps, downsampling and class weights.

Every assignment depends only on a salt and the row key (see ``keyed_hash``): a class's
rows are ranked by ``(hash, id)`` with :func:`class_rank`, and cut points use exact
integer arithmetic on the class size. Results do not depend on partitioning or row order.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import KEY, LABEL
from rareclass.functions.ordering import class_rank


def _cum_fractions(fractions) -> list:
    parts = [Fraction(str(f)) for f in fractions]
    if any(p < 0 for p in parts) or sum(parts) != 1:
        raise ValueError(f"split fractions must be non-negative and sum to 1, got {fractions}")
    out, acc = [], Fraction(0)
    for p in parts:
        acc += p
        out.append(acc)
    return out


def assign_splits(df: DataFrame, fractions, names, salt: str = "split",
                  target: str = LABEL, key: str = KEY) -> DataFrame:
    """Add ``split``: within each class, rank <= floor(n_c * cumulative fraction) goes to
    the first name whose cut it meets. Fractions must sum to exactly 1."""
    cuts = _cum_fractions(fractions)
    ranked = class_rank(df, salt, target, key)
    expr = None
    for cut, name in zip(cuts[:-1], names[:-1]):
        # floor(n_c * num / den) in integer arithmetic
        limit = F.expr(f"div(_n_class * {cut.numerator}, {cut.denominator})")
        cond = F.col("_rank") <= limit
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return ranked.withColumn("split", expr).drop("_rank", "_n_class")


def holdout_split(df: DataFrame, salt: str = "split", train: float = 0.80,
                  target: str = LABEL, key: str = KEY) -> DataFrame:
    """Train/test split, ``train`` share per class (80/20 by default)."""
    test = Fraction(1) - Fraction(str(train))
    return assign_splits(df, (train, float(test)), ("train", "test"), salt, target, key)


def three_way_split(df: DataFrame, fractions=(0.70, 0.15, 0.15), salt: str = "split",
                    target: str = LABEL, key: str = KEY) -> DataFrame:
    """Train/validation/test split (70/15/15 by default)."""
    return assign_splits(df, fractions, ("train", "val", "test"), salt, target, key)


def stratified_folds(df: DataFrame, k: int = 5, salt: str = "fold",
                     target: str = LABEL, key: str = KEY) -> DataFrame:
    """Add ``fold`` = (rank - 1) mod k, so fold sizes within a class differ by at most one."""
    ranked = class_rank(df, salt, target, key)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop(
        "_rank", "_n_class")


def class_sizes(df: DataFrame, target: str = LABEL) -> dict:
    """Row count per class value (a handful of aggregate rows)."""
    return {r[0]: r[1] for r in df.groupBy(target).count().collect()}


def stratified_cap(df: DataFrame, max_rows: int = 50_000, salt: str = "cap",
                   target: str = LABEL, key: str = KEY) -> DataFrame:
    """Keep every row when there are at most ``max_rows``; otherwise class c keeps its rows
    of rank <= max(1, floor(n_c * max_rows / n)). A larger cap keeps a superset."""
    n = sum(class_sizes(df, target).values())
    if n <= max_rows:
        return df
    ranked = class_rank(df, salt, target, key)
    limit = F.greatest(F.lit(1), F.expr(f"div(_n_class * {int(max_rows)}, {int(n)})"))
    return ranked.filter(F.col("_rank") <= limit).drop("_rank", "_n_class")


def downsample_majority(df: DataFrame, ratio: float = 1.0, salt: str = "downsample",
                        target: str = LABEL, key: str = KEY) -> DataFrame:
    """Keep every minority row and majority rows of rank <= floor(ratio * n_minority).

    The minority class has fewer rows; class 1 on a tie.
    """
    sizes = class_sizes(df, target)
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    minority, majority = (1, 0) if n1 <= n0 else (0, 1)
    keep = int(Fraction(str(ratio)) * (n1 if minority == 1 else n0) // 1)
    ranked = class_rank(df, salt, target, key)
    kept = (F.col(target) == minority) | ((F.col(target) == majority) & (F.col("_rank") <= keep))
    return ranked.filter(kept).drop("_rank", "_n_class")


def with_class_weights(df: DataFrame, target: str = LABEL, out: str = "weight") -> DataFrame:
    """Add ``weight = n / (k * n_c)``; each class's weights sum to n / k."""
    sizes = class_sizes(df, target)
    n, k = sum(sizes.values()), len(sizes)
    weight = None
    for cls, n_c in sizes.items():
        w = F.lit(n / (k * n_c))
        cond = F.col(target).isNull() if cls is None else F.col(target) == cls
        weight = F.when(cond, w) if weight is None else weight.when(cond, w)
    return df.withColumn(out, weight if weight is not None else F.lit(None).cast("double"))
