"""Scoring with fixed logistic models given as a weights table, and their explanations.

A weights table holds per model one row per feature (weight, mean, stddev) and an
``__intercept__`` row. It is a parameter table of a few rows per model, so it is read
once and turned into column arithmetic: scoring stays a projection with no join and no
Python, and runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, is_present, unit_uniform

INTERCEPT = "__intercept__"


def load_linear_models(weights: DataFrame, features=FEATURES) -> dict:
    """``{model: (intercept, {feature: (weight, mean, stddev)})}`` for usable models.

    A model lacking the intercept or a feature, or with a null or zero stddev or a null
    mean on a feature, is left out.
    """
    rows = weights.dropDuplicates(["model", "feature"]).collect()
    by_model: dict = {}
    for r in rows:
        by_model.setdefault(r["model"], {})[r["feature"]] = r
    models = {}
    for name, feats in sorted(by_model.items()):
        if INTERCEPT not in feats or any(f not in feats for f in features):
            continue
        params = {}
        for f in features:
            r = feats[f]
            if r["stddev"] is None or r["stddev"] == 0 or r["mean"] is None \
                    or math.isnan(r["stddev"]) or math.isnan(r["mean"]):
                break
            params[f] = (float(r["weight"]), float(r["mean"]), float(r["stddev"]))
        else:
            models[name] = (float(feats[INTERCEPT]["weight"]), params)
    return models


def _z(f, mean, std):
    return (F.col(f) - F.lit(mean)) / F.lit(std)


def margin_expr(intercept: float, params: dict, features=FEATURES) -> F.Column:
    total = F.lit(intercept)
    for f in features:
        w, m, s = params[f]
        total = total + F.lit(w) * _z(f, m, s)
    return total


def sigmoid(c) -> F.Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def _union_all(frames, empty_schema: str, spark):
    frames = list(frames)
    if not frames:
        return spark.createDataFrame([], empty_schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def score_fixed_linear(rows: DataFrame, weights: DataFrame, features=FEATURES) -> DataFrame:
    """``(model, id, margin, score)`` for every row with all features present."""
    models = load_linear_models(weights, features)
    rows = rows.filter(_complete(features))
    frames = []
    for name, (b, params) in models.items():
        m = margin_expr(b, params, features)
        frames.append(rows.select(F.lit(name).alias("model"), "id", m.alias("margin"))
                      .withColumn("score", sigmoid(F.col("margin"))))
    return _union_all(frames, "model string, id bigint, margin double, score double",
                      rows.sparkSession)


def _complete(features):
    cond = F.lit(True)
    for f in features:
        cond = cond & is_present(f)
    return cond


def linear_contributions(rows: DataFrame, weights: DataFrame, features=FEATURES) -> DataFrame:
    """Per model, row and feature: ``weight * (z - mean z over all scored rows)`` and the
    model's base value ``intercept + sum weight * mean z``.

    The base plus a row's contributions equals its margin.
    """
    models = load_linear_models(weights, features)
    rows = rows.filter(_complete(features))
    means = rows.agg(*[F.avg(f).alias(f) for f in features]).collect()[0]
    frames = []
    for name, (b, params) in models.items():
        zbar = {f: (means[f] - params[f][1]) / params[f][2] if means[f] is not None else None
                for f in features}
        if any(v is None for v in zbar.values()):
            continue
        base = b + sum(params[f][0] * zbar[f] for f in features)
        entries = [F.struct(F.lit(f).alias("feature"),
                            (F.lit(params[f][0]) * (_z(f, params[f][1], params[f][2])
                                                    - F.lit(zbar[f]))).alias("contribution"))
                   for f in features]
        frames.append(rows.select(F.lit(name).alias("model"), "id", F.inline(F.array(*entries)))
                      .withColumn("base", F.lit(float(base))))
    return _union_all(frames, "model string, id bigint, feature string, contribution double, "
                              "base double", rows.sparkSession)


def top_contributions(rows: DataFrame, weights: DataFrame, top_k: int = 3,
                      features=FEATURES) -> DataFrame:
    """The ``top_k`` features with the largest |contribution| per model and row.

    Ties go to the smaller feature name. The ranking sorts a 29-element array per row, so
    no shuffle is needed.
    """
    models = load_linear_models(weights, features)
    rows = rows.filter(_complete(features))
    means = rows.agg(*[F.avg(f).alias(f) for f in features]).collect()[0]
    frames = []
    for name, (b, params) in models.items():
        if any(means[f] is None for f in features):
            continue
        zbar = {f: (means[f] - params[f][1]) / params[f][2] for f in features}
        items = []
        for f in features:
            c = F.lit(params[f][0]) * (_z(f, params[f][1], params[f][2]) - F.lit(zbar[f]))
            items.append(F.struct((-F.abs(c)).alias("k"), F.lit(f).alias("feature"),
                                  c.alias("contribution")))
        top = F.slice(F.sort_array(F.array(*items)), 1, top_k)
        frames.append(rows.select(F.lit(name).alias("model"), "id", F.posexplode(top))
                      .select("model", "id", (F.col("pos") + 1).cast("int").alias("rank"),
                              F.col("col.feature").alias("feature"),
                              F.col("col.contribution").alias("contribution")))
    return _union_all(frames, "model string, id bigint, rank int, feature string, "
                              "contribution double", rows.sparkSession)


def alerts(rows: DataFrame, weights: DataFrame, threshold: float = 0.5, top_k: int = 3,
           features=FEATURES) -> DataFrame:
    """Rows that a model scores at ``threshold`` or more, with ``reasons``: the up to
    ``top_k`` features that speak most for the positive class, ties by name."""
    frames = []
    for name, (b, params) in load_linear_models(weights, features).items():
        parts = F.array(*[F.struct((-F.lit(params[f][0]) * _z(f, *params[f][1:])).alias("against"),
                                   F.lit(f).alias("feature")) for f in features])
        reasons = F.slice(F.array_sort(F.filter(parts, lambda p: p["against"] < 0)), 1, top_k)
        frames.append(rows.select(
            F.lit(name).alias("model"), "id", sigmoid(margin_expr(b, params, features)).alias("score"),
            "Amount", "source_file", reasons["feature"].alias("reasons"))
            .filter(F.col("score") >= threshold))
    return _union_all(frames, "model string, id bigint, score double, Amount double, "
                              "source_file string, reasons array<string>", rows.sparkSession)


def with_gaussian_noise(rows: DataFrame, sigma_col: str, spreads: dict, seed: int = 7,
                        features=FEATURES) -> DataFrame:
    """Replace each feature x by ``x + sigma * spread * e`` with e a standard normal draw.

    The draw is a Box-Muller transform of two hash-based uniforms of (seed, id, sigma,
    feature), so it is independent per row, column and sigma, and repeatable.
    """
    out = rows
    for j, f in enumerate(features):
        u1 = unit_uniform(F.lit(seed), F.col("id"), F.col(sigma_col), F.lit(2 * j))
        u2 = unit_uniform(F.lit(seed), F.col("id"), F.col(sigma_col), F.lit(2 * j + 1))
        e = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
        out = out.withColumn(f, F.col(f) + F.col(sigma_col) * F.lit(float(spreads[f])) * e)
    return out
