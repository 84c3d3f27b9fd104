"""Weighted L2 logistic regression fitted by Newton's method over distributed partials.

The objective per model is the mean over its training rows of ``c_i * logloss`` plus
``(reg / 2) * |w|^2`` (intercept unpenalised) on features standardised with the
training rows' mean and sample deviation (a zero deviation gives 0). Each Newton step
needs the gradient and Hessian: every task adds them up over its rows with NumPy for
each model its rows belong to, Spark sums the partial matrices by cell, and the driver
solves the 30 x 30 system. Many models (cross-validation folds, repeats, sample sizes,
strategies) are fitted together from one copy of the rows: each row carries the group it
belongs to, a model is trained on a set of groups, and one pass per step adds a row to all
of its models. Newton converges in about ten passes to the exact minimiser.

A fitted model is a small parameter table ``(model, feature, weight, mean, stddev)``
with an ``__intercept__`` row, the same form as a fixed-model weights table; scoring is
column arithmetic, and a model saved as Parquet reloads with identical doubles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, LABEL

REG_PARAM = 1e-4
INTERCEPT = "__intercept__"


class NotConverged(RuntimeError):
    """A fit whose steps were still large after the last allowed pass."""


@dataclass
class LinearModel:
    features: list
    intercept: float
    weights: np.ndarray
    means: np.ndarray
    stds: np.ndarray

    def rows(self, name=None):
        out = [(f, float(self.weights[i]), float(self.means[i]), float(self.stds[i]))
               for i, f in enumerate(self.features)]
        out.append((INTERCEPT, float(self.intercept), None, None))
        return [((name,) + r) if name is not None else r for r in out]


def _partials(features, label, weight, key, params: dict):
    """Sums of loss, gradient and Hessian per model; ``params`` gives each model's
    coefficients, means, deviations, groups and class weights."""
    cols = list(features)

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            group, every = pdf[key].to_numpy(), pdf[cols].to_numpy(float)
            labels = pdf[label].to_numpy(float)
            for g, (beta, mu, sd, groups, class_weights) in params.items():
                own = np.isin(group, groups)
                if not own.any():
                    continue
                x, y = every[own], labels[own]
                c = np.ones(len(y)) if weight is None else pdf[weight].to_numpy(float)[own]
                for value, class_weight in class_weights.items():
                    c[y == value] *= class_weight
                safe = np.where(sd > 0, sd, 1.0)
                z = np.where(sd > 0, (x - mu) / safe, 0.0)
                a = np.hstack([np.ones((len(z), 1)), z])
                m = a @ beta
                p = 1.0 / (1.0 + np.exp(-m))
                loss = float(np.sum(c * (np.logaddexp(0.0, m) - y * m)))
                grad = a.T @ (c * (p - y))
                hess = (a * (c * p * (1.0 - p))[:, None]).T @ a
                if g in acc:
                    acc[g][0] += loss
                    acc[g][1] += grad
                    acc[g][2] += hess
                else:
                    acc[g] = [loss, grad, hess]
        rows = []
        for g, (loss, grad, hess) in acc.items():
            d = len(grad)
            rows.append((g, -2, 0, loss))
            rows.extend((g, -1, i, float(grad[i])) for i in range(d))
            ii, jj = np.triu_indices(d)
            rows.extend((g, int(i), int(j), float(hess[i, j])) for i, j in zip(ii, jj))
        yield pd.DataFrame(rows, columns=["g", "i", "j", "v"])
    return run


# Rows per task for the Newton passes: enough to amortise a task's fixed cost.
ROWS_PER_TASK = 1_000_000


def _spread(parts: list) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, means and sample deviations of several groups together."""
    n = sum(p["n"] for p in parts)
    mu = sum(p["n"] * p["mu"] for p in parts) / n
    squares = sum((p["n"] - 1) * p["sd"] ** 2 + p["n"] * (p["mu"] - mu) ** 2 for p in parts)
    sd = np.sqrt(squares / max(n - 1, 1))
    # Below this a deviation is the rounding of equal values.
    return n, mu, np.where(sd <= 1e-12 * np.abs(mu), 0.0, sd)


def fit_logistic_models(rows: DataFrame, features=FEATURES, label: str = LABEL,
                        key: str = "_model", models: dict | None = None, balanced=True,
                        weight: str | None = None, reg: float = REG_PARAM,
                        max_iter: int = 100, tol: float = 1e-11) -> dict:
    """Fit many models in the same distributed passes; returns ``{model: LinearModel}``.

    ``key`` is an integer column with each row's group, and ``models`` names the groups that
    a model is trained on (by default every group has a model of its own); a model without
    rows is left out. ``balanced`` weighs a model's classes equally: True, False, or the
    models it holds for. ``weight`` is a column of further weights. A model that has not
    converged after ``max_iter`` passes raises :class:`NotConverged`.
    """
    features = list(features)
    d = len(features) + 1
    source = rows.select(key, label, *([weight] if weight else []), *features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _newton(source, features, d, label, key, models, balanced, weight, reg, max_iter, tol)
    finally:
        source.unpersist()


def _newton(source, features, d, label, key, models, balanced, weight, reg, max_iter, tol) -> dict:
    groups: dict = {}
    for r in source.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.avg(f).alias(f"m_{f}") for f in features],
            *[F.stddev_samp(f).alias(f"s_{f}") for f in features]).collect():
        mu = np.array([r[f"m_{f}"] for f in features], dtype=float)
        sd = np.array([r[f"s_{f}"] if r[f"s_{f}"] is not None else 0.0 for f in features],
                      dtype=float)
        groups[r[key]] = {"n": r["_n"], "mu": mu, "sd": np.nan_to_num(sd), "classes": {}}
    for g, value, n in source.groupBy(key, label).count().collect():
        groups[g]["classes"][value] = n
    state = {}
    for name, wanted in (models or {g: [g] for g in groups}).items():
        own = [groups[g] for g in wanted if g in groups]
        if not own:
            continue
        n, mu, sd = _spread(own)
        sizes: dict = {}
        for part in own:
            for value, count in part["classes"].items():
                sizes[value] = sizes.get(value, 0) + count
        weigh = balanced if isinstance(balanced, bool) else name in balanced
        state[name] = {"n": n, "mu": mu, "sd": sd, "groups": list(wanted), "beta": np.zeros(d),
                       "classes": {v: n / (len(sizes) * c) for v, c in sizes.items()} if weigh else {},
                       "prev": None, "step": None, "half": 0, "done": False}
    tasks = max(1, -(-sum(g["n"] for g in groups.values()) // ROWS_PER_TASK))
    source = source.coalesce(tasks)
    penalty = np.full(d, reg)
    penalty[0] = 0.0
    for _ in range(max_iter):
        active = {g: s for g, s in state.items() if not s["done"]}
        if not active:
            break
        params = {g: (s["beta"], s["mu"], s["sd"], s["groups"], s["classes"]) for g, s in active.items()}
        cells = (source.mapInPandas(_partials(features, label, weight, key, params),
                                    "g bigint, i int, j int, v double")
                 .groupBy("g", "i", "j").agg(F.sum("v").alias("v")).collect())
        sums: dict = {}
        for c in cells:
            sums.setdefault(c["g"], []).append((c["i"], c["j"], c["v"]))
        for g, s in active.items():
            n = float(s["n"])
            loss, grad, hess = 0.0, np.zeros(d), np.zeros((d, d))
            for i, j, v in sums.get(g, []):
                if i == -2:
                    loss = v
                elif i == -1:
                    grad[j] = v
                else:
                    hess[i, j] = v
                    hess[j, i] = v
            beta = s["beta"]
            obj = loss / n + 0.5 * float(np.sum(penalty * beta * beta))
            if s["prev"] is not None and obj > s["prev"][1] + 1e-12 * abs(s["prev"][1]) \
                    and s["half"] < 30:
                s["half"] += 1
                s["beta"] = s["prev"][0] - s["step"] / (2 ** s["half"])
                continue
            g_vec = grad / n + penalty * beta
            h_mat = hess / n + np.diag(penalty)
            try:
                step = np.linalg.solve(h_mat, g_vec)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(h_mat, g_vec, rcond=None)[0]
            s["prev"] = (beta.copy(), obj)
            s["step"] = step
            s["half"] = 0
            s["beta"] = beta - step
            # Done when the step, or the fall of the objective that it promises, is lost in
            # rounding; the last step is still taken.
            if (np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(beta)))
                    or g_vec @ step < 1e-18 * max(obj, 1e-6)):
                s["done"] = True
    open_models = sorted(g for g, s in state.items() if not s["done"])
    if open_models:
        raise NotConverged(f"no convergence in {max_iter} passes for models {open_models}")
    return {g: LinearModel(features, float(s["beta"][0]), s["beta"][1:].copy(), s["mu"],
                           np.where(s["sd"] > 0, s["sd"], 0.0))
            for g, s in state.items()}


def margin(model: LinearModel) -> F.Column:
    """Column expression of the model's margin; zero-deviation features contribute 0."""
    total = F.lit(float(model.intercept))
    for i, f in enumerate(model.features):
        if model.stds[i] > 0 and model.weights[i] != 0:
            total = total + F.lit(float(model.weights[i])) * (
                (F.col(f) - F.lit(float(model.means[i]))) / F.lit(float(model.stds[i])))
    return total


def probability(model: LinearModel) -> F.Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin(model)))


def score_by_key(df: DataFrame, models: dict, key: str, keep=("id", LABEL)) -> DataFrame:
    """``(keep..., key, score)``: each row scored by the model of its ``key``."""
    expr = None
    for g, m in models.items():
        cond = F.col(key) == F.lit(g)
        expr = F.when(cond, probability(m)) if expr is None else expr.when(cond, probability(m))
    return df.select(*keep, key, expr.alias("score"))


def save_model(spark: SparkSession, model: LinearModel, path: str) -> str:
    """Write the parameter table ``(feature, weight, mean, stddev)`` as Parquet."""
    spark.createDataFrame(model.rows(), "feature string, weight double, mean double, "
                                        "stddev double").coalesce(1) \
        .write.mode("overwrite").parquet(path)
    return path


def load_model(spark: SparkSession, path: str, features=FEATURES) -> LinearModel:
    """Read a parameter table written by :func:`save_model`."""
    rows = {r["feature"]: r for r in spark.read.parquet(path).collect()}
    features = list(features)
    return LinearModel(features, float(rows[INTERCEPT]["weight"]),
                       np.array([rows[f]["weight"] for f in features], dtype=float),
                       np.array([rows[f]["mean"] for f in features], dtype=float),
                       np.array([rows[f]["stddev"] for f in features], dtype=float))
