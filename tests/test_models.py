"""Model fits: the logistic weights against an exact Newton solve in NumPy, save and
reload, quality laws, and the resampled evaluations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES
from rareclass.operators import logistic
from rareclass.plans import jobs, training
from rareclass.tables import read_table
from tests.conftest import data_dir


def _exact(train_pdf, reg=1e-4):
    x = train_pdf[FEATURES].to_numpy(float)
    y = train_pdf["Class"].to_numpy(float)
    n = len(y)
    n1 = y.sum()
    c = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    mu, sd = x.mean(0), x.std(0, ddof=1)
    a = np.hstack([np.ones((n, 1)), (x - mu) / sd])
    beta = np.zeros(a.shape[1])
    pen = np.full(a.shape[1], reg)
    pen[0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ beta))
        g = a.T @ (c * (p - y)) / n + pen * beta
        h = (a * (c * p * (1 - p))[:, None]).T @ a / n + np.diag(pen)
        beta -= np.linalg.solve(h, g)
    return beta, mu, sd


def test_logistic_weights_match_exact_minimiser(spark, scratch_dir):
    txns = read_table(spark, data_dir("sf0.01"), "card_txns")
    got = {r.feature: r for r in training.fit_logistic(txns, scratch_dir + "/m").collect()}
    train = training.holdout(txns).filter(F.col("split") == "train").toPandas()
    beta, mu, sd = _exact(train)
    assert got["__intercept__"].weight == pytest.approx(beta[0], rel=1e-3, abs=1e-4)
    for i, f in enumerate(FEATURES):
        assert got[f].weight == pytest.approx(beta[i + 1], rel=1e-3, abs=1e-4)
        assert got[f].mean == pytest.approx(mu[i]) and got[f].stddev == pytest.approx(sd[i])


def test_saved_model_scores_exactly(spark, scratch_dir):
    rows = training.holdout(read_table(spark, data_dir("sf0.01"), "card_txns"))
    model = training.fit_one(rows.filter(F.col("split") == "train"))
    logistic.save_model(spark, model, scratch_dir + "/lr")
    again = logistic.load_model(spark.newSession(), scratch_dir + "/lr")
    a = rows.select("id", logistic.probability(model).alias("s")).orderBy("id").collect()
    b = rows.select("id", logistic.probability(again).alias("s")).orderBy("id").collect()
    assert a == b


def _ap(spark, scored):
    from rareclass.operators.metrics import average_precision
    return average_precision(scored.withColumn("model", F.lit("m")).withColumn(
        "Amount", F.lit(0.0))).collect()[0].ap


@pytest.mark.parametrize("name", ["fit_forest", "fit_boosted"])
def test_tree_models_quality_law(spark, name):
    scored = getattr(jobs, name)(spark, data_dir("sf0.1"))
    assert _ap(spark, scored) >= 0.6


def test_cross_validation_keeps_folds_apart(spark):
    out = jobs.cross_validate(spark, data_dir("sf0.01")).collect()
    by = {(r.fold, r.metric): r.value for r in out}
    assert sorted({r.fold for r in out}) == [0, 1, 2, 3, 4]
    total = by[(0, "n_train")] + by[(0, "n_test")]
    assert all(by[(f, "n_train")] + by[(f, "n_test")] == total for f in range(5))
    assert all(0 <= by[(f, "ap")] <= 1 for f in range(5))


def test_learning_curve_samples_nest(spark):
    out = sorted(jobs.learning_curve(spark, data_dir("sf0.01")).collect())
    sizes = [r.train_rows for r in out]
    assert sizes == sorted(sizes) and out[-1].fraction == 1.0


def test_feature_importance_law(spark):
    base = data_dir("sf0.1")
    imp = {r.feature: r for r in jobs.feature_importance(spark, base).collect()}
    assert sum(r.importance for r in imp.values()) == pytest.approx(1.0)
    smd = sorted(jobs.profile_by_class(spark, base).collect(), key=lambda r: -abs(r.smd or 0))
    top8 = {r.column for r in smd[:8]}
    top5 = {f for f, r in imp.items() if r.rank <= 5}
    assert len(top5 & top8) >= 3


def test_unknown_strategy_rejected(spark):
    txns = read_table(spark, data_dir("sf0.001"), "card_txns")
    with pytest.raises(ValueError):
        training.prepare_training_data(txns, "oversample", "/nonexistent")


def test_forest_reload_scores_exactly(spark, scratch_dir):
    from rareclass.operators import models
    txns = read_table(spark, data_dir("sf0.01"), "card_txns")
    path = scratch_dir + "/forest"
    first = {r.id: r.score for r in training.fit_forest(txns, path, trees=10).collect()}
    test_rows = training.holdout(txns).filter(F.col("split") == "test")
    again = {r.id: r.score for r in models.score(models.load(path), test_rows).collect()}
    assert first == again


def test_models_of_shared_groups_equal_fits_on_copied_rows(spark):
    """Made-up rows in three groups; each model sees its groups as if they were its own table."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3)) * [1, 20, 0] + [5, -3, 0.1]
    y = (x[:, 0] + 0.05 * x[:, 1] + rng.normal(size=600) > 5.5).astype(int)
    group = rng.integers(0, 3, 600)
    rows = spark.createDataFrame([(int(g), int(c), *map(float, v)) for g, c, v in zip(group, y, x)],
                                 "g int, Class int, a double, b double, c double")
    wanted = {10: [0, 1], 11: [2], 12: [0, 1, 2], 13: [7]}
    got = logistic.fit_logistic_models(rows, ["a", "b", "c"], key="g", models=wanted, balanced={10, 11})
    assert set(got) == {10, 11, 12}
    for name, model in got.items():
        own = rows.filter(F.col("g").isin(wanted[name])).withColumn("g", F.lit(0))
        alone = logistic.fit_logistic_models(own, ["a", "b", "c"], key="g", balanced=name != 12)[0]
        assert np.allclose(model.weights, alone.weights, rtol=1e-7, atol=1e-9) and model.stds[2] == 0
        assert np.allclose([*model.means, *model.stds], [*alone.means, *alone.stds], rtol=1e-12)


def test_stability_is_the_spread_of_separate_repeats(spark):
    txns = read_table(spark, data_dir("sf0.01"), "card_txns")
    got = {r.metric: r for r in training.stability_repeats(txns, n_splits=3, n_repeats=2).collect()}
    values = [r.value for salt in ("fold:1", "fold:2") for r in training.cross_validate(txns, 3, 30_000, salt).collect() if r.metric == "ap"]
    assert len(values) == 6 and got["ap"].mean == pytest.approx(np.mean(values)) and got["ap"].stddev == pytest.approx(np.std(values, ddof=1))


def test_strategies_are_compared_on_their_own_training_rows(spark):
    base = data_dir("sf0.01")
    got = {r.strategy: r for r in jobs.compare_imbalance_strategies(spark, base).collect()}
    split = training.three_way(read_table(spark, base, "card_txns"))
    train, test = (split.filter(F.col("split") == part) for part in ("train", "test"))
    assert set(got) == set(training.STRATEGIES)
    for strategy in training.STRATEGIES:
        rows = training.rebalance(train, strategy).withColumn("_model", F.lit(0))
        model = logistic.fit_logistic_models(rows, weight="weight", balanced=False)[0]
        scored = test.select("id", "Class", "Amount", F.lit("m").alias("model"), logistic.probability(model).alias("score"))
        assert got[strategy].test_ap == pytest.approx(_ap(spark, scored.drop("Amount", "model")), rel=1e-6)


@pytest.mark.parametrize("job", [
    lambda txns: training.feature_importance(txns, max_rows=500, trees=2),
    lambda txns: training.holdout(txns)])
def test_training_rows_are_made_from_one_pass_over_the_transactions(spark, job):
    txns = read_table(spark, data_dir("sf0.01"), "card_txns")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    job(txns.mapInArrow(counted, txns.schema)).collect()
    assert read.value == txns.count()
