"""Evaluation metrics on a ten-row scored example with a tie, both score extremes and a
score on the threshold."""

import pytest
from pyspark.sql import functions as F

from rareclass.functions.ordering import in_even_ranges
from rareclass.operators import metrics

SCORES = [1.0, 0.9, 0.8, 0.8, 0.5, 0.4, 0.3, 0.2, 0.1, 0.0]
CLASSES = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]
AMOUNTS = [100.0, 50.0, 20.0, 200.0, 10.0, 40.0, 5.0, 15.0, 25.0, 30.0]


@pytest.fixture()
def scored(spark):
    rows = [("m", i + 1, c, a, s) for i, (s, c, a) in enumerate(zip(SCORES, CLASSES, AMOUNTS))]
    return spark.createDataFrame(rows, "model string, id bigint, Class int, Amount double, "
                                       "score double").repartition(3)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_confusion_at_half(scored):
    r = one(metrics.confusion(scored, 0.5))
    assert (r.tp, r.fp, r.fn, r.tn) == (3, 2, 1, 4)
    assert r.precision == pytest.approx(0.6) and r.recall == pytest.approx(0.75)


def test_cost_at_half(scored):
    assert one(metrics.decision_cost(scored, 0.5, 3.0)).cost == pytest.approx(46.0)


def test_average_precision(scored):
    assert one(metrics.average_precision(scored)).ap == pytest.approx(0.854167, abs=1e-6)


def test_threshold_for_recall(scored):
    r = one(metrics.threshold_for_recall(scored, 0.90))
    assert r.threshold == 0.4 and r.recall == 1.0


def test_optimal_cost_threshold(scored):
    r = one(metrics.optimal_cost_threshold(scored, 3.0))
    assert r.threshold == 0.4 and r.cost == pytest.approx(6.0)


def test_calibration(scored):
    r = one(metrics.calibration_summary(scored, 10))
    assert r.brier == pytest.approx(0.144) and r.ece == pytest.approx(0.24)


def test_tied_scores_form_one_point(scored):
    curve = metrics.pr_curve(scored).filter(F.col("threshold") == 0.8).collect()
    assert len(curve) == 1 and curve[0].flagged == 4 and curve[0].tp == 3


def test_cost_curve_has_flag_nothing_candidate(scored):
    curve = metrics.cost_curve(scored, 3.0)
    nothing = one(curve.filter(F.col("threshold").isNull()))
    assert nothing.flagged == 0 and nothing.fn == 4 and nothing.cost == pytest.approx(390.0)
    assert curve.count() == 10


def test_precision_null_when_nothing_flagged(scored):
    r = one(metrics.confusion(scored, 1.5))
    assert r.precision is None and r.f1 is None and r.recall == 0.0


def test_no_positives_gives_null_ap(spark):
    df = spark.createDataFrame([("m", 1, 0, 1.0, 0.3), ("m", 2, 0, 1.0, 0.7)],
                               "model string, id bigint, Class int, Amount double, score double")
    assert one(metrics.average_precision(df)).ap is None
    assert metrics.threshold_for_recall(df, 0.9).count() == 0


def test_curve_independent_of_partitioning(scored):
    a = sorted(metrics.pr_curve(scored.repartition(1)).collect())
    b = sorted(metrics.pr_curve(scored.repartition(7, "id")).collect())
    assert a == b


def test_equal_costs_choose_the_fewest_flags(spark):
    """Each positive's amount equals the cost of the false positive just above it, so every
    second threshold ties; the amounts have no exact binary form."""
    rows, score = [], 1.0
    for k in range(40):
        for label, amount in ((0, 9.99), (1, 0.1)):
            rows.append(("m", len(rows), label, amount, round(score, 4)))
            score -= 0.011
    scored = spark.createDataFrame(rows, "model string, id bigint, Class int, Amount double, score double")
    best = one(metrics.optimal_cost_threshold(scored, 0.1))
    assert best.flagged == 0 and best.threshold is None and best.cost == pytest.approx(4.0)


def test_scores_near_zero_fill_ranges_evenly_and_keep_the_curve(spark):
    """All scores but a few lie below 0.0001, as those of a sharp model do."""
    scores = [k * 1e-8 for k in range(4000)] + [0.5, 0.9, 1.0]
    rows = [("m", k, int(k % 7 == 0), 1.0, s) for k, s in enumerate(scores)]
    scored = spark.createDataFrame(rows, "model string, id bigint, Class int, Amount double, score double")
    plan = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in plan}
    try:
        for k, v in plan.items():
            spark.conf.set(k, v)
        sizes = [r["count"] for r in in_even_ranges(scored, ["model", F.desc("score")], "range").groupBy("range").count().collect()]
        curve = metrics.pr_curve(scored).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert max(sizes) < 0.05 * len(scores)
    flagged = {r.threshold: (r.flagged, r.flagged - r.fp) for r in curve}
    tp, want = 0, {}
    for n, (_, _, label, _, score) in enumerate(reversed(rows)):
        tp += label
        want[score] = (n + 1, tp)
    assert flagged == want
