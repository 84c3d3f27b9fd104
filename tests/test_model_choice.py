"""Comparing models, pricing misses, alerts, neighbours and training over time."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES
from rareclass.operators import metrics, scoring
from rareclass.operators.current import labelled_complete
from rareclass.plans import jobs
from tests.conftest import data_dir

SCORED = "model string, id bigint, Class int, Amount double, score double"


def test_thresholds_by_miss_price(spark):
    rows = [("m", i, y, 1.0, s) for i, (s, y) in enumerate(
        [(1.0, 1), (0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.4, 1), (0.3, 0)])]
    rows += [("clean", 1, 0, 1.0, 0.5)]
    got = {(r.model, r.threshold): tuple(r)[2:] for r in metrics.miss_price_thresholds(
        spark.createDataFrame(rows, SCORED)).collect()}
    assert got == {("m", 0.9): (0.0, 3.0, 0, 2), ("m", 0.4): (3.0, None, 2, 0),
                   ("clean", None): (0.0, None, 0, 0)}


def test_miss_prices_agree_with_trying_every_threshold(spark):
    scored = jobs.score_set(spark, data_dir("sf0.01")).cache()
    curve = metrics.cost_curve(scored).toPandas()
    for model, rows in metrics.miss_price_thresholds(scored).toPandas().groupby("model"):
        rows = rows.sort_values("price_from")
        assert rows.price_from.iloc[0] == 0 and np.allclose(rows.price_from[1:], rows.price_to[:-1])
        own = curve[curve.model == model]
        for r in rows.itertuples():
            price = (r.price_from + (r.price_to if r.price_to == r.price_to else r.price_from + 10)) / 2
            cost = 3 * own.fp + price * own.fn
            assert np.isclose(3 * r.fp + price * r.fn, cost.min())
            assert (cost < cost.min() + 1e-9).sum() == 1


def test_models_meet_on_common_rows_only(spark):
    rows = [("a", 1, 1, 10.0, 0.9), ("a", 2, 0, 5.0, 0.6), ("a", 3, 1, 7.0, 0.1), ("a", 4, 0, 1.0, 1.0),
            ("b", 1, 1, 10.0, 0.2), ("b", 2, 0, 5.0, 0.4), ("b", 3, 1, 7.0, 0.1), ("c", 9, 1, 1.0, 0.5)]
    got = [r.asDict() for r in metrics.compare_models(spark.createDataFrame(rows, SCORED)).collect()]
    assert got == [dict(model_a="a", model_b="b", n=3, positives=2, ap_a=pytest.approx((1 + 2 / 3) / 2),
                        ap_b=pytest.approx((1 / 2 + 2 / 3) / 2), cost_a=10.0, cost_b=17.0,
                        only_a_right=1, only_b_right=1)]


def test_alerts_name_what_speaks_for_fraud(spark):
    weights = spark.createDataFrame(
        [("m", "__intercept__", -1.0, None, None), ("m", "x", 1.0, 0.0, 1.0), ("m", "y", -2.0, 1.0, 1.0)],
        "model string, feature string, weight double, mean double, stddev double")
    rows = spark.createDataFrame([(1, 3.0, 1.0, 5.0, "f"), (2, 0.0, 0.0, 5.0, "f"), (3, 0.0, 5.0, 5.0, "f")],
                                 "id bigint, x double, y double, Amount double, source_file string")
    got = {r.id: r.reasons for r in scoring.alerts(rows, weights, features=("x", "y")).collect()}
    assert got == {1: ["x"], 2: ["y"]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_neighbours_agree_with_all_distances(spark, scale):
    base = data_dir(scale)
    split = jobs.stratified_holdout_split(spark, base).filter("split = 'train' and Class = 1")
    rows = labelled_complete(jobs._txns(spark, base)).join(split.select("id"), "id").toPandas()
    x, ids = rows[FEATURES].to_numpy(), rows["id"].to_numpy()
    want = set()
    for i in range(len(x)):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        near = [j for j in np.lexsort((ids, d)) if j != i][:5]
        want |= {(ids[i], rank, ids[j]) for rank, j in enumerate(near, 1)}
    assert want == {(r.id, r["rank"], r.neighbour_id) for r in jobs.smote_neighbours(spark, base).collect()}


def test_backtest_counts_only_earlier_months(spark):
    base = data_dir("sf0.01")
    rows = labelled_complete(jobs._txns(spark, base)).filter("txn_time is not null").select(
        "Class", F.date_format("txn_time", "yyyy-MM-01").alias("month")).toPandas()
    got = {str(r.month): r for r in jobs.monthly_backtest(spark, base).collect()}
    for month, now in rows.groupby("month"):
        past = rows[rows.month < month]
        if past.Class.nunique() == 2:
            r = got.pop(month)
            assert (r.train_rows, r.train_positives, r.test_rows, r.test_positives) == (
                len(past), past.Class.sum(), len(now), now.Class.sum())
            assert (r.test_ap is None) == (now.Class.sum() == 0)
    assert not got


def test_raw_files_to_evaluated_model(spark):
    got = {r.split: r for r in jobs.train_from_raw_files(spark, data_dir("sf0.01")).collect()}
    assert set(got) == {"train", "val", "test"} and len({r.threshold for r in got.values()}) == 1
    total = sum(r["rows"] for r in got.values())
    assert abs(got["train"]["rows"] - 0.7 * total) <= 2 and got["test"].ap > 0.3
