"""Retraining the fraud model and putting it into use where it costs less."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, LABEL, all_present
from rareclass.operators import logistic, metrics, sampling, scoring
from rareclass.plans import training


def retrain_and_promote(txns: DataFrame, weights: DataFrame, out_dir: str, model: str = "lr_fixed_a",
                        fp_cost: float = metrics.FP_COST) -> DataFrame:
    """Fit a new model on the current rows ``txns`` and compare it with ``model`` of ``weights``.

    Only labelled rows with all features count. Both models, 'current' and 'candidate', get the
    threshold that is cheapest on the validation split. The one that costs less there is in use
    afterwards, the current one if both cost the same; the test split only reports. A current
    model that cannot score gives no row. Below ``out_dir``: ``scores`` of both models by split,
    and ``in_use`` with the winner's ``model`` and ``threshold``.
    """
    spark = txns.sparkSession
    split = sampling.three_way_split(txns.filter(F.col(LABEL).isin(0, 1) & all_present(FEATURES))).persist()
    candidates = {"candidate": training.fit_one(split.filter(F.col("split") == "train"))}
    fixed = scoring.load_linear_models(weights.filter(F.col("model") == model)).get(model)
    if fixed:
        intercept, params = fixed
        w, mean, std = (np.array(values) for values in zip(*[params[f] for f in FEATURES]))
        candidates["current"] = logistic.LinearModel(list(FEATURES), intercept, w, mean, std)
    scores = F.array(*[F.struct(F.lit(name).alias("model"), logistic.probability(m).alias("score"))
                       for name, m in candidates.items()])
    split.filter(F.col("split") != "train").select("split", "id", LABEL, "Amount", F.inline(scores)) \
        .write.parquet(f"{out_dir}/scores")
    split.unpersist()
    scored = spark.read.parquet(f"{out_dir}/scores")
    val, test = (scored.filter(F.col("split") == part) for part in ("val", "test"))
    chosen = metrics.optimal_cost_threshold(val, fp_cost).select(
        "model", "threshold", F.col("cost").alias("val_cost")).collect()
    # 'current' goes first, so it wins a tie.
    best = min(sorted(chosen, key=lambda r: r.model != "current"), key=lambda r: r.val_cost, default=None)
    if best is not None:
        logistic.save_model(spark, candidates[best.model], f"{out_dir}/in_use/model")
        spark.createDataFrame([(best.model, best.threshold)], "model string, threshold double") \
            .write.parquet(f"{out_dir}/in_use/threshold")
    report = spark.createDataFrame([(*r, r is best) for r in chosen],
                                   "model string, threshold double, val_cost double, in_use boolean")
    return (report.join(metrics.apply_threshold(test, report, fp_cost).select(
                "model", F.col("cost").alias("test_cost")), "model", "left")
            .join(metrics.average_precision(test).select("model", F.col("ap").alias("test_ap")), "model", "left")
            .select("model", "threshold", "val_cost", "test_cost", "test_ap", "in_use"))
