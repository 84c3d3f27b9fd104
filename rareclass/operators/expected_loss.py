"""Decisions by each row's own expected loss, from calibrated scores and amounts."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import LABEL, is_present
from rareclass.operators import metrics

# Expected losses that differ by less count as equal, so rounding decides nothing.
TOLERANCE = 1e-9


def calibrate(scored: DataFrame) -> dict:
    """Per model the non-decreasing probability of a positive with the least squared error.

    Each is a fitted Spark model that turns ``score`` into ``p``: linear between neighbouring
    scores and level beyond the outermost.
    """
    points = metrics.score_counts(scored).select(
        "model", F.col("threshold").alias("score"), F.col("cnt").cast("double").alias("cnt"),
        (F.col("pos") / F.col("cnt")).alias("rate")).persist()
    isotonic = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="cnt", predictionCol="p")
    names = [r[0] for r in points.select("model").distinct().collect()]
    fitted = {name: isotonic.fit(points.filter(F.col("model") == name)) for name in names}
    points.unpersist()
    return fitted


def calibrated(scored: DataFrame, fitted: dict) -> DataFrame:
    """``scored`` with the calibrated probability ``p``; rows of models without one are left out."""
    parts = [model.transform(scored.filter(F.col("model") == name)) for name, model in fitted.items()]
    return reduce(DataFrame.unionByName, parts) if parts else scored.filter(F.lit(False)).withColumn("p", F.lit(0.0))


def expected_loss_decisions(val: DataFrame, test: DataFrame, calibration_path: str,
                            fp_cost: float = metrics.FP_COST) -> DataFrame:
    """Flag a test row when missing it is expected to cost more than a false alarm.

    That is when ``p * Amount`` exceeds ``(1 - p) * fp_cost``, with ``p`` calibrated on ``val``;
    a missing amount counts as 0. One row per model with its cost, that of the single threshold
    that is cheapest on ``val``, and the Brier scores before and after calibration. The
    calibration, ``p`` per model and distinct score of ``val``, is written to ``calibration_path``.
    """
    fitted = calibrate(val)
    calibrated(val.select("model", "score").distinct(), fitted).write.mode("overwrite").parquet(calibration_path)
    amount = F.when(is_present("Amount"), F.col("Amount")).otherwise(0.0)
    expected = F.col("p") * amount - (1 - F.col("p")) * float(fp_cost)
    decided = calibrated(test, fitted).withColumn("flag", expected > TOLERANCE)
    positive = F.col(LABEL) == 1
    error = lambda c: F.avg(F.pow(F.col(c) - F.col(LABEL), 2))
    own = decided.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("flag").alias("flagged"),
        F.count_if(F.col("flag") & ~positive).alias("fp"), F.count_if(~F.col("flag") & positive).alias("fn"),
        error("score").alias("brier_raw"), error("p").alias("brier_calibrated"))
    # The flag as a score of 0 or 1 is priced like any other decision.
    cost = metrics.decision_cost(decided.withColumn("score", F.col("flag").cast("double")), 0.5, fp_cost)
    single = metrics.apply_threshold(test, metrics.optimal_cost_threshold(val, fp_cost), fp_cost)
    return own.join(cost.select("model", "cost"), "model").join(
        single.select("model", F.col("cost").alias("threshold_cost")), "model").select(
        "model", "n", "flagged", "fp", "fn", "cost", "threshold_cost", "brier_raw", "brier_calibrated")
