"""Evaluation of scored rows ``(group..., id, Class, Amount, score)``.

Tied scores form one point, so everything starts from one row per distinct score with
its row count, positives and positive amount (a map-side-combined aggregate). Counts at
each threshold ``t`` (rows with score >= t) are running totals in descending score
order, over evenly filled ranges of scores, so no group is ranked by one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareclass.functions.columns import LABEL, is_present, utc_month
from rareclass.functions.ordering import running_totals
from rareclass.operators.current import labelled, monthly_versions
from rareclass.session import ensure_checkpoint_dir

FP_COST = 3.0


def score_set(model_scores: DataFrame, txns: DataFrame, keep=(),
              labels: DataFrame | None = None) -> DataFrame:
    """One row per (model, id): the resolved score joined to the current labelled row.

    Null scores are dropped; per (model, txn_id) the rows with the latest ``scored_at``
    win, and the pair is dropped when they disagree on the score. ``keep`` adds columns of
    the current row; ``labels`` passes labelled current rows computed already.

    Scores are hash-partitioned by ``txn_id`` before they are resolved, so the resolution
    and the join with the labels (partitioned by ``id``) share one shuffle of the scores.
    """
    scores = model_scores.filter(F.col("score").isNotNull()).repartition("txn_id")
    resolved = scores.groupBy("model", "txn_id").agg(
        F.max(F.struct(F.col("scored_at").alias("t"), F.col("score").alias("s"))).alias("hi"),
        F.min(F.struct((-F.unix_micros("scored_at")).alias("t"), F.col("score").alias("s")))
        .alias("lo"),
    ).filter(F.col("hi.s").eqNullSafe(F.col("lo.s")))
    labels = (labels if labels is not None else labelled(txns)).select(
        "id", LABEL, "Amount", *keep)
    return resolved.join(labels, resolved["txn_id"] == labels["id"]).select(
        "model", "id", LABEL, "Amount", F.col("hi.s").alias("score"), *keep)


def _amount0(amount: str = "Amount"):
    """The amount, 0 if missing, as a decimal: sums are exact in any order, so equal costs
    compare as equal."""
    return F.when(is_present(amount), F.col(amount)).otherwise(F.lit(0.0)).cast("decimal(28,6)")


def score_counts(scored: DataFrame, by=("model",), target: str = LABEL, amount: str = "Amount") -> DataFrame:
    """Per group and distinct score ``threshold``: rows, positives and the positives' amount."""
    is_pos = F.col(target) == 1
    return scored.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if(is_pos).alias("pos"),
        F.sum(F.when(is_pos, _amount0(amount)).otherwise(F.lit(0).cast("decimal(28,6)"))).alias("pos_amount"))


def score_points(scored: DataFrame, by=("model",), target: str = LABEL,
                 amount: str = "Amount") -> DataFrame:
    """Per group and distinct score: counts at that score and running counts at and above.

    Columns: ``threshold``, ``cnt``, ``pos``, ``pos_amount`` (this score only),
    ``flagged``, ``tp``, ``tp_amount`` (score >= threshold), and the group totals ``n``,
    ``positives``, ``positive_amount``.
    """
    return _running_points(score_counts(scored, by, target, amount), by)


def _running_points(points: DataFrame, by) -> DataFrame:
    by = list(by)
    cum = running_totals(points, by, [F.col("threshold").desc()],
                         {"cnt": F.col("cnt"), "pos": F.col("pos"),
                          "amt": F.col("pos_amount")})
    return cum.select(
        *by, "threshold", "cnt", "pos", "pos_amount",
        F.col("cum_cnt").alias("flagged"), F.col("cum_pos").alias("tp"),
        F.col("cum_amt").alias("tp_amount"), F.col("total_cnt").alias("n"),
        F.col("total_pos").alias("positives"), F.col("total_amt").alias("positive_amount"))


def pr_curve(scored: DataFrame, by=("model",)) -> DataFrame:
    """Counts, precision and recall at every distinct score used as threshold."""
    p = score_points(scored, by)
    return p.select(*by, "threshold", "flagged", "tp", (F.col("flagged") - F.col("tp")).alias("fp"),
                    (F.col("tp") / F.col("flagged")).alias("precision"),
                    F.try_divide(F.col("tp"), F.col("positives")).alias("recall"))


def average_precision(scored: DataFrame, by=("model",)) -> DataFrame:
    """``sum_i (recall_i - recall_(i-1)) * precision_i`` over distinct scores, descending.

    The recall gain at a score is its positives over all positives. Null without positives.
    """
    return _average_precision(score_points(scored, by), by)


def _average_precision(p: DataFrame, by) -> DataFrame:
    return p.groupBy(*by).agg(
        F.max("n").alias("n"), F.max("positives").alias("positives"),
        F.try_divide(F.sum(F.col("pos") * F.col("tp") / F.col("flagged")),
                     F.max("positives")).alias("ap"))


def confusion(scored: DataFrame, threshold: float = 0.5, by=("model",),
              target: str = LABEL) -> DataFrame:
    """TP, FP, FN, TN, precision, recall and F1 with flags at ``score >= threshold``."""
    by = list(by)
    flagged = F.col("score") >= threshold
    pos = F.col(target) == 1
    c = scored.groupBy(*by).agg(
        F.count_if(flagged & pos).alias("tp"), F.count_if(flagged & ~pos).alias("fp"),
        F.count_if(~flagged & pos).alias("fn"), F.count_if(~flagged & ~pos).alias("tn"))
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    out = c.select(*by, F.lit(float(threshold)).alias("threshold"), "tp", "fp", "fn", "tn",
                   precision.alias("precision"), recall.alias("recall"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"),
                      F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def decision_cost(scored: DataFrame, threshold: float = 0.5, fp_cost: float = FP_COST,
                  by=("model",), target: str = LABEL, amount: str = "Amount") -> DataFrame:
    """``fp_cost * FP`` plus the summed amount of missed positives (missing amounts as 0)."""
    by = list(by)
    flagged = F.col("score") >= threshold
    pos = F.col(target) == 1
    c = scored.groupBy(*by).agg(
        F.count_if(flagged & ~pos).alias("fp"), F.count_if(~flagged & pos).alias("fn"),
        F.sum(F.when(~flagged & pos, _amount0(amount)).otherwise(F.lit(0).cast("decimal(28,6)"))).cast("double").alias("fn_amount"))
    fp_total = F.col("fp") * F.lit(float(fp_cost))
    return c.select(*by, F.lit(float(threshold)).alias("threshold"), "fp", "fn",
                    fp_total.alias("fp_cost_total"),
                    F.coalesce(F.col("fn_amount"), F.lit(0.0)).alias("fn_amount"),
                    (fp_total + F.coalesce(F.col("fn_amount"), F.lit(0.0))).alias("cost"))


def cost_curve(scored: DataFrame, fp_cost: float = FP_COST, by=("model",)) -> DataFrame:
    """Cost at every distinct score, plus a null threshold that flags nothing."""
    by = list(by)
    p = score_points(scored, by)
    fp = F.col("flagged") - F.col("tp")
    fn = F.col("positives") - F.col("tp")
    fn_amount = F.col("positive_amount") - F.col("tp_amount")
    at_scores = p.select(*by, "threshold", "flagged", fp.alias("fp"), fn.alias("fn"),
                         fn_amount.alias("fn_amount"))
    nothing = p.groupBy(*by).agg(F.max("positives").alias("fn"),
                                 F.max("positive_amount").alias("fn_amount")).select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("flagged"),
        F.lit(0).cast("bigint").alias("fp"), "fn", "fn_amount")
    curve = at_scores.unionByName(nothing)
    flags = F.col("fp") * F.lit(float(fp_cost)).cast("decimal(18,6)")
    return curve.withColumn("cost", (flags + F.col("fn_amount")).cast("double")).withColumn(
        "fn_amount", F.col("fn_amount").cast("double"))


def optimal_cost_threshold(scored: DataFrame, fp_cost: float = FP_COST,
                           by=("model",)) -> DataFrame:
    """The candidate with the lowest cost; ties go to the one flagging fewest rows."""
    by = list(by)
    curve = cost_curve(scored, fp_cost, by)
    best = curve.groupBy(*by).agg(F.min_by(
        F.struct("threshold", "flagged", "fp", "fn", "cost"),
        F.struct("cost", "flagged")).alias("b"))
    return best.select(*by, "b.threshold", "b.flagged", "b.fp", "b.fn", "b.cost")


def _cheapest_corners(points: pd.DataFrame) -> pd.DataFrame:
    """The points ``(fp, fn)`` that alone minimise ``a * fp + b * fn`` for a range of positive
    prices: the corners of the lower left hull."""
    points = points.sort_values(["fp", "fn"])
    before = points["fn"].cummin().shift()
    corners: list[tuple[int, int, int]] = []
    for at, fp, fn in points[before.isna() | (points["fn"] < before)][["fp", "fn"]].itertuples():
        while len(corners) > 1:
            (_, x0, y0), (_, x1, y1) = corners[-2:]
            if (y0 - y1) * (fp - x1) > (y1 - fn) * (x1 - x0):
                break
            corners.pop()
        corners.append((at, fp, fn))
    return points.loc[[at for at, _, _ in corners]]


def miss_price_thresholds(scored: DataFrame, fp_cost: float = FP_COST) -> DataFrame:
    """Each model's cheapest threshold for every flat price of a missed positive.

    One row per threshold (null flags nothing) that alone is cheapest from ``price_from`` to
    ``price_to`` (null: no end), a false alarm costing ``fp_cost``. Every task first keeps the
    corners among its own candidates; few are left to compare in the end.
    """
    curve = cost_curve(scored, fp_cost).select("model", "threshold", "fp", "fn")

    def reduce_part(batches):
        kept = None
        for batch in batches:
            batch = pd.concat([kept, batch], ignore_index=True) if kept is not None else batch
            parts = [_cheapest_corners(rows) for _, rows in batch.groupby("model")]
            kept = pd.concat(parts, ignore_index=True) if parts else None
        if kept is not None:
            yield kept

    def price(rows: pd.DataFrame) -> pd.DataFrame:
        rows = _cheapest_corners(rows)
        turn = fp_cost * rows["fp"].diff() / -rows["fn"].diff()
        return rows.assign(price_from=turn.fillna(0.0), price_to=turn.shift(-1))

    priced = curve.mapInPandas(reduce_part, curve.schema).groupBy("model").applyInPandas(
        price, "model string, threshold double, price_from double, price_to double, fp bigint, fn bigint")
    missing = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    return priced.select("model", missing("threshold"), "price_from", missing("price_to"), "fp", "fn")


def compare_models(scored: DataFrame, threshold: float = 0.5, fp_cost: float = FP_COST) -> DataFrame:
    """Every two models on the rows that both have scored: average precision and cost of each,
    and how many rows only one of them decides rightly."""
    a = scored.select("id", LABEL, "Amount", F.col("model").alias("model_a"), F.col("score").alias("_a"))
    b = scored.select("id", F.col("model").alias("model_b"), F.col("score").alias("_b"))
    both = a.join(b, "id").filter(F.col("model_a") < F.col("model_b"))
    pair = ["model_a", "model_b"]
    right = lambda c: (F.col(c) >= threshold) == (F.col(LABEL) == 1)
    counts = both.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(right("_a") & ~right("_b")).alias("only_a_right"),
        F.count_if(right("_b") & ~right("_a")).alias("only_b_right"))
    sides = both.select(*pair, "id", LABEL, "Amount", F.inline(F.array(
        F.struct(F.lit("a").alias("side"), F.col("_a").alias("score")),
        F.struct(F.lit("b").alias("side"), F.col("_b").alias("score")))))
    by = (*pair, "side")
    each = average_precision(sides, by).select(*by, "ap").join(
        decision_cost(sides, threshold, fp_cost, by).select(*by, "cost"), list(by))
    of = lambda c, side: F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{c}_{side}")
    wide = each.groupBy(*pair).agg(*[of(c, side) for c in ("ap", "cost") for side in "ab"])
    return counts.join(wide, pair).select(*pair, "n", "positives", "ap_a", "ap_b", "cost_a", "cost_b",
                                          "only_a_right", "only_b_right")


def quality_as_known(model_scores: DataFrame, txns: DataFrame, threshold: float = 0.5,
                     fp_cost: float = FP_COST) -> DataFrame:
    """How good each model looked at the end of every month in which scores were produced.

    Only rows that had arrived by then count: later corrections and scores do not exist yet.
    ``overturned`` counts the rows whose label has turned into the other one since. Rows are
    counted once per span of months in which nothing about them changed; only these counts are
    repeated for the months. ``ap`` is null without positives.
    """
    months = sorted(r[0] for r in model_scores.select(utc_month("scored_at")).distinct().collect() if r[0] is not None)
    scores = monthly_versions(model_scores.filter(F.col("score").isNotNull()).select(
        "model", "txn_id", "scored_at", "score"), ["model", "txn_id"], "scored_at").drop("scored_at")
    labels = monthly_versions(txns.filter(F.col("id").isNotNull()), ["id"], "ingested_at").select(
        "id", LABEL, "Amount", F.col("since").alias("_since"), F.col("until").alias("_until"))
    # The version that is still current comes last.
    final = F.max(F.when(F.col("_until").isNull(), F.col(LABEL))).over(Window.partitionBy("id"))
    labels = labels.withColumn("_turned", F.coalesce(final == 1 - F.col(LABEL), F.lit(False))).filter(F.col(LABEL).isin(0, 1))
    spans = scores.join(labels, F.col("txn_id") == F.col("id")).withColumns(
        {"since": F.greatest("since", "_since"), "until": F.least("until", "_until")})
    by = ["model", "since", "until", "_turned"]
    counts = score_counts(spans.filter(F.col("until").isNull() | (F.col("since") < F.col("until"))), by)
    known = F.filter(F.array(*map(F.lit, months)).cast("array<int>"),
                     lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    monthly = counts.withColumn("month", F.explode(known)).groupBy("month", "model", "threshold").agg(
        *[F.sum(c).alias(c) for c in ("cnt", "pos")], F.sum("pos_amount").cast("decimal(38,6)").alias("pos_amount"),
        F.sum(F.when(F.col("_turned"), F.col("cnt")).otherwise(0)).alias("overturned")).persist()
    flagged, by = F.col("threshold") >= threshold, ["month", "model"]
    ap = _average_precision(_running_points(monthly, by), by)
    cost = monthly.groupBy(*by).agg(
        F.sum("overturned").alias("overturned"),
        (F.sum(F.when(flagged, F.col("cnt") - F.col("pos")).otherwise(0)) * float(fp_cost)
         + F.sum(F.when(~flagged, F.col("pos_amount")).otherwise(F.lit(0).cast("decimal(28,6)"))).cast("double")).alias("cost"))
    report = ap.join(cost, by).select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        "model", "n", "positives", "ap", "cost", "overturned")
    # One row per month and model.
    rows = report.collect()
    monthly.unpersist()
    return model_scores.sparkSession.createDataFrame(rows, report.schema)


def threshold_for_recall(scored: DataFrame, target: float = 0.90, by=("model",)) -> DataFrame:
    """The highest distinct score whose recall reaches ``target``, with its precision."""
    by = list(by)
    curve = pr_curve(scored, by).filter(F.col("recall") >= target)
    best = curve.groupBy(*by).agg(F.max_by(
        F.struct("threshold", "precision", "recall", "flagged"), F.col("threshold")).alias("b"))
    return best.select(*by, "b.threshold", "b.precision", "b.recall", "b.flagged")


def calibration_bins(scored: DataFrame, bins: int = 10, by=("model",),
                     target: str = LABEL) -> DataFrame:
    """Per non-empty bin ``least(floor(score * bins), bins - 1)``: n, mean score, positive rate."""
    by = list(by)
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.avg((F.col(target) == 1).cast("double")).alias("positive_rate"))


def calibration_summary(scored: DataFrame, bins: int = 10, by=("model",),
                        target: str = LABEL) -> DataFrame:
    """Brier score and expected calibration error over ``bins`` equal-width bins."""
    by = list(by)
    per_bin = calibration_bins(scored, bins, by, target)
    ece = per_bin.groupBy(*by).agg(
        F.sum(F.col("n") * F.abs(F.col("mean_score") - F.col("positive_rate"))).alias("_w"),
        F.sum("n").alias("n"))
    brier = scored.groupBy(*by).agg(
        F.avg(F.pow(F.col("score") - F.col(target).cast("double"), 2)).alias("brier"))
    return ece.join(brier, by).select(*by, "n", "brier", (F.col("_w") / F.col("n")).alias("ece"))


def apply_threshold(scored: DataFrame, chosen: DataFrame, fp_cost: float = FP_COST,
                    by=("model",), target: str = LABEL) -> DataFrame:
    """Cost, recall and precision of each group's chosen ``threshold`` (null flags nothing)."""
    by = list(by)
    t = chosen.select(*by, F.col("threshold").alias("_t"))
    j = scored.join(F.broadcast(t), by)
    flagged = F.coalesce(F.col("score") >= F.col("_t"), F.lit(False))
    pos = F.col(target) == 1
    c = j.groupBy(*by).agg(
        F.count_if(flagged & pos).alias("tp"), F.count_if(flagged & ~pos).alias("fp"),
        F.count_if(~flagged & pos).alias("fn"),
        F.sum(F.when(~flagged & pos, _amount0()).otherwise(0.0)).alias("fn_amount"))
    return c.select(
        *by, (F.col("fp") * F.lit(float(fp_cost)) + F.col("fn_amount")).alias("cost"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def evaluation_report(scored: DataFrame, threshold: float = 0.5, fp_cost: float = FP_COST,
                      target_recall: float = 0.90, bins: int = 10, by=("model",)) -> DataFrame:
    """Long form ``(group..., metric, value)``; null metrics give no row.

    The scored rows are checkpointed, as every metric reads them.
    """
    by = list(by)
    ensure_checkpoint_dir(scored.sparkSession)
    scored = scored.checkpoint()
    ap = average_precision(scored, by)
    conf = confusion(scored, threshold, by)
    cost = decision_cost(scored, threshold, fp_cost, by)
    rec = threshold_for_recall(scored, target_recall, by)
    best = optimal_cost_threshold(scored, fp_cost, by)
    cal = calibration_summary(scored, bins, by)
    wide = (ap.join(conf.select(*by, "precision", "recall", "f1"), by, "left")
            .join(cost.select(*by, "cost"), by, "left")
            .join(rec.select(*by, F.col("threshold").alias("recall_threshold")), by, "left")
            .join(best.select(*by, F.col("threshold").alias("best_threshold"),
                              F.col("cost").alias("best_cost")), by, "left")
            .join(cal.select(*by, "brier", "ece"), by, "left"))
    metrics = ["n", "positives", "ap", "precision", "recall", "f1", "cost",
               "recall_threshold", "best_threshold", "best_cost", "brier", "ece"]
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
               for m in metrics]
    return wide.select(*by, F.inline(F.array(*entries))).filter(F.col("value").isNotNull())
