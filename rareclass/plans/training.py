"""Training and model-evaluation jobs: fits, cross-validation, stability, learning curve,
feature importance, imbalance strategies and the transformation stage.

Every fit standardises and weights with statistics of its own training rows only, so
held-out rows never influence a model. Metrics on held-out scores reuse the evaluation
operators with the fold (or repeat, fraction, strategy) as the group key, so the scores
of all fits are evaluated together in one job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, LABEL, utc_day
from rareclass.functions.ordering import class_rank
from rareclass.operators import logistic, metrics, models, sampling, scaling
from rareclass.functions.columns import all_present
from rareclass.operators.current import labelled, labelled_complete
from rareclass.operators.smote import smote
from rareclass.session import ensure_checkpoint_dir

STRATEGIES = ("none", "downsample", "smote", "class_weights")


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _taken(small: DataFrame, *persisted: DataFrame) -> DataFrame:
    """A report of a few rows computed now, so that the tables it was made from can be released."""
    rows = small.collect()
    for table in persisted:
        table.unpersist()
    return small.sparkSession.createDataFrame(rows, small.schema)


def _union(frames):
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fit_one(train: DataFrame) -> logistic.LinearModel:
    """The class-weighted logistic model of ``train``."""
    return logistic.fit_logistic_models(train.withColumn("_model", F.lit(0)))[0]


def _fold_metrics(scored: DataFrame, group: str) -> DataFrame:
    """Long ``(group, metric, value)`` of ap and precision/recall/f1 at 0.5."""
    ap = metrics.average_precision(scored, (group,)).select(group, "ap")
    conf = metrics.confusion(scored, 0.5, (group,)).select(group, "precision", "recall", "f1")
    wide = ap.join(conf, group, "full_outer")
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
               for m in ("ap", "precision", "recall", "f1")]
    return wide.select(group, F.inline(F.array(*entries)))


def _parallel(fn, items, threads: int = 4):
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(items)))) as pool:
        return list(pool.map(fn, items))


def _made_once(rows: DataFrame, derive) -> DataFrame:
    """``derive(rows)``, computed now and kept. Ranks read their rows several times, and each time
    would reduce the whole transaction table to its current rows again."""
    rows = _persist(rows)
    derived = _persist(derive(rows))
    derived.count()
    rows.unpersist()
    return derived


def _capped(txns: DataFrame, max_rows: int) -> DataFrame:
    """A stratified sample of at most about ``max_rows`` labelled complete rows.

    Both the rows and the sample are checkpointed, as fits read their input many times. A cache
    would keep many small partitions, on which the random draws of a forest depend."""
    ensure_checkpoint_dir(txns.sparkSession)
    rows = labelled_complete(txns).select("id", LABEL, *FEATURES).checkpoint()
    return sampling.stratified_cap(rows, max_rows, "cap").checkpoint()


# ---- single fits ----------------------------------------------------------------------

def holdout(txns: DataFrame) -> DataFrame:
    """Labelled current rows with all features present, each with its split from the
    80/20 holdout (salt 'split') of all labelled rows."""
    return _made_once(labelled(txns), lambda rows: sampling.holdout_split(rows).filter(all_present(FEATURES)))


def three_way(txns: DataFrame) -> DataFrame:
    """Labelled current rows with all features present, each with its split from the
    70/15/15 three-way split (salt 'split') of all labelled rows."""
    return _made_once(labelled(txns), lambda rows: sampling.three_way_split(rows).filter(all_present(FEATURES)))


def fit_logistic(txns: DataFrame, model_path: str) -> DataFrame:
    """Fit the weighted logistic model on the train split, save it with its standardiser,
    and return ``(feature, weight, mean, stddev)`` plus the intercept row."""
    split = holdout(txns)
    model = fit_one(split.filter(F.col("split") == "train"))
    split.unpersist()
    logistic.save_model(txns.sparkSession, model, model_path)
    return txns.sparkSession.createDataFrame(
        model.rows(), "feature string, weight double, mean double, stddev double")


def _fit_tree(txns: DataFrame, estimator, model_path: str) -> DataFrame:
    split = holdout(txns)
    train = models.prepare_weights(split.filter(F.col("split") == "train"))
    model = models.fit(estimator, train)
    models.save(model, model_path)
    return models.score(model, split.filter(F.col("split") == "test"))


def fit_forest(txns: DataFrame, model_path: str, trees: int = 50, seed: int = 42) -> DataFrame:
    """Weighted random forest of ``trees`` trees; ``(id, Class, score)`` on the test split."""
    return _fit_tree(txns, models.forest_estimator(trees=trees, seed=seed), model_path)


def fit_boosted(txns: DataFrame, model_path: str, seed: int = 42) -> DataFrame:
    """Weighted gradient-boosted trees; ``(id, Class, score)`` on the test split."""
    return _fit_tree(txns, models.boosted_estimator(seed=seed), model_path)


def rescore_with_saved_model(txns: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the logistic model, load it through a new session and score every
    labelled complete row, train and test alike."""
    split = holdout(txns)
    logistic.save_model(txns.sparkSession, fit_one(split.filter(F.col("split") == "train")), model_path)
    # A new session shares only the SparkContext: the model comes back from storage alone.
    reloaded = logistic.load_model(txns.sparkSession.newSession(), model_path)
    return split.select("id", LABEL, logistic.probability(reloaded).alias("score"))


# ---- resampled evaluation -----------------------------------------------------------

def cross_validate(txns: DataFrame, n_splits: int = 5, max_rows: int = 50_000,
                   salt: str = "fold") -> DataFrame:
    """Stratified k-fold estimate on a stratified capped sample: ``(fold, metric, value)``
    with n_train, n_test, ap, precision, recall and f1 per held-out fold."""
    return _cv_metrics(_capped(txns, max_rows), n_splits, [salt]).select(F.col("_fold").alias("fold"), "metric", "value")


def _cv_metrics(rows: DataFrame, n_splits: int, salts: list) -> DataFrame:
    """Stratified k-fold once per salt, all models fitted at once; ``(_rep, _fold, metric, value)``.

    A row's group is its fold in every repeat, written as one number in base ``n_splits``, so
    one copy of the rows trains the models of all repeats and folds.
    """
    group = F.lit(0)
    for rep, salt in enumerate(salts):
        rows = sampling.stratified_folds(rows, n_splits, salt).withColumn("_group", group + F.col("fold") * n_splits ** rep).drop("fold")
        group = F.col("_group")
    folds = _persist(rows.select("id", LABEL, "_group", *FEATURES))
    reps = range(len(salts))
    fitted = logistic.fit_logistic_models(folds, key="_group", models={
        rep * n_splits + fold: [g for g in range(n_splits ** len(salts)) if g // n_splits ** rep % n_splits != fold]
        for rep in reps for fold in range(n_splits)})
    held_out = F.array(*[F.lit(rep * n_splits) + F.floor(F.col("_group") / n_splits ** rep) % n_splits for rep in reps])
    test = folds.withColumn("_model", F.explode(held_out.cast("array<bigint>")))
    scored = logistic.score_by_key(test, fitted, "_model", ("id", LABEL, "Amount"))
    sizes = test.groupBy("_model").agg(F.count(F.lit(1)).alias("n_test"))
    total = F.sum("n_test").over(Window.partitionBy(F.floor(F.col("_model") / n_splits)))
    size_rows = sizes.withColumn("n_train", total - F.col("n_test")).select("_model", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("n_train", "n_test")])))
    allm = size_rows.unionByName(_fold_metrics(scored, "_model")).select(
        F.floor(F.col("_model") / n_splits).cast("int").alias("_rep"), (F.col("_model") % n_splits).cast("int").alias("_fold"),
        "metric", "value")
    return _taken(allm, folds)


def stability_repeats(txns: DataFrame, n_splits: int = 5, n_repeats: int = 3,
                      max_rows: int = 30_000) -> DataFrame:
    """Mean, sample stddev, min and max of ap, precision, recall and f1 over
    ``n_repeats`` repeats of stratified k-fold (salts 'fold:1', 'fold:2', ...)."""
    allm = _cv_metrics(_capped(txns, max_rows), n_splits, [f"fold:{r}" for r in range(1, n_repeats + 1)]).filter(
        F.col("metric").isin("ap", "precision", "recall", "f1"))
    return allm.groupBy("metric").agg(F.avg("value").alias("mean"),
                                      F.stddev_samp("value").alias("stddev"),
                                      F.min("value").alias("min"), F.max("value").alias("max"))


CURVE_FRACTIONS = (0.05, 0.10, 0.20, 0.40, 0.60, 0.80, 1.00)


def learning_curve(txns: DataFrame, fractions=CURVE_FRACTIONS, salt: str = "curve") -> DataFrame:
    """Test quality of fits on nested stratified train subsamples: a class keeps its
    train rows of rank <= max(1, floor(n_c * f)) for each fraction f."""
    from fractions import Fraction
    split = holdout(txns)
    train = class_rank(split.filter(F.col("split") == "train"), salt)
    test = split.filter(F.col("split") == "test")
    # A row's group is the smallest sample that holds it; each sample holds those before it.
    group = F.lit(len(fractions))
    for i, f in reversed(list(enumerate(fractions))):
        q = Fraction(str(f))
        limit = F.greatest(F.lit(1), F.expr(f"div(_n_class * {q.numerator}, {q.denominator})"))
        group = F.when(F.col("_rank") <= limit, F.lit(i)).otherwise(group)
    samples = train.withColumn("_group", group)
    fitted = logistic.fit_logistic_models(samples, key="_group", models={i: list(range(i + 1)) for i in range(len(fractions))})
    index = F.explode(F.array(*[F.lit(i).cast("bigint") for i in range(len(fractions))]))
    scored = logistic.score_by_key(test.withColumn("_model", index), fitted, "_model",
                                   ("id", LABEL, "Amount"))
    ap = metrics.average_precision(scored, ("_model",)).select("_model", F.col("ap").alias("test_ap"))
    rec = metrics.confusion(scored, 0.5, ("_model",)).select(
        "_model", F.col("recall").alias("test_recall"))
    per_group = samples.filter(F.col("_group") < len(fractions)).groupBy(F.col("_group").cast("bigint").alias("_group")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("pos"))
    sizes = per_group.withColumn("_model", F.explode(F.sequence("_group", F.lit(len(fractions) - 1).cast("bigint")))).groupBy(
        "_model").agg(F.sum("n").alias("train_rows"), F.sum("pos").alias("train_positives"))
    frac = F.element_at(F.array(*[F.lit(float(f)) for f in fractions]),
                        (F.col("_model") + 1).cast("int"))
    return sizes.join(ap, "_model").join(rec, "_model").select(
        frac.alias("fraction"), "train_rows", "train_positives", "test_ap", "test_recall")


def feature_importance(txns: DataFrame, max_rows: int = 20_000, trees: int = 50,
                       seed: int = 42) -> DataFrame:
    """``(feature, importance, rank)`` from a weighted random forest on a capped sample."""
    rows = _capped(txns, max_rows)
    model = models.fit(models.forest_estimator(trees=trees, seed=seed),
                       models.prepare_weights(rows))
    imp = sorted(models.importances(model), key=lambda t: (-t[1], t[0]))
    out = [(f, v, i + 1) for i, (f, v) in enumerate(imp)]
    return txns.sparkSession.createDataFrame(out, "feature string, importance double, rank int")


def monthly_backtest(txns: DataFrame) -> DataFrame:
    """How models trained on all earlier months rank each month's fraud.

    A month (UTC) is tested when the months before it hold both classes. All months' models
    are fitted together from one copy of the rows.
    """
    rows = _persist(labelled_complete(txns).filter(F.col("txn_time").isNotNull()).select(
        "id", LABEL, *FEATURES, F.trunc(utc_day("txn_time"), "month").alias("month")))
    sizes = sorted(rows.groupBy("month").agg(F.count(F.lit(1)), F.sum(LABEL)).collect())
    tested, before, positives = [], 0, 0
    for month, n, pos in sizes:
        if 0 < positives < before:
            tested.append((month, before, positives, n, pos))
        before, positives = before + n, positives + pos
    counts = txns.sparkSession.createDataFrame(
        tested, "month date, train_rows bigint, train_positives bigint, test_rows bigint, "
                "test_positives bigint")
    if not tested:
        return counts.withColumn("test_ap", F.lit(None).cast("double"))
    months = F.array(*[F.lit(t[0]) for t in tested])
    earlier = F.size(F.filter(months, lambda m: m <= F.col("month")))
    fitted = logistic.fit_logistic_models(rows.withColumn("_group", earlier), key="_group", models={
        i: list(range(i)) for i in range(1, len(tested) + 1)})
    own = F.array_position(months, F.col("month")).cast("bigint")
    scored = logistic.score_by_key(rows.withColumn("_model", own).filter(F.col("_model") > 0), fitted,
                                   "_model", ("id", LABEL, "Amount", "month"))
    ap = metrics.average_precision(scored, ("month",)).select("month", F.col("ap").alias("test_ap"))
    return counts.join(ap, "month")


# ---- imbalance treatment ------------------------------------------------------------

def rebalance(train: DataFrame, strategy: str, seed: int = 13) -> DataFrame:
    """Train rows after a strategy, with ``weight`` and ``synthetic`` columns."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    base = train.select("id", LABEL, *FEATURES)
    if strategy == "none":
        out = base.withColumn("synthetic", F.lit(False)).withColumn("weight", F.lit(1.0))
    elif strategy == "downsample":
        out = sampling.downsample_majority(base, 1.0).withColumn("synthetic", F.lit(False)) \
            .withColumn("weight", F.lit(1.0))
    elif strategy == "smote":
        out = smote(base, FEATURES, 5, 1.0, seed).withColumn("weight", F.lit(1.0))
    else:
        out = sampling.with_class_weights(base).withColumn("synthetic", F.lit(False))
    return out


def compare_imbalance_strategies(txns: DataFrame, fp_cost: float = 3.0) -> DataFrame:
    """Per strategy: threshold chosen on validation by cost, and test ap, recall,
    precision and cost at that threshold. Only class_weights uses non-unit weights."""
    split = three_way(txns)
    train = split.filter(F.col("split") == "train")
    # Groups: 0 rows that downsampling drops, 1 those it keeps, 2 synthetic rows.
    kept = rebalance(train, "downsample").select("id", F.lit(1).alias("_group"))
    own = train.join(kept, "id", "left").fillna(0, ["_group"]).select("_group", LABEL, *FEATURES)
    made = rebalance(train, "smote").filter("synthetic").select(F.lit(2).alias("_group"), LABEL, *FEATURES)
    groups = {"none": [0, 1], "downsample": [1], "smote": [0, 1, 2], "class_weights": [0, 1]}
    fitted = logistic.fit_logistic_models(own.unionByName(made), key="_group", balanced={STRATEGIES.index("class_weights")},
                                          models={i: groups[st] for i, st in enumerate(STRATEGIES)})
    names = F.element_at(F.array(*[F.lit(st) for st in STRATEGIES]),
                         (F.col("_model") + 1).cast("int"))
    index = F.explode(F.array(*[F.lit(i).cast("bigint") for i in range(len(STRATEGIES))]))

    def scored(part):
        s_ = logistic.score_by_key(split.filter(F.col("split") == part).withColumn("_model", index),
                                   fitted, "_model", ("id", LABEL, "Amount"))
        return s_.withColumn("strategy", names).drop("_model")
    sv, st_ = _persist(scored("val")), _persist(scored("test"))
    chosen = metrics.optimal_cost_threshold(sv, fp_cost, ("strategy",))
    applied = metrics.apply_threshold(st_, chosen, fp_cost, ("strategy",))
    ap = metrics.average_precision(st_, ("strategy",)).select("strategy", F.col("ap").alias("test_ap"))
    return (chosen.select("strategy", F.col("threshold").alias("val_threshold"))
            .join(ap, "strategy").join(applied, "strategy")
            .select("strategy", "val_threshold", "test_ap", F.col("recall").alias("test_recall"),
                    F.col("precision").alias("test_precision"), F.col("cost").alias("test_cost")))


def prepare_training_data(txns: DataFrame, strategy: str, out_dir: str) -> DataFrame:
    """The transformation stage: split, rebalance train rows, standardise every row with
    the final train rows' statistics, and write processed train, val and test tables."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    split = three_way(txns)
    train = _persist(rebalance(split.filter(F.col("split") == "train"), strategy)
                     .withColumn("split", F.lit("train")))
    rest = split.filter(F.col("split") != "train").select(
        "id", LABEL, *FEATURES, F.lit(False).alias("synthetic"), F.lit(1.0).alias("weight"),
        "split")
    stats = scaling.fit_standardizer(train)
    allrows = train.unionByName(rest)
    out = scaling.apply_standardizer(allrows, stats).select(
        "id", LABEL, "split", "weight", "synthetic", *FEATURES)
    out = _persist(out)
    out.write.mode("overwrite").partitionBy("split").parquet(out_dir)
    return out


def train_and_evaluate(txns: DataFrame, out_dir: str, fp_cost: float = 3.0) -> DataFrame:
    """Fit logistic, forest and boosted models on train, choose each cost-optimal
    threshold on validation, report test metrics, and save models and report.

    Returns ``(model, metric, value)`` with val_threshold, test_ap, test_recall,
    test_precision and test_cost.
    """
    split = three_way(txns)
    train = _persist(models.prepare_weights(split.filter(F.col("split") == "train")))
    val = split.filter(F.col("split") == "val")
    test = split.filter(F.col("split") == "test")
    keep = ("id", LABEL, "Amount")
    estimators = {"forest": models.forest_estimator(), "boosted": models.boosted_estimator()}

    def one(name):
        if name == "logistic":
            lr = fit_one(train)
            logistic.save_model(txns.sparkSession, lr, f"{out_dir}/models/{name}")
            prob = logistic.probability(lr).alias("score")
            return (_persist(val.select(*keep, prob).withColumn("model", F.lit(name))),
                    _persist(test.select(*keep, prob).withColumn("model", F.lit(name))))
        model = models.fit(estimators[name], train)
        models.save(model, f"{out_dir}/models/{name}")
        return (_persist(models.score(model, val, keep).withColumn("model", F.lit(name))),
                _persist(models.score(model, test, keep).withColumn("model", F.lit(name))))
    done = _parallel(one, ["logistic"] + list(estimators))
    sv = _union([d[0] for d in done])
    st = _union([d[1] for d in done])
    chosen = metrics.optimal_cost_threshold(sv, fp_cost)
    applied = metrics.apply_threshold(st, chosen, fp_cost)
    ap = metrics.average_precision(st).select("model", F.col("ap").alias("test_ap"))
    wide = (chosen.select("model", F.col("threshold").alias("val_threshold")).join(ap, "model")
            .join(applied, "model").select(
                "model", "val_threshold", "test_ap", F.col("recall").alias("test_recall"),
                F.col("precision").alias("test_precision"), F.col("cost").alias("test_cost")))
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
               for m in ("val_threshold", "test_ap", "test_recall", "test_precision", "test_cost")]
    report = _persist(wide.select("model", F.inline(F.array(*entries))))
    from rareclass.sources.reports import write_json_document
    write_json_document(report, f"{out_dir}/training_report.json", "training")
    return report

