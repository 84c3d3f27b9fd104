"""One job per named query: each reads the tables under ``base_dir`` and returns a
DataFrame. Jobs that also write outputs put them under :func:`rareclass.session.job_dir`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, LABEL, all_present
from rareclass.operators import (checks, current, drift, metrics, profile, quantiles,
                                 sampling, scaling, scoring)
from rareclass.operators.contract import Contract
from rareclass.plans import eda, validation
from rareclass.session import discard, fresh_run_dir, job_dir
from rareclass.sources.deliveries import with_extension, write_by_file
from rareclass.tables import read_table


def _txns(spark, base_dir):
    return read_table(spark, base_dir, "card_txns")


def _scored(spark, base_dir):
    return metrics.score_set(read_table(spark, base_dir, "model_scores"), _txns(spark, base_dir))


# ---- current rows and row quality -------------------------------------------------

def current_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current row per id; conflicting ids with their row counts go to a side table."""
    cur, conflicts = current.current_txns_with_conflicts(_txns(spark, base_dir))
    conflicts.write.mode("overwrite").parquet(job_dir(spark, "current_txns") + "/conflicts")
    return cur


def duplicate_audit(spark, base_dir):
    return current.duplicate_audit(_txns(spark, base_dir))


def quarantine_invalid_rows(spark, base_dir):
    """Writes valid rows to a clean table and returns (and writes) the quarantined rows."""
    valid, quarantined = current.split_invalid_rows(_txns(spark, base_dir))
    out = job_dir(spark, "quarantine_invalid_rows")
    valid.write.mode("overwrite").parquet(out + "/clean")
    quarantined.write.mode("overwrite").parquet(out + "/quarantine")
    return quarantined


def delivery_quality(spark, base_dir):
    return current.delivery_quality(_txns(spark, base_dir))


def score_coverage(spark, base_dir):
    return profile.score_coverage(read_table(spark, base_dir, "model_scores"),
                                  _txns(spark, base_dir))


# ---- profiling ----------------------------------------------------------------------

def class_balance(spark, base_dir):
    return profile.class_balance(_txns(spark, base_dir))


def column_profile(spark, base_dir):
    return profile.column_profile(_txns(spark, base_dir))


def correlated_pairs(spark, base_dir):
    return profile.correlated_pairs(_txns(spark, base_dir))


def correlation_matrix(spark, base_dir):
    return profile.correlation_matrix(_txns(spark, base_dir))


def profile_by_class(spark, base_dir):
    return profile.profile_by_class(_txns(spark, base_dir))


def iqr_outliers(spark, base_dir):
    return quantiles.iqr_outliers(_txns(spark, base_dir))


def iqr_outlier_flags(spark, base_dir):
    return quantiles.iqr_outlier_flags(_txns(spark, base_dir))


def amount_quantiles_by_class(spark, base_dir):
    return quantiles.amount_quantiles_by_class(_txns(spark, base_dir))


def amount_band_fraud_rate(spark, base_dir):
    """Fraud rate of labelled current transactions per amount decile band."""
    return quantiles.amount_band_fraud_rate(current.labelled(_txns(spark, base_dir)))


def approx_column_quantiles(spark, base_dir):
    return quantiles.approx_column_quantiles(_txns(spark, base_dir))


def approx_iqr_outliers(spark, base_dir):
    return quantiles.approx_iqr_outliers(_txns(spark, base_dir))


def approx_distinct_ids_by_file(spark, base_dir):
    return profile.approx_distinct_ids_by_file(_txns(spark, base_dir))


def eda_report(spark, base_dir):
    """Writes the report as one JSON document and as text under the job folder."""
    out = job_dir(spark, "eda_report")
    return eda.run_eda_stage(_txns(spark, base_dir), out + "/eda_report.json",
                             out + "/eda_report.txt")


def eda_text_report(spark, base_dir):
    """The text rendering ``(line_no, line)``, also written as one text file."""
    lines = eda.eda_text(eda.eda_report(_txns(spark, base_dir)))
    from rareclass.sources.reports import write_text_document
    write_text_document(lines, job_dir(spark, "eda_text_report") + "/eda_report.txt")
    return lines


# ---- checks -------------------------------------------------------------------------

def check_schema(spark, base_dir):
    return checks.check_schema(_txns(spark, base_dir),
                               read_table(spark, base_dir, "contract_columns"))


def check_min_rows(spark, base_dir):
    return checks.check_min_rows(_txns(spark, base_dir), 1000)


def check_labels(spark, base_dir):
    contract = Contract.from_table(read_table(spark, base_dir, "contract_columns"))
    return checks.check_labels(_txns(spark, base_dir), contract)


def check_split_balance(spark, base_dir):
    split = sampling.three_way_split(current.labelled(_txns(spark, base_dir)))
    return checks.check_split_balance(split.select("id", LABEL, "split"))


def validation_report(spark, base_dir):
    """Writes the report as one JSON document; returns the rows (see the stage runner
    :func:`rareclass.plans.validation.run_validation_stage` for the failing stage)."""
    return validation.run_validation_stage(
        _txns(spark, base_dir), read_table(spark, base_dir, "contract_columns"),
        job_dir(spark, "validation_report") + "/validation_report.json", fail=False)


# ---- sampling -----------------------------------------------------------------------

def _labelled(spark, base_dir):
    return current.labelled(_txns(spark, base_dir))


def stratified_holdout_split(spark, base_dir):
    return sampling.holdout_split(_labelled(spark, base_dir)).select("id", LABEL, "split")


def stratified_three_way_split(spark, base_dir):
    return sampling.three_way_split(_labelled(spark, base_dir)).select("id", LABEL, "split")


def stratified_folds(spark, base_dir):
    return sampling.stratified_folds(_labelled(spark, base_dir)).select("id", LABEL, "fold")


def stratified_cap(spark, base_dir):
    return sampling.stratified_cap(_labelled(spark, base_dir), 50_000).select("id", LABEL)


def downsample_majority(spark, base_dir):
    return sampling.downsample_majority(_labelled(spark, base_dir), 1.0).select("id", LABEL)


def class_weights(spark, base_dir):
    return sampling.with_class_weights(_labelled(spark, base_dir)).select("id", LABEL, "weight")


def standardize_features(spark, base_dir):
    split = sampling.holdout_split(_labelled(spark, base_dir)).cache()
    train = split.filter(F.col("split") == "train")
    out = scaling.standardize(train, split)
    return out.select("id", LABEL, "split", *FEATURES)


# ---- drift --------------------------------------------------------------------------

def split_drift_ks(spark, base_dir):
    split = sampling.three_way_split(_labelled(spark, base_dir)).cache()
    return drift.ks_two_samples(split.filter(F.col("split") == "train"),
                                split.filter(F.col("split") == "test"))


BASELINE_FILE = "cards_full_export.csv"


def delivery_drift_ks(spark, base_dir, baseline: str = BASELINE_FILE):
    return drift.ks_against_baseline(_txns(spark, base_dir), "source_file", baseline)


def approx_feature_drift(spark, base_dir, baseline: str = BASELINE_FILE):
    return drift.approx_ks_against_baseline(_txns(spark, base_dir), "source_file", baseline)


# ---- evaluation of external scores ---------------------------------------------------

def score_set(spark, base_dir):
    return _scored(spark, base_dir)


def confusion_at_threshold(spark, base_dir):
    return metrics.confusion(_scored(spark, base_dir), 0.5)


def pr_curve(spark, base_dir):
    return metrics.pr_curve(_scored(spark, base_dir))


def average_precision(spark, base_dir):
    return metrics.average_precision(_scored(spark, base_dir))


def average_precision_by_file(spark, base_dir):
    scored = metrics.score_set(read_table(spark, base_dir, "model_scores"),
                               _txns(spark, base_dir), keep=("source_file",))
    return metrics.average_precision(scored, ("model", "source_file"))


def threshold_for_recall(spark, base_dir):
    return metrics.threshold_for_recall(_scored(spark, base_dir), 0.90)


def decision_cost(spark, base_dir):
    return metrics.decision_cost(_scored(spark, base_dir), 0.5, 3.0)


def cost_curve(spark, base_dir):
    return metrics.cost_curve(_scored(spark, base_dir), 3.0)


def optimal_cost_threshold(spark, base_dir):
    return metrics.optimal_cost_threshold(_scored(spark, base_dir), 3.0)


def miss_price_thresholds(spark, base_dir):
    return metrics.miss_price_thresholds(_scored(spark, base_dir), 3.0)


def compare_models(spark, base_dir):
    return metrics.compare_models(_scored(spark, base_dir), 0.5, 3.0)


def calibration_bins(spark, base_dir):
    return metrics.calibration_bins(_scored(spark, base_dir), 10)


def calibration_summary(spark, base_dir):
    return metrics.calibration_summary(_scored(spark, base_dir), 10)


def model_evaluation_report(spark, base_dir):
    """Writes the report as one JSON document under the job folder."""
    from rareclass.sources.reports import write_json_document
    report = metrics.evaluation_report(_scored(spark, base_dir)).cache()
    write_json_document(report, job_dir(spark, "model_evaluation_report")
                        + "/evaluation_report.json", "evaluation")
    return report


def _val_and_test(spark, base_dir):
    """The scored rows of the validation and of the test split."""
    labels = current.labelled(_txns(spark, base_dir)).persist()
    scored = metrics.score_set(read_table(spark, base_dir, "model_scores"), None, labels=labels)
    split = sampling.three_way_split(labels).select("id", "split")
    with_split = scored.join(split, "id").cache()
    return (with_split.filter(F.col("split") == part) for part in ("val", "test"))


def quality_as_known(spark, base_dir):
    return metrics.quality_as_known(read_table(spark, base_dir, "model_scores"), _txns(spark, base_dir))


def expected_loss_decisions(spark, base_dir):
    """Writes each model's calibration under the job folder."""
    from rareclass.operators import expected_loss
    val, test = _val_and_test(spark, base_dir)
    return expected_loss.expected_loss_decisions(
        val, test, job_dir(spark, "expected_loss_decisions") + "/calibration")


def holdout_threshold_report(spark, base_dir):
    val, test = _val_and_test(spark, base_dir)
    chosen = metrics.optimal_cost_threshold(val, 3.0)
    applied = metrics.apply_threshold(test, chosen, 3.0)
    return chosen.select("model", "threshold", F.col("cost").alias("val_cost")).join(
        applied.select("model", F.col("cost").alias("test_cost"),
                       F.col("recall").alias("test_recall"),
                       F.col("precision").alias("test_precision")), "model", "left")


# ---- fixed linear models -------------------------------------------------------------

def _complete_current(spark, base_dir):
    return current.current_txns(_txns(spark, base_dir)).filter(all_present(FEATURES))


def score_fixed_linear(spark, base_dir):
    return scoring.score_fixed_linear(_complete_current(spark, base_dir),
                                      read_table(spark, base_dir, "model_weights"))


def linear_contributions(spark, base_dir):
    return scoring.linear_contributions(_complete_current(spark, base_dir),
                                        read_table(spark, base_dir, "model_weights"))


def top_contributions(spark, base_dir):
    return scoring.top_contributions(_complete_current(spark, base_dir),
                                     read_table(spark, base_dir, "model_weights"), 3)


def alert_new_transactions(spark, base_dir):
    """Suspected frauds in CSV files that the log does not list as landed. Rows that cannot be
    scored go to a side table with the reason."""
    from rareclass.sources import deliveries as dl
    files = read_table(spark, base_dir, "backlog_files")
    keys = ["path", "length", "modification_time"]
    new = files.join(read_table(spark, base_dir, "backlog_log"), keys, "left_anti")
    landed, _, _ = dl.land_csv_deliveries(new, _contract(spark, base_dir),
                                          fresh_run_dir(spark, "alert_new_transactions"))
    arrival = new.select(F.col("path").alias("source_file"), "modification_time")
    reason = F.when(F.col("id").isNull(), "no id").when(~all_present(FEATURES), "missing feature")
    rows = landed.join(arrival, "source_file").withColumn("reason", reason)
    rows.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        job_dir(spark, "alert_new_transactions") + "/not_scored")
    newest = current.newest_version(rows.filter(F.col("reason").isNull()).drop("reason"),
                                    ["modification_time", "source_file", "line_no"])
    return scoring.alerts(newest, read_table(spark, base_dir, "model_weights"), 0.5, 3)


NOISE_SIGMAS = (0.0, 0.01, 0.05, 0.10, 0.20)


def noise_robustness(spark, base_dir, model: str = "lr_fixed_a", sigmas=NOISE_SIGMAS,
                     seed: int = 7):
    """Average precision of a fixed model under Gaussian feature noise per sigma."""
    rows = current.labelled(_txns(spark, base_dir)).filter(all_present(FEATURES)).cache()
    weights = read_table(spark, base_dir, "model_weights").filter(F.col("model") == model)
    models = scoring.load_linear_models(weights)
    if model not in models:
        return spark.createDataFrame([], "sigma double, ap double, ap_change double")
    b, params = models[model]
    spreads = rows.agg(*[F.stddev_samp(f).alias(f) for f in FEATURES]).collect()[0].asDict()
    spreads = {f: (v if v is not None else 0.0) for f, v in spreads.items()}
    per_sigma = rows.withColumn("sigma", F.explode(F.array(*[F.lit(float(s)) for s in sigmas])))
    noisy = scoring.with_gaussian_noise(per_sigma, "sigma", spreads, seed)
    scored = noisy.select("sigma", "id", LABEL, "Amount",
                          scoring.sigmoid(scoring.margin_expr(b, params)).alias("score"))
    ap = metrics.average_precision(scored, ("sigma",)).select("sigma", "ap")
    # The window spans the per-sigma table, one row per noise level.
    ap0 = F.max(F.when(F.col("sigma") == 0.0, F.col("ap"))).over(Window.partitionBy())
    return ap.select("sigma", "ap", (F.col("ap") - ap0).alias("ap_change"))


# ---- deliveries and ingestion ---------------------------------------------------------

def _contract(spark, base_dir):
    return Contract.from_table(read_table(spark, base_dir, "contract_columns"))


def _land(spark, name, land, files, contract):
    """Land ``files`` with ``land``; the rows of these files in the landed table."""
    from rareclass.sources.deliveries import read_by_file
    out, work = job_dir(spark, name), fresh_run_dir(spark, name)
    landed, bad_lines, bad_files = land(files, contract, work)
    write_by_file(landed, out + "/rows", files)
    write_by_file(bad_lines, out + "/quarantine_lines", files)
    bad_files.write.mode("overwrite").parquet(out + "/quarantine_files")
    discard(spark, work)
    return read_by_file(spark, out + "/rows").join(
        files.select(F.col("path").alias("source_file")), "source_file", "left_semi").select(*landed.columns)


def land_csv_deliveries(spark, base_dir):
    """Lands rows partitioned by file (reruns replace a file's rows) and quarantines
    malformed lines and files lacking a required column."""
    from rareclass.sources import deliveries as dl
    files = with_extension(read_table(spark, base_dir, "deliveries"), ".csv")
    return _land(spark, "land_csv_deliveries", dl.land_csv_deliveries, files, _contract(spark, base_dir))


def land_zip_deliveries(spark, base_dir):
    """Lands the CSV members of ZIP deliveries; an unreadable archive fails the job."""
    from rareclass.sources import archives
    files = with_extension(read_table(spark, base_dir, "backlog_files"), ".zip")
    return _land(spark, "land_zip_deliveries", archives.land_zip_deliveries, files, _contract(spark, base_dir))


def extract_archive_members(spark, base_dir):
    """Extracts every member into a fresh folder under the job folder."""
    from rareclass.sources import archives
    dest = fresh_run_dir(spark, "extract_archive_members")
    return archives.extract_archive_members(read_table(spark, base_dir, "deliveries"), dest)


def pending_deliveries(spark, base_dir):
    from rareclass.sources import deliveries as dl
    return dl.pending_deliveries(read_table(spark, base_dir, "deliveries"),
                                 read_table(spark, base_dir, "landing_log"))


def delivery_status(spark, base_dir):
    from rareclass.sources import deliveries as dl
    return dl.delivery_status(read_table(spark, base_dir, "deliveries"),
                              read_table(spark, base_dir, "landing_log"))


def delivery_header_check(spark, base_dir):
    from rareclass.sources import deliveries as dl
    files = dl.with_extension(read_table(spark, base_dir, "deliveries"), ".csv")
    return dl.header_check(files, _contract(spark, base_dir))


def read_report_documents(spark, base_dir):
    """Fails, naming the document, when any JSON report does not parse."""
    from rareclass.sources.reports import read_report_documents as read_docs
    return read_docs(read_table(spark, base_dir, "backlog_files"))


def ingest_pending_deliveries(spark, base_dir, kinds=("csv", "zip")):
    """One ingestion run per source kind, in a fresh state folder whose log starts from the
    given log; the processed files of all runs."""
    from rareclass.sources import ingest
    run = fresh_run_dir(spark, "ingest_pending_deliveries")
    files, contract = read_table(spark, base_dir, "backlog_files"), _contract(spark, base_dir)
    runs = [ingest.ingest_pending(spark, files, contract, log_dir=run + "/landing_log",
                                  landed_dir=run + "/landed", kind=kind,
                                  seed_log=read_table(spark, base_dir, "backlog_log"))
            for kind in kinds]
    return reduce(DataFrame.unionByName, runs)


def _merged(spark, base_dir, state_dir):
    from rareclass.plans import merging
    return merging.merge_pending(read_table(spark, base_dir, "backlog_files"), _txns(spark, base_dir),
                                 _contract(spark, base_dir), state_dir, read_table(spark, base_dir, "backlog_log"))


def merge_pending_deliveries(spark, base_dir):
    """The changes of one merge into a fresh state folder that starts from the given tables."""
    return _merged(spark, base_dir, fresh_run_dir(spark, "merge_pending_deliveries"))


def retrain_and_promote(spark, base_dir):
    """Merges pending files in a fresh state folder, then retrains on the current rows."""
    from rareclass.plans import merging, promotion
    run = fresh_run_dir(spark, "retrain_and_promote")
    _merged(spark, base_dir, run)
    return promotion.retrain_and_promote(merging.latest_version(spark, run, _txns(spark, base_dir)),
                                         read_table(spark, base_dir, "model_weights"), run + "/models")


def ingest_and_validate(spark, base_dir):
    """Land pending CSV deliveries in a fresh state folder, then validate this run's rows
    and write the report; the returned rows are the report."""
    from rareclass.plans import stages
    run = fresh_run_dir(spark, "ingest_and_validate")
    return stages.ingest_and_validate(
        spark, read_table(spark, base_dir, "backlog_files"),
        read_table(spark, base_dir, "contract_columns"), run,
        seed_log=read_table(spark, base_dir, "backlog_log"), fail=False)


# ---- training and model evaluation ------------------------------------------------------

def fit_logistic(spark, base_dir):
    """Saves the model with its standardiser under the job folder."""
    from rareclass.plans import training
    return training.fit_logistic(_txns(spark, base_dir), job_dir(spark, "fit_logistic") + "/model")


def fit_forest(spark, base_dir):
    from rareclass.plans import training
    return training.fit_forest(_txns(spark, base_dir), job_dir(spark, "fit_forest") + "/model")


def fit_boosted(spark, base_dir):
    from rareclass.plans import training
    return training.fit_boosted(_txns(spark, base_dir), job_dir(spark, "fit_boosted") + "/model")


def rescore_with_saved_model(spark, base_dir):
    from rareclass.plans import training
    return training.rescore_with_saved_model(
        _txns(spark, base_dir), job_dir(spark, "rescore_with_saved_model") + "/model")


def cross_validate(spark, base_dir):
    from rareclass.plans import training
    return training.cross_validate(_txns(spark, base_dir))


def stability_repeats(spark, base_dir):
    from rareclass.plans import training
    return training.stability_repeats(_txns(spark, base_dir))


def learning_curve(spark, base_dir):
    from rareclass.plans import training
    return training.learning_curve(_txns(spark, base_dir))


def feature_importance(spark, base_dir):
    from rareclass.plans import training
    return training.feature_importance(_txns(spark, base_dir))


def compare_imbalance_strategies(spark, base_dir):
    from rareclass.plans import training
    return training.compare_imbalance_strategies(_txns(spark, base_dir))


def smote_oversample(spark, base_dir):
    """SMOTE over the train split of the 80/20 holdout of labelled complete rows."""
    from rareclass.operators.smote import smote
    from rareclass.plans import training
    train = training.holdout(_txns(spark, base_dir)).filter(F.col("split") == "train")
    return smote(train, FEATURES, 5, 1.0).select("id", LABEL, "synthetic", *FEATURES)


def smote_neighbours(spark, base_dir):
    """The five nearest other frauds of every fraud that SMOTE starts from."""
    from rareclass.operators.neighbours import exact_knn
    from rareclass.plans import training
    frauds = training.holdout(_txns(spark, base_dir)).filter(
        (F.col("split") == "train") & (F.col(LABEL) == 1))
    return exact_knn(frauds, FEATURES, 5).select(
        "id", F.col("nb_rank").alias("rank"), F.col("nb_id").alias("neighbour_id"),
        F.col("dist").alias("distance"))


def monthly_backtest(spark, base_dir):
    from rareclass.plans import training
    return training.monthly_backtest(_txns(spark, base_dir))


def train_from_raw_files(spark, base_dir):
    """Writes landed rows, quarantines, splits, model and report to a fresh run folder."""
    from rareclass.plans import stages
    return stages.train_from_raw_files(read_table(spark, base_dir, "backlog_files"),
                                       _contract(spark, base_dir),
                                       fresh_run_dir(spark, "train_from_raw_files"))


def prepare_training_data(spark, base_dir, strategy: str = "smote"):
    """Writes processed tables partitioned by split under the job folder."""
    from rareclass.plans import training
    return training.prepare_training_data(_txns(spark, base_dir), strategy,
                                          job_dir(spark, "prepare_training_data") + "/" + strategy)


def train_and_evaluate(spark, base_dir):
    """Saves the three models and the report under the job folder."""
    from rareclass.plans import training
    return training.train_and_evaluate(_txns(spark, base_dir), job_dir(spark, "train_and_evaluate"))
