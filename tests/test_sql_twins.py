"""Every query with a SQL twin gives the same rows as DuckDB over the same tables."""

import pytest

from rareclass.plans import jobs
from rareclass.sqlfiles import sql_files
from tests.compare import assert_same, duck
from tests.conftest import data_dir

# Result keys, for aligning rows before comparing.
KEYS = {
    "current_txns": ["id"], "duplicate_audit": ["id"], "class_balance": ["Class"],
    "column_profile": ["column"], "correlation_matrix": ["col_a", "col_b"],
    "correlated_pairs": ["col_a", "col_b"], "profile_by_class": ["column"],
    "iqr_outliers": ["column"], "amount_quantiles_by_class": ["Class", "p"],
    "delivery_quality": ["source_file"], "quarantine_invalid_rows": None,
    "stratified_holdout_split": ["id"], "stratified_three_way_split": ["id"],
    "stratified_folds": ["id"], "stratified_cap": ["id"], "downsample_majority": ["id"],
    "class_weights": ["id"], "standardize_features": ["id"], "check_split_balance": ["split"],
    "split_drift_ks": ["column"], "delivery_drift_ks": ["source_file", "column"],
    "score_set": ["model", "id"], "confusion_at_threshold": ["model"],
    "pr_curve": ["model", "threshold"], "average_precision": ["model"],
    "average_precision_by_file": ["model", "source_file"], "threshold_for_recall": ["model"],
    "decision_cost": ["model"], "cost_curve": ["model", "threshold"],
    "optimal_cost_threshold": ["model"], "calibration_bins": ["model", "bin"],
    "calibration_summary": ["model"], "model_evaluation_report": ["model", "metric"],
    "holdout_threshold_report": ["model"], "score_fixed_linear": ["model", "id"],
    "linear_contributions": ["model", "id", "feature"], "top_contributions": ["model", "id", "rank"],
    "check_min_rows": ["check_name"], "check_labels": ["label"],
    "pending_deliveries": ["path"], "delivery_status": ["path"], "iqr_outlier_flags": None,
    "amount_band_fraud_rate": ["band"], "quality_as_known": ["month", "model"],
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(sql_files()))
def test_query_matches_sql(spark, name, scale):
    base = data_dir(scale)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, duck(base), sql_files()[name], KEYS.get(name), rel=1e-7, abs_=1e-9)
