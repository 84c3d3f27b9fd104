"""The EDA stage: class balance, column statistics, strong correlations and outlier
fences as one long-form report ``(section, subject, metric, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, LABEL
from rareclass.operators import profile, quantiles
from rareclass.sources.reports import render_text, write_json_document, write_text_document


def _long(df: DataFrame, section: str, subject, metrics) -> DataFrame:
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
               for m in metrics]
    return df.select(F.lit(section).alias("section"), subject.alias("subject"),
                     F.inline(F.array(*entries)))


def eda_report(txns: DataFrame, features=FEATURES, target: str = LABEL,
               corr_threshold: float = 0.75, k: float = 1.5) -> DataFrame:
    """The EDA figures in long form; metrics whose value is null give no row."""
    balance = profile.class_balance(txns, target)
    cols = profile.column_profile(txns, list(features) + [target], target)
    pairs = profile.correlated_pairs(txns, features, corr_threshold)
    outliers = quantiles.iqr_outliers(txns, features, k)
    parts = [
        _long(balance, "class_balance",
              F.coalesce(F.col(target).cast("string"), F.lit("null")),
              ["n", "share", "imbalance_ratio"]),
        _long(cols, "columns", F.col("column"),
              ["count", "nulls", "nans", "min", "max", "mean", "stddev"]),
        _long(pairs, "correlation", F.concat_ws("|", "col_a", "col_b"), ["r"]),
        _long(outliers, "outliers", F.col("column"),
              ["n", "q1", "q3", "lower", "upper", "outliers"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull())


def eda_text(report: DataFrame) -> DataFrame:
    """Readable text lines ``(line_no, line)`` of an EDA report."""
    return render_text(report, "EDA report", ["section", "subject", "metric"])


def run_eda_stage(txns: DataFrame, json_path: str, text_path: str, **kw) -> DataFrame:
    """Compute the report once, write it as a JSON document and as text, and return it."""
    report = eda_report(txns, **kw).cache()
    write_json_document(report, json_path, "eda")
    write_text_document(eda_text(report), text_path)
    return report
