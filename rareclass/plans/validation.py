"""The validation stage: gated data checks as one long-form report
``(check_name, subject, observed, bound, status)``.

Schema and row-count checks gate the rest: when one fails, only the gate checks and the
label check are reported. Otherwise the split balance of the stratified three-way split
and per-feature drift between its train and test parts are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, LABEL
from rareclass.operators import checks, drift, sampling
from rareclass.operators.contract import Contract
from rareclass.operators.current import labelled
from rareclass.sources.reports import write_json_document

REPORT_SCHEMA = "check_name string, subject string, observed double, bound double, status string"


class StageFailed(RuntimeError):
    """Raised after a stage has written its outputs when one of its checks failed."""


def _rows(df, check, subject, observed, bound, status):
    return df.select(F.lit(check).alias("check_name"), subject.cast("string").alias("subject"),
                     observed.cast("double").alias("observed"),
                     bound.cast("double").alias("bound"), status.alias("status"))


def validation_report(txns: DataFrame, contract_df: DataFrame, min_rows: int = 1000,
                      tolerance: float = 0.02, alpha: float = 0.05,
                      fractions=(0.70, 0.15, 0.15), features=FEATURES) -> DataFrame:
    contract = Contract.from_table(contract_df, min_rows)
    schema = checks.check_schema(txns, contract_df).cache()
    mins = checks.check_min_rows(txns, min_rows).cache()
    labels = checks.check_labels(txns, contract)
    schema_rows = _rows(schema, "schema", F.col("column_name"), F.col("nulls"), F.lit(None),
                        F.when(F.col("status").isin("missing", "wrong_type"), "fail")
                        .when(F.col("status") == "unexpected", "warn").otherwise("pass"))
    min_rows_rows = _rows(mins, "min_rows", F.lit("table"), F.col("observed"), F.col("bound"),
                          F.col("status"))
    label_rows = _rows(labels, "labels", F.coalesce(F.col("label").cast("string"), F.lit("null")),
                       F.col("n"), F.lit(None), F.col("status"))
    report = schema_rows.unionByName(min_rows_rows).unionByName(label_rows)
    gate_failed = (schema.filter(F.col("status").isin("missing", "wrong_type")).limit(1).count() > 0
                   or mins.filter(F.col("status") == "fail").limit(1).count() > 0)
    if gate_failed:
        return report
    split = sampling.three_way_split(labelled(txns), fractions).cache()
    balance = checks.check_split_balance(split.select("id", LABEL, "split"), tolerance)
    balance_rows = _rows(balance, "split_balance", F.col("split"), F.col("rate"),
                         F.lit(tolerance), F.when(F.col("within"), "pass").otherwise("fail"))
    ks = drift.ks_two_samples(split.filter(F.col("split") == "train"),
                              split.filter(F.col("split") == "test"), features, alpha)
    corrected = drift.critical_value(F.col("n").cast("double"), F.col("m").cast("double"),
                                     alpha / len(list(features)))
    drift_rows = _rows(ks, "drift", F.col("column"), F.col("d"), corrected,
                       F.when(F.col("d") > corrected, "fail").otherwise("pass"))
    return report.unionByName(balance_rows).unionByName(drift_rows)


def run_validation_stage(txns: DataFrame, contract_df: DataFrame, report_path: str,
                         fail: bool = True, **kw) -> DataFrame:
    """Write the report as one JSON document, then raise :class:`StageFailed` when any
    check failed (``fail=False`` only returns it)."""
    report = validation_report(txns, contract_df, **kw).cache()
    write_json_document(report, report_path, "validation")
    if fail:
        failed = report.filter(F.col("status") == "fail").collect()
        if failed:
            names = ", ".join(f"{r['check_name']}:{r['subject']}" for r in failed)
            raise StageFailed(f"validation failed: {names}")
    return report
