"""Runs over several stages: ingestion with validation, and raw files to an evaluated model."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators.contract import Contract
from rareclass.functions.columns import LABEL, all_present
from rareclass.operators import current, logistic, metrics, sampling
from rareclass.plans import training, validation
from rareclass.session import discard
from rareclass.sources import archives, deliveries as dl, ingest
from rareclass.sources.reports import write_json_document


def ingest_and_validate(spark: SparkSession, delivery_files: DataFrame, contract_df: DataFrame,
                        state_dir: str, seed_log: DataFrame | None = None,
                        fail: bool = True) -> DataFrame:
    """Land pending CSV deliveries, then validate the rows landed by this run.

    The landed rows are read as a transaction table: the contract columns, ``source_file``
    and the run's landing time as ``ingested_at``. An ingestion error stops the run before
    any report exists; with ``fail`` a failing check raises after the report is written.
    """
    contract = Contract.from_table(contract_df)
    now = _dt.datetime.now(_dt.timezone.utc)
    processed = ingest.ingest_pending(spark, delivery_files, contract, f"{state_dir}/landing_log",
                                      f"{state_dir}/landed", "csv", seed_log, now).cache()
    if processed.limit(1).count() > 0:
        rows = ingest.landed_rows(spark, f"{state_dir}/landed", processed)
    else:
        rows = spark.createDataFrame([], contract.struct_type()).withColumn(
            "source_file", F.lit(None).cast("string"))
    txns = rows.select(*contract.names, "source_file").withColumn(
        "ingested_at", F.lit(now).cast("timestamp"))
    return validation.run_validation_stage(txns, contract_df,
                                           f"{state_dir}/validation_report.json", fail=fail)


def train_from_raw_files(files: DataFrame, contract: Contract, out_dir: str,
                         fp_cost: float = metrics.FP_COST) -> DataFrame:
    """Land every CSV and ZIP file, then fit, threshold and evaluate a logistic model.

    Of an id's valid rows the one from the newest file counts. Everything on the way is
    written below ``out_dir``: ``landed``, ``quarantine_lines``, ``quarantine_files`` and
    ``quarantine_rows``, ``processed`` (by split), ``model``, ``threshold`` and ``report.json``.
    One row per split: rows, positives, average precision, and cost at the threshold that is
    cheapest on the validation split (null flags nothing).
    """
    spark = files.sparkSession
    for mode, land in (("overwrite", dl.land_csv_deliveries), ("append", archives.land_zip_deliveries)):
        landed, bad_lines, bad_files = land(files, contract, f"{out_dir}/_parsed-{mode}")
        for name, rows in (("landed", landed), ("quarantine_lines", bad_lines), ("quarantine_files", bad_files)):
            if "member" not in rows.columns:
                rows = rows.withColumn("member", F.lit(None).cast("string"))
            rows.write.mode(mode).parquet(f"{out_dir}/{name}")
        discard(spark, f"{out_dir}/_parsed-{mode}")
    valid, invalid = current.split_invalid_rows(spark.read.parquet(f"{out_dir}/landed"))
    no_id = F.col("id").isNull()
    invalid.unionByName(valid.filter(no_id).withColumn("reasons", F.array(F.lit("missing_id")))) \
        .write.parquet(f"{out_dir}/quarantine_rows")
    arrival = files.select(F.col("path").alias("source_file"), "modification_time")
    newest = current.newest_version(valid.filter(~no_id).join(arrival, "source_file"),
                                    ["modification_time", "source_file", "member", "line_no"])
    sampling.three_way_split(newest).write.partitionBy("split").parquet(f"{out_dir}/processed")
    split = spark.read.parquet(f"{out_dir}/processed")
    model = training.fit_one(split.filter(F.col("split") == "train"))
    logistic.save_model(spark, model, f"{out_dir}/model")
    scored = split.select("split", "id", LABEL, "Amount", logistic.probability(model).alias("score")).cache()
    metrics.optimal_cost_threshold(scored.filter(F.col("split") == "val"), fp_cost, ("split",)).select(
        "threshold").write.parquet(f"{out_dir}/threshold")
    threshold = spark.read.parquet(f"{out_dir}/threshold")
    chosen = scored.select("split").distinct().join(threshold, how="left")
    cost = metrics.apply_threshold(scored, chosen, fp_cost, ("split",)).select("split", "cost")
    report = metrics.average_precision(scored, ("split",)).join(chosen, "split").join(cost, "split").select(
        "split", F.col("n").alias("rows"), "positives", "ap", "threshold", "cost").cache()
    write_json_document(report, f"{out_dir}/report.json", "training")
    return report
