"""Bringing the current transactions up to date with newly arrived delivery files.

A run works on the list of pending files that it writes first. It writes the new table of
current transactions as a version of its own and logs the files last, so a run that stops in
between leaves the earlier version in use and its files pending.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, LABEL
from rareclass.operators import current
from rareclass.operators.contract import Contract
from rareclass.session import discard
from rareclass.sources import archives, deliveries as dl
from rareclass.sources.ingest import read_log

ORDER = ["modification_time", "source_file", "member", "line_no"]


def latest_version(spark, state_dir: str, start: DataFrame | None = None) -> DataFrame:
    """The current transactions after the last merge that was logged, or ``start`` before any."""
    if not dl.has_files(spark, f"{state_dir}/merges/part-*"):
        return start
    last = spark.read.parquet(f"{state_dir}/merges").agg(F.max_by("version", "merged_at")).first()[0]
    return spark.read.parquet(f"{state_dir}/{last}/current")


def _parsed(files: DataFrame, contract: Contract, run_dir: str):
    """Rows, malformed lines and files without a required column of CSV and ZIP files together."""
    kinds = [land(files, contract, f"{run_dir}/work-{kind}") for kind, land in
             (("csv", dl.land_csv_deliveries), ("zip", archives.land_zip_deliveries))]
    return [a.unionByName(b, allowMissingColumns=True) for a, b in zip(*kinds)]


def merge_pending(files: DataFrame, txns: DataFrame, contract: Contract, state_dir: str,
                  seed_log: DataFrame | None = None) -> DataFrame:
    """Merge every pending CSV and ZIP file into the current transactions kept in ``state_dir``.

    Of an id's valid rows the one from the newest file counts: the last by modification time,
    path, member and line. It replaces the id's current row or is added; ids without a valid row
    keep theirs. A row is valid with an id, a label of 0 or 1 and all features present. The
    first merge starts from the current rows of ``txns`` and the log ``seed_log``.

    Returns ``(id, change, old_class, new_class, old_amount, new_amount, source_file)`` with
    ``change`` 'new', 'corrected' or 'confirmed'. Written below ``state_dir``: ``landing_log``,
    ``merges`` (the versions) and per run ``current``, ``changes``, ``quarantine_lines``,
    ``quarantine_files`` and ``quarantine_rows``. Without pending files the tables stay as they
    are and the list of changes is empty.
    """
    spark, now = files.sparkSession, _dt.datetime.now(_dt.timezone.utc)
    version = f"run-{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    run_dir, keys = f"{state_dir}/{version}", ["path", "length", "modification_time"]
    before = latest_version(spark, state_dir)
    if before is None:
        current.current_txns(txns).write.parquet(f"{run_dir}/start")
        before = spark.read.parquet(f"{run_dir}/start")
    log = read_log(spark, f"{state_dir}/landing_log", seed_log)
    wanted = dl.pending_deliveries(files, log).filter(F.lower("path").rlike(r"\.(csv|zip)$"))
    wanted.select(*keys).write.parquet(f"{run_dir}/pending")
    pending = spark.read.parquet(f"{run_dir}/pending")

    landed, bad_lines, bad_files = _parsed(files.join(pending, keys, "left_semi"), contract, run_dir)
    bad_lines.write.parquet(f"{run_dir}/quarantine_lines")
    bad_files.write.parquet(f"{run_dir}/quarantine_files")
    reasons = F.when(F.col("id").isNull(), F.array_append("reasons", "missing_id")).otherwise(F.col("reasons"))
    rows = current.with_rule_breaks(landed).withColumn("reasons", reasons)
    rows.filter(F.size("reasons") > 0).write.parquet(f"{run_dir}/quarantine_rows")
    arrival = pending.select(F.col("path").alias("source_file"), "modification_time")
    current.newest_version(rows.filter(F.size("reasons") == 0).drop("reasons").join(arrival, "source_file"), ORDER) \
        .write.parquet(f"{run_dir}/delivered")
    delivered = spark.read.parquet(f"{run_dir}/delivered")

    old = before.select("id", F.struct(LABEL, *FEATURES).alias("_old"))
    equal = F.col("_old").eqNullSafe(F.struct(LABEL, *FEATURES))
    change = F.when(F.col("_old").isNull(), "new").when(equal, "confirmed").otherwise("corrected")
    delivered.join(old, "id", "left").select(
        "id", change.alias("change"), F.col(f"_old.{LABEL}").alias("old_class"), F.col(LABEL).alias("new_class"),
        F.col("_old.Amount").alias("old_amount"), F.col("Amount").alias("new_amount"), "source_file",
    ).write.parquet(f"{run_dir}/changes")
    if not pending.isEmpty():
        # A delivered row has no event time of its own; its landing time is this run's.
        kept = before.join(delivered.select("id"), "id", "left_anti")
        fresh = delivered.select("id", *FEATURES, LABEL, "source_file", F.lit(now).cast("timestamp").alias("ingested_at"))
        kept.unionByName(fresh, allowMissingColumns=True).write.parquet(f"{run_dir}/current")
        spark.createDataFrame([(version, now)], "version string, merged_at timestamp").write.mode("append").parquet(
            f"{state_dir}/merges")
        counts = landed.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("row_count"))
        pending.join(counts, "path", "left").select(
            *keys, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.lit(now).cast("timestamp").alias("landed_at")).write.mode("append").parquet(f"{state_dir}/landing_log")
    for kind in ("csv", "zip"):
        discard(spark, f"{run_dir}/work-{kind}")
    return spark.read.parquet(f"{run_dir}/changes")
