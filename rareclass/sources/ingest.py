"""The ingestion stage: land every pending delivery of one kind and log each landing.

State lives in two folders: the landed rows (partitioned by file, so a file's rows are
replaced as a unit) and the landing log (append-only Parquet). A file's log entry is
appended only after its rows have been committed, so a run that stops in between simply
finds the file pending again and replaces its rows on the next run: every file is landed
exactly once in the end, and a rerun with nothing pending writes nothing.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators.contract import Contract
from rareclass.session import discard
from rareclass.sources import archives, deliveries as dl

KINDS = ("csv", "zip")


def read_log(spark: SparkSession, log_dir: str, seed: DataFrame | None = None) -> DataFrame:
    """The landing log at ``log_dir``; an absent log starts from ``seed`` (written once)."""
    if not dl.has_files(spark, f"{log_dir}/part-*"):
        start = seed if seed is not None else spark.createDataFrame([], dl.LOG_SCHEMA)
        start.select("path", "length", "modification_time", "row_count", "landed_at") \
            .write.mode("append").parquet(log_dir)
    return spark.read.parquet(log_dir)


def ingest_pending(spark: SparkSession, delivery_files: DataFrame, contract: Contract,
                   log_dir: str, landed_dir: str, kind: str = "csv",
                   seed_log: DataFrame | None = None, now: _dt.datetime | None = None,
                   force: bool = False) -> DataFrame:
    """Land all pending files of ``kind`` ('csv' or 'zip') and return per processed file
    ``(path, rows_landed, malformed)``. ``force`` lands every file again, logged or not.
    CSV files listed without their ``content`` are read in place, whatever their size.
    Unknown kinds fail before anything is read."""
    if kind not in KINDS:
        raise ValueError(f"unknown source kind {kind!r}; expected one of {KINDS}")
    log = read_log(spark, log_dir, seed_log)
    stamp = now or _dt.datetime.now(_dt.timezone.utc)
    run_dir = f"{landed_dir}/_runs/{stamp:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    keys = ["path", "length", "modification_time"]
    # The pending list is written first: everything after it depends on the log only
    # through this fixed list, so appending to the log cannot change what this run does.
    wanted = delivery_files if force else dl.pending_deliveries(delivery_files, log)
    dl.with_extension(wanted, "." + kind) \
        .select(*keys).write.mode("overwrite").parquet(f"{run_dir}/pending")
    pending = spark.read.parquet(f"{run_dir}/pending")
    todo = delivery_files.join(pending, keys, "left_semi")
    if kind == "csv":
        landed, bad_lines, _ = dl.land_csv_deliveries(todo, contract, f"{run_dir}/work")
        # The same columns as rows from archives, whichever kind a folder gets first.
        landed, bad_lines = (rows.withColumn("member", F.lit(None).cast("string"))
                             for rows in (landed, bad_lines))
    else:
        landed, bad_lines, _ = archives.land_zip_deliveries(todo, contract, f"{run_dir}/work")
    dl.write_by_file(landed, f"{landed_dir}/rows", pending)
    dl.write_by_file(bad_lines, f"{landed_dir}/quarantine", pending)
    good = landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_landed"))
    bad = bad_lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("malformed"))
    (pending.join(good, F.col("path") == F.col("source_file"), "left").drop("source_file")
     .join(bad, F.col("path") == F.col("source_file"), "left").drop("source_file")
     .select(*keys,
             F.coalesce("rows_landed", F.lit(0)).cast("bigint").alias("rows_landed"),
             F.coalesce("malformed", F.lit(0)).cast("bigint").alias("malformed"))
     .write.mode("overwrite").parquet(f"{run_dir}/processed"))
    per_file = spark.read.parquet(f"{run_dir}/processed")
    entries = per_file.select(*keys, F.col("rows_landed").alias("row_count"),
                              F.lit(stamp).cast("timestamp").alias("landed_at"))
    if per_file.limit(1).count() > 0:
        entries.write.mode("append").parquet(log_dir)
    discard(spark, f"{run_dir}/work")
    return per_file.select("path", "rows_landed", "malformed")


def landed_rows(spark: SparkSession, landed_dir: str, paths: DataFrame | None = None
                ) -> DataFrame:
    """Rows landed so far (optionally only for the files in ``paths``)."""
    rows = dl.read_by_file(spark, f"{landed_dir}/rows")
    if paths is not None:
        rows = rows.join(paths.select(F.col("path").alias("source_file")), "source_file",
                         "left_semi")
    return rows
