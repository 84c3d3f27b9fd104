"""Continuous landing of CSV deliveries.

Each micro-batch of arriving files is parsed exactly like the batch landing job. Rows
are written partitioned by file with dynamic partition overwrite, and the batch's
landing-log entries go to a partition named by the batch id, so replaying a batch after
a failure rewrites the same partitions: every file is landed exactly once. Progress is
recorded in the query's checkpoint.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators.contract import Contract
from rareclass.session import discard
from rareclass.sources import deliveries as dl


def read_landing_area(spark: SparkSession, landing_dir: str, max_files: int = 1000) -> DataFrame:
    """A stream of files arriving under ``landing_dir``, oldest modification time first,
    with the delivery listing's columns."""
    raw = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
           .option("maxFilesPerTrigger", max_files).option("latestFirst", "false")
           .load(landing_dir))
    return raw.select("path", "length", F.col("modificationTime").alias("modification_time"),
                      "content")


def _land_batch(contract: Contract, out_dir: str):
    def run(batch: DataFrame, epoch: int) -> None:
        files = dl.with_extension(batch, ".csv").cache()
        work = f"{out_dir}/_work/{epoch}-{uuid.uuid4().hex[:8]}"
        landed, bad_lines, bad_files = dl.land_csv_deliveries(files, contract, work)
        dl.write_by_file(landed, f"{out_dir}/rows", files)
        dl.write_by_file(bad_lines, f"{out_dir}/quarantine_lines", files)
        bad_files.withColumn("batch_id", F.lit(epoch)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id") \
            .parquet(f"{out_dir}/quarantine_files")
        counts = landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
        now = _dt.datetime.now(_dt.timezone.utc)
        log = (files.select("path", "length", "modification_time")
               .join(counts, F.col("path") == F.col("source_file"), "left")
               .select("path", "length", "modification_time",
                       F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                       F.lit(now).cast("timestamp").alias("landed_at"),
                       F.lit(epoch).alias("batch_id")))
        log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(f"{out_dir}/landing_log")
        files.unpersist()
        discard(files.sparkSession, work)
    return run


def start_landing(files: DataFrame, contract: Contract, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True):
    """Start the landing stream; returns the ``StreamingQuery``."""
    writer = (files.writeStream.foreachBatch(_land_batch(contract, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
