"""Streaming jobs over the tables under a base folder, each run to completion.

The table is read as a stream source (every row an arrival), the query runs with an
``availableNow`` trigger in a fresh state folder, and the final result table is
returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rareclass.operators.contract import Contract
from rareclass.session import fresh_run_dir
from rareclass.sources.deliveries import read_by_file
from rareclass.streaming import current, landing, monitors
from rareclass.tables import read_table, table_path


# A micro-batch takes files of about this size together: each one costs a pass over the state
# or the target, so their number follows the size of the table and not the number of its files.
BATCH_BYTES = 256 << 20


def _stream(spark: SparkSession, base_dir: str, name: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    schema = read_table(spark, base_dir, name).schema
    # A glob (the last letter as a character class) makes the file source treat the
    # table's folder as its base path even when the table is a single file.
    path = table_path(base_dir, name)
    pattern = path[:-1] + "[" + path[-1] + "]"
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
            .parquet(pattern))


def stream_land_csv_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_run_dir(spark, "stream_land_csv_deliveries")
    contract = Contract.from_table(read_table(spark, base_dir, "contract_columns"))
    q = landing.start_landing(_stream(spark, base_dir, "backlog_files"), contract, run + "/out",
                              run + "/checkpoint")
    q.awaitTermination()
    return read_by_file(spark, run + "/out/rows").select(
        *contract.names, "source_file", "line_no")


def stream_current_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_run_dir(spark, "stream_current_txns")
    q = current.start_current_txns(_stream(spark, base_dir, "card_txns"), run + "/target",
                                   run + "/checkpoint")
    q.awaitTermination()
    return current.read_current(spark, run + "/target").select(*read_table(spark, base_dir, "card_txns").columns)


def stream_daily_fraud_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_run_dir(spark, "stream_daily_fraud_rate")
    q = monitors.start_daily(_stream(spark, base_dir, "card_txns"), monitors.daily_fraud_rate, "txn_time",
                             run + "/out", run + "/checkpoint")
    q.awaitTermination()
    return monitors.with_rate(monitors.read_daily(spark, monitors.daily_fraud_rate, run + "/out")).select(
        "day", "rows", "labelled", "positives", "fraud_rate")


def stream_score_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_run_dir(spark, "stream_score_monitor")
    q = monitors.start_daily(_stream(spark, base_dir, "model_scores"), monitors.score_monitor, "scored_at",
                             run + "/out", run + "/checkpoint")
    q.awaitTermination()
    return monitors.read_daily(spark, monitors.score_monitor, run + "/out").select(
        "model", "day", "rows", "flagged", "mean_score")

