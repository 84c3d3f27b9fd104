"""Keeping a table of current transactions up to date from a stream of landed rows.

Each micro-batch is reduced to the rows that can decide an id: its largest and its smallest row
at the latest ``ingested_at`` (see :mod:`rareclass.operators.current`). They are added to the
target in a folder of the batch's own. After 2, 4, 8, ... batches all are merged into a new
version folder, so the target is written a few times over and not once per batch. Readers
reduce the latest version together with the batches after it, which replaces corrected rows and
leaves out conflicting ids. Rows that arrive again change nothing, so a replayed batch or a
restart reaches the same final table whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators.current import current_txns, latest_extremes


def latest_version(spark: SparkSession, target_dir: str, below: int | None = None):
    """Number of the latest complete version, or of the latest one before ``below``."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    nums = sorted(int(v.split("=", 1)[1]) for v in versions if v.startswith("version="))
    done = [n for n in nums if fs.exists(jvm.org.apache.hadoop.fs.Path(
        f"{target_dir}/version={n}/_SUCCESS"))]
    done = [n for n in done if below is None or n < below]
    return done[-1] if done else None


def _deciding(extremes: DataFrame, columns) -> DataFrame:
    """One row per id, or two where the latest rows differ, from each id's extreme rows."""
    high, low = F.col("_hi.r"), F.col("_lo.r")
    rows = extremes.select("id", F.explode(F.when(high.eqNullSafe(low), F.array(high)).otherwise(
        F.array(high, low))).alias("r"))
    return rows.select(*[F.col("id") if c == "id" else F.col(f"r.{c}").alias(c) for c in columns])


def _stored(spark: SparkSession, target_dir: str, last: int | None = None) -> DataFrame:
    """The deciding rows of all batches, or of those up to ``last``."""
    version = latest_version(spark, target_dir, below=last)
    later = spark.read.parquet(f"{target_dir}/updates").where(F.col("batch") > (-1 if version is None else version))
    later = (later if last is None else later.where(F.col("batch") <= last)).drop("batch")
    return later if version is None else later.unionByName(spark.read.parquet(f"{target_dir}/version={version}"))


def read_current(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current rows after all complete batches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{target_dir}/updates")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise FileNotFoundError(f"no batch of {target_dir} has been written")
    return current_txns(_stored(spark, target_dir))


def _merge(columns, target_dir: str):
    def run(extremes: DataFrame, epoch: int) -> None:
        _deciding(extremes, columns).write.mode("overwrite").parquet(f"{target_dir}/updates/batch={epoch}")
        if epoch and epoch & (epoch + 1) == 0:
            stored = _stored(extremes.sparkSession, target_dir, last=epoch)
            _deciding(latest_extremes(stored), columns).write.mode("overwrite").parquet(f"{target_dir}/version={epoch}")
    return run


def start_current_txns(rows: DataFrame, target_dir: str, checkpoint_dir: str,
                       available_now: bool = True):
    """Start the upsert stream over landed rows; returns the ``StreamingQuery``."""
    merge = _merge(rows.columns, target_dir)
    writer = (rows.writeStream.foreachBatch(lambda batch, epoch: merge(latest_extremes(batch), epoch))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
