"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "rareclass.output.dir"


def build_session(master: str = "local[*]", app_name: str = "rareclass",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    Taken from ``rareclass.output.dir`` when set, else a ``rareclass`` folder under the
    cluster's ``spark.checkpoint.dir``, else under the SQL warehouse folder.
    """
    explicit = _conf(spark, OUTPUT_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if checkpoint:
        return checkpoint.rstrip("/") + "/rareclass"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/rareclass"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one under the output root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or (output_root(spark) + "/checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, name: str) -> str:
    """Stable output folder of a job; writers overwrite what is inside."""
    return f"{output_root(spark)}/{name}"


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a working folder that the calling job has made itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a stateful job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"
