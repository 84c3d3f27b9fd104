"""Delivery files in the landing area: CSV parsing against the data contract, header
checks, and the reconciliation of files with the landing log.

A delivery listing has the shape of Spark's ``binaryFile`` source: ``path``, ``length``,
``modification_time`` and ``content``. CSV parsing is done with built-in functions: the
content is decoded and split into physical lines, every line is bound to its file's
header by name, and each field is checked and cast per the contract type. Files are
independent, so the work spreads over files and, after the line explode, over lines.

A listing without ``content`` names files that are read in place instead, split by split, so a
file may be of any size.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators.contract import Contract
from rareclass.sources.textfiles import numbered_lines

# A decimal number as written in a delivery: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DOUBLE_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NAN_TOKEN = "NaN"
# Landed rows are kept in groups of files of about this size together.
GROUP_BYTES = 128 << 20


def list_deliveries(spark, uri: str, recursive: bool = True) -> DataFrame:
    """The files under ``uri`` as a delivery listing (Spark's ``binaryFile`` source).

    A missing path fails the read. Only ``path`` and the file metadata are read until
    ``content`` is used, and each file is read by the task that processes it.
    """
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
           .load(uri))
    return raw.select("path", "length", F.col("modificationTime").alias("modification_time"),
                      "content")


def with_extension(files: DataFrame, ext: str, path: str = "path") -> DataFrame:
    """Rows whose path ends in ``ext``, case ignored."""
    return files.filter(F.lower(F.col(path)).endswith(ext.lower()))


def _text(content):
    # Invalid UTF-8 sequences become U+FFFD instead of failing the job; a leading
    # byte-order mark is dropped.
    valid = F.make_valid_utf8(content.cast("string"))
    return F.regexp_replace(valid, "^\\x{FEFF}", "")


def _first_line(content):
    # Cut before decoding, so the rest of the file costs nothing.
    return _text(F.substring_index(content.cast("string"), "\n", 1))


def _header(first_line):
    line = F.regexp_replace(first_line, "\r$", "")
    names = F.transform(F.split(line, ",", -1), lambda x: F.trim(x))
    return F.when(F.trim(line) == "", F.array().cast("array<string>")).otherwise(names)


def _clean_field(f):
    t = F.trim(f)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.trim(F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t))


def file_lines(files: DataFrame, keep=("path",), content: str = "content") -> DataFrame:
    """Physical lines of each file with its header: ``(keep..., header, line_no, line)``.

    A leading byte-order mark is dropped, a trailing CR is removed from each line, and
    the header is the first line split on commas with names trimmed. Line 1 is the header
    itself and is not returned; blank lines are not returned either.
    """
    lines = F.split(_text(F.col(content)), "\n", -1)
    staged = files.select(*keep, lines.alias("_lines"), _header(_first_line(F.col(content))).alias("header"))
    exploded = staged.select(*keep, "header", F.posexplode("_lines").alias("_pos", "_raw"))
    # A file's lines come out of one task; spreading them makes the per-line parsing run
    # on every core however the files are sized.
    spread = max(files.sparkSession.sparkContext.defaultParallelism, 1)
    return (exploded.filter(F.col("_pos") > 0).repartition(spread)
            .select(*keep, "header", (F.col("_pos") + 1).cast("bigint").alias("line_no"),
                    F.regexp_replace("_raw", "\r$", "").alias("line"))
            .filter(F.trim(F.col("line")) != ""))


def _parse_values(values, spark_type: str):
    """The values of an array of cleaned fields of one contract type, null where a field does not parse.

    An empty field is null, ``NaN`` is NaN for doubles, and anything else must match the
    number pattern of the type (integers must also fit it).
    """
    if spark_type == "double":
        def parse(v):
            return (F.when(v == "", F.lit(None).cast("double"))
                    .when(v == NAN_TOKEN, F.lit(float("nan")))
                    .when(v.rlike(DOUBLE_PATTERN), v.try_cast("double")))

    else:
        def parse(v):
            return F.when(v.rlike(INTEGER_PATTERN), v.try_cast(spark_type))
    return F.transform(values, parse)


def parse_lines(lines: DataFrame, contract: Contract, keep=("path",)) -> DataFrame:
    """Bind each line's fields to the contract columns by header name and parse them.

    Adds the contract columns and ``error``: null for a good line, ``field_count`` when
    the line's field count differs from the header's, or ``unparsable:<column>`` naming a
    contract column whose field does not parse. Fields are handled as arrays, one array
    per contract type, so the per-line work is a few array transforms.
    """
    names = contract.names
    positions = F.transform(F.array(*[F.lit(n) for n in names]),
                            lambda n: F.array_position(F.col("header"), n).cast("int"))
    plain = F.split(F.col("line"), ",", -1)
    fields = F.when(F.contains("line", F.lit('"')), F.transform(plain, _clean_field)).otherwise(
        F.transform(plain, lambda f: F.trim(f)))
    staged = lines.withColumn("_f", fields).withColumn("_pos", positions)
    raw = F.transform("_pos", lambda i: F.coalesce(
        F.when(i > 0, F.try_element_at(F.col("_f"), F.greatest(i, F.lit(1)))), F.lit("")))
    staged = staged.withColumn("_raw", raw)
    by_type: dict = {}
    for j, c in enumerate(contract.columns):
        by_type.setdefault(c.spark_type, []).append((j, c))
    cols, errors = {}, []
    for t, members in by_type.items():
        idx = [j for j, _ in members]
        values = F.array(*[F.element_at(F.col("_raw"), j + 1) for j in idx])
        staged = staged.withColumn(f"_v_{t}", values).withColumn(f"_p_{t}", _parse_values(F.col(f"_v_{t}"), t))
        ok = F.zip_with(f"_v_{t}", f"_p_{t}", lambda v, p: (v == "") | p.isNotNull())
        for k, (_, c) in enumerate(members):
            cols[c.name] = F.when(F.col("_pos")[idx[k]] > 0,
                                  F.element_at(F.col(f"_p_{t}"), k + 1)).alias(c.name)
        bad_at = F.array_position(ok, False)
        member_names = F.array(*[F.lit(c.name) for _, c in members])
        errors.append(F.when(bad_at > 0, F.concat(F.lit("unparsable:"),
                                                  F.element_at(member_names, bad_at.cast("int")))))
    count_bad = F.size("_f") != F.size("header")
    error = F.when(count_bad, F.lit("field_count")).otherwise(F.coalesce(*errors))
    return staged.select(*keep, "line_no", "line", *[cols[n] for n in names],
                         error.alias("error"))


def header_check(files: DataFrame, contract: Contract) -> DataFrame:
    """``(path, header, missing, unexpected, in_order, ok)`` per CSV file."""
    staged = files.select("path", _header(_first_line(F.col("content"))).alias("header"))
    known = F.array(*[F.lit(n) for n in contract.names])
    missing = _missing_columns(contract)
    unexpected = F.filter("header", lambda n: ~F.array_contains(known, n))
    present = F.filter("header", lambda n: F.array_contains(known, n))
    order_key = F.transform(present, lambda n: F.array_position(known, n))
    in_order = order_key == F.array_sort(order_key)
    return staged.select("path", "header", missing.alias("missing"),
                         unexpected.alias("unexpected"), in_order.alias("in_order"),
                         (F.size(missing) == 0).alias("ok"))


def _missing_columns(contract: Contract):
    # The optimizer may put the header's expression in its place here; a function over the
    # elements would then read the header anew for every column.
    return F.array_except(F.array(*[F.lit(n) for n in contract.required]).cast("array<string>"), F.col("header"))


def _parse_bound_lines(lines: DataFrame, heads: DataFrame, contract: Contract, keep: list, folder: str | None):
    """``(good, bad_lines, bad_files)`` from lines that carry their file's header."""
    missing = _missing_columns(contract)
    lines = lines.withColumn("_missing", missing)
    # Parsed once and kept: both outputs read it, and filtering the kept rows stops the
    # optimizer from copying the whole parse into each output's filter.
    parsed = parse_lines(lines.filter(F.size("_missing") == 0), contract, keep).unionByName(
        lines.filter(F.size("_missing") > 0).select(*keep, "line_no", "line", F.lit("missing_columns").alias("error")),
        allowMissingColumns=True)
    if folder is None:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    else:
        # Good lines are kept as values only.
        parsed.withColumn("line", F.when(F.col("error").isNotNull(), F.col("line"))).write.parquet(f"{folder}/parsed")
        parsed = lines.sparkSession.read.parquet(f"{folder}/parsed")
    good = parsed.filter(F.col("error").isNull()).select(*keep, *contract.names, "line_no")
    bad_lines = parsed.filter(F.col("error").isNotNull()).select(
        *keep, "line_no", "line", F.col("error").alias("reason"))
    bad_files = heads.select(*keep, missing.alias("missing")).filter(F.size("missing") > 0)
    return good, bad_lines, bad_files


def parse_csv_files(files: DataFrame, contract: Contract, keep=("path",), folder: str | None = None):
    """Parse CSV files; returns ``(good, bad_lines, bad_files)``.

    ``good`` has ``keep``, the contract columns and ``line_no``; ``bad_lines`` has
    ``keep``, ``line_no``, ``line`` and ``reason``; ``bad_files`` lists files whose header
    lacks a required column, with the missing names. Such files land nothing, and their
    data lines are rejected with reason ``missing_columns``. The parsed lines are written to
    ``folder``, a new shared folder, or persisted where none is given.
    """
    keep = list(keep)
    heads = files.select(*keep, _header(_first_line(F.col("content"))).alias("header"))
    return _parse_bound_lines(file_lines(files, keep), heads, contract, keep, folder)


def parse_stored_csv_files(files: DataFrame, contract: Contract, folder: str):
    """As :func:`parse_csv_files`, for files named by ``source_file`` that are read in place.

    No value or task holds a whole file. Only the files' names pass through the driver.
    """
    spark = files.sparkSession
    lines = numbered_lines(spark, [r[0] for r in files.select("source_file").distinct().collect()], folder)
    lines = lines.withColumnRenamed("path", "source_file")
    heads = files.select("source_file").join(
        lines.filter(F.col("line_no") == 1).select("source_file", F.col("line").alias("_first")), "source_file", "left"
    ).select("source_file", _header(F.coalesce("_first", F.lit(""))).alias("header"))
    data = lines.filter((F.col("line_no") > 1) & (F.trim("line") != "")).join(heads, "source_file")
    return _parse_bound_lines(data, heads, contract, ["source_file"], folder)


def land_csv_deliveries(deliveries: DataFrame, contract: Contract, folder: str | None = None):
    """Typed rows of every ``.csv`` delivery, tagged ``source_file`` and ``line_no``.

    Returns ``(landed, bad_lines, bad_files)``; see :func:`parse_csv_files`. Without a
    ``content`` column the files are read at their ``path``, which needs a ``folder``.
    """
    files = with_extension(deliveries, ".csv").withColumnRenamed("path", "source_file")
    if "content" in files.columns:
        good, bad_lines, bad_files = parse_csv_files(files, contract, ("source_file",), folder)
    else:
        good, bad_lines, bad_files = parse_stored_csv_files(files, contract, folder)
    return good.select(*contract.names, "source_file", "line_no"), bad_lines, bad_files


def file_key(path_col) -> F.Column:
    """A short key for a file path, fit for a folder's name."""
    return F.sha2(path_col, 256).substr(1, 32)


def has_files(spark: SparkSession, pattern: str) -> bool:
    """True when a file or folder matches ``pattern`` on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def write_by_file(rows: DataFrame, dest: str, files: DataFrame,
                  path_col: str = "source_file") -> None:
    """Write rows so that the table at ``dest`` holds exactly these rows of the processed files.

    ``files`` lists the processed files by ``path`` and ``length``. A rerun replaces their rows
    and never duplicates them, and a file that has no rows now loses those it had. The table is
    partitioned by groups of files of about ``GROUP_BYTES`` together, so folders follow the size
    of the files and not their number. Groups that hold rows of a processed file are written
    anew with the rows of their other files; ``rows`` is read twice then.
    """
    spark = rows.sparkSession
    size = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    groups, run = max(1, -(-size // GROUP_BYTES)), uuid.uuid4().hex[:16]
    # A partition without rows keeps the table readable.
    old, emptied = [], ["none"]
    if has_files(spark, f"{dest}/file_key=*"):
        stored = spark.read.parquet(dest).withColumn("file_key", F.col("file_key").cast("string"))
        processed = files.select(F.col("path").alias(path_col)).distinct()
        old = [r[0] for r in stored.join(processed, path_col, "left_semi").select("file_key").distinct().collect()]
        emptied = []
    # New rows take the places of those they replace first.
    names = old[:groups] + [f"group-{run}-{k}" for k in range(len(old), groups)]
    group = F.pmod(F.xxhash64(path_col), F.lit(groups)).cast("int")
    keyed = rows.withColumn("file_key", F.element_at(F.array(*map(F.lit, names)), group + 1))
    if old:
        keyed = keyed.unionByName(stored.where(F.col("file_key").isin(old)).join(processed, path_col, "left_anti"),
                                  allowMissingColumns=True)
        emptied = set(old) - {r[0] for r in keyed.select("file_key").distinct().collect()}
    keyed.hint("rebalance", "file_key").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("file_key").parquet(dest)
    for key in emptied:
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{dest}/file_key={key}")


def read_by_file(spark: SparkSession, dest: str) -> DataFrame:
    """The rows that :func:`write_by_file` wrote to ``dest``."""
    return spark.read.parquet(dest).drop("file_key")


# ---- landing log ----------------------------------------------------------------------

LOG_SCHEMA = ("path string, length bigint, modification_time timestamp, row_count bigint, "
              "landed_at timestamp")


def pending_deliveries(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Files without a log entry matching path, length and modification time.

    ``reason`` is ``new`` when the path has no entry at all, else ``changed``.
    """
    keys = ["path", "length", "modification_time"]
    done = log.select(*keys).distinct()
    pending = deliveries.select(*keys).join(done, keys, "left_anti")
    seen = log.select("path").distinct().withColumn("_seen", F.lit(True))
    return pending.join(seen, "path", "left").select(
        *keys, F.when(F.col("_seen"), "changed").otherwise("new").alias("reason"))


def delivery_status(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Every path known to the landing area or the log with its landing status."""
    files = deliveries.select("path", "length", "modification_time").withColumn(
        "_exists", F.lit(True))
    entries = log.groupBy("path").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max("landed_at").alias("last_landed_at"),
        F.max_by(F.struct("landed_at", "row_count"), F.struct("landed_at", "row_count"))
        .alias("_last"))
    matched = log.join(files.select("path", "length", "modification_time"),
                       ["path", "length", "modification_time"], "left_semi") \
        .select("path").distinct().withColumn("_match", F.lit(True))
    out = files.join(entries, "path", "full_outer").join(matched, "path", "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    has_entries = F.coalesce(F.col("entries"), F.lit(0)) > 0
    status = (F.when(exists & F.coalesce(F.col("_match"), F.lit(False)), "landed")
              .when(exists & has_entries, "changed")
              .when(exists, "new").otherwise("removed"))
    last_count = F.col("_last.row_count")
    return out.select("path", status.alias("status"), "last_landed_at",
                      last_count.alias("last_row_count"),
                      F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"))
