"""Plain text files of any size as numbered lines.

Spark reads a large file in splits, so no task knows which line of the file its split starts
with. The lines are written once with their split and their place in it; counts per split then
give every line its number, and the files' first lines are at hand without reading the files again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def stored_path(uri: Column) -> Column:
    """The path of a file from the escaped URI in Spark's ``_metadata.file_path``."""
    plain = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain, "^file:/+", "file:/")


def numbered_lines(spark: SparkSession, paths: list[str], folder: str) -> DataFrame:
    """``(path, line_no, line)`` for every line of the files at ``paths``, numbered from 1.

    Lines end in LF; a CR before it and a byte-order mark at the start of a file are dropped, and
    invalid UTF-8 becomes U+FFFD. Empty files have no lines. ``folder`` is a new shared folder
    in which the lines are kept.
    """
    if not paths:
        return spark.createDataFrame([], "path string, line_no bigint, line string")
    # Readers take paths as patterns, so characters with a meaning there are escaped.
    exact = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(exact)
    text.select(stored_path(F.col("_metadata.file_path")).alias("path"),
                F.col("_metadata.file_block_start").alias("start"),
                F.monotonically_increasing_id().alias("place"),
                F.make_valid_utf8("value").alias("line")).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    splits = lines.groupBy("path", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    shift = splits.select("path", "start", (
        F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    numbered = lines.join(shift, ["path", "start"]).select(
        "path", (F.col("place") + F.col("shift")).alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line"))
    return numbered.withColumn("line", F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\\x{FEFF}", ""))
                               .otherwise(F.col("line")))
