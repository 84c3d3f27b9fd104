"""Numbering the rows of each group in order, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def written_in_order(rows: DataFrame, group: str, order: list[Column], path: str, spread: list[Column] | None = None) -> DataFrame:
    """The rows with ``position`` (from 0, ascending by ``order``, nulls first) in their group and its ``size``.

    Rows are sorted in ranges over the whole table and written to ``path`` once, so a group of
    any size spans many tasks and numbers never change when a task runs again. The ranges are
    cut by ``spread``, which must not decrease along ``order`` (default: ``order`` itself); give
    it where ``order`` holds long texts. ``group`` must not be null. An empty table gives none.
    """
    rows.repartitionByRange(F.col(group), *(spread or order)).sortWithinPartitions(F.col(group), *order).withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("range", F.shiftright("place", 33))
    parts = placed.groupBy(group, "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("size"))
    return placed.join(parts, [group, "range"]).withColumn("position", F.col("place") + F.col("shift")).drop(
        "range", "place", "shift")
