"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame, folder: str, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest reachable node) for every node with an edge.

    Alternates two star operations until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller ones. The number of rounds grows
    with the logarithm of the component size, and minima are combined before each shuffle.
    Each round's edges are written below the new, shared folder ``folder``.
    """
    spark = edges.sparkSession
    current = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    current.write.parquet(f"{folder}/edges-0")
    current, before, step = spark.read.parquet(f"{folder}/edges-0"), None, 0
    while True:
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(
            lowest.select("u", F.col("m").alias("v"))).distinct()
        step += 1
        small.write.parquet(f"{folder}/edges-{step}")
        current = spark.read.parquet(f"{folder}/edges-{step}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
                current.select("v", "v").distinct())
        before = state
