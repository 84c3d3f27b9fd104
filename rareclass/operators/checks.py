"""Data checks of the validation stage: schema, row count, labels and split balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareclass.functions.columns import LABEL
from rareclass.operators.contract import Contract


def check_schema(df: DataFrame, contract_df: DataFrame) -> DataFrame:
    """One row per contract column and per extra column of ``df``.

    ``status`` is ``missing``, ``wrong_type``, ``ok`` or ``unexpected`` (a warning).
    ``nulls`` and ``nans`` count over every row; ``nans`` is 0 for non-double columns and
    both are null for missing columns.
    """
    spark = df.sparkSession
    actual = spark.createDataFrame([(n, t) for n, t in df.dtypes],
                                   "column_name string, actual_type string")
    # Null and NaN flags in long form: one small aggregation by column name.
    flags = [F.struct(F.lit(name).alias("column_name"), F.col(name).isNull().alias("z"),
                      (F.isnan(name) if dtype in ("double", "float") else F.lit(False)).alias("n"))
             for name, dtype in df.dtypes]
    counts = df.select(F.inline(F.array(*flags))).groupBy("column_name").agg(
        F.count_if("z").alias("nulls"), F.count_if("n").alias("nans"))
    contract = contract_df.select("column_name", "spark_type", "required")
    joined = (contract.join(actual, "column_name", "full_outer")
              .join(F.broadcast(counts), "column_name", "left"))
    status = (F.when(F.col("actual_type").isNull(), F.lit("missing"))
              .when(F.col("spark_type").isNull(), F.lit("unexpected"))
              .when(F.col("actual_type") == F.col("spark_type"), F.lit("ok"))
              .otherwise(F.lit("wrong_type")))
    return joined.select("column_name", status.alias("status"), "required",
                         *[F.when(F.col("actual_type").isNotNull(), F.coalesce(c, F.lit(0))).alias(c)
                           for c in ("nulls", "nans")])


def check_min_rows(df: DataFrame, minimum: int = 1000) -> DataFrame:
    """``min_rows``: passes when the table holds at least ``minimum`` rows."""
    return df.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("min_rows").alias("check_name"), "observed",
        F.lit(minimum).cast("bigint").alias("bound"),
        F.when(F.col("observed") >= minimum, "pass").otherwise("fail").alias("status"))


def check_labels(df: DataFrame, contract: Contract) -> DataFrame:
    """Count per observed label value (null its own row) plus allowed values never seen.

    ``status`` fails for rows outside the allowed set and for allowed values with no rows.
    """
    spark: SparkSession = df.sparkSession
    label = contract.label
    allowed = spark.createDataFrame([(int(v),) for v in (label.allowed_values or ())],
                                    "label int")
    observed = df.groupBy(F.col(label.name).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    allowed = allowed.withColumn("_allowed", F.lit(True))
    joined = observed.join(F.broadcast(allowed), "label", "full_outer")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    is_allowed = F.coalesce(F.col("_allowed"), F.lit(False))
    status = F.when((n > 0) & ~is_allowed, "fail").when(is_allowed & (n == 0), "fail") \
        .otherwise("pass")
    return joined.select("label", n.alias("n"), is_allowed.alias("allowed"),
                         status.alias("status"))


def check_split_balance(split_df: DataFrame, tolerance: float = 0.02,
                        target: str = LABEL) -> DataFrame:
    """Per split: positive rate and its absolute and relative gap to the overall rate."""
    per = split_df.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                        F.count_if(F.col(target) == 1).alias("positives"))
    # The window spans the per-split table, one row per split.
    whole = Window.partitionBy()
    out = per.withColumn("_n", F.sum("n").over(whole)).withColumn(
        "_p", F.sum("positives").over(whole))
    overall = F.col("_p") / F.col("_n")
    rate = F.col("positives") / F.col("n")
    gap = F.abs(rate - overall)
    return out.select(
        "split", "n", "positives", rate.alias("rate"), overall.alias("overall_rate"),
        gap.alias("abs_gap"), F.try_divide(gap, F.when(overall != 0, overall)).alias("rel_gap"),
        (gap <= tolerance).alias("within"))
