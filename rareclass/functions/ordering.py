"""Running totals over ordered rows without a single-partition window.

A global ``Window.orderBy`` puts every row in one task, and ``Window.partitionBy(k)``
puts a hot key's rows in one task. ``running_totals`` instead cuts the ordering into
buckets, totals each bucket (a small table), turns the totals into offsets with a window
over that small table, and finishes with a window inside each (key, bucket) that adds the
offset. Every step is a plain aggregate, join or window, so the work spreads over as many
tasks as there are buckets.

Buckets are ranges whose edges Spark samples from the ordering itself, so they fill evenly
wherever the values lie. Where an ordering is even by nature, such as that of a hash, the
caller gives the bucket as an expression and saves the sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareclass.functions.columns import keyed_hash
from rareclass.session import ensure_checkpoint_dir


def in_even_ranges(df: DataFrame, order_by, bucket: str) -> DataFrame:
    """``df`` with the number of the range along ``order_by`` that a row is in as ``bucket``.

    The ranges are shuffle partitions with edges sampled from the rows; Spark merges small
    ones. The rows are checkpointed at once, as edges may differ when they are drawn again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*order_by).withColumn(bucket, F.spark_partition_id()).checkpoint()


def running_totals(df: DataFrame, keys, order_by, sums: dict, bucket=None,
                   prefix: str = "") -> DataFrame:
    """Add inclusive running sums of ``sums`` along ``order_by`` within ``keys``.

    ``sums`` maps an output name to a weight column; for each name the result has
    ``<prefix>cum_<name>`` (sum over rows up to and including this one) and
    ``<prefix>total_<name>`` (sum over the whole key group). ``bucket``, if given, must be an
    integer expression that never decreases along ``order_by`` within a key group; see
    :func:`in_even_ranges` for the default.
    Rows tied in ``order_by`` are counted in an arbitrary but fixed order; callers pass
    orderings that are unique.
    """
    keys = list(keys)
    order_by = list(order_by)
    b = "_rt_bucket"
    staged = df.withColumns({f"_rt_w_{name}": weight for name, weight in sums.items()})
    if bucket is None:
        staged = in_even_ranges(staged, [*keys, *order_by], b)
    else:
        staged = staged.withColumn(b, bucket)
    per_bucket = staged.groupBy(*keys, b).agg(
        *[F.sum(f"_rt_w_{n}").alias(f"_rt_b_{n}") for n in sums])
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys, b,
        *[F.coalesce(F.sum(f"_rt_b_{n}").over(before), F.lit(0)).alias(f"_rt_o_{n}")
          for n in sums],
        *[F.sum(f"_rt_b_{n}").over(whole).alias(f"{prefix}total_{n}") for n in sums])
    joined = staged.join(offsets, keys + [b])
    within = (Window.partitionBy(*keys, b).orderBy(*order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined
    for n in sums:
        out = out.withColumn(f"{prefix}cum_{n}",
                             F.col(f"_rt_o_{n}") + F.sum(f"_rt_w_{n}").over(within))
    drop = [b] + [f"_rt_w_{n}" for n in sums] + [f"_rt_o_{n}" for n in sums]
    return out.drop(*drop)


def class_rank(df: DataFrame, salt: str, label: str = "Class", key: str = "id",
               bucket_bits: int = 16) -> DataFrame:
    """Add ``_rank`` (1-based position within the row's class, ordered by the keyed hash
    of ``salt`` and then the key) and ``_n_class`` (rows in that class).

    Buckets are the top ``bucket_bits`` bits of the 32-bit hash, so a class of any size is
    ranked by up to ``2**bucket_bits`` tasks and the offsets table holds at most
    ``classes * 2**bucket_bits`` rows.
    """
    hashed = df.withColumn("_h", keyed_hash(salt, F.col(key)))
    ranked = running_totals(hashed, [label], ["_h", key], {"one": F.lit(1)},
                            bucket=F.shiftright("_h", 32 - bucket_bits), prefix="_")
    return (ranked.withColumnRenamed("_cum_one", "_rank")
            .withColumnRenamed("_total_one", "_n_class").drop("_h"))
