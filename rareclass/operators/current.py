"""Current rows, repeats and row-level quality of landed transactions.

A transaction id can arrive more than once: exact repeats of a delivery, and corrections
with a later ``ingested_at``. The current row of an id is the single distinct row with
its latest ``ingested_at``; when the latest rows differ, the id is conflicting.

Every reduction here is one ``groupBy(id)`` whose aggregates (max and min of a struct,
counts) combine map-side, so an id repeated many times never lands whole in one task.
The latest distinct rows are unique exactly when the largest and the smallest row at the
latest time agree: ``max(struct(t, row))`` and ``min(struct(-t, row))`` both pick the
latest time, then the largest and the smallest row there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, LABEL, is_missing, utc_month


def latest_extremes(txns: DataFrame, time_col: str = "ingested_at", by=("id",)) -> DataFrame:
    """Per key the largest (``_hi.r``) and the smallest (``_lo.r``) row at its latest time."""
    row_cols = [c for c in txns.columns if c not in by]
    row = F.struct(*[F.col(c) for c in row_cols])
    return txns.groupBy(*by).agg(
        F.max(F.struct(F.col(time_col).alias("t"), row.alias("r"))).alias("_hi"),
        F.min(F.struct((-F.unix_micros(time_col)).alias("t"), row.alias("r"))).alias("_lo"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("_unique_latest", F.col("_hi.r").eqNullSafe(F.col("_lo.r")))


def current_txns_with_conflicts(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(current, conflicts)``.

    ``current`` has one row per id whose latest rows are all equal (null equal to null,
    NaN to NaN), with the input's columns unchanged. ``conflicts`` has ``(id, rows)`` for
    ids whose latest rows differ; they get no current row.
    """
    ext = latest_extremes(txns)
    current = (ext.filter(F.col("_unique_latest"))
               .select(*[F.col("id") if c == "id" else F.col(f"_hi.r.{c}").alias(c)
                         for c in txns.columns]))
    conflicts = ext.filter(~F.col("_unique_latest")).select("id", "rows")
    return current, conflicts


def current_txns(txns: DataFrame) -> DataFrame:
    """One current row per id; see :func:`current_txns_with_conflicts`."""
    return current_txns_with_conflicts(txns)[0]


def labelled(txns: DataFrame) -> DataFrame:
    """Current rows whose label is 0 or 1. Rows without an id are no transaction's."""
    return current_txns(txns.filter(F.col("id").isNotNull())).filter(F.col(LABEL).isin(0, 1))


def monthly_versions(rows: DataFrame, keys, time_col: str) -> DataFrame:
    """The current row of each key as it was known at the end of every month.

    One row per key and time span: ``since`` is the first month (see ``utc_month``) whose end
    knows the row and ``until`` the first that no longer does (null: still current). While the
    latest rows of a key differ it has no row. Each month's rows are reduced first, so a key
    has at most one row per month in the window.
    """
    by = [*keys, "since"]
    monthly = latest_extremes(rows.withColumn("since", utc_month(time_col)), time_col, by)
    months = Window.partitionBy(*keys).orderBy("since")
    known = monthly.select(*by, F.max("_hi").over(months).alias("_hi"), F.min("_lo").over(months).alias("_lo"),
                           F.lead("since").over(months).alias("until"))
    return known.filter(F.col("_hi.r").eqNullSafe(F.col("_lo.r"))).select(*by, "until", "_hi.r.*")


def newest_version(rows: DataFrame, order, key: str = "id") -> DataFrame:
    """The row of each ``key`` that comes last by the columns ``order``."""
    last = rows.groupBy(key).agg(F.max_by(
        F.struct(*[c for c in rows.columns if c != key]), F.struct(*order)).alias("_r"))
    return last.select(key, "_r.*")


def labelled_complete(txns: DataFrame, features=FEATURES) -> DataFrame:
    """Labelled current rows whose features are all neither null nor NaN."""
    from rareclass.functions.columns import all_present
    return labelled(txns).filter(all_present(features))


def duplicate_audit(txns: DataFrame) -> DataFrame:
    """Every id held by more than one row, classified as repeat, correction or conflict.

    ``distinct_rows`` counts different rows over all columns; ``kind`` is ``repeat`` when
    there is one distinct row, ``correction`` when exactly one distinct row has the id's
    latest ``ingested_at``, else ``conflict``; ``label_changed`` is true when the non-null
    labels differ.
    """
    row_cols = [c for c in txns.columns if c != "id"]
    row = F.struct(*[F.col(c) for c in row_cols])
    per_id = txns.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(row).alias("distinct_rows"),
        F.array_sort(F.collect_set("source_file")).alias("files"),
        (F.min(LABEL) != F.max(LABEL)).alias("label_changed"),
        F.max(F.struct(F.col("ingested_at").alias("t"), row.alias("r"))).alias("_hi"),
        F.min(F.struct((-F.unix_micros("ingested_at")).alias("t"), row.alias("r"))).alias("_lo"),
    ).filter(F.col("rows") > 1)
    kind = (F.when(F.col("distinct_rows") == 1, F.lit("repeat"))
            .when(F.col("_hi.r").eqNullSafe(F.col("_lo.r")), F.lit("correction"))
            .otherwise(F.lit("conflict")))
    return per_id.select(
        "id", "rows", "distinct_rows", "files", kind.alias("kind"),
        F.coalesce(F.col("label_changed"), F.lit(False)).alias("label_changed"))


# Rule names of row-level contract checks, in reporting order.
ROW_RULES = ("label", "missing_value")


def with_rule_breaks(txns: DataFrame, features=FEATURES) -> DataFrame:
    """Add ``reasons``: the broken row rules, in ``ROW_RULES`` order."""
    label_bad = F.col(LABEL).isNull() | ~F.col(LABEL).isin(0, 1)
    any_missing = F.lit(False)
    for c in features:
        any_missing = any_missing | is_missing(c)
    reasons = F.filter(
        F.array(F.when(label_bad, F.lit("label")), F.when(any_missing, F.lit("missing_value"))),
        lambda x: x.isNotNull())
    return txns.withColumn("reasons", reasons)


def split_invalid_rows(txns: DataFrame, features=FEATURES) -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, quarantined)``; quarantined rows carry ``reasons``.

    Together they equal the input as a multiset.
    """
    tagged = with_rule_breaks(txns, features)
    valid = tagged.filter(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.filter(F.size("reasons") > 0)
    return valid, quarantined


def delivery_quality(txns: DataFrame, features=FEATURES) -> DataFrame:
    """Per delivered file: volume, distinct ids, missing cells, labels and event-time range."""
    missing_cells = sum((is_missing(c).cast("int") for c in features), F.lit(0))
    label_ok = F.col(LABEL).isin(0, 1)
    lateness_h = (F.unix_micros("ingested_at") - F.unix_micros("txn_time")) / 3_600_000_000.0
    return txns.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum(missing_cells).cast("bigint").alias("missing_cells"),
        F.count_if(~F.coalesce(label_ok, F.lit(False))).alias("invalid_labels"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.try_divide(F.count_if(F.col(LABEL) == 1),
                     F.count_if(F.coalesce(label_ok, F.lit(False)))).cast("double")
        .alias("fraud_rate"),
        F.min("txn_time").alias("first_txn"),
        F.max("txn_time").alias("last_txn"),
        F.max(lateness_h).alias("max_lateness_hours"),
    )
