"""Column expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 model inputs of a transaction: the 28 anonymised components, then the amount.
FEATURES = [f"V{i}" for i in range(1, 29)] + ["Amount"]
LABEL = "Class"
KEY = "id"
# Columns of a landed transaction table, in order.
TXN_COLUMNS = ["id"] + FEATURES + ["Class", "txn_time", "source_file", "ingested_at"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when a double value is null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def is_present(c) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def all_present(cols) -> Column:
    """True when every column in ``cols`` is neither null nor NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(c)
    return cond


def nan_to_null(c) -> Column:
    """Map NaN to null so aggregates skip it like a missing value."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def keyed_hash(salt: str, key) -> Column:
    """Integer value of the first 8 hex digits of md5('<salt>:<key>'), in [0, 2^32).

    It depends only on the salt and the key, never on partitioning, so samples and
    splits built on it are repeatable and can be recomputed in SQL.
    """
    text = F.concat(F.lit(salt + ":"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_uniform(*parts) -> Column:
    """A deterministic uniform value in (0, 1) from a 64-bit hash of ``parts``."""
    h = F.xxhash64(*[_col(p) for p in parts])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))


def utc_month(ts) -> Column:
    """UTC calendar month of a timestamp, counted from the year 0."""
    day = utc_day(ts)
    return F.year(day) * 12 + F.month(day) - 1
