"""Shared column expressions and ordering helpers."""

from rareclass.functions.columns import (
    FEATURES, LABEL, KEY, TXN_COLUMNS, all_present, is_missing, is_present, keyed_hash,
    nan_to_null, utc_day, unit_uniform,
)
from rareclass.functions.ordering import class_rank, running_totals
