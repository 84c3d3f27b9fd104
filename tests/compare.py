"""Comparing a Spark result with a DuckDB result, row by row, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("card_txns", "deliveries", "landing_log", "model_scores", "model_weights",
          "contract_columns")


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return [[_norm(r[c]) for c in columns] for r in df.collect()]


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [[_norm(r[i]) for i in idx] for r in cur.fetchall()]


def assert_same(spark_df, con, sql, key=None, rel=1e-9, abs_=1e-9):
    columns = spark_df.columns
    got = spark_rows(spark_df, columns)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    kidx = [columns.index(k) for k in key] if key else list(range(len(columns)))
    got.sort(key=lambda r: _key([r[i] for i in kidx]) + _key(r))
    want.sort(key=lambda r: _key([r[i] for i in kidx]) + _key(r))
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            assert same_value(a, b, rel, abs_), f"column {c}: {a!r} != {b!r}\n got {g}\nwant {w}"
