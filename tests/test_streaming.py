"""Streaming jobs reach the batch results, and a restart from the checkpoint keeps them."""

import os

import pytest

from rareclass.operators import current
from rareclass.operators.contract import Contract
from rareclass.sources import deliveries
from rareclass.streaming import current as stream_current, jobs as stream_jobs
from rareclass.tables import read_table
from tests.conftest import data_dir

SCALE = "odd"


def _plain(v):
    return "nan" if isinstance(v, float) and v != v else v


def _rows(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def test_current_txns_stream_equals_batch(spark):
    base = data_dir(SCALE)
    got = stream_jobs.stream_current_txns(spark, base)
    want = current.current_txns(read_table(spark, base, "card_txns"))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_current_txns_stream_restart(spark, scratch_dir):
    base = data_dir(SCALE)
    src = stream_jobs._stream(spark, base, "card_txns")
    target, ckpt = scratch_dir + "/t", scratch_dir + "/c"
    stream_current.start_current_txns(src, target, ckpt).awaitTermination()
    first = _rows(stream_current.read_current(spark, target))
    stream_current.start_current_txns(stream_jobs._stream(spark, base, "card_txns"), target,
                                      ckpt).awaitTermination()
    assert _rows(stream_current.read_current(spark, target)) == first


def test_stream_landing_equals_batch(spark):
    base = data_dir(SCALE)
    got = stream_jobs.stream_land_csv_deliveries(spark, base)
    files = read_table(spark, base, "backlog_files")
    contract = Contract.from_table(read_table(spark, base, "contract_columns"))
    want, _, _ = deliveries.land_csv_deliveries(files, contract)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_stream_landing_restart_lands_once(spark, scratch_dir):
    from rareclass.streaming import landing
    base = data_dir(SCALE)
    contract = Contract.from_table(read_table(spark, base, "contract_columns"))
    out, ckpt = scratch_dir + "/out", scratch_dir + "/ckpt"
    landing.start_landing(stream_jobs._stream(spark, base, "deliveries"), contract, out,
                          ckpt).awaitTermination()
    first = _rows(spark.read.parquet(out + "/rows"))
    log_rows = spark.read.parquet(out + "/landing_log").count()
    landing.start_landing(stream_jobs._stream(spark, base, "deliveries"), contract, out,
                          ckpt).awaitTermination()
    assert _rows(spark.read.parquet(out + "/rows")) == first
    assert spark.read.parquet(out + "/landing_log").count() == log_rows


def test_replayed_batch_keeps_earlier_rows(spark, scratch_dir):
    import datetime as dt
    from rareclass.streaming import current
    merge = current._merge(["id", "x", "ingested_at"], scratch_dir)
    when = dt.datetime(2026, 3, 1)

    def updates(ids):
        row = "named_struct('x', x, 'ingested_at', ingested_at)"
        return spark.createDataFrame([(i, i * 10, when) for i in ids], "id long, x long, ingested_at timestamp").selectExpr(
            "id", f"named_struct('t', ingested_at, 'r', {row}) as _hi", f"named_struct('t', 0L, 'r', {row}) as _lo")

    for epoch, ids in ((0, [1, 2, 3]), (1, [4]), (1, [4])):
        merge(updates(ids), epoch)
    assert sorted(r.id for r in current.read_current(spark, scratch_dir).collect()) == [1, 2, 3, 4]


def test_current_rows_are_not_rewritten_by_every_batch(spark, scratch_dir):
    merge = stream_current._merge(["id", "x", "ingested_at"], scratch_dir)
    for epoch in range(6):
        rows = spark.sql(f"select id, id + {epoch} as x, timestamp '2026-03-01' + make_dt_interval(id % 2 * {epoch}) "
                         f"as ingested_at from range({epoch}, 9)")
        merge(current.latest_extremes(rows), epoch)
    assert stream_current.latest_version(spark, scratch_dir) == 3
    assert len([p for p in os.listdir(scratch_dir) if p.startswith("version=")]) == 2
    # Even ids always arrive at the same time, so all but the first conflict; odd ones keep the last correction.
    got = {(r.id, r.x) for r in stream_current.read_current(spark, scratch_dir).collect()}
    assert got == {(0, 0), (1, 2), (3, 6), (5, 10), (7, 12)}


def _batches_of_six_files(spark, folder, name, rows, start):
    """How many micro-batches a stream over ``rows`` in six small files takes."""
    rows.repartition(6).write.parquet(f"{folder}/{name}.parquet")
    query = start(stream_jobs._stream(spark, folder, name), f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return len([p for p in query.recentProgress if p["numInputRows"]])
