"""Merging delivery files into current transactions, retraining, labels that change later and
decisions by expected loss. All rows and files are made up for the tests."""

import datetime as dt
import io
import zipfile

import numpy as np
import pytest

from rareclass.functions.columns import FEATURES
from rareclass.operators import metrics
from rareclass.operators.contract import Contract
from rareclass.operators.expected_loss import expected_loss_decisions
from rareclass.plans import merging, promotion
from tests.conftest import data_dir

HEADER = ",".join(["id", *FEATURES, "Class"])
TXNS = "id bigint, " + ", ".join(f"{c} double" for c in FEATURES) + ", Class int, source_file string, ingested_at timestamp"
DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def line(i, amount, label=0):
    return ",".join([str(i), *["0.5"] * 28, str(amount), str(label)])


def listing(spark, files):
    return spark.createDataFrame(
        [(path, len(body), DAY + dt.timedelta(days=day), bytearray(body)) for path, day, body in files],
        "path string, length bigint, modification_time timestamp, content binary")


def zipped(*lines):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("part/rows.csv", "\n".join([HEADER, *lines]))
    return out.getvalue()


def test_merging_keeps_the_newest_valid_row_and_runs_once(spark, scratch_dir):
    contract = Contract.from_table(spark.read.parquet(data_dir("sf0.001") + "/contract_columns.parquet"))
    txns = spark.createDataFrame([(i, *[0.5] * 28, 10.0, 0, "old", DAY) for i in (1, 2, 3, 4)], TXNS)
    first = ("a.csv", 0, "\n".join([HEADER, line(1, 10.0), line(2, 20.0, 1), line(9, 1.0), "5,cut"]).encode())
    second = ("b.ZIP", 1, zipped(line(9, 2.0), line(3, 30.0, 7), line(9, 3.0)))
    other = ("note.txt", 1, b"no rows")
    state = scratch_dir + "/state"

    def merge(*files):
        changes = merging.merge_pending(listing(spark, files), txns, contract, state)
        return {r.id: (r.change, r.old_class, r.new_class, r.old_amount, r.new_amount, r.source_file) for r in changes.collect()}

    def now():
        return {r.id: (r.Amount, r.Class) for r in merging.latest_version(spark, state).collect()}

    assert merge(first, second, other) == {
        1: ("confirmed", 0, 0, 10.0, 10.0, "a.csv"), 2: ("corrected", 0, 1, 10.0, 20.0, "a.csv"),
        9: ("new", None, 0, None, 3.0, "b.ZIP")}
    merged = {1: (10.0, 0), 2: (20.0, 1), 3: (10.0, 0), 4: (10.0, 0), 9: (3.0, 0)}
    assert now() == merged
    bad = spark.read.parquet(state + "/run-*/quarantine_rows").collect()
    assert [(r.id, r.reasons) for r in bad] == [(3, ["label"])]
    assert [r.reason for r in spark.read.parquet(state + "/run-*/quarantine_lines").collect()] == ["field_count"]
    assert merge(first, second, other) == {} and now() == merged
    assert merge(("a.csv", 5, "\n".join([HEADER, line(9, 4.0)]).encode()), second) == {9: ("corrected", 0, 0, 3.0, 4.0, "a.csv")}
    assert now() == merged | {9: (4.0, 0)}


def weights(spark, direction, intercept=True):
    rows = [("lr_fixed_a", f, direction * 20.0 if f == "V1" else 0.0, 0.0, 1.0) for f in FEATURES]
    rows += [("lr_fixed_a", "__intercept__", 0.0, None, None)] if intercept else []
    return spark.createDataFrame(rows, "model string, feature string, weight double, mean double, stddev double")


def test_only_a_cheaper_model_is_promoted(spark, scratch_dir):
    x = np.random.default_rng(3).normal(size=(600, 29))
    x[:, 0] += np.sign(x[:, 0])
    x[:, -1] = 1 + abs(x[:, -1])
    txns = spark.createDataFrame([(i, *map(float, row), int(row[0] > 0), "f", DAY) for i, row in enumerate(x)], TXNS)
    used = {}
    for name, table in (("equal", weights(spark, 1)), ("worse", weights(spark, -1)), ("unusable", weights(spark, 1, False))):
        report = promotion.retrain_and_promote(txns, table, f"{scratch_dir}/{name}").collect()
        used[name] = {r.model: r.in_use for r in report}
        winner = next(r for r in report if r.in_use)
        assert winner.val_cost == min(r.val_cost for r in report)
        saved = spark.read.parquet(f"{scratch_dir}/{name}/in_use/threshold").first()
        assert (saved.model, saved.threshold) == (winner.model, winner.threshold)
    assert used == {"equal": {"current": True, "candidate": False}, "worse": {"current": False, "candidate": True},
                    "unusable": {"candidate": True}}


def test_later_rows_change_only_what_was_overturned(spark):
    day = lambda month: dt.datetime(2026, month, 15, tzinfo=dt.timezone.utc)
    txns = [(1, 1, 10.0, day(1)), (2, 0, 5.0, day(1)), (3, 1, 7.0, day(2))]
    later = [(1, 0, 10.0, day(3)), (2, 0, 6.0, day(3))]
    scores = [("m", 1, 0.9, day(1)), ("m", 2, 0.6, day(1)), ("m", 3, 0.1, day(2)), ("m", 9, None, day(3))]

    def report(rows):
        got = metrics.quality_as_known(
            spark.createDataFrame(scores, "model string, txn_id bigint, score double, scored_at timestamp"),
            spark.createDataFrame(rows, "id bigint, Class int, Amount double, ingested_at timestamp")).collect()
        return {r.month.month: (r.n, r.positives, r.ap, r.cost, r.overturned) for r in got}

    early = {1: (2, 1, 1.0, 3.0, 0), 2: (3, 2, pytest.approx(5 / 6), 10.0, 0)}
    assert report(txns) == early | {3: early[2]}
    assert report(txns + later) == {1: (2, 1, 1.0, 3.0, 1), 2: (3, 2, pytest.approx(5 / 6), 10.0, 1),
                                    3: (3, 1, pytest.approx(1 / 3), 13.0, 0)}


def test_each_row_is_decided_by_its_own_expected_loss(spark, scratch_dir):
    schema = "model string, id bigint, Class int, Amount double, score double"
    val = spark.createDataFrame([("m", i, y, 5.0, s) for i, (s, y) in enumerate(
        [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)])] + [("no test rows", 1, 1, 1.0, 0.5)], schema)
    # p is 0.25, 0.25, 0.5, 1 and 0; the first loses 2.5 against 2.25, the second nothing.
    test = spark.createDataFrame([("m", 1, 0, 10.0, 0.15), ("m", 2, 1, None, 0.15), ("m", 3, 0, 3.0, 0.25),
                                  ("m", 4, 1, 1.0, 0.9), ("m", 5, 1, 99.0, 0.0)], schema)
    r, = expected_loss_decisions(val, test, scratch_dir + "/calibration").collect()
    assert (r.model, r.n, r.flagged, r.fp, r.fn, r.cost) == ("m", 5, 2, 1, 2, 102.0)
    assert r.brier_calibrated == pytest.approx((0.25**2 + 0.75**2 + 0.25 + 0 + 1) / 5)
    table = {r.score: r.p for r in spark.read.parquet(scratch_dir + "/calibration").filter("model = 'm'").collect()}
    assert table == pytest.approx({0.1: 0.0, 0.2: 0.5, 0.3: 0.5, 0.4: 1.0})
