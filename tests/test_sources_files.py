"""File cases of landing: CSV parsing rules, reruns, changed and removed sources, ZIP
archives, unsafe member names, unknown kinds and report documents.

All file contents here are made up for the tests.
"""

import datetime as dt
import io
import json
import os
import zipfile

import pytest

from rareclass.operators.contract import Contract
from rareclass.sources import archives, deliveries as dl, ingest, reports
from tests.conftest import data_dir

FEATS = [f"V{i}" for i in range(1, 29)]
HEADER = ",".join(["id"] + FEATS + ["Amount", "Class"])


def line(i, cls=0, amount="12.50"):
    return ",".join([str(i)] + [f"{0.01 * i:.4f}"] * 28 + [amount, str(cls)])


@pytest.fixture(scope="module")
def contract(spark):
    return Contract.from_table(spark.read.parquet(data_dir("sf0.001") + "/contract_columns.parquet"))


def listing(spark, files, when=dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)):
    rows = [(p, len(b), when, bytearray(b)) for p, b in files.items()]
    return spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp, "
                                       "content binary")


def test_csv_rules(spark, contract):
    body = "﻿" + HEADER + "\r\n" + line(1) + "\r\n\r\n" + line(2, 1, '" 3.5 "') + "\n" \
        + line(3).replace("12.50", "n/a") + "\n" + line(4) + ",extra\n" + line(5)[:20] + "\n" \
        + line(6).replace("0.0600", "NaN", 1) + "\n" + line(7).replace("12.50", "") + "\n"
    files = listing(spark, {"a.csv": body.encode("utf-8")})
    landed, bad, bad_files = dl.land_csv_deliveries(files, contract)
    got = {r.line_no: r for r in landed.collect()}
    assert sorted(got) == [2, 4, 8, 9]
    assert got[4].Amount == 3.5 and got[4].Class == 1
    assert got[8].V1 != got[8].V1 and got[9].Amount is None
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {5: "unparsable:Amount", 6: "field_count", 7: "field_count"}
    assert bad_files.count() == 0


def test_reordered_header_binds_by_name(spark, contract):
    cols = ["Class", "id", "Amount"] + FEATS
    body = ",".join(cols) + "\n" + ",".join(["1", "42", "9.99"] + ["0.5"] * 28) + "\n"
    landed, _, _ = dl.land_csv_deliveries(listing(spark, {"r.CSV": body.encode()}), contract)
    r = landed.collect()[0]
    assert (r.id, r.Class, r.Amount, r.V1) == (42, 1, 9.99, 0.5)


def test_missing_required_column_lands_nothing(spark, contract):
    body = ",".join(["id"] + FEATS[:-1] + ["Amount", "Class"]) + "\n" + line(1)[:-2] + "\n"
    landed, bad, bad_files = dl.land_csv_deliveries(listing(spark, {"m.csv": body.encode()}), contract)
    assert landed.count() == 0 and bad_files.collect()[0].missing == ["V28"]
    assert bad.collect()[0].reason == "missing_columns"


def test_header_check(spark, contract):
    body = ",".join(["Class", "id", "zz"] + FEATS + ["Amount"]) + "\n"
    r = dl.header_check(listing(spark, {"h.csv": body.encode()}), contract).collect()[0]
    assert r.missing == [] and r.unexpected == ["zz"] and r.in_order is False and r.ok
    empty = dl.header_check(listing(spark, {"e.csv": b""}), contract).collect()[0]
    assert empty.header == [] and not empty.ok


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_zip_members_land_and_extract(spark, contract, scratch_dir):
    z = _zip({"cards_a.csv": HEADER + "\n" + line(1) + "\n",
              "nested/cards_b.csv": HEADER + "\n" + line(2) + "\n" + line(3) + "\n",
              "README.txt": "not data", "../outside.csv": HEADER + "\n" + line(9) + "\n"})
    files = listing(spark, {"in/x.zip": z})
    landed, _, _ = archives.land_zip_deliveries(files, contract)
    got = sorted((r.member, r.line_no, r.id) for r in landed.collect())
    assert got == [("../outside.csv", 2, 9), ("cards_a.csv", 2, 1), ("nested/cards_b.csv", 2, 2),
                   ("nested/cards_b.csv", 3, 3)]
    dest = os.path.join(scratch_dir, "dest")
    report = {r.member: r for r in archives.extract_archive_members(files, dest).collect()}
    assert report["README.txt"].ok and report["nested/cards_b.csv"].ok
    assert not report["../outside.csv"].ok and report["../outside.csv"].error
    written = [os.path.relpath(os.path.join(d, f), dest) for d, _, fs in os.walk(dest) for f in fs]
    assert all(not p.startswith("..") for p in written)
    assert not os.path.exists(os.path.join(dest, "in", "outside.csv"))


def test_unreadable_archives(spark, contract, scratch_dir):
    files = listing(spark, {"bad.zip": b"PK\x03\x04truncated", "csv.zip": (HEADER + "\n").encode()})
    with pytest.raises(Exception, match="bad.zip|csv.zip"):
        archives.land_zip_deliveries(files, contract)[0].collect()
    report = archives.extract_archive_members(files, os.path.join(scratch_dir, "d")).collect()
    assert len(report) == 2 and all(r.member is None and not r.ok for r in report)


def test_ingest_reruns_changes_and_removals(spark, contract, scratch_dir):
    log_dir, landed_dir = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "landed")
    v1 = {"a.csv": (HEADER + "\n" + line(1) + "\n" + line(2) + "\n").encode(),
          "b.csv": (HEADER + "\n" + line(3) + "\n").encode()}
    first = {r.path: r for r in ingest.ingest_pending(spark, listing(spark, v1), contract,
                                                      log_dir, landed_dir).collect()}
    assert first["a.csv"].rows_landed == 2 and first["b.csv"].rows_landed == 1
    assert ingest.ingest_pending(spark, listing(spark, v1), contract, log_dir, landed_dir).count() == 0
    assert ingest.landed_rows(spark, landed_dir).count() == 3
    later = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    v2 = {"a.csv": (HEADER + "\n" + line(7) + "\n").encode()}
    changed = ingest.ingest_pending(spark, listing(spark, v2, later), contract, log_dir, landed_dir)
    assert [r.path for r in changed.collect()] == ["a.csv"]
    rows = sorted((r.source_file, r.id) for r in ingest.landed_rows(spark, landed_dir).collect())
    assert rows == [("a.csv", 7), ("b.csv", 3)]
    assert spark.read.parquet(log_dir).count() == 3


def test_ingest_rejects_unknown_kind(spark, contract, scratch_dir):
    with pytest.raises(ValueError):
        ingest.ingest_pending(spark, None, contract, scratch_dir + "/l", scratch_dir + "/d", "gcs")


def test_report_documents(spark, scratch_dir):
    doc = {"dataset": "x", "rows": 3, "nested": {"é": [1, 2.50]}}
    text = json.dumps(doc, indent=2, ensure_ascii=False).replace("2.5", "2.50")
    files = listing(spark, {"reports/a.json": text.encode("utf-8")})
    got = {r.name: r.value for r in reports.read_report_documents(files).collect()}
    assert got == {"dataset": '"x"', "rows": "3", "nested": '{"é":[1,2.50]}'}
    bad = listing(spark, {"reports/b.json": b'{\n  "a": 1'})
    with pytest.raises(Exception, match="b.json"):
        reports.read_report_documents(bad).collect()


def test_report_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("a", "x", "n", 1.0), ("b", "y", "m", None)],
                               "section string, subject string, metric string, value double")
    path = os.path.join(scratch_dir, "r.json")
    reports.write_json_document(df, path, "eda")
    assert os.path.isfile(path) and json.load(open(path))["report"] == "eda"
    back = reports.read_json_document(spark, path, "section string, subject string, "
                                                   "metric string, value double")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_pending_and_status(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([("a", 1, t0), ("b", 2, t0), ("c", 3, t0)],
                                  "path string, length bigint, modification_time timestamp")
    log = spark.createDataFrame([("a", 1, t0, 5, t0), ("a", 1, t0, 5, t0), ("b", 9, t0, None, t0),
                                 ("gone", 1, t0, 7, t0)], dl.LOG_SCHEMA)
    pend = {r.path: r.reason for r in dl.pending_deliveries(files, log).collect()}
    assert pend == {"b": "changed", "c": "new"}
    status = {r.path: (r.status, r.entries) for r in dl.delivery_status(files, log).collect()}
    assert status == {"a": ("landed", 2), "b": ("changed", 1), "c": ("new", 0), "gone": ("removed", 1)}


def test_listing_a_landing_folder(spark, contract, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "sub", "a.csv"), "w") as fh:
        fh.write(HEADER + "\n" + line(1) + "\n")
    files = dl.list_deliveries(spark, folder)
    landed, _, _ = dl.land_csv_deliveries(files, contract)
    assert [r.id for r in landed.collect()] == [1]
    with pytest.raises(Exception):
        dl.list_deliveries(spark, os.path.join(scratch_dir, "missing")).collect()


@pytest.mark.parametrize("content, malformed", [
    (HEADER + "\n", 0), (HEADER + "\nx,y\n", 1), ("id,Amount\n1,2\n", 1)])
def test_changed_file_without_rows_loses_its_old_ones(spark, contract, scratch_dir, content, malformed):
    """The changed contents are made up: header only, fully malformed, columns missing."""
    log_dir, landed_dir = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "landed")
    v1 = {"a.csv": (HEADER + "\n" + line(1) + "\n" + line(2) + "\n").encode()}
    ingest.ingest_pending(spark, listing(spark, v1), contract, log_dir, landed_dir)
    later = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    files = listing(spark, {"a.csv": content.encode()}, later)
    done = ingest.ingest_pending(spark, files, contract, log_dir, landed_dir).collect()
    assert [(r.rows_landed, r.malformed) for r in done] == [(0, malformed)]
    assert ingest.landed_rows(spark, landed_dir).count() == 0


def test_forced_ingestion_lands_files_again(spark, contract, scratch_dir):
    log_dir, landed_dir = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "landed")
    files = listing(spark, {"a.csv": (HEADER + "\n" + line(1) + "\n").encode()})
    ingest.ingest_pending(spark, files, contract, log_dir, landed_dir)
    again = ingest.ingest_pending(spark, files, contract, log_dir, landed_dir, force=True)
    assert [r.rows_landed for r in again.collect()] == [1]
    assert ingest.landed_rows(spark, landed_dir).count() == 1


def _write(folder, files):
    for name, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)


def test_files_read_in_place_equal_files_read_whole(spark, contract, scratch_dir):
    """Small splits stand in for large files; names and contents are made up."""
    rng = range(1, 400)
    body = "\r\n".join([HEADER] + [line(k, k % 2) if k % 50 else "" for k in rng] + ["broken,line"])
    reordered = ",".join(["Class", "id", "Amount"] + FEATS) + "\n1,42,9.99" + ",0.5" * 28
    _write(scratch_dir, {
        "in/plain.csv": ("﻿" + body).encode(), "in/a+b [1] {x}%20ü.CSV": reordered.encode(), "in/empty.csv": b"",
        "in/head only.csv": HEADER.encode(), "in/few.csv": b"id,Amount\n1,2\n", "in/bytes.csv": HEADER.encode() + b"\n\xff\xfe\n",
        "in/note.txt": b"no data"})
    files = dl.list_deliveries(spark, f"{scratch_dir}/in")
    small = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "1"}
    old = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        got = dl.land_csv_deliveries(files.drop("content"), contract, f"{scratch_dir}/work")
        assert spark.read.parquet(f"{scratch_dir}/work/lines").select("path", "start").distinct().count() > 20
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    want = dl.land_csv_deliveries(files, contract)
    for stored, whole in zip(got, want):
        assert sorted(map(repr, stored.select(*whole.columns).collect())) == sorted(map(repr, whole.collect()))
    assert got[0].count() == 399 - 7 + 1


def test_landed_table_holds_exactly_the_rows_of_its_files(spark, contract, scratch_dir):
    """A plain read shows no other row, also after files lose theirs. The contents are made up."""
    log_dir, landed_dir = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "landed")

    def land(files, day, **how):
        when = dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
        ingest.ingest_pending(spark, listing(spark, {n: c.encode() for n, c in files.items()}, when), contract, log_dir, landed_dir, **how)
        return sorted((r.source_file, r.id) for r in spark.read.parquet(f"{landed_dir}/rows").collect())

    assert land({"none.csv": HEADER}, 1) == []
    two = {"a.csv": HEADER + "\n" + line(1) + "\n" + line(1), "b.csv": HEADER + "\n" + line(3)}
    assert land(two, 2) == [("a.csv", 1), ("a.csv", 1), ("b.csv", 3)]
    assert land(two, 2) == land(two, 2, force=True) == [("a.csv", 1), ("a.csv", 1), ("b.csv", 3)]
    assert land({"a.csv": HEADER, "none.csv": HEADER + "\n" + line(5)}, 3) == [("b.csv", 3), ("none.csv", 5)]
    assert land({"b.csv": "id\n7"}, 4) == [("none.csv", 5)]


def test_log_survives_a_stop_while_it_was_begun(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/log/_temporary/0")
    assert ingest.read_log(spark, f"{scratch_dir}/log").count() == 0


def test_stored_archives_land_and_extract_like_whole_ones(spark, contract, scratch_dir):
    """The archives and their names are made up."""
    files = {"in/a b+%1.zip": _zip({"x.csv": HEADER + "\n" + line(1) + "\nbad\n", "d/y.CSV": HEADER + "\r\n" + line(2) + "\r\n" + line(2),
                                    "n.txt": "-", "../o.csv": HEADER + "\n" + line(3), "few.csv": "id\n4", "empty.csv": ""}),
             "in/only text.ZIP": _zip({"n.txt": "-"})}
    _write(scratch_dir, files)
    stored = dl.list_deliveries(spark, f"{scratch_dir}/in")
    got = archives.land_zip_deliveries(stored.drop("content"), contract, f"{scratch_dir}/work")
    for a, b in zip(got, archives.land_zip_deliveries(stored, contract)):
        assert sorted(map(repr, a.select(*b.columns).collect())) == sorted(map(repr, b.collect()))
    assert got[0].count() == 4
    reports = [archives.extract_archive_members(f, f"{scratch_dir}/{d}").collect() for f, d in ((stored, "e1"), (stored.drop("content"), "e2"))]
    assert sorted(reports[0]) == sorted(reports[1]) and sum(r.ok for r in reports[0]) == 6
    found = [sorted(os.path.relpath(os.path.join(a, f), f"{scratch_dir}/{d}") for a, _, fs in os.walk(f"{scratch_dir}/{d}") for f in fs)
             for d in ("e1", "e2")]
    assert found[0] == found[1] and len(found[0]) == 6


def test_damaged_stored_archive_lands_nothing(spark, contract, scratch_dir):
    """One byte of a member is wrong, so only its checksum tells."""
    body = bytearray(_zip({"x.csv": HEADER + "\n" + line(1) + "\n"}))
    body[len(HEADER) + 60] ^= 1
    _write(scratch_dir, {"in/bad.zip": bytes(body)})
    stored = dl.list_deliveries(spark, f"{scratch_dir}/in").drop("content")
    with pytest.raises(Exception, match="bad.zip"):
        ingest.ingest_pending(spark, stored, contract, f"{scratch_dir}/log", f"{scratch_dir}/landed", "zip")
    assert not os.path.exists(f"{scratch_dir}/landed/rows")


def test_archive_path_does_not_leave_the_destination(spark, scratch_dir):
    files = listing(spark, {"../../up.zip": _zip({"x.txt": "made up"})})
    report = archives.extract_archive_members(files, f"{scratch_dir}/a/b").collect()
    assert [r.ok for r in report] == [False] and not os.path.exists(f"{scratch_dir}/up.zip")


def test_small_files_share_a_folder_and_keep_their_rows(spark, contract, scratch_dir):
    log_dir, landed_dir = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "landed")
    v1 = {f"{k}.csv": (HEADER + "\n" + line(k) + "\n").encode() for k in range(30)}
    ingest.ingest_pending(spark, listing(spark, v1), contract, log_dir, landed_dir)
    assert len([p for p in os.listdir(landed_dir + "/rows") if p.startswith("file_key=")]) <= 2
    later = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    v2 = {"3.csv": (HEADER + "\n" + line(103) + "\n").encode(), "4.csv": (HEADER + "\n").encode(),
          "new.csv": (HEADER + "\n" + line(200) + "\n").encode()}
    ingest.ingest_pending(spark, listing(spark, v2, later), contract, log_dir, landed_dir)
    want = {(f"{k}.csv", k) for k in range(30) if k not in (3, 4)} | {("3.csv", 103), ("new.csv", 200)}
    got = [(r.source_file, r.id) for r in spark.read.parquet(landed_dir + "/rows").collect()]
    assert len(got) == len(want) and set(got) == want
