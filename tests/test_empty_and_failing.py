"""Jobs on an empty table, and the validation stage when a check fails."""

import json
import os

import pytest

from tests.conftest import data_dir
from rareclass.functions.columns import FEATURES
from rareclass.operators import checks, profile
from rareclass.plans import eda, validation
from rareclass.tables import read_table


@pytest.fixture()
def empty(spark):
    return read_table(spark, data_dir("sf0.001"), "card_txns").limit(0)


def test_profiles_have_every_column(empty):
    rows = {r["column"]: r for r in profile.column_profile(empty).collect()}
    assert len(rows) == len(FEATURES) + 1
    assert all(r["count"] == r["nulls"] == r["nans"] == 0 and r["mean"] is None for r in rows.values())
    by_class = profile.profile_by_class(empty).collect()
    assert len(by_class) == len(FEATURES) and all(r.n0 == r.n1 == 0 and r.smd is None for r in by_class)


def test_schema_counts_are_zero(spark, empty):
    contract = read_table(spark, data_dir("sf0.001"), "contract_columns")
    found = checks.check_schema(empty.drop("V1"), contract).collect()
    assert {r.column_name: (r.nulls, r.nans) for r in found if r.status == "missing"} == {"V1": (None, None)}
    assert all((r.nulls, r.nans) == (0, 0) for r in found if r.status != "missing")


def test_report_counts_are_zero(empty):
    rows = eda.eda_report(empty).where("section = 'columns' and metric = 'count'").collect()
    assert len(rows) == len(FEATURES) + 1 and all(r["value"] == 0 for r in rows)


def test_validation_writes_its_report_and_then_fails(spark, scratch_dir):
    base, path = data_dir("sf0.001"), os.path.join(scratch_dir, "report.json")
    txns = read_table(spark, base, "card_txns").limit(50)
    with pytest.raises(validation.StageFailed, match="min_rows:table"):
        validation.run_validation_stage(txns, read_table(spark, base, "contract_columns"), path)
    written = "".join(r.value for r in spark.read.text(path).collect())
    assert "min_rows" in json.dumps(json.loads(written))
