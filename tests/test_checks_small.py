"""Contract checks on small tables built by the tests."""

import pytest
from pyspark.sql import functions as F

from rareclass.operators import checks, sampling
from rareclass.operators.contract import Contract
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def contract_df(spark):
    return spark.read.parquet(data_dir("sf0.001") + "/contract_columns.parquet")


def _txns(spark, n=3):
    cols = ", ".join(["id bigint"] + [f"V{i} double" for i in range(1, 29)]
                     + ["Amount double", "Class int"])
    rows = [tuple([i] + [0.1 * i] * 28 + [1.0, i % 2]) for i in range(n)]
    return spark.createDataFrame(rows, cols)


def test_schema_missing_wrong_type_unexpected(spark, contract_df):
    df = _txns(spark).drop("V28").withColumn("Amount", F.col("Amount").cast("string")) \
        .withColumn("extra", F.lit(1))
    got = {r.column_name: r for r in checks.check_schema(df, contract_df).collect()}
    assert got["V28"].status == "missing" and got["V28"].nulls is None
    assert got["Amount"].status == "wrong_type"
    assert got["extra"].status == "unexpected" and got["extra"].required is None
    assert got["V1"].status == "ok" and got["id"].required is False


def test_min_rows_boundary(spark):
    assert checks.check_min_rows(_txns(spark, 999)).collect()[0].status == "fail"
    assert checks.check_min_rows(_txns(spark, 1000)).collect()[0].status == "pass"


def test_labels_fail_on_foreign_null_and_empty_class(spark, contract_df):
    contract = Contract.from_table(contract_df)
    df = spark.createDataFrame([(0,), (2,), (None,)], "Class int")
    got = {r.label: r for r in checks.check_labels(df, contract).collect()}
    assert got[2].status == "fail" and got[None].status == "fail" and not got[None].allowed
    assert got[1].n == 0 and got[1].status == "fail" and got[0].status == "pass"


def test_split_fractions_must_sum_to_one(spark):
    with pytest.raises(ValueError):
        sampling.three_way_split(_txns(spark), (0.70, 0.15, 0.20))


def test_three_way_sizes_from_class_counts(spark):
    rows = [(i, 0) for i in range(967)] + [(10_000 + i, 1) for i in range(33)]
    df = spark.createDataFrame(rows, "id bigint, Class int")
    got = {r.split: r["count"] for r in sampling.three_way_split(df).groupBy("split").count().collect()}
    assert got == {"train": 699, "val": 150, "test": 151}


def test_splits_disjoint_complete_and_partition_free(spark):
    rows = [(i, int(i % 17 == 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, Class int")
    a = {r.id: r.split for r in sampling.three_way_split(df.repartition(1)).collect()}
    b = {r.id: r.split for r in sampling.three_way_split(df.repartition(9, "id")).collect()}
    assert a == b and len(a) == 3000


def test_folds_balanced(spark):
    rows = [(i, int(i % 10 == 0)) for i in range(1003)]
    df = spark.createDataFrame(rows, "id bigint, Class int")
    counts = sampling.stratified_folds(df).groupBy("Class", "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in counts if r.Class == cls]
        assert max(sizes) - min(sizes) <= 1


def test_cap_keeps_superset_for_larger_cap(spark):
    rows = [(i, int(i % 25 == 0)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, Class int")
    small = {r.id for r in sampling.stratified_cap(df, 1000).collect()}
    big = {r.id for r in sampling.stratified_cap(df, 2000).collect()}
    assert small <= big and len(small) == 960 + 40


def test_downsample_and_weights(spark):
    rows = [(i, int(i < 30)) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, Class int")
    kept = sampling.downsample_majority(df, 1.0).groupBy("Class").count().collect()
    assert {r.Class: r["count"] for r in kept} == {0: 30, 1: 30}
    w = sampling.with_class_weights(df).groupBy("Class").agg(F.sum("weight").alias("s")).collect()
    assert all(r.s == pytest.approx(150.0) for r in w)
