"""The Merkle manifest against a plain recursive version, on rows built here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rareclass.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest(values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root of ``nodes`` and, per node, the neighbours on each level."""
    if len(nodes) < 2:
        return (nodes or [None])[0], [[] for _ in nodes]
    runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
    root, above = climb([sha(*run) for run in runs])
    return root, [[("".join(run[:s]), "".join(run[s + 1:])), *path] for run, path in zip(runs, above) for s in range(len(run))]


def expected(rows):
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, digest(r))):
        by_source.setdefault(row[1], []).append(digest(row))
    subroots = {s: climb(leaves) for s, leaves in by_source.items()}
    root, above = climb([r for r, _ in subroots.values()])
    return sorted((leaf, subroots[s][0], root, path + end) for (s, leaves), end in zip(by_source.items(), above)
                  for leaf, path in zip(leaves, subroots[s][1]))


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_manifest_equals_the_recursive_tree(spark, scratch_dir, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** block_levels)
    rows = [(k, "big", f"text {k}\n") for k in range(95)] + [(k, f"s{k % 5}", "é\n" * k) for k in range(100, 117)]
    rows += [(None, None, None), (None, "big", "x"), (3, "big", "text 3\n"), (500, "alone", "y" * 100_000), (501, None, "")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns(
        {c: F.lit("clash") for c in ("digest", "tree", "position", "size", "proof", "top", "root")}).repartition(5)
    got = merkle.merkle_manifest(table, ["doc_id", "source", "text"], f"{scratch_dir}/m", keep=("digest",))
    found = got.select("leaf", "subroot", "root", "proof", merkle.fold_proof(F.col("leaf"), F.col("proof")).alias("folded"),
                       merkle.fold_proof(F.lit("0"), F.col("proof")).alias("forged"), merkle.proof_digest(F.col("proof")).alias("all")).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in found) == expected(rows)
    assert all(r.folded == r.root != r.forged for r in found)
    assert all(r["all"] == sha(*[x for level in r.proof for x in level]) for r in found)


def test_single_row_and_no_row(spark, scratch_dir):
    table = spark.createDataFrame([(1, "a")], "doc_id long, source string")
    row = merkle.merkle_manifest(table, ["doc_id"], f"{scratch_dir}/one").first()
    assert row.leaf == row.subroot == row.root == digest([1]) and row.proof == []
    assert merkle.merkle_manifest(table.limit(0), ["doc_id"], f"{scratch_dir}/none").count() == 0
