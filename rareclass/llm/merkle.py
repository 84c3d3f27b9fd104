"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The rows of a source are the leaves of its tree, ascending by id; three neighbours make a
parent. The trees' roots, ordered by source, are the leaves of the tree above. A row's proof
lists the neighbours met on the way up, so whoever holds the root can check a single row
without reading any other.

A level is a window over the leaves: nodes of level k lie 3^k rows apart, so ``lag`` and
``lead`` by that offset give each its neighbours, masked by the node's slot among the three and
by how many there are, and the row of a first child computes the parent. Windows span blocks
of 3^8 leaves, which keeps a tree of any size in bounded pieces; the tops of the blocks are the
leaves of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rareclass.llm.numbering import written_in_order

LEVELS = 8
BLOCK = 3 ** LEVELS


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Lowercase hex SHA-256 of a row's values: ``-`` for null, else byte count, ``:`` and value."""
    texts = [c.cast("string") for c in columns]
    return _hash(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its neighbours on the way up."""
    return F.aggregate(proof, digest, lambda node, level: _hash(level["before"], node, level["after"]))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaves up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "").cast("binary"), 256)


def _climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the ``proof`` inside their block and, on a block's first row, the block's ``top``."""
    along = Window.partitionBy("tree", "block").orderBy("position")
    nodes = nodes.withColumns({"block": F.floor(F.col("position") / BLOCK), "top": F.col("digest")})
    for level in range(LEVELS):
        step = 3 ** level
        index, count = F.floor(F.col("position") / step), F.ceil(F.col("size") / step)
        slot = index % 3
        run = F.least(F.lit(3), count - index + slot)
        is_node, shared = F.col("position") % step == 0, count > 1

        def neighbour(there: Column, move: Column) -> Column:
            return F.when(there, move.over(along)).otherwise("")

        before = F.concat(neighbour(slot == 2, F.lag("top", 2 * step)), neighbour(slot >= 1, F.lag("top", step)))
        after = F.concat(neighbour(slot + 1 < run, F.lead("top", step)), neighbour(slot + 2 < run, F.lead("top", 2 * step)))
        nodes = nodes.withColumns({
            f"level{level}": F.when(is_node & shared, F.struct(before.alias("before"), after.alias("after"))),
            "top": F.when(is_node & (slot == 0), F.when(shared, _hash(F.col("top"), after)).otherwise(F.col("top")))})
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    levels = [f"level{level}" for level in range(LEVELS)]
    proof = F.array(*[F.last(level, ignorenulls=True).over(so_far) for level in levels])
    return nodes.withColumn("proof", F.array_compact(proof)).drop(*levels)


def _grow(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The rounds of blocks that lead from leaves to roots, and the root of each tree."""
    left = nodes.agg(F.max("size")).first()[0] or 0
    rounds = []
    while not rounds or left > 1:
        rounds.append(_climb(nodes))
        path = f"{folder}/round-{len(rounds)}"
        rounds[-1].where(F.col("position") % BLOCK == 0).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
            F.col("top").alias("digest")).write.parquet(path)
        nodes, left = nodes.sparkSession.read.parquet(path), -(-left // BLOCK)
    return rounds, nodes


def _descend(rounds: list[DataFrame], tops: DataFrame, ends: list[str]) -> DataFrame:
    """The leaves with their whole proof and the columns ``ends`` of their tree's root."""
    for nodes in reversed(rounds):
        above = tops.select("tree", F.col("position").alias("block"), F.col("proof").alias("beyond"), *ends)
        tops = nodes.join(above, ["tree", "block"]).withColumn("proof", F.concat("proof", "beyond")).drop("beyond", "block", "top")
    return tops


def merkle_manifest(rows: DataFrame, columns: list[str], folder: str, id_col: str = "doc_id", source_col: str = "source",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """The manifest of ``rows`` over the values of ``columns``, in the order given.

    Columns: ``row`` (a struct of the id, the source and ``keep``), ``leaf``, ``subroot`` (of the
    row's source), ``root`` and ``proof``, an array of the digests ``before`` and ``after`` the
    row's node on each level where it has neighbours or is hashed alone. :func:`fold_proof` of
    the leaf and the proof gives the root.

    Null values, ids and sources count like any other; null sources and ids come first. Rows
    with equal ids are ordered by their digest, and exact repeats are leaves of their own. Texts
    are hashed whole, however long. An empty table has an empty manifest. ``folder`` is a new
    folder that all executors share.
    """
    tree = F.struct(F.col(source_col).isNotNull().alias("named"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("name"))
    leaves = rows.select(F.struct(id_col, source_col, *keep).alias("row"), tree.alias("tree"),
                         row_digest(*[F.col(c) for c in columns]).alias("digest"))
    leaves = written_in_order(leaves, "tree", [F.col(f"row.{id_col}"), F.col("digest")], f"{folder}/leaves")
    rounds, subroots = _grow(leaves, f"{folder}/sources")
    sources = written_in_order(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest"),
                               "tree", [F.col("source")], f"{folder}/subroots")
    above, root = _grow(sources, f"{folder}/dataset")
    root = root.select("tree", "position", F.array().cast("array<struct<before:string,after:string>>").alias("proof"),
                       F.col("digest").alias("root"))
    proved = _descend(above, root, ["root"]).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), "proof", F.col("digest").alias("subroot"), "root")
    return _descend(rounds, proved, ["subroot", "root"]).select("row", F.col("digest").alias("leaf"), "subroot", "root", "proof")
