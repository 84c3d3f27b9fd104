"""Repairing the structure of conversations at the least cost, by weighted interval parsing.

A sound conversation is empty, or a system turn, if any, and then pairs of a user and an
assistant turn. The repair grammar is in Chomsky normal form: a nonterminal [p, q] derives the
turns that lead from state p to state q, by the rules [p, r] -> [p, q] [q, r] and one terminal
rule for each edit of a turn. A cell of the chart holds, for each nonterminal, the cheapest
edits of a span, and of equally cheap ones the least in ASCII; inserted turns enter by closing
every cell under insertion. Cells are combined bottom-up by span length. As a nonterminal names
the states at both ends, every way to split a span gives the same cell, so one split per span is
enough, and a long conversation is parsed in blocks of turns whose cells then meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rareclass.llm.numbering import written_in_order

SPACE = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
INITIALS = "sua"
BLOCK, FAN_IN = 256, 64

# States: 0 before any turn, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
NEXT = {"s": [(0, 1)], "u": [(0, 2), (1, 2), (3, 2)], "a": [(2, 3)]}
ENDS = (0, 3)

Cell = dict[tuple[int, int], tuple[int, str]]


def _offer(cell: Cell, ends: tuple[int, int], cost: int, edits: str) -> None:
    if ends not in cell or (cost, edits) < cell[ends]:
        cell[ends] = cost, edits


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans."""
    cell: Cell = {}
    for (p, q), (cost, edits) in left.items():
        for (start, r), (more, then) in right.items():
            if start == q:
                _offer(cell, (p, r), cost + more, edits + then)
    return cell


@lru_cache(maxsize=1)
def insertions() -> Cell:
    """What inserted turns alone can derive: from every state to every later one."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    for _ in range(3):
        for (p, q), (cost, edits) in list(cell.items()):
            for start, r in NEXT["u"] + NEXT["a"]:
                if start == q:
                    _offer(cell, (p, r), cost + INSERT, edits + "I")
    return cell


@lru_cache(maxsize=None)
def turn_cell(code: str) -> Cell:
    """The cell of one turn and of what may be inserted after it. See :func:`_code`."""
    fault, initial = divmod(int(code, 16), 4)
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault != 1:
        extra = CUT_OFF if fault == 2 else 0
        for ends in NEXT["u"] + NEXT["a"]:
            _offer(cell, ends, RETYPE + extra, "R")
        for ends in NEXT[INITIALS[initial]] if initial < 3 else []:
            _offer(cell, ends, extra, "K")
    return combine(cell, insertions())


def parse(cells: list[Cell]) -> Cell:
    """The cell of a row of adjacent spans, combined pair by pair, shorter spans first."""
    while len(cells) > 1:
        pairs = [combine(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0]


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and edits of the best sound conversation."""
    whole = combine(insertions(), cell)
    return min(whole[0, end] for end in ENDS if (0, end) in whole)


def _code(initial: Column, must_go: Column, cut_off: Column) -> Column:
    """One hex digit: the place of the role's initial in ``INITIALS`` (3: none), plus 4 if the turn must go, 8 if cut off."""
    place = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), initial), F.lit(0)), F.lit(4)) - 1
    place = F.when(F.coalesce(initial, F.lit("")) == "", 3).otherwise(place)
    return F.lower(F.hex(place + F.when(must_go, 4).when(cut_off, 8).otherwise(0)))


_SPAN = "talk struct<conv:{key}>, block long, cells array<struct<p:int,q:int,cost:long,edits:string>>"


def _chart(spans: DataFrame, schema: str, read) -> DataFrame:
    """One row per span with the cell that ``read`` makes of its third column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [[{"p": p, "q": q, "cost": cost, "edits": edits} for (p, q), (cost, edits) in parse(read(span.as_py())).items()]
                     for span in batch.column(2)]
            kind = pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cells, kind)], ["talk", "block", "cells"])
    return spans.mapInArrow(run, schema)


def _turn_cells(codes: str) -> list[Cell]:
    return [turn_cell(code) for code in codes]


def _stored_cells(spans: list) -> list[Cell]:
    return [{(c["p"], c["q"]): (c["cost"], c["edits"]) for c in span["cells"]} for span in spans]


def _edit_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit: the turn it applies to (inserted ones: a number below 0) and its role, if that is new."""
    for batch in batches:
        for row, edits in enumerate(batch.column(1)):
            edits = edits.as_py()
            kept = len(edits) - edits.count("D")
            position, place, found = 0, -(kept % 2), []
            for step, edit in enumerate(edits):
                role = None if edit in "KD" else ("user", "assistant")[place % 2]
                found.append((step, edit, -1 - step if edit == "I" else position, role))
                position += edit != "I"
                place += edit != "D"
            for low in range(0, len(found), 65536):
                step, edit, position_, role = zip(*found[low:low + 65536])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([row] * len(step))), pa.array(step, pa.int64()), pa.array(edit),
                    pa.array(position_, pa.int64()), pa.array(role, pa.string())], ["talk", "step", "edit", "position", "new_role"])


def repair_conversations(turns: DataFrame, folder: str, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after the cheapest repair.

    Keeping a turn costs nothing, another role (user or assistant) 3, deleting it 4, and an empty
    inserted turn 3; a text kept though it was cut off costs 3 more. Blank turns and turns seen
    before in the conversation must go. Roles are told by their first letter.

    The first table has a row per conversation: ``gaps`` (turn numbers missing between the
    least and the greatest), ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault:
    no visible character; role and text seen earlier; last visible character not one of ``.!?``),
    ``illegal`` (neighbours whose roles may not meet), ``cost`` and ``audit``, one letter per edit in
    order: K kept, R another role, D deleted, I inserted. The second has a row per edit: ``step``,
    ``edit``, and the turn's number, role and text.

    Turns come in order of their number, null first, then by role and text; those that are
    equal in all are repeats. A null role or text counts as one space, so such a turn needs a
    role, or must go. Null conversation ids form a conversation. Texts are read whole. Empty tables
    give empty tables. ``folder`` is a new folder that all executors share.
    """
    spark = turns.sparkSession
    key = turns.schema[conv_col].dataType.simpleString()
    text, role = F.coalesce(F.col(text_col), F.lit(" ")), F.coalesce(F.col(role_col), F.lit(" "))
    rows = turns.select(F.struct(F.col(conv_col).alias("conv")).alias("talk"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    rows = written_in_order(rows, "talk", [F.col("turn"), F.col("role"), F.col("text")], f"{folder}/turns",
                            [F.col("turn"), F.col("role"), F.substring("text", 1, 32)])

    end = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    seen = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    marks = rows.select("talk", "position", "turn", F.left("role", F.lit(1)).alias("initial"), end.alias("end"), seen.alias("seen"))
    first = marks.groupBy("talk", "seen").agg(F.min("position").alias("position")).select("talk", "position", F.lit(True).alias("first"))
    blank, repeat = F.col("end") == "", F.col("first").isNull()
    cut_off = ~blank & ~repeat & ~F.col("end").isin(".", "!", "?")
    marks.join(first, ["talk", "position"], "left").select(
        "talk", "position", "turn", "initial", blank.alias("blank"), (repeat & ~blank).alias("duplicate"), cut_off.alias("truncated"),
    ).write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")

    code = _code(F.col("initial"), F.col("blank") | F.col("duplicate"), F.col("truncated"))
    one = F.struct("position", code.alias("code"))
    blocks = marks.groupBy("talk", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(one)), lambda x: x["code"]), "").alias("codes"))
    schema = _SPAN.format(key=key)
    chart, left = _chart(blocks, schema, _turn_cells), marks.agg(F.max("position")).first()[0] or 0
    left = left // BLOCK
    while left:
        joined = chart.groupBy("talk", F.floor(F.col("block") / FAN_IN).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct(F.col("block").alias("at"), "cells"))).alias("spans"))
        chart, left = _chart(joined, schema, _stored_cells), left // FAN_IN

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [cheapest(_stored_cells([{"cells": cells.as_py()}])[0]) for cells in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([b[0] for b in best], pa.int64()),
                                              pa.array([b[1] for b in best], pa.string())], ["talk", "cost", "audit"])

    chart.mapInArrow(decide, f"talk struct<conv:{key}>, cost long, audit string").write.parquet(f"{folder}/repairs")
    repairs = spark.read.parquet(f"{folder}/repairs")

    after = marks.select("talk", (F.col("position") - 1).alias("position"), F.col("initial").alias("next"))
    pairs = marks.join(after, ["talk", "position"]).where(~F.concat("initial", "next").isin("su", "ua", "au"))
    illegal = pairs.groupBy("talk").agg(F.count(F.lit(1)).alias("illegal"))
    counts = marks.groupBy("talk").agg(
        *[F.count_if(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        (F.max("turn") - F.min("turn") + 1).alias("span"))
    numbers = marks.where(F.col("turn").isNotNull()).groupBy("talk", "turn").count().groupBy("talk").agg(F.count(F.lit(1)).alias("numbers"))
    summary = repairs.join(counts, "talk").join(numbers, "talk", "left").join(illegal, "talk", "left").select(
        F.col("talk.conv").alias(conv_col), F.coalesce(F.col("span") - F.col("numbers"), F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated", F.coalesce("illegal", F.lit(0)).cast("long").alias("illegal"), "cost", "audit")

    steps = repairs.select("talk", "audit").mapInArrow(
        _edit_steps, f"talk struct<conv:{key}>, step long, edit string, position long, new_role string")
    repaired = steps.join(rows.select("talk", "position", "turn", "role", "text"), ["talk", "position"], "left").select(
        F.col("talk.conv").alias(conv_col), "step", "edit", F.col("turn").alias(turn_col),
        F.coalesce("new_role", "role").alias(role_col), F.coalesce("text", F.lit("")).alias(text_col))
    return summary, repaired


def joined_digests(lines: DataFrame, key_col: str, order_col: str, line_col: str) -> DataFrame:
    """``(key_col, sha256)``: the digest of each key's lines, joined by line breaks in order.

    A digest has to read its lines one after another, so a key's lines go to one task, which
    reads them as a stream and holds a batch at a time.
    """
    kind = lines.schema[key_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        schema = None
        for batch in batches:
            schema, done = batch.schema, []
            for key, line in zip(batch.column(0), batch.column(1)):
                key = key.as_py()
                if digest is None or key != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
            yield _digest_rows(done, schema)
        if digest is not None:
            yield _digest_rows([(current, digest.hexdigest())], schema)

    ordered = lines.select(F.struct(F.col(key_col).alias("key")).alias("group"), key_col, line_col, F.col(order_col).alias("place"))
    ordered = ordered.repartition("group").sortWithinPartitions("group", "place")
    return ordered.select(key_col, line_col).mapInArrow(run, f"{key_col} {kind}, sha256 string")


def _digest_rows(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    keys, digests = zip(*done) if done else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, schema.field(0).type), pa.array(digests, pa.string())], [schema.names[0], "sha256"])
