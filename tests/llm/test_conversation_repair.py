"""Conversation repair against an enumeration of all edits and a plain left-to-right search.

All turns are made up for these tests.
"""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from rareclass.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")
GAPS = ["", "u", "a", "ua", "au"]


def fault(text, seen):
    visible = text.strip(" \t\n\x0b\x0c\r")
    return 1 if not visible or seen else 2 if visible[-1] not in ".!?" else 0


def every_repair(turns):
    """The best ``(cost, audit)`` over all edits of up to three ``(initial, fault)`` turns."""
    choices = [[("D", "", 4)] + ([] if f == 1 else [("K", i, 3 * (f == 2)), *[("R", r, 3 + 3 * (f == 2)) for r in "ua"]]) for i, f in turns]
    best = None
    for edits in itertools.product(*choices):
        for gaps in itertools.product(GAPS, repeat=len(turns) + 1):
            roles = gaps[0] + "".join(e[1] + g for e, g in zip(edits, gaps[1:]))
            if SOUND.fullmatch(roles):
                cost = sum(e[2] for e in edits) + 3 * sum(map(len, gaps))
                audit = "I" * len(gaps[0]) + "".join(e[0] + "I" * len(g) for e, g in zip(edits, gaps[1:]))
                best = min(best or (cost, audit), (cost, audit))
    return best


def walk(turns):
    """The best ``(cost, audit, roles)``, turn by turn from the left."""
    def close(states):
        for _ in range(3):
            for state, (cost, audit, roles) in list(states.items()):
                role, to = ("a", 3) if state == 2 else ("u", 2)
                offer(states, to, (cost + 3, audit + "I", roles + role))
        return states

    def offer(states, to, value):
        states[to] = min(states.get(to, value), value)

    states = close({0: (0, "", "")})
    for initial, f in turns:
        after = {}
        for state, (cost, audit, roles) in states.items():
            offer(after, state, (cost + 4, audit + "D", roles))
            role, to = ("a", 3) if state == 2 else ("u", 2)
            if f != 1:
                offer(after, to, (cost + 3 + 3 * (f == 2), audit + "R", roles + role))
                if initial == role or (initial == "s" and state == 0):
                    offer(after, 1 if initial == "s" else to, (cost + 3 * (f == 2), audit + "K", roles + initial))
        states = close(after)
    return min(states[s] for s in (0, 3) if s in states)


def test_cells_give_the_best_of_all_repairs():
    for length in range(4):
        for turns in itertools.product(itertools.product("sua ", (0, 1, 2)), repeat=length):
            if length < 3 or random.Random(str(turns)).random() < 0.03:
                cells = [repair.turn_cell(format(("sua ".index(i)) + 4 * f, "x")) for i, f in turns]
                got = repair.cheapest(repair.parse(cells or [repair.insertions()]))
                assert got == every_repair(turns) == walk(turns)[:2], turns


def plain(turns):
    """What the operator should report of one conversation, and its repaired lines."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda t: (t[0] is not None, t))
    counts, seen, marks = [0, 0, 0], set(), []
    for _, role, text in turns:
        f = fault(text, (role, text) in seen)
        counts[0] += not text.strip(" \t\n\x0b\x0c\r")
        counts[1] += f == 1 and bool(text.strip(" \t\n\x0b\x0c\r"))
        counts[2] += f == 2
        seen.add((role, text))
        marks.append((role[:1], f))
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marks, marks[1:]))
    cost, audit, roles = walk(marks)
    lines, at, place = [], 0, 0
    for edit in audit:
        if edit != "D":
            own = turns[at][1:] if edit != "I" else (None, "")
            lines.append(f"{own[0] if edit == 'K' else {'u': 'user', 'a': 'assistant'}[roles[place]]}:{own[1]}")
            place += 1
        at += edit != "I"
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("block, fan_in", [(256, 64), (4, 2)])
def test_repair_equals_a_walk_from_the_left(spark, scratch_dir, monkeypatch, block, fan_in):
    monkeypatch.setattr(repair, "BLOCK", block)
    monkeypatch.setattr(repair, "FAN_IN", fan_in)
    rng = random.Random(5)
    rows = []
    for conv in [None, *range(25)]:
        for turn in range(rng.choice([1, 2, 5, 9, 40])):
            rows.append((conv, rng.choice([turn, turn, turn, turn // 2, None]), rng.choice(["user", "assistant", "user", "assistant", "system", None, ""]),
                         rng.choice(["Hi there.", "Yes!", "and then", " \n\t", "", None, f"Turn {turn}?", f"More {turn}. \n"])))
    rows.append((99, 0, "user", "long " * 40_000 + "."))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns(
        {c: F.lit(1) for c in ("position", "talk", "size", "edit")}).repartition(4)
    summary, repaired = repair.repair_conversations(table, f"{scratch_dir}/r")
    lines = repaired.where("edit != 'D'").select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = {r.conv_id: r.sha256 for r in repair.joined_digests(lines, "conv_id", "step", "line").collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in summary.collect()}
    talks = {}
    for conv, *turn in rows:
        talks.setdefault(conv, []).append(tuple(turn))
    assert got == {conv: plain(turns) for conv, turns in talks.items()}


def test_no_turns(spark, scratch_dir):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    summary, repaired = repair.repair_conversations(table, f"{scratch_dir}/none")
    assert summary.count() == repaired.count() == 0
