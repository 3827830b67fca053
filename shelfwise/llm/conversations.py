"""Repairs conversations whose turns are missing, repeated, empty or out of order.

A sound conversation is empty, or a user and an assistant speaking in turn,
perhaps after one system message.  Each faulty one is edited at the least cost:
rows are kept, given another role or deleted, and empty ones inserted.  The
cheapest edits are found by depth-first branch and bound over (row, role
before it).

All rows of a conversation go to one task, sorted, and stream through it twice:
first only a code for each row is held, until the edits are known, then the
repaired text is written out behind them.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.streams import map_groups
from shelfwise.session import share_package

#: Edits, in the order in which equally cheap ones are preferred.
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, CUT_COST = 4, 3, 3, 3
#: Faults of a row; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
VISIBLE = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"

#: What was said last: nothing, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak next, by the first letter of the role, and whose turn it is.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
EXPECTED = (USER, USER, ASSISTANT, USER)
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 40


def _steps(row: tuple[str, int] | None, said: int) -> Iterator[tuple[str, int, int, int]]:
    """(edit, cost, rows used, who spoke last) of each edit possible before or at a row."""
    if row is not None:
        initial, fault = row
        yield DELETE, DELETE_COST, 1, said
    yield INSERT, INSERT_COST, 0, EXPECTED[said]
    if row is not None and fault not in (BLANK, DUPLICATE):
        extra = CUT_COST if fault == TRUNCATED else 0
        if initial in FOLLOWS[said]:
            yield KEEP, extra, 1, FOLLOWS[said][initial]
        yield REROLE, REROLE_COST + extra, 1, EXPECTED[said]


def suffix_bounds(rows: list[tuple[str, int]]) -> array:
    """For each row and each state before it, the least cost of all edits from there on."""
    bounds = array("q", [NEVER]) * (4 * len(rows) + 4)
    for at in range(len(rows), -1, -1):
        row = rows[at] if at < len(rows) else None
        own = [0 if row is None and said in COMPLETE else NEVER for said in range(4)]
        for said in range(4):
            for _, cost, used, now in _steps(row, said):
                if used:
                    own[said] = min(own[said], cost + bounds[4 * at + 4 + now])
        for _ in range(2):  # two insertions at one place at most: a question and its answer
            own = [min(own[said], INSERT_COST + own[EXPECTED[said]]) for said in range(4)]
        bounds[4 * at : 4 * at + 4] = array("q", own)
    return bounds


def cheapest_edits(rows: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that repair rows of (initial of the role, fault).

    Branches are taken in the order of their letters, so of two prefixes that
    lead to the same place the earlier one comes first, and a later one that is
    no cheaper is dropped; so is one that can't beat the best repair found.
    """
    bounds = suffix_bounds(rows)
    best_cost, best = bounds[START] + 1, ""
    cheapest_here = array("q", [NEVER]) * len(bounds)
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        at, said, cost, depth, edit = stack.pop()
        node = 4 * at + said
        if cost + bounds[node] >= best_cost or cost >= cheapest_here[node]:
            continue
        cheapest_here[node] = cost
        del path[max(depth - 1, 0) :]
        path.append(edit)
        if at == len(rows) and said in COMPLETE:
            best_cost, best = cost, "".join(path)
            continue
        steps = list(_steps(rows[at] if at < len(rows) else None, said))
        stack += [(at + used, now, cost + more, depth + 1, letter) for letter, more, used, now in reversed(steps)]
    return best_cost, best


def edited(rows: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Rows of (role, text) after the edits."""
    said = START
    for edit in audit:
        role, text = next(rows) if edit != INSERT else ("", "")
        if edit != DELETE:
            said = FOLLOWS[said][role[0]] if edit == KEEP else EXPECTED[said]
            yield role if edit == KEEP else ROLES[said], text


def _numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text, fault), each conversation in order in one task."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault: Column = (
        F.when(~F.col("text").rlike(VISIBLE), BLANK).when(F.col("again") > 1, DUPLICATE)
        .when(~F.col("text").rlike(ENDED), TRUNCATED).otherwise(SOUND))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "again")
    return rows.withColumn("again", again).select(
        "conv_id", F.row_number().over(order).cast("long").alias("place"), "turn", "role", "text", fault.alias("fault"))


FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _with_edits(turns: DataFrame) -> DataFrame:
    """The sorted rows of each conversation behind one that tells its figures and edits."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def judge(groups: Iterator[tuple]) -> Iterator[tuple]:
        for conv, rows in groups:
            codes, faults, pairs = [], Counter(), Counter()
            seen, low, high, last, before = 0, None, None, None, None
            for _, place, turn, role, text, fault in rows:
                if turn is not None and turn != last:
                    seen, last, low, high = seen + 1, turn, turn if low is None else low, turn
                faults[fault] += 1
                initial = role[:1]
                if before is not None:
                    pairs[before + initial in ("su", "ua", "au")] += 1
                before = initial
                codes.append((initial if initial in "sua" else "", fault))
                yield conv, place, role, text, *(None,) * 7
            cost, audit = cheapest_edits(codes)
            gaps = high - low + 1 - seen if seen else 0
            yield conv, 0, None, None, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], pairs[False], cost, audit

    share_package(turns.sparkSession)
    told = map_groups(_numbered(turns), judge, f"conv_id {kind}, place long, role string, text string, "
                      + ", ".join(f"{c} long" for c in FIGURES) + ", audit string", keys=1)
    return told.sortWithinPartitions("conv_id", "place")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the rows (conv_id, turn, role, text) after repair, numbered from 0."""
    def write(groups: Iterator[tuple]) -> Iterator[tuple]:
        for conv, rows in groups:
            audit = next(rows)[-1]
            yield from ((conv, i, *row) for i, row in enumerate(edited((r[2:4] for r in rows), audit)))

    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_groups(_with_edits(turns), write, f"conv_id {kind}, turn long, role string, text string", keys=1)


def repair_report(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)
    for each conversation of (conv_id, turn, role, text).

    Rows are taken by turn, nulls first, then by role and text.  A null role or
    text counts as one space.  ``gaps`` are the turns missing between the first
    and the last, ``illegal`` the neighbours that can't follow each other.  The
    digest is of the repaired rows, each as ``role:text``, one to a line.
    """
    def digest(groups: Iterator[tuple]) -> Iterator[tuple]:
        for conv, rows in groups:
            *_, audit = told = next(rows)
            whole, between = hashlib.sha256(), ""
            for role, text in edited((r[2:4] for r in rows), audit):
                whole.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv, *told[4:], whole.hexdigest()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_groups(_with_edits(turns), digest, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in FIGURES)
                      + ", audit string, repaired_sha256 string", keys=1)
