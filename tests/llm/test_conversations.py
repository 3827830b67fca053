"""Repaired conversations against exhaustive search.  All turns are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

from pyspark.sql import functions as F

from shelfwise.llm import conversations
from shelfwise.llm.conversations import BLANK, DUPLICATE, SOUND, TRUNCATED

RANDOM = random.Random(11)


def exhaustive(rows):
    """The least (cost, letters) over all edits whose result is a sound conversation."""
    @lru_cache(None)
    def best(at, said, inserted):
        options = [(0, "")] if at == len(rows) and re.fullmatch("|a", said) else []
        answer = "a" if said == "u" else "u"
        if inserted < 3:
            cost, rest = best(at, answer, inserted + 1)
            options.append((cost + 3, "I" + rest))
        if at < len(rows):
            initial, fault = rows[at]
            cost, rest = best(at + 1, said, 0)
            options.append((cost + 4, "D" + rest))
            if fault not in (BLANK, DUPLICATE):
                more = 3 * (fault == TRUNCATED)
                if initial == answer or (initial == "s" and not said):
                    cost, rest = best(at + 1, initial, 0)
                    options.append((cost + more, "K" + rest))
                cost, rest = best(at + 1, answer, 0)
                options.append((cost + more + 3, "R" + rest))
        return min(options, default=(10**9, ""))

    return best(0, "", 0)


def test_edits_are_the_cheapest():
    for _ in range(3000):
        rows = [(RANDOM.choice(["s", "u", "a", "u", "a", ""]), RANDOM.choice([SOUND, SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED]))
                for _ in range(RANDOM.randint(0, 9))]
        assert conversations.cheapest_edits(rows) == exhaustive(tuple(rows)), rows


def test_a_very_long_conversation():
    cost, audit = conversations.cheapest_edits([("u", SOUND), ("a", SOUND), ("a", TRUNCATED)] * 30_000)
    assert len(audit) >= 90_000 and cost == 30_000 * 4


def plainly(rows):
    """Figures, edits and repaired text of rows (turn, role, text), one at a time."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    codes, seen = [], set()
    for _, role, text in rows:
        shown = re.sub("[\x20\x09-\x0D]", "", text)
        codes.append((role[:1], BLANK if not shown else DUPLICATE if (role, text) in seen else SOUND if shown[-1] in ".!?" else TRUNCATED))
        seen.add((role, text))
    cost, audit = exhaustive(tuple(codes))
    turns = {t for t, *_ in rows if t is not None}
    left, lines = iter(rows), []
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit != "D":
            other = "assistant" if lines and lines[-1][0] == "u" else "user"
            lines.append(f"{role if edit == 'K' else other}:{text}")
    faults = [f for _, f in codes]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)),
            sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest(), lines)


def test_reports_and_repaired_turns(spark):
    says = ["Yes.", "No!", "Why", " \n", "", None, "Why is é so?  \t", "Yes."]
    rows = [(c, RANDOM.choice([None, 0, 1, 2, 3, 4, 7, 9]), RANDOM.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]),
             RANDOM.choice(says)) for c in [None, *range(60)] for _ in range(RANDOM.randint(1, 8))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    wanted = {c: plainly([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(table).collect()} == {c: w[:-1] for c, w in wanted.items()}
    repaired = conversations.repaired_turns(table).orderBy("conv_id", "turn").collect()
    for conv, want in wanted.items():
        assert [f"{r.role}:{r.text}" for r in repaired if r.conv_id == conv] == want[-1]


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(table).count() == 0
    assert conversations.repaired_turns(table.withColumn("fault", F.lit(1))).count() == 0
