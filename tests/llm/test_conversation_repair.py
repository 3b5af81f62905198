"""Conversation repair against brute force, on turns made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from tessera.llm.conversation_repair import cheapest_repair, plan_repairs, repair_conversations, repair_report

FORM = re.compile("(s?(ua)+)?")


def brute_force(codes):
    """The least (cost, audit) over all ways to treat each turn, with up to two turns inserted before each and at the end."""
    best = None
    gaps = [("", "", 0), ("I", "u", 2), ("I", "a", 2), ("II", "ua", 4), ("II", "au", 4)]
    ways = []
    for initial, fault in codes:
        own = [("D", "", 3)]
        if fault != 2:
            own += [("K", initial, fault), ("R", "u", 2 + fault), ("R", "a", 2 + fault)]
        ways += [gaps, own]
    for picked in itertools.product(*ways, gaps):
        if FORM.fullmatch("".join(p[1] for p in picked)):
            found = (sum(p[2] for p in picked), "".join(p[0] for p in picked))
            best = found if best is None or found < best else best
    return best


def test_cheapest_repair_equals_brute_force():
    draw = random.Random(3)
    kinds = [(i, f) for i in "sua-" for f in (0, 1, 2)]
    cases = [[k] for k in kinds] + [list(p) for p in itertools.product(kinds, repeat=2)]
    cases += [[draw.choice(kinds) for _ in range(3)] for _ in range(60)] + [[draw.choice(kinds[:7]) for _ in range(4)] for _ in range(6)]
    for case in cases:
        assert cheapest_repair(bytes(kinds.index(k) for k in case)) == brute_force(case), case
    assert cheapest_repair(b"") == (0, "")


@pytest.mark.parametrize("initials", ["s", "u", "ua", "sua", "uaas", "uuuaaa"])
def test_long_conversations_end_soon(initials):
    place = {"s": 0, "u": 3, "a": 6}
    cost, audit = cheapest_repair(bytes(place[i] for i in initials) * 3000)
    assert len(audit) >= 3000 * len(initials) and cost >= 0


TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 5, "assistant", "So."), (1, 6, "user", "cut off"),
    (2, None, None, None), (2, 3, "", "No role."),
    (3, 4, "user", " \t\n"),
    (4, 0, "user", "Hi."), (4, 0, "user", "Hi."), (4, 1, "assistant", "Ho!\n"),
    (None, 7, "assistant", "Alone."),
]


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports_and_repaired_turns(spark):
    # The column names that the operator uses itself are taken by others here.
    turns = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, audit string, fault int")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 6, "KKKDD", digest("system:Be brief.", "user:Why?", "assistant:So.")),
        2: (0, 1, 0, 0, 1, 6, "DD", digest("")),
        3: (0, 1, 0, 0, 0, 3, "D", digest("")),
        4: (0, 0, 1, 0, 1, 3, "KDK", digest("user:Hi.", "assistant:Ho!\n")),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Alone.")),
    }
    rows = repair_conversations(turns, plan_repairs(turns)).where("conv_id is null").orderBy("position").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, "I", "user", ""), (1, "K", "assistant", "Alone.")]
    assert repair_report(turns.limit(0)).collect() == []


def test_one_very_long_turn_and_many_copies(spark):
    rows = [(1, 0, "user", "long " * 400_000 + ".")] + [(1, 1, "assistant", "Same.")] * 500
    report = repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()[0]
    assert (report.duplicate, report.illegal, report.cost, report.audit) == (499, 499, 1497, "KK" + "D" * 499)
