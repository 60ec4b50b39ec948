"""Conversation repair against trying every edit, on made-up conversations."""

import heapq
import random
import re
from itertools import product

import pytest

from tickweave.llm import conversations as c

SOUND = re.compile("(s?(ua)+)?")


def searched(letters):
    """Cheapest and then first audit by a search over single edits."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        if at == len(letters) and SOUND.fullmatch(out):
            return cost, audit, out
        if not (SOUND.fullmatch(out) or SOUND.fullmatch(out + "a") or SOUND.fullmatch(out + "ua")):
            continue
        if len(out) < len(letters) + 3:
            for role in "ua":
                heapq.heappush(queue, (cost + 5, audit + "I", at, out + role))
        if at < len(letters):
            x = letters[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, out))
            if x != "x":
                extra = 5 * x.isupper()
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, out + x.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, out + role))


def test_edits_are_the_cheapest_and_first_by_alphabet():
    draw = random.Random(2)
    cases = ["".join(x) for n in range(4) for x in product("suaxoUA", repeat=n)]
    cases += ["".join(draw.choices("suaxouuaaUSAO", k=draw.randrange(4, 9))) for _ in range(150)]
    for letters in cases:
        cost, edits, roles = c.cheapest_edits(letters)
        assert (cost, "".join(edits), "".join(roles)) == searched(letters), letters


def test_long_runs_are_passed_in_one_go():
    cost, edits, roles = c.cheapest_edits("s" + "u" * 100_001 + "a" * 3)
    assert cost == 50_001 and len(edits) == 100_005
    assert SOUND.fullmatch("".join(roles))


ROWS = [  # conv_id, turn, role, text
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 5, "assistant", "Yes"), (2, 6, "assistant", "Yes. \n"),
    (3, None, "user", None), (3, None, None, "What?"), (3, 4, "user", "\t"),
    (None, 1, "user", "Who?"), (None, 2, "user", "You."), (4, 3, "tool", "ok!"), (4, 4, "", "odd.")]


@pytest.fixture
def turns(spark):
    return spark.createDataFrame([(*r, "x", 1) for r in ROWS],
                                 "conv_id long, turn long, role string, text string, letter string, place int")


def test_report(turns):
    found = {r["conv_id"]: tuple(r)[1:8] for r in c.repair_report(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (4, 0, 1, 1, 2, 4, "KDDK"),
        3: (0, 2, 0, 0, 2, 6, "DDD"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
        4: (0, 0, 0, 0, 1, 2, "RR")}


def test_repaired_turns(turns):
    rows = c.repaired(turns, c.repair_report(turns)).orderBy("conv_id", "place", "part").collect()
    found = {}
    for r in rows:
        found.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert found == {
        None: [("user", "Who?"), ("assistant", "You.")],
        1: [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello.")],
        2: [("user", "Hi?"), ("assistant", "Yes. \n")],
        4: [("user", "ok!"), ("assistant", "odd.")]}


def test_new_turns_are_empty(spark):
    rows = [(1, 1, "system", "A."), (1, 2, "user", "B."), (1, 3, "assistant", "C."), (1, 4, "user", "D."), (2, 1, "user", "Only.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = c.repair_report(turns)
    assert {r["conv_id"]: r["audit"] for r in report.collect()} == {1: "KKKD", 2: "D"}
    assert c.repair_report(turns.filter("false")).count() == 0
    # Made-up answer of the search: one new turn costs more than any single turn, so it stands only between many.
    forced = report.selectExpr("conv_id", "array('KI') as edits", "array('ua') as roles").filter("conv_id = 2")
    found = c.repaired(turns, forced).orderBy("part").collect()
    assert [(r["role"], r["text"]) for r in found] == [("user", "Only."), ("assistant", "")]
