"""Cheapest edits against a plain search over all of them, and whole repairs of made-up conversations."""

import heapq
import itertools
import random

import pytest

from aeroframe.llm import turn_edits
from aeroframe.llm.conversation_repair import repair_conversations
from aeroframe.llm.queries import repaired_chats

ROLES = " sua"


def plain_search(turns):
    """Tries edits in order of cost and then letters until the roles are sound."""
    ways, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(ways)
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        if (at, last) in seen:
            continue
        seen.add((at, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(ways, (cost + 3, letters + "I", at, wanted))
        if at == len(turns):
            continue
        heapq.heappush(ways, (cost + 4, letters + "D", at + 1, last))
        if turns[at] != "8":
            role, cut_off = ROLES[int(turns[at]) // 2], int(turns[at]) % 2 * 3
            heapq.heappush(ways, (cost + cut_off + 3, letters + "R", at + 1, wanted))
            if role == wanted or (role == "s" and last == ""):
                heapq.heappush(ways, (cost + cut_off, letters + "K", at + 1, role))


def test_equals_a_search_over_all_edits():
    short = ("".join(turns) for size in range(4) for turns in itertools.product("012345678", repeat=size))
    draw = random.Random(1)
    long = ("".join(draw.choices("012345678", k=draw.randrange(4, 14))) for _ in range(3000))
    for turns in itertools.chain(short, long):
        assert turn_edits.cheapest_edits(turns) == plain_search(turns), turns


def test_long_conversations_take_one_pass():
    cost, letters = turn_edits.cheapest_edits("46" * 100_000 + "4")
    assert (cost, len(letters)) == (3, 200_002)


@pytest.fixture(scope="module")
def chats(spark):
    # Made-up chats; the column ``place`` clashes with the operator's own.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 3, "assistant", "Hello and"), (2, None, "user", " \t"),
        (3, 5, None, None), (3, 6, None, "Who?"),
        (None, 1, "assistant", "Yes."),
    ]
    return spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, place int")


def test_faults_edits_and_repaired_turns(chats):
    repair = repair_conversations(chats)
    columns = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    got = {r["id"]: tuple(r[c] for c in columns[1:]) for r in repair.reports.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 11, "DKDK"),
        3: (0, 1, 0, 0, 1, 8, "DD"),
        None: (0, 0, 0, 0, 0, 3, "IK"),
    }
    turns = {}
    for r in sorted(repair.turns.collect(), key=lambda r: r["number"]):
        turns.setdefault(r["id"], []).append((r["role"], r["text"]))
    assert turns[2] == [("user", "Hi!"), ("assistant", "Hello and")]
    assert turns[None] == [("user", ""), ("assistant", "Yes.")]
    assert 3 not in turns


def test_every_asked_conversation_is_reported(chats, spark):
    ids = chats.select("conv_id").unionAll(spark.createDataFrame([(77,)], "conv_id long"))
    out = {r["conv_id"]: r for r in repaired_chats(chats, ids).collect()}
    assert len(out) == 5 and (out[77]["cost"], out[77]["audit"]) == (0, "")
    assert out[77]["repaired_sha256"] == out[3]["repaired_sha256"]
    assert repaired_chats(chats.limit(0), ids.limit(0)).count() == 0
