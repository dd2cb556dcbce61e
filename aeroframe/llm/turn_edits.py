"""The cheapest edits that give a conversation's turns a sound order of roles.

Sound are an optional system turn followed by one or more pairs of user and
assistant, and an empty conversation. A turn is one symbol: its role and
whether its text is cut off, or that it has to go. Edits are letters: Keep (free),
Rerole to user or assistant, Delete, and Insert an empty user or assistant turn.

The search keeps, for each kind of turn that the repaired conversation can end
with so far, the least cost to get there. Less their minimum, these four numbers
take only a few different values. So for every block of four symbols and every
such vector, the vector behind the block is computed beforehand (the method of
the Four Russians), and a long conversation is read four turns at a time. Then
the blocks are expanded from the last to the first to mark every state that lies
on a cheapest way, ties included, and the marks are followed from the start,
always by the smallest letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np

# What a repaired conversation ends with. A turn's role has the same numbers, 0 standing for an unknown role.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The state behind one more user or assistant turn.
NEXT = (USER, USER, ASSISTANT, USER)
MUST_GO = 8
SYMBOLS = 9
BLOCK = 4

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
# From any state the others' ways on can be had for at most this much: two turns inserted and a system turn deleted.
WIDEST = 2 * INSERT + DELETE
NEVER = 1 << 20


def symbol(role: int, cut_off: bool) -> int:
    return 2 * role + cut_off


def _edits(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, state behind it) of every edit of one turn."""
    yield "D", DELETE, state
    if turn == MUST_GO:
        return
    role, cut_off = divmod(turn, 2)
    if role == NEXT[state] or (role == SYSTEM and state == NOTHING):
        yield "K", CUT_OFF * cut_off, role
    yield "R", REROLE + CUT_OFF * cut_off, NEXT[state]


def _with_inserts(costs: list[int]) -> list[int]:
    costs = list(costs)
    for state in (*STATES, *STATES):
        costs[NEXT[state]] = min(costs[NEXT[state]], costs[state] + INSERT)
    return costs


def _normalised(costs: list[int]) -> tuple[tuple[int, ...], int]:
    """The costs less their minimum, and that minimum; states that cannot be on a cheapest way become ``NEVER``."""
    least = min(costs)
    return tuple(c - least if c - least <= WIDEST else NEVER for c in costs), least


class EditTables:
    """Cost vectors, and the vector and added cost behind every turn and every block of turns."""

    def __init__(self):
        start, _ = _normalised(_with_inserts([0, NEVER, NEVER, NEVER]))
        self.vectors, numbers, steps = [start], {start: 0}, []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for turn in range(SYMBOLS):
                costs = [NEVER] * len(STATES)
                for state in STATES:
                    for _, cost, then in _edits(turn, state):
                        costs[then] = min(costs[then], vector[state] + cost)
                after, added = _normalised(_with_inserts(costs))
                if after not in numbers:
                    numbers[after] = len(self.vectors)
                    self.vectors.append(after)
                row.append((numbers[after], added))
            steps.append(row)
        self.steps = steps

        table = np.array(steps)
        after, added = np.arange(len(steps))[:, None], np.zeros((len(steps), 1), np.int64)
        for _ in range(BLOCK):
            added = (added[:, :, None] + table[after, :, 1]).reshape(len(steps), -1)
            after = table[after, :, 0].reshape(len(steps), -1)
        self.block_after, self.block_added = after.tolist(), added.tolist()


@lru_cache(maxsize=1)
def edit_tables() -> EditTables:
    return EditTables()


def _with_inserting(vector: int, marked: frozenset[int]) -> frozenset[int]:
    """``marked`` and the states from which an inserted turn leads there on a cheapest way."""
    costs = edit_tables().vectors[vector]
    for _ in STATES:
        marked |= {s for s in STATES if NEXT[s] in marked and costs[s] + INSERT == costs[NEXT[s]]}
    return marked


@lru_cache(maxsize=None)
def _marked_before(vector: int, turn: int, marked: frozenset[int]) -> frozenset[int]:
    """The states before a turn that lie on a cheapest way to a marked state behind it."""
    return _with_inserting(vector, frozenset(s for s in STATES if any(_cheapest(vector, turn, marked, s))))


def _cheapest(vector: int, turn: int, marked: frozenset[int], state: int) -> Iterator[tuple[str, int]]:
    tables = edit_tables()
    after, added = tables.steps[vector][turn]
    for letter, cost, then in _edits(turn, state):
        if then in marked and tables.vectors[vector][state] + cost == tables.vectors[after][then] + added < NEVER:
            yield letter, then


@lru_cache(maxsize=None)
def _smallest_edits(vector: int, turn: int, here: frozenset[int], behind: frozenset[int], state: int) -> tuple[str, int]:
    """The smallest letters that take a marked state past a turn on a cheapest way, and the state behind it."""
    ways = list(_cheapest(vector, turn, behind, state))
    costs, then = edit_tables().vectors[vector], NEXT[state]
    if then in here and costs[state] + INSERT == costs[then]:
        ways.append(("I", then))
    letter, then = min(ways)
    if letter != "I":
        return letter, then
    letters, then = _smallest_edits(vector, turn, here, behind, then)
    return "I" + letters, then


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, letters) of the cheapest edits of a conversation, whose turns are digits; ties go to the ASCII-least letters."""
    tables = edit_tables()
    at, cost, blocks = 0, 0, []
    for start in range(0, len(turns), BLOCK):
        block = turns[start : start + BLOCK]
        blocks.append((at, block))
        if len(block) == BLOCK:
            number = int(block, SYMBOLS)
            at, added = tables.block_after[at][number], tables.block_added[at][number]
            cost += added
        else:
            for turn in map(int, block):
                at, added = tables.steps[at][turn]
                cost += added
    ends = tables.vectors[at]
    rest = min(ends[NOTHING], ends[ASSISTANT])
    done = frozenset(s for s in (NOTHING, ASSISTANT) if ends[s] == rest)

    marks, path = [_with_inserting(at, done)], []
    for vector, block in reversed(blocks):
        inner = []
        for turn in map(int, block):
            inner.append((vector, turn))
            vector = tables.steps[vector][turn][0]
        for vector, turn in reversed(inner):
            path.append((vector, turn))
            marks.append(_marked_before(vector, turn, marks[-1]))
    path.reverse()
    marks.reverse()

    state, letters = NOTHING, []
    for i, (vector, turn) in enumerate(path):
        edits, state = _smallest_edits(vector, turn, marks[i], marks[i + 1], state)
        letters.append(edits)
    while state not in done:
        letters.append("I")
        state = NEXT[state]
    return cost + rest, "".join(letters)


def repaired_turns(turns: str, letters: str) -> list[tuple[int | None, str | None]]:
    """(number of the turn it comes from, new role) of every repaired turn; None for an inserted turn and for a kept role."""
    out, source, state = [], count(), NOTHING
    for letter in letters:
        turn = None if letter == "I" else next(source)
        if letter == "D":
            continue
        state = int(turns[turn]) // 2 if letter == "K" else NEXT[state]
        out.append((turn, None if letter == "K" else ("user" if state == USER else "assistant")))
    return out
