"""A lexicon of frequent words and their token ids, as a minimal acyclic transducer.

Words share their prefixes and their suffixes in one automaton. Its arcs carry
numbers whose sum along a word's path is the word's place in the lexicon, where
its ids are found. The whole lexicon is one flat array of unsigned integers, so
all worker processes of a machine can map its file into memory and share it.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from aeroframe.llm.tokenizer_spec import gather


def _automaton(words: Iterable[bytes]) -> tuple[list[tuple[bool, tuple[tuple[int, int], ...]]], int]:
    """Minimal automaton of sorted, distinct words: per state (is a word's end, ((byte, target), ...)), and the start state."""
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    known: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}

    def settled(node: list) -> int:
        state = (node[0], tuple(node[1]))
        if state not in known:
            known[state] = len(states)
            states.append(state)
        return known[state]

    # The path of the word read last; all branches left of it are settled.
    path, last = [[False, []]], b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], settled(node)))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    while len(path) > 1:
        node = path.pop()
        path[-1][1].append((last[len(path) - 1], settled(node)))
    return states, settled(path[0])


def build_lexicon(entries: dict[bytes, np.ndarray]) -> np.ndarray:
    """The lexicon of words and their ids as one array."""
    words = sorted(entries)
    states, start = _automaton(words)
    below: list[int] = []
    keys, targets, outputs = [], [], []
    for number, (final, arcs) in enumerate(states):
        passed = int(final)
        for byte, target in arcs:
            keys.append(number * 256 + byte)
            targets.append(target)
            outputs.append(passed)
            passed += below[target]
        below.append(passed)
    sizes = [len(entries[word]) for word in words]
    ids = np.concatenate([entries[word] for word in words]) if words else []
    parts = [keys, targets, outputs, [final for final, _ in states], sizes, ids]
    head = [start, max(map(len, words), default=0), *map(len, parts)]
    return np.concatenate([np.array(part, dtype=np.uint32) for part in (head, *parts)])


class Lexicon:
    """Looks words up in a lexicon array, all words of a batch in step."""

    def __init__(self, flat: np.ndarray):
        self.start, self.longest = int(flat[0]), int(flat[1])
        cuts = 8 + np.cumsum(flat[2:8].astype(np.int64))
        self.keys, self.targets, self.outputs, self.final, sizes, self.ids = np.split(flat[8:], cuts[:-1] - 8)
        self.sizes = sizes.astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the lexicon, or -1."""
        place = np.full(len(words), -1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        live = np.flatnonzero((lengths <= self.longest) & (lengths > 0))
        if not len(live) or not len(self.keys):
            return place
        data = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(lengths) - lengths
        state = np.full(len(live), self.start, np.int64)
        passed = np.zeros(len(live), np.int64)
        for at in range(self.longest):
            key = (state * 256 + data[begins[live] + at]).astype(np.uint32)
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[arc] == key
            live, arc = live[there], arc[there]
            passed = passed[there] + self.outputs[arc]
            state = self.targets[arc].astype(np.int64)
            ends = lengths[live] == at + 1
            found = ends & (self.final[state] == 1)
            place[live[found]] = passed[found]
            live, state, passed = live[~ends], state[~ends], passed[~ends]
            if not len(live):
                break
        return place

    def ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of the words at these places, end to end; number of ids of each)."""
        sizes = self.sizes[places]
        return gather(self.ids, self.starts[places], sizes), sizes
