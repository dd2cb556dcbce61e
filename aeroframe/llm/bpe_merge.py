"""Byte-pair merges of many words at once.

All words of a batch lie end to end in one array of symbol ids. In each round
every word applies the pair of lowest rank that it holds, all words at the same
time; a word leaves the array when no pair of it can be merged. A very long word
takes many rounds over all its symbols, so it is merged alone with a heap.
"""

from __future__ import annotations

import heapq
from functools import cached_property, lru_cache

import numpy as np

from aeroframe.llm.tokenizer_spec import TokenizerSpec, gather, tokenizer_spec

NO_RANK = np.iinfo(np.int64).max
LONG_WORD = 2000


class MergeTable:
    """Ranks and products of a tokenizer's merges, for lookup by pairs of symbol ids."""

    def __init__(self, spec: TokenizerSpec):
        vocab = spec.vocab
        left = np.array([vocab[a] for a, _ in spec.merges], np.int64)
        right = np.array([vocab[b] for _, b in spec.merges], np.int64)
        made = np.array([vocab[a + b] for a, b in spec.merges], np.int64)
        ranks = np.arange(len(made))
        # Merging all copies of a pair in one round is right only if no pair
        # that the merge creates has a lower rank.
        first = np.full(spec.size, NO_RANK)
        np.minimum.at(first, made, ranks)
        for part in (left, right):
            if (np.where(first[part] == NO_RANK, -1, first[part]) > ranks).any():
                raise ValueError("a merge uses a symbol that only later merges make")
        self.size = spec.size
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], ranks[order], made[order]

    @cached_property
    def by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.made.tolist()), strict=True))

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merges one word: the lowest rank first, from the left, looking only at the neighbours of each merge."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def look(at: int) -> None:
            if at >= 0 and after[at] < len(symbols):
                pair = symbols[at] * self.size + symbols[after[at]]
                if pair in self.by_pair:
                    rank, made = self.by_pair[pair]
                    heapq.heappush(waiting, (rank, at, pair, made))

        for at in range(len(symbols) - 1):
            look(at)
        while waiting:
            _, at, pair, made = heapq.heappop(waiting)
            gone = after[at]
            # Skips pairs of which a merge has taken a part since.
            if symbols[at] < 0 or gone >= len(symbols) or symbols[at] * self.size + symbols[gone] != pair:
                continue
            symbols[at], symbols[gone] = made, -1
            after[at] = after[gone]
            if after[at] < len(symbols):
                before[after[at]] = at
            look(before[at])
            look(at)
        return [symbol for symbol in symbols if symbol >= 0]

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges words given as symbols end to end; returns the same form."""
        long = lengths > LONG_WORD
        if not long.any():
            return self._merge_together(symbols, lengths)
        ends = np.cumsum(lengths)
        merged, some = self._merge_together(symbols[np.repeat(~long, lengths)], lengths[~long])
        parts = [self._merge_long(symbols[end - size : end].tolist()) for end, size in zip(ends[long], lengths[long], strict=True)]
        sizes, starts = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        sizes[~long], sizes[long] = some, list(map(len, parts))
        starts[~long] = np.cumsum(some) - some
        starts[long] = len(merged) + np.cumsum(sizes[long]) - sizes[long]
        return gather(np.concatenate([merged, *parts]).astype(np.int64), starts, sizes), sizes

    def _merge_together(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols, word = symbols.astype(np.int64), np.repeat(np.arange(len(lengths)), lengths)
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pairs = symbols[:-1] * self.size + symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = (self.keys[place] == pairs) & (word[:-1] == word[1:])
            rank = np.where(known, self.ranks[place], NO_RANK)
            begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lowest = np.minimum.reduceat(np.append(rank, NO_RANK), begins)
            sizes = np.diff(np.append(begins, len(word)))
            lowest = np.repeat(lowest, sizes)
            at = np.flatnonzero((rank == lowest[:-1]) & known)
            if len(at):
                # In a run such as "aaa" the copies of a pair overlap: take every other one, from the left.
                new_run = np.concatenate([[True], np.diff(at) > 1])
                step = np.arange(len(at)) - np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
                at = at[step % 2 == 0]
                symbols[at] = self.made[place[at]]
            done = lowest == NO_RANK
            finished.append((symbols[done], word[done]))
            keep = ~done
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not finished:
            return symbols, np.zeros(len(lengths), np.int64)
        symbols, word = (np.concatenate(x) for x in zip(*finished, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))


@lru_cache(maxsize=2)
def merge_table(tokenizer: str) -> MergeTable:
    """The merges of a tokenizer, kept for the life of a worker process."""
    return MergeTable(tokenizer_spec(tokenizer))


def encode_words(tokenizer: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all words, number of ids of each), as the tokenizer's library gives them for each word alone.

    The library splits and spells the words; the merges are done here, for all words together.
    """
    spec = tokenizer_spec(tokenizer)
    normalizer, cut = spec.library.normalizer, spec.library.pre_tokenizer.pre_tokenize_str
    vocab, end = spec.vocab, spec.word_end
    symbols: list[int] = []
    lengths: list[int] = []
    pieces: list[int] = []
    for word in words:
        found = cut(normalizer.normalize_str(word) if normalizer else word)
        pieces.append(len(found))
        for piece, _ in found:
            letters = [*piece[:-1], piece[-1] + end] if end else piece
            symbols += [vocab[letter] for letter in letters]
            lengths.append(len(piece))
    ids, sizes = merge_table(tokenizer).merge(np.array(symbols, np.int64), np.array(lengths, np.int64))
    total = np.concatenate([[0], np.cumsum(sizes)])
    last = np.cumsum(pieces, dtype=np.int64)
    return ids, total[last] - total[last - np.array(pieces, np.int64)]
