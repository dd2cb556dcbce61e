"""The parts of a BPE tokenizer file that the token operators need, and its words' ids.

A tokenizer is given by the text of its ``tokenizer.json``: the driver reads the
file once and sends the text along, so executors need no copy of it.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

TABLE_WORDS = 1 << 18


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file on the driver's disk."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class TokenizerSpec:
    """A byte-level BPE tokenizer: its library object, vocabulary, merges and special tokens."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or any(
            model.get(k) for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
        ):
            raise ValueError("only plain BPE tokenizers are supported")
        self.library = Tokenizer.from_str(text)
        self.library.no_truncation()
        self.library.no_padding()
        self.vocab: dict[str, int] = model["vocab"]
        self.merges: list[tuple[str, str]] = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that match more than their own text are not supported")
        self.joins_with_spaces = spec.get("decoder") is None
        self.size = 1 + max([*self.vocab.values(), *self.special.values()])

    def drops_spaces(self) -> bool:
        """Whether white space only separates words, so that a text may be cut there and encoded in parts."""
        cut = self.library.pre_tokenizer.pre_tokenize_str
        names = [[piece for piece, _ in cut(sample)] for sample in (" x \t\n y ", "x", "y")]
        return names[0] == names[1] + names[2]

    def parts_marks(self) -> bool:
        """Whether ASCII marks behind a word are encoded apart from it."""
        normalizer, cut = self.library.normalizer, self.library.pre_tokenizer.pre_tokenize_str

        def names(sample: str) -> list[str]:
            return [piece for piece, _ in cut(normalizer.normalize_str(sample) if normalizer else sample)]

        marks = string.punctuation.replace("'", "")
        return all(names(f"xy{behind}") == names("xy") + names(behind) for behind in (*marks, marks, marks[::-1]))

    def lowers_case(self) -> bool:
        """Whether letter case is dropped before words are encoded."""
        normalizer = self.library.normalizer
        return normalizer is not None and normalizer.normalize_str("AZ") == "az"


@lru_cache(maxsize=2)
def tokenizer_spec(text: str) -> TokenizerSpec:
    """The parsed tokenizer, kept for the life of a worker process."""
    return TokenizerSpec(text)


class _Numbers(dict):
    def __missing__(self, word):
        number = self[word] = len(self)
        return number


class WordTable:
    """Ids of words, each encoded once and looked up after that.

    ``encode`` turns a list of new words into (all their ids, number of ids of
    each). The table is emptied when it passes ``limit`` words, which bounds
    its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = TABLE_WORDS):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def look_up(self, texts: Iterable[list]) -> tuple[np.ndarray, np.ndarray]:
        """(number of every word, number of words of each text), with all new words encoded."""
        if len(self.numbers) > self.limit:
            self._clear()
        numbers, known = self.numbers, len(self.numbers)
        lengths: list[int] = []

        def numbered() -> Iterator[int]:
            for words in texts:
                lengths.append(len(words))
                yield from map(numbers.__getitem__, words)

        found = np.fromiter(numbered(), np.int64)
        if len(numbers) > known:
            new = list(numbers)[known:]
            ids, sizes = self.encode(new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        return found, np.array(lengths, np.int64)

    def encode_texts(self, texts: Iterable[list]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, end to end; number of ids of each text)."""
        return self.ids_of(*self.look_up(texts))

    def ids_of(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_texts``, for texts given by the numbers of their words and how many words each has."""
        return gather(self.ids, self.starts[words], self.sizes[words]), sums(self.sizes[words], lengths)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``values[start : start + size]``, end to end."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` with the given lengths."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]
