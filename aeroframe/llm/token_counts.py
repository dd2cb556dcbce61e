"""Exact token counts of texts for a byte-level BPE tokenizer that keeps white space.

Texts are cut into parts that no token can span (a word with the space before
it, or a run of white space); each distinct part is merged once and counted
wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroframe.llm.bpe_merge import encode_words
from aeroframe.llm.tokenizer_spec import WordTable, sums, tokenizer_spec

# White space as Unicode has it; Python's \s also counts the separators 1C to 1F.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_PARTS = re.compile(rf" ?{_OTHER}+|{_SPACE}+(?!{_OTHER})|{_SPACE}+").findall


class TokenCounter:
    """Counts tokens, remembering the parts that it has met."""

    def __init__(self, tokenizer: str):
        spec = tokenizer_spec(tokenizer)
        cut = spec.library.pre_tokenizer.pre_tokenize_str
        if spec.library.normalizer or [p for p, _ in cut("a b  c")] != ["a", "Ġb", "Ġ", "Ġc"]:
            raise ValueError("the tokenizer must keep white space, a single space with the word after it")
        self.parts = WordTable(lambda parts: encode_words(tokenizer, parts))
        self.special = re.compile("|".join(map(re.escape, sorted(spec.special, key=len, reverse=True))) or r"(?!)")

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; special tokens written out in a text count as one, as the library has it."""
        found = [self.special.split(text) for text in texts]
        words, lengths = self.parts.look_up([part for piece in pieces for part in _PARTS(piece)] for pieces in found)
        special = np.fromiter(map(len, found), np.int64, len(found)) - 1
        return sums(self.parts.sizes[words], lengths) + special


@lru_cache(maxsize=2)
def _counter(tokenizer: str) -> TokenCounter:
    return TokenCounter(tokenizer)


def token_count(text: Column | str, tokenizer: str) -> Column:
    """The number of tokens of ``text`` under ``tokenizer`` (the text of its file); 0 for NULL and empty texts.

    No token is added at the ends, and texts of any length are counted whole.
    """

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer)
        for texts in batches:
            yield pd.Series(counter.count(texts.fillna("").tolist()), dtype="int64")

    return count(text)
