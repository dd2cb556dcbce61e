"""Weighted MinHash signatures from thrown darts.

Every occurrence of an element owns a strip of width one. Along each strip a
hash throws darts at random heights, one per unit of height on average, and
each dart names one of the signature's coordinates. A text's signature holds,
per coordinate, the height of the earliest dart on the strips that the text
owns. Two texts agree on a coordinate with a probability equal to their
weighted Jaccard similarity (shared occurrences over all occurrences), as for
classic MinHash, but a text of n elements needs about n + k log k darts for k
coordinates instead of n times k hashes.
"""

from __future__ import annotations

import math

import numpy as np

from aeroframe.llm.words import mix

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)

_HEIGHT = np.uint64(0xD1B54A32D192ED03)
_DART = np.uint64(0x8CB92BA72F3D8DD7)
_REPEAT = np.uint64(0xABC98388FB8FAC03)
# Chances that a Poisson variable of mean one is at most 0, 1, 2, ...
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(18)])
_DARTS = (_AT_MOST[_AT_MOST < 1] * 2.0**63).astype(np.uint64)


def occurrences(elements: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Makes repeated elements of a text distinct: (hash of element and its occurrence number, text)."""
    within = mix(elements + mix(text.astype(np.uint64)))
    order = np.argsort(within)
    within = within[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = within[1:] != within[:-1]
    at = np.arange(len(order))
    number = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(elements[order] + number.astype(np.uint64) * _REPEAT), text[order]


def signatures(elements: np.ndarray, text: np.ndarray, texts: int, coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` unsigned integers per text; a text without elements has ``EMPTY`` everywhere.

    ``elements`` are element hashes and ``text`` the number, from 0, of the text that each belongs to.
    """
    best = np.full(texts * coordinates, EMPTY)
    strips, owner = occurrences(elements, text)
    low, high = 0, 1
    while len(strips):
        # All darts between the heights low and high, for the texts that still lack a coordinate.
        heights = np.tile(np.arange(low, high, dtype=np.uint64), len(strips))
        cell = mix(np.repeat(strips, high - low) + heights * _HEIGHT)
        darts = np.searchsorted(_DARTS, cell >> np.uint64(1), side="right")
        number = np.arange(darts.sum()) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(np.repeat(cell, darts) + (number.astype(np.uint64) + np.uint64(1)) * _DART)
        slot = np.repeat(np.repeat(owner, high - low), darts) * coordinates
        slot += (dart & np.uint64(0xFFFFF)).astype(np.int64) % coordinates
        np.minimum.at(best, slot, (np.repeat(heights, darts) << np.uint64(44)) | (dart >> np.uint64(20)))
        open_texts = (best.reshape(texts, coordinates) == EMPTY).any(axis=1)
        keep = open_texts[owner]
        strips, owner = strips[keep], owner[keep]
        low, high = high, 2 * high + 1
    return best.reshape(texts, coordinates)
