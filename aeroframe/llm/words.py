"""Words of many texts at once, as NumPy arrays.

Texts are joined into one byte buffer per block, so finding and hashing words
costs a few array operations per block instead of Python work per word. Word
identity is a 64-bit hash of the word's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The arrays made from a block take some thirty times its bytes.
BLOCK_BYTES = 1024 * 1024

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def byte_set(values: bytes | list[int]) -> np.ndarray:
    """A table of 256 flags with the given bytes set."""
    out = np.zeros(256, dtype=bool)
    out[list(values)] = True
    return out


# Tab, line feed, vertical tab, form feed, carriage return and space.
SPACES = byte_set(b"\t\n\v\f\r ")
# Every ASCII character that is neither a letter nor a digit. Bytes above 127
# belong to letters of other scripts and count as parts of words.
NOT_ALPHANUMERIC = byte_set([b for b in range(128) if not chr(b).isalnum()])


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that close inputs give unrelated outputs."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> np.uint64(32))


def chain(*hashes: np.ndarray) -> np.ndarray:
    """One hash for a sequence of hashes; the order matters."""
    out = np.zeros_like(hashes[0])
    for h in hashes:
        out = mix(out * np.uint64(31) + h)
    return out


@dataclass
class Block:
    """A run of consecutive texts: their bytes, joined by line feeds, and where each begins and ends."""

    first: int
    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.begins)


@dataclass
class Pieces:
    """Words or lines of a block: byte spans, and the slice of them that belongs to each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """For every piece, the number of its text within the block."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)


def blocks(texts: pa.Array, lower: bool = False, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Splits an Arrow string array into blocks of about ``size`` bytes; a longer text is a block of its own.

    NULL counts as an empty text. ``lower`` folds letter case first.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts, "")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    cut = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    for begin, end in zip([0, *cut], [*cut, len(texts)], strict=True):
        part = texts.slice(begin, end - begin)
        if lower:
            part = pc.utf8_lower(part)
        rows = part.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"\n".join(rows) + b"\n", dtype=np.uint8)
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        ends = np.cumsum(sizes + 1) - 1
        yield Block(int(begin), data, ends - sizes, ends)


def pieces(block: Block, separators: np.ndarray = SPACES) -> Pieces:
    """The runs of bytes between separators (which must include the line feed)."""
    gap = np.ones(len(block.data) + 1, dtype=bool)
    gap[1:] = separators[block.data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[0::2], edges[1::2]
    return Pieces(starts, ends, np.append(np.searchsorted(starts, block.begins), len(starts)))


def lines(block: Block) -> Pieces:
    """The parts of each text between line feeds, empty ones included."""
    ends = np.flatnonzero(block.data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    return Pieces(starts, ends, np.append(np.searchsorted(starts, block.begins), len(starts)))


def hashes(block: Block, spans: Pieces, seed: np.uint64 = _MIX) -> np.ndarray:
    """A 64-bit hash of every piece's bytes, eight bytes at a time; other seeds give unrelated hashes."""
    padded = np.concatenate([block.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(block.data), dtype="<u8", buffer=padded, strides=(1,))
    lengths = spans.ends - spans.starts
    out = mix(lengths.astype(np.uint64) + seed)
    left = np.flatnonzero(lengths > 0)
    at = 0
    while len(left):
        rest = np.minimum(lengths[left] - at, 8).astype(np.uint64)
        keep = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - rest * np.uint64(8))
        out[left] = mix((out[left] ^ (eight[spans.starts[left] + at] & keep)) * _MIX)
        at += 8
        left = left[lengths[left] > at]
    return out


def windows(word_hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the position of each run's first word."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = chain(*[word_hashes[k : n + k] for k in range(size)])
    room = np.repeat(bounds[1:], np.diff(bounds))[:n]
    first = np.flatnonzero(np.arange(n) + size <= room)
    return joined[first], first
