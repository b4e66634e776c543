"""Vectorised access to the UTF-8 bytes and words of Arrow text columns.

Texts of a batch are handled together, in blocks of bounded size, so that short
documents cost no per-document overhead and memory stays flat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)
_MASK = (1 << 64) - 1

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Each byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Block:
    """Consecutive texts of a batch: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def texts(self) -> Iterator[bytes]:
        raw = self.data.tobytes()
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            yield raw[start:end]


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of at most ``max_bytes``, or of one longer text. Null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield Block(start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
        start = end


def changed_blocks(column: pa.Array, change: Callable[[pa.Array], pa.Array], max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of the texts that ``change`` makes, which gets no more at once than a block holds."""
    for some in text_blocks(column, max_bytes):
        for block in text_blocks(change(column.slice(some.first, len(some))), 1 << 62):
            yield Block(some.first, block.data, block.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; equal values stay equal."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x ^= x >> np.uint64(29)
    x *= _ODD2
    return x ^ (x >> np.uint64(32))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Name of the pair (left, right): equal pairs have equal names."""
    named = left * _ODD
    named ^= named >> np.uint64(31)
    named += right * _ODD2
    named ^= named >> np.uint64(29)
    return named


def run_names(names: np.ndarray, length: int) -> np.ndarray:
    """Name every run of ``length`` consecutive elements by prefix doubling.

    A run of 2h elements is named by the pair of names of its halves; a length
    that is no power of two takes two overlapping runs.
    """
    if len(names) < length:
        return names[:0]
    h = 1
    while 2 * h <= length:
        names = pair(names[:-h], names[h:])
        h *= 2
    return pair(names[:len(names) - (length - h)], names[length - h:]) if h < length else names


def byte_names(data: np.ndarray) -> np.ndarray:
    """A 64-bit name for each byte."""
    return _byte_table()[data]


@lru_cache(maxsize=1)
def _byte_table() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    base = 0x5851F42D4C957F2D
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        powers = np.ones(1, np.uint64)
        while len(powers) < size:
            step = np.uint64(pow(factor, len(powers), 1 << 64))
            powers = np.concatenate([powers, powers * step])
        out.append(powers[:size])
    return out[0], out[1]


@dataclass
class Words:
    """Words of a block: a name for each, and where each text's words begin."""

    names: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each word the index of its text in the block."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def word_spans(block: Block, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of non-space bytes within a text."""
    inside = np.zeros(len(block.data) + 2, np.int8)
    inside[1:-1] = ~space[block.data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # a word that runs over the end of a text is cut there
    cuts = np.unique(block.offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(block.data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends


def block_words(block: Block, space: np.ndarray = SPACE, fold: np.ndarray = LOWER) -> Words:
    """Words of a block, named by their bytes after ``fold``."""
    starts, ends = word_spans(block, space)
    names = np.empty(len(starts), np.uint64)
    table = _byte_table()[fold]
    at = 0
    while at < len(starts):  # a very long text goes through in pieces
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        low, high = int(starts[at]), int(ends[upto - 1])
        powers, inverse = _powers(1 << max(20, (high - low).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[block.data[low:high]] * powers[:high - low], out=sums[1:])
        a, b = starts[at:upto] - low, ends[at:upto] - low
        names[at:upto] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        at = upto
    return Words(names, np.searchsorted(starts, block.offsets).astype(np.int64), starts, ends)


def word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Name and first word of each window of ``size`` words inside one text."""
    names = run_names(words.names, size)
    if not len(names):
        return names, np.zeros(0, np.int64)
    owner = words.owners()
    first = np.flatnonzero(owner[:len(names)] == owner[size - 1:])
    return names[first], first


def list_array(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Lists of the given lengths over consecutive ``values``."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)
