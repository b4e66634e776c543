"""Texts as chunks that repeat, so that slow work is done once for each different chunk."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from ledgerline.llm.textblocks import Block

#: Different chunks that a worker remembers before it starts afresh.
REMEMBERED = 250_000

BLANK, LETTER, DIGIT, SIGN, OTHER = range(5)


def _kinds() -> np.ndarray:
    kinds = np.full(256, OTHER, np.int8)
    kinds[0x21:0x7F] = SIGN
    kinds[[*range(65, 91), *range(97, 123)]] = LETTER
    kinds[48:58] = DIGIT
    kinds[[*range(0x09, 0x0E), 0x20]] = BLANK
    return kinds


#: Kind of each ASCII byte; control characters and parts of other characters are OTHER.
CHARACTER_KIND = _kinds()


class Lists:
    """A growing table of number lists, read for many entries at once."""

    def __init__(self, dtype):
        self.values = np.zeros(1 << 12, dtype)
        self.edges = np.zeros(1 << 10, np.int64)
        self.size = 0

    def extend(self, counts: np.ndarray, values: np.ndarray) -> None:
        """Append lists of the given lengths over consecutive ``values``."""
        start = int(self.edges[self.size])
        self.values = _with_room(self.values, start + len(values))
        self.values[start:start + len(values)] = values
        self.edges = _with_room(self.edges, self.size + len(counts) + 1)
        self.edges[self.size + 1:self.size + len(counts) + 1] = start + np.cumsum(counts)
        self.size += len(counts)

    def take(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of ``entries`` one after the other, and their lengths."""
        starts = self.edges[entries]
        counts = self.edges[entries + 1] - starts
        before = np.cumsum(counts) - counts
        return self.values[np.repeat(starts - before, counts) + np.arange(int(counts.sum()))], counts


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    larger = np.zeros(max(size, 2 * len(array)), array.dtype)
    larger[:len(array)] = array
    return larger


class ChunkNumbers:
    """Numbers the different chunks that a worker meets; ``learn`` sees each new one once.

    Beyond ``most`` chunks all are forgotten (``forget`` tells the owner), so memory stays bounded.
    """

    def __init__(self, learn: Callable[[list[bytes]], None], forget: Callable[[], None], most: int = REMEMBERED):
        self.learn, self.forget, self.most = learn, forget, most
        self.numbers: dict[bytes, int] = {}

    def of(self, chunks: pa.Array) -> np.ndarray:
        """The number of each chunk."""
        if len(self.numbers) > self.most:
            self.numbers.clear()
            self.forget()
        coded = chunks.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.numbers.get, different))
        new = [chunk for chunk, number in zip(different, found) if number is None]
        if new:
            self.learn(new)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            found = list(map(self.numbers.get, different))
        return np.array(found, np.int64)[coded.indices.to_numpy()] if found else np.zeros(0, np.int64)


def cut(block: Block, before: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The block's bytes as chunks that start where ``before`` is true and where a text starts.

    Also returns the index of each text's first chunk, and the number of chunks as last item.
    """
    before = before.copy()
    inner = block.offsets[block.offsets < len(before)]
    before[inner] = True
    starts = np.flatnonzero(before)
    edges = np.append(starts, len(before)).astype(np.int32)
    chunks = pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(block.data))])
    return chunks, np.searchsorted(starts, block.offsets)


def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of values[edges[i]:edges[i + 1]] for each i."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[edges])


def flat(lists: Sequence[Sequence[int]], dtype) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and consecutive values of ``lists``."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return counts, np.fromiter(chain.from_iterable(lists), dtype, int(counts.sum()))
