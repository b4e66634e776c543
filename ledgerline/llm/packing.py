"""Pack token sequences: dominance reduction, then best fit, on a histogram of lengths.

How many pieces have which length is all that packing depends on, and there are no
more lengths than a sequence has tokens. So the plan is made on a histogram of
bounded size, and Spark places the pieces by their rank within a length.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.chunks import BLANK, CHARACTER_KIND, DIGIT, OTHER, ChunkNumbers, Lists, cut, flat, sums
from ledgerline.llm.frames import packed, unpacked
from ledgerline.llm.textblocks import LOWER, Block, text_blocks
from ledgerline.llm.workspace import Workspace

#: Different chunks that a worker remembers: few bytes each, as a chunk has few ids.
_REMEMBERED = 1_000_000

_IS_BLANK = CHARACTER_KIND == BLANK
_BLANKS = np.flatnonzero(_IS_BLANK).astype(np.uint8).tobytes()

#: A bin as runs of equal lengths, longest first: ((length, how many), ...).
Pattern = tuple[tuple[int, int], ...]


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text, cut only where they exceed ``capacity``.

    Returns the other columns of ``documents``, then piece (from 0), start (ids of the
    text before it), length and ids (little-endian unsigned 32-bit). ``end_id`` ends
    every text; a null text is empty and has only that id.

    The tokenizer must drop white space, ignore ASCII case and split letters, digits and
    signs from each other, so that the ids of a text are those of its chunks; each worker
    then encodes a chunk once. Special tokens within a text get their own ids.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        settings = source.read()  # travels with the job, so workers need no such file
    texts = packed(documents, id_col, text_col).select("row", "text")
    row = texts.schema["row"].dataType.simpleString()
    pieces = texts.mapInArrow(lambda batches: _encode(batches, settings, capacity, end_id),
                              f"row {row}, piece int, start long, length long, ids binary")
    return unpacked(pieces, **{name: F.col(name) for name in ("piece", "start", "length", "ids")})


class _ChunkIds:
    """Ids by chunk: runs of letters or of signs, and single digits."""

    def __init__(self, settings: str):
        self.settings = settings
        self.tokenizer = Tokenizer.from_str(settings)
        self.special = [token["content"].lower().encode() for token in json.loads(settings)["added_tokens"]]
        self.chunks = ChunkNumbers(self._learn, self._forget, _REMEMBERED)
        self._forget()

    def _forget(self) -> None:
        self.ids = Lists(np.uint32)

    def _learn(self, new: list[bytes]) -> None:
        coded = self.tokenizer.encode_batch_fast([chunk.decode() for chunk in new], add_special_tokens=False)
        self.ids.extend(*flat([x.ids for x in coded], np.uint32))

    def of(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each has."""
        data = LOWER[block.data]
        before = _chunk_starts(data)
        lower = data.tobytes()
        for token in self.special:  # the tokenizer looks for these before it ignores case and splits
            at = lower.find(token)
            while at >= 0:
                start, end = at, at + len(token)
                while start and lower[start - 1] not in _BLANKS:
                    start -= 1
                while end < len(lower) and lower[end] not in _BLANKS:
                    end += 1
                before[start + 1:end] = False
                data[start:end] = block.data[start:end]
                at = lower.find(token, end)
        kept = ~_IS_BLANK[data]
        offsets = np.append(0, np.cumsum(kept))[block.offsets]
        chunks, edges = cut(Block(block.first, data[kept], offsets), before[kept])
        numbers = self.chunks.of(chunks)  # may make self.ids anew
        ids, counts = self.ids.take(numbers)
        return ids, sums(counts, edges)


def _chunk_starts(data: np.ndarray) -> np.ndarray:
    """Where a token starts whatever the rest is: next to white space, and between ASCII letters, digits and signs.

    An apostrophe stays with the letters behind it, as endings like 's are tokens.
    """
    kind = CHARACTER_KIND[data]
    old, new = kind[:-1], kind[1:]
    plain = (old != OTHER) & (new != OTHER) & ((old != new) | (new == DIGIT)) & (data[:-1] != 0x27)
    return np.append(True, plain | (old == BLANK) | (new == BLANK))[:len(data)]


_chunk_ids: list[_ChunkIds] = []


def _encode(batches: Iterator[pa.RecordBatch], settings: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    if not _chunk_ids or _chunk_ids[0].settings != settings:
        _chunk_ids[:] = [_ChunkIds(settings)]
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            ids, counts = _chunk_ids[0].of(block)
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // capacity)
            owner = np.repeat(np.arange(len(block)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(capacity, counts[owner] - capacity * piece)
            offsets = np.append(0, 4 * np.cumsum(length)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("row").take(pa.array(block.first + owner)), pa.array(piece.astype(np.int32)),
                pa.array(capacity * piece), pa.array(length),
                pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                ["row", "piece", "start", "length", "ids"])


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` (with a length from 1 to ``capacity``) with sequence_id and offset.

    The pieces of a sequence lie one after the other from offset 0. Both columns
    replace columns of the same name. Raises an error for other lengths.
    """
    work = Workspace(spark, "packing")
    kept = [F.col(f"`{c}`") for c in pieces.columns]
    frame = pieces.select(F.struct(*kept).alias("row"), F.col("length").cast("long").alias("length"))
    row = frame.schema["row"].dataType.simpleString()
    frame = work.write(frame, "pieces")  # pieces often come from Python; a task then needs one worker, not two
    ranked = work.write(frame.mapInArrow(lambda batches: _ranked(batches, capacity),
                                         f"row {row}, length long, part int, rank long"), "ranked")
    work.drop("pieces")
    tasks = ranked.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = _slots(plan_bins(histogram, capacity))
    placed = ranked.join(tasks, ["length", "part"]).select(
        "row", "length", (F.col("rank") + F.col("before")).alias("rank")).mapInArrow(
        lambda batches: _place(batches, slots), f"row {row}, sequence_id long, offset long")
    return unpacked(placed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def plan_bins(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Bins for a histogram of lengths, as patterns and how often each is used."""
    left = dict(histogram)
    return _dominant(left, capacity) + _best_fit(left, capacity)


def _dominant(left: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Fix bins that some best packing has (Martello and Toth), and take them out of ``left``.

    A longest piece and its largest partner dominate every other bin with that piece
    if they fill the bin, if no second piece fits beside it, or if any two that fit
    are together no longer than the partner and no three fit.
    """
    fixed: list[tuple[Pattern, int]] = []
    lengths = sorted(length for length, n in left.items() if n)

    def take(*run: int) -> None:
        sizes = {x: run.count(x) for x in run}
        times = min(left[x] // n for x, n in sizes.items())
        fixed.append((tuple(sorted(sizes.items(), reverse=True)), times))
        for x, n in sizes.items():
            left[x] -= n * times
            if not left[x]:
                lengths.pop(bisect_left(lengths, x))

    for longest in sorted(lengths, reverse=True):
        while left.get(longest):
            room = capacity - longest
            others = [x for x in lengths[:3] for _ in range(min(3, left[x] - (x == longest)))][:3]
            if not others or others[0] > room:
                take(longest)
                continue
            at = bisect_left(lengths, room + 1) - 1
            if lengths[at] == longest and left[longest] == 1:
                at -= 1
            partner = lengths[at]
            if partner == room or len(others) == 1 or others[0] + others[1] > room:
                take(longest, partner)
            elif (len(others) == 2 or sum(others) > room) and _best_pair(lengths, room) <= partner:
                take(longest, partner)
            else:
                break
    return fixed


def _best_pair(lengths: list[int], room: int) -> int:
    """The largest sum of two lengths that fits, taking each length as often as needed."""
    low, high, best = 0, bisect_left(lengths, room) - 1, 0
    while low <= high:
        both = lengths[low] + lengths[high]
        if both <= room:
            best = max(best, both)
            low += 1
        else:
            high -= 1
    return best


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit decreasing, for all bins with the same content at once."""
    rooms: list[int] = []
    bins: dict[int, list[tuple[Pattern, int]]] = {}

    def put(pattern: Pattern, room: int, times: int) -> None:
        if times:
            if room not in bins:
                bins[room] = []
                insort(rooms, room)
            bins[room].append((pattern, times))

    for length in sorted((x for x, n in left.items() if n), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                pattern, times = bins[room].pop()
                if not bins[room]:
                    del bins[room], rooms[at]
            else:
                room, pattern, times = capacity, (), n
            each = min(n, room // length)
            full = min(times, n // each)
            put((*pattern, (length, each)), room - each * length, full)
            if pattern:
                put(pattern, room, times - full)
            n -= full * each
    return [bin_ for group in bins.values() for bin_ in group]


def _slots(bins: list[tuple[Pattern, int]]) -> np.ndarray:
    """Rows (length, first rank, pieces a bin, first sequence, offset), by length and rank."""
    rows, sequence, rank = [], 0, {}
    for pattern, times in bins:
        offset = 0
        for length, each in pattern:
            first = rank.get(length, 0)
            rows.append((length, first, each, sequence, offset))
            rank[length] = first + each * times
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _ranked(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within the task."""
    seen = np.zeros(capacity + 1, np.int64)
    part = TaskContext.get().partitionId()
    for batch in batches:
        length = batch.column("length").to_numpy(zero_copy_only=False)
        if not ((length >= 1) & (length <= capacity)).all():
            raise ValueError(f"lengths must lie between 1 and {capacity}")
        length = length.astype(np.int64)
        order = np.argsort(length, kind="stable")
        count = np.bincount(length, minlength=capacity + 1)
        rank = np.empty(len(length), np.int64)
        rank[order] = np.arange(len(length)) - np.repeat(np.cumsum(count) - count, count)
        rank += seen[length]
        seen += count
        yield pa.RecordBatch.from_arrays([
            batch.column("row"), pa.array(length), pa.array(np.full(len(length), part, np.int32)), pa.array(rank)],
            ["row", "length", "part", "rank"])


def _place(batches: Iterator[pa.RecordBatch], slots: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys = slots[:, 0] << 48 | slots[:, 1]
    for batch in batches:
        length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
        slot = slots[np.searchsorted(keys, length << 48 | rank, "right") - 1] if len(rank) else slots[:0]
        turn = rank - slot[:, 1]
        yield pa.RecordBatch.from_arrays([
            batch.column("row"), pa.array(slot[:, 3] + turn // np.maximum(slot[:, 2], 1)),
            pa.array(slot[:, 4] + turn % np.maximum(slot[:, 2], 1) * length)], ["row", "sequence_id", "offset"])
