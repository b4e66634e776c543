"""Remove passages that an earlier document holds already (suffix-array deduplication).

Positions are named by prefix doubling: the name of the bytes at a position grows
from one byte to 24 and then to the threshold by pairing the names at two offsets, and
positions whose name is unique drop out between the steps. Spark sorts the
(name, document) pairs of the surviving positions.

Sorting every byte position would move many times the input. Equal strings of
``min_bytes`` bytes have the same smallest 24-byte name at the same place, so it is
enough to sort the positions of these smallest names, about one in fifteen; every
window around a surviving one is then compared, and no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import packed, unpacked
from ledgerline.llm.shared_keys import batch_marks, shared_keys
from ledgerline.llm.textblocks import Block, byte_names, list_array, pair, run_names, text_blocks
from ledgerline.llm.workspace import Workspace

ANCHOR_BYTES = 24
_BLOCK = 1 << 17
_PLACE = np.uint64((1 << 20) - 1)
#: The bytes around the anchors outweigh the texts, so the anchors take turns and only one part is on disk at a time.
_TURNS = 2


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, min_bytes: int = 50,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that a string of ``min_bytes`` bytes covers which also starts in a smaller id.

    Texts count as UTF-8 bytes and matches stay inside one text. Returns the other
    columns of ``documents`` with n_bytes, kept (binary, what remains, in order) and
    removed (the cut byte ranges [start, end), maximal and in order); these three
    replace columns of the same name.

    A null text is empty. A document without id comes after all others. Documents
    with equal ids do not cut each other. Texts below ``min_bytes`` stay whole.
    """
    if not ANCHOR_BYTES <= min_bytes <= 255:
        raise ValueError(f"min_bytes must lie between {ANCHOR_BYTES} and 255")
    work = Workspace(spark, "repeated-text")
    # ids may be missing or repeat, so id and text name a document where lists are gathered
    texts = packed(documents, id_col, text_col).withColumn("name", F.xxhash64("id", "text_key"))
    anchors = texts.select(F.col("name").alias("id"), "text").mapInArrow(
        lambda batches: _anchor_keys(batches, min_bytes), "id long, key long, mark byte")
    held = work.write(shared_keys(anchors), "shared-anchors")
    spans = None
    for turn in range(_TURNS):
        mine = held.where(F.pmod("key", F.lit(_TURNS)) == turn)
        by_name = mine.groupBy(F.col("id").alias("name")).agg(F.collect_set("key").alias("keys"))
        contexts = texts.join(by_name, "name").select("id", "text_key", "text", "keys").mapInArrow(
            lambda batches: _contexts(batches, min_bytes),
            "id long, text_key long, key long, starts array<int>, context binary, length int")
        place = F.when(F.col("context").isNull(), F.xxhash64("id", "starts")).otherwise(F.col("key"))
        found = work.write(
            contexts.repartition(place).sortWithinPartitions("key", "id").mapInArrow(
                lambda batches: _repeated_spans(batches, min_bytes), "id long, text_key long, span long"),
            f"spans-{turn}")
        spans = found if spans is None else spans.unionAll(found)
    work.drop("shared-anchors")
    by_text = spans.groupBy("id", "text_key").agg(F.collect_set("span").alias("spans"))
    joined = texts.join(by_text, ["id", "text_key"], "left").select("row", "text", "spans")
    row = joined.schema["row"].dataType.simpleString()
    cut = joined.mapInArrow(_cut, f"row {row}, n_bytes long, kept binary, "
                                  "removed array<struct<start:int,end:int>>")
    return unpacked(cut, n_bytes=F.col("n_bytes"), kept=F.col("kept"), removed=F.col("removed"))


def without_repeated_passages(spark: SparkSession, documents: DataFrame, id_col: str = "doc_id",
                              text_col: str = "text", min_bytes: int = 50) -> DataFrame:
    """``documents`` with repeated passages cut from the text; characters cut in half go as well."""
    cut = remove_repeated_passages(spark, documents, min_bytes, id_col, text_col)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return cut.withColumn(text_col, text).select(*documents.columns)


class _Anchors:
    """Runs of windows that share their smallest name, for one block of texts."""

    def __init__(self, block: Block, min_bytes: int, base: int = 0):
        self.data, self.base = block.data, base
        names = run_names(byte_names(block.data), ANCHOR_BYTES)
        ranked = (names & ~_PLACE) | np.arange(len(names), dtype=np.uint64)
        best = _sliding_min(ranked, min_bytes - ANCHOR_BYTES + 1)
        first, last = block.offsets[:-1], block.offsets[1:] - min_bytes
        whole = last >= first
        edge = np.zeros(len(best) + 1, np.int32)
        np.add.at(edge, first[whole], 1)
        np.add.at(edge, last[whole] + 1, -1)
        inside = np.cumsum(edge[:-1]) > 0
        fresh = np.ones(len(best), bool)
        fresh[1:] = best[1:] != best[:-1]
        fresh[first[whole]] = True
        self.starts = np.flatnonzero(inside & fresh)
        self.owners = np.searchsorted(block.offsets, self.starts, "right") - 1
        following = np.append(self.starts[1:], len(best))
        self.lengths = np.minimum(following, last[self.owners] + 1) - self.starts
        self.keys = names[(best[self.starts] & _PLACE).astype(np.int64)]
        self.names, self.text_starts = names, block.offsets

    def windows(self, starts: np.ndarray, min_bytes: int) -> np.ndarray:
        """Names of the ``min_bytes`` bytes at ``starts``, from the shorter names that cover them."""
        found, last = self.names[starts], min_bytes - ANCHOR_BYTES
        for offset in (*range(ANCHOR_BYTES, last, ANCHOR_BYTES), last):
            found = pair(found, self.names[starts + offset])
        return found


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    if len(values) < width:
        return values[:0]
    n = 1
    while 2 * n <= width:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    return np.minimum(values[:len(values) - (width - n)], values[width - n:]) if n < width else values


def _anchor_blocks(column: pa.Array, min_bytes: int) -> Iterator[tuple[int, _Anchors]]:
    """Anchors by block, with the batch row of the block's first text; long texts go in pieces."""
    for block in text_blocks(column, _BLOCK):
        for at in range(0, max(1, len(block.data)), 4 * _BLOCK):
            piece = block
            if len(block.data) > 4 * _BLOCK:
                data = block.data[at:at + 4 * _BLOCK + min_bytes - 1]
                piece = Block(block.first, data, np.array([0, len(data)]))
            if len(piece.data) >= min_bytes:
                yield block.first, _Anchors(piece, min_bytes, at)


def _anchor_keys(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for first, found in _anchor_blocks(batch.column("text"), min_bytes):
            _, once = np.unique(pair(found.keys, found.owners.astype(np.uint64)), return_index=True)
            owners.append(found.owners[once] + first)
            keys.append(found.keys[once])
        owner, key = np.concatenate(owners), np.concatenate(keys).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[owner]), pa.array(key), pa.array(batch_marks(key))], ["id", "key", "mark"])


def _contexts(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """The bytes around each surviving anchor, once per text; starts lists where they occur.

    Of equal contexts in a batch only the smallest id's goes on. The others are
    known to repeat: they carry no bytes and their length instead.
    """
    for batch in batches:
        ids = batch.column("id").to_numpy()
        lists = batch.column("keys")
        wanted_owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        wanted = np.sort(pair(lists.flatten().to_numpy().view(np.uint64), wanted_owner.astype(np.uint64)))
        parts: list[tuple] = []
        for first, found in _anchor_blocks(batch.column("text"), min_bytes):
            mine = pair(found.keys, (found.owners + first).astype(np.uint64))
            hit = np.flatnonzero(_contained(mine, wanted))
            if not len(hit):
                continue
            start, length = found.starts[hit], found.lengths[hit]
            ends = found.windows(start, min_bytes), found.windows(start + length - 1, min_bytes)
            name = pair(pair(*ends), length.astype(np.uint64))
            owner = found.owners[hit] + first
            base = found.base - found.text_starts[found.owners[hit]]
            order = np.lexsort((start, name, owner))
            new = np.ones(len(order), bool)
            new[1:] = (name[order][1:] != name[order][:-1]) | (owner[order][1:] != owner[order][:-1])
            heads = np.flatnonzero(new)
            one = order[heads]
            size = length[one] + min_bytes - 1
            flat = np.repeat(start[one] - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
            parts.append((owner[one], found.keys[hit][one], name[one], size, found.data[flat],
                          np.diff(np.append(heads, len(order))), (base + start)[order]))
        if not parts:
            continue
        owner, key, name, size, data, times, starts = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((ids[owner], name))
        lead = np.ones(len(order), bool)
        lead[1:] = name[order][1:] != name[order][:-1]
        smallest = ids[owner][order][np.maximum.accumulate(np.where(lead, np.arange(len(order)), 0))]
        known = np.zeros(len(order), bool)
        known[order] = ids[owner][order] > smallest
        ends = np.append(0, np.cumsum(size))
        keep = np.repeat(~known, size)
        offsets = np.append(0, np.cumsum(np.where(known, 0, size))).astype(np.int32)
        valid = pa.py_buffer(np.packbits(~known, bitorder="little").tobytes())
        context = pa.Array.from_buffers(pa.binary(), len(size), [
            valid, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[:ends[-1]][keep].tobytes())])
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[owner]), batch.column("text_key").take(pa.array(owner)),
            pa.array(key.view(np.int64)), list_array(pa.array(starts.astype(np.int32)), times),
            context, pa.array(size.astype(np.int32))],
            ["id", "text_key", "key", "starts", "context", "length"])


def _contained(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _repeated_spans(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges whose windows a smaller id holds too.

    Rows come by key and id, so the first row with a window has its smallest id. The
    windows of the last key wait for the next batch, which may go on with it.
    """
    carried_key, carried, carried_ids = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
        context, size = batch.column("context"), batch.column("length").to_numpy()
        known = context.is_null().to_numpy(zero_copy_only=False)
        rows, low, high = [np.flatnonzero(known)], [np.zeros(known.sum(), np.int64)], [size[known].astype(np.int64)]
        if keys[0] != carried_key:
            carried, carried_ids = carried[:0], carried_ids[:0]
        carried_key = keys[-1]
        waiting, waiting_ids = [], []
        seen, seen_ids = carried, carried_ids
        for block in text_blocks(context, 8 * _BLOCK):
            windows = run_names(byte_names(block.data), min_bytes)
            count = np.maximum(np.diff(block.offsets) - min_bytes + 1, 0)
            total = int(count.sum())
            if not total:
                continue
            row = np.repeat(np.arange(len(count)), count)
            inner = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
            name = pair(windows[block.offsets[row] + inner], keys[block.first + row].view(np.uint64))
            owner = ids[block.first + row]
            every, every_ids = np.concatenate([seen, name]), np.concatenate([seen_ids, owner])
            unique, head, back = np.unique(every, return_index=True, return_inverse=True)
            repeat = owner > every_ids[head][back[len(seen):]]
            edge = np.diff(np.concatenate([[0], repeat.astype(np.int8), [0]]))
            begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            cuts = np.flatnonzero(row[1:] != row[:-1]) + 1
            cuts = cuts[repeat[cuts] & repeat[cuts - 1]]
            begin, end = np.sort(np.concatenate([begin, cuts])), np.sort(np.concatenate([end, cuts]))
            rows.append(row[begin] + block.first)
            low.append(inner[begin])
            high.append(inner[end - 1] + min_bytes)
            # only windows of the key that the next block starts with can occur again
            last_row = block.first + len(block) - 1
            same = np.concatenate([np.full(len(seen), keys[block.first] == keys[last_row]),
                                   keys[block.first + row] == keys[last_row]])[head]
            seen, seen_ids = unique[same], every_ids[head][same]
            following = last_row + 1
            if following < len(keys) and keys[following] != keys[last_row]:
                seen, seen_ids = seen[:0], seen_ids[:0]
        carried, carried_ids = seen, seen_ids
        row, low, high = np.concatenate(rows), np.concatenate(low), np.concatenate(high)
        lists = batch.column("starts")
        times = lists.value_lengths().to_numpy()
        at = np.cumsum(times) - times
        each = times[row]
        pick = np.repeat(at[row] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        start = lists.flatten().to_numpy()[pick].astype(np.int64)
        span = ((start + np.repeat(low, each)) << 32) | (start + np.repeat(high, each))
        row = pa.array(np.repeat(row, each))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(row), batch.column("text_key").take(row), pa.array(span)],
            ["id", "text_key", "span"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("spans")
        times = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        upto = np.append(0, np.cumsum(times))
        packed_spans = lists.flatten().to_numpy()
        for block in text_blocks(batch.column("text")):
            mine = slice(block.first, block.first + len(block))
            span = packed_spans[upto[mine.start]:upto[mine.stop]]
            begin = np.repeat(block.offsets[:-1], times[mine])
            size = len(block.data)
            edge = (np.bincount(begin + (span >> 32), minlength=size + 1)
                    - np.bincount(begin + (span & 0xFFFFFFFF), minlength=size + 1))
            gone = np.cumsum(edge[:size]) > 0
            kept_before = np.append(0, np.cumsum(~gone))
            kept = pa.Array.from_buffers(pa.binary(), len(block), [
                None, pa.py_buffer(kept_before[block.offsets].astype(np.int32).tobytes()),
                pa.py_buffer(block.data[~gone].tobytes())])
            change = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
            start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
            cuts = np.unique(block.offsets[1:-1])
            cuts = cuts[(cuts > 0) & (cuts < size)]
            cuts = cuts[gone[cuts] & gone[cuts - 1]]
            start, end = np.sort(np.append(start, cuts)), np.sort(np.append(end, cuts))
            owner = np.searchsorted(block.offsets, start, "right") - 1
            ranges = pa.StructArray.from_arrays(
                [pa.array((x - block.offsets[owner]).astype(np.int32)) for x in (start, end)], ["start", "end"])
            yield pa.RecordBatch.from_arrays([
                batch.column("row").slice(block.first, len(block)), pa.array(np.diff(block.offsets)),
                kept, list_array(ranges, np.bincount(owner, minlength=len(block)))],
                ["row", "n_bytes", "kept", "removed"])
