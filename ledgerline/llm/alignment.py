"""Align the tokens of two tokenizers over the same text, and count which ids go together.

Ends of tokens that both tokenizers have cut the two id lists into groups. Between any two
neighbouring ends of either one lies just one token of each, and these two are linked.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.chunks import BLANK, CHARACTER_KIND, OTHER, ChunkNumbers, Lists, cut, flat, sums
from ledgerline.llm.frames import packed, unpacked
from ledgerline.llm.subwords import MergeVocabulary
from ledgerline.llm.textblocks import Block, changed_blocks, list_array
from ledgerline.llm.workspace import Workspace

#: Bytes of text whose links are counted together before the shuffle.
_BLOCK_BYTES = 2 << 20

#: Chunks that both tokenizers encode in one go.
_LEARNED_AT_ONCE = 1000

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_LINKS = {"pairs": pa.int64(), "holders": pa.int32(), "places": pa.int32(), "numbers": pa.int32(), "times": pa.int32()}


def align_tokens(spark: SparkSession, documents: DataFrame, byte_tokenizer: str, vocabulary: MergeVocabulary,
                 id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Tokens of each text under a byte-level tokenizer (a) and a merge vocabulary (b), in groups.

    Both encode the text with a space in front, special tokens as plain text. The first frame
    has the columns of ``documents`` but the text, then n_a, n_b, n_groups, n_links, groups
    (``a1,a2|b1;a3|b2,b3``: ids by group) and the place of the document among the links.
    The second holds the links, for ``count_links``. A null or empty text, and one whose
    tokens don't give back the text, has no tokens: its counts are 0 and groups is empty.
    The new columns replace columns of the same name. Rows may repeat or lack an id.
    """
    with open(byte_tokenizer, encoding="utf-8") as source:
        settings = source.read()
    split = json.loads(settings)["pre_tokenizer"]
    if split["type"] != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True):
        raise ValueError(f"{byte_tokenizer} doesn't split texts as byte-level tokenizers usually do")
    texts = packed(documents, id_col, text_col).select("row", "text")
    row = texts.schema["row"].dataType.simpleString()
    aligned = Workspace(spark, "alignment").write(texts.mapInArrow(
        lambda batches: _align(batches, settings, vocabulary),
        f"block long, place int, row {row}, {', '.join(f'{name} long' for name in _COUNTS)}, groups string, "
        "pairs array<long>, holders array<int>, places array<int>, numbers array<int>, times array<int>"), "aligned")
    found = aligned.where("place is not null")
    made = {name: F.col(name) for name in [*_COUNTS, "groups"]}
    return (unpacked(found, **made, link_block=F.col("block"), link_place=F.col("place")),
            aligned.where("place is null").select("block", "pairs", "holders", "places", "numbers", "times"))


def count_links(documents: DataFrame, links: DataFrame) -> DataFrame:
    """``documents`` of ``align_tokens`` with n_best and count_sum instead of the place of their links.

    A pair of ids counts once for each document that links it. count_sum adds up the counts
    of a document's links; n_best is how many of them have the highest count of their a id.
    """
    each = links.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("number", "x")).select(
        "block", "number", F.col("x.pairs").alias("pair"), F.col("x.holders").alias("n"))
    counts = each.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # at most one row for each id of the vocabulary
    judged = counts.join(F.broadcast(most), "a").select("pair", F.col("n").alias("count"), (F.col("n") == F.col("most")).alias("best"))
    back = each.select("block", "number", "pair").join(judged, "pair").select(F.col("block").alias("of"), "number", "count", "best")
    summed = links.select("block", "places", "numbers", "times").groupBy("block").cogroup(back.groupBy("of")).applyInArrow(
        _sum_links, "link_block long, link_place int, n_best long, count_sum long")
    kept = [F.col(f"`{name}`") for name in documents.columns if name not in ("link_block", "link_place", "n_best", "count_sum")]
    return documents.join(summed.withColumnsRenamed({"n_best": "links_best", "count_sum": "links_sum"}),
                          ["link_block", "link_place"], "left").select(
        *kept, F.coalesce("links_best", F.lit(0)).alias("n_best"), F.coalesce("links_sum", F.lit(0)).alias("count_sum"))


def _sum_links(links: pa.Table, counts: pa.Table) -> pa.Table:
    """Totals of each document of a block."""
    order = np.argsort(counts["number"].to_numpy())
    count, best = (counts[name].to_numpy()[order] for name in ("count", "best"))
    places, numbers, times = (pc.list_flatten(links[name]).to_numpy() for name in ("places", "numbers", "times"))
    ends = np.append(np.flatnonzero(np.diff(places)) + 1, len(places)) if len(places) else np.zeros(0, np.int64)
    edges = np.append(0, ends)
    return pa.table({
        "link_block": pa.array(np.full(len(ends), links["block"][0].as_py() if len(links) else 0)),
        "link_place": pa.array(places[edges[:-1]] if len(ends) else np.zeros(0, np.int32), pa.int32()),
        "n_best": pa.array(sums(times * best[numbers], edges)), "count_sum": pa.array(sums(times * count[numbers], edges))})


def _token_ends(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where each token ends within its chunk, in bytes, with the chunk's number in the upper half."""
    upto = np.append(0, np.cumsum(sizes))
    return np.repeat((np.arange(len(counts)) << 32) - upto[np.cumsum(counts) - counts], counts) + upto[1:]


def _token_edges(block: Block, vocabulary: MergeVocabulary) -> np.ndarray:
    """Places where a token of either tokenizer starts whatever the rest of the text is.

    The byte-level one takes runs of letters, digits or signs, with a space in front, and
    endings like 's. So a token starts where the kind changes, unless an apostrophe comes
    before, and where white space follows anything else.
    """
    data = block.data
    kind = CHARACTER_KIND[data]
    before = np.ones(len(data), bool)
    old, new = kind[:-1], kind[1:]
    change = (old != new) & (old != BLANK) & (old != OTHER) & (new != OTHER) & ((data[:-1] != 0x27) | (new == BLANK))
    # white space beyond ASCII starts with one of these bytes
    far = np.zeros(len(data), bool)
    far[1:] |= data[:-1] == 0xC2
    far[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    word_end = (data[:-1] >= 0x80) & ~far[:-1] & (new == BLANK)
    before[1:] = (change | word_end) & vocabulary.apart[data[:-1].astype(np.int64) << 8 | data[1:]]
    return before


class _Aligner:
    """Groups and links by chunk."""

    def __init__(self, settings: str, vocabulary: MergeVocabulary):
        self.settings, self.vocabulary = settings, vocabulary
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.encode_special_tokens = True
        tokens = self.tokenizer.get_vocab()
        self.ids = 1 + max(*tokens.values(), len(vocabulary.surfaces))
        self.sizes = np.zeros(self.ids, np.int64)
        self.sizes[list(tokens.values())] = list(map(len, tokens))  # a letter a byte
        self.surfaces = pa.array(vocabulary.surfaces, pa.binary())
        self.surface_sizes = pc.binary_length(self.surfaces).to_numpy()
        self.written = pa.array([f"{number}{mark}" for mark in ",|;" for number in range(self.ids)])
        self.chunks = ChunkNumbers(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.counts, self.pairs, self.groups = Lists(np.int64), Lists(np.int64), Lists(np.uint8)

    def _learn(self, new: list[bytes]) -> None:
        for at in range(0, len(new), _LEARNED_AT_ONCE):
            some = new[at:at + _LEARNED_AT_ONCE]
            texts = [chunk.decode("utf-8", "replace") for chunk in some]
            coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            self._align(some, [x.ids for x in coded], self.vocabulary.encode_all(texts))

    def _align(self, chunks: list[bytes], ids_a: list[list[int]], ids_b: list[list[int]]) -> None:
        """Store counts, linked ids and groups of new chunks. Those whose tokens don't give them back get none."""
        (n_a, a), (n_b, b) = flat(ids_a, np.int64), flat(ids_b, np.int64)
        joined = pc.binary_join(list_array(self.surfaces.take(pa.array(b)), n_b), b"")
        same = pc.equal(joined, pa.array(chunks, pa.binary())).to_numpy(zero_copy_only=False)
        same &= sums(self.sizes[a], np.append(0, np.cumsum(n_a))) == np.fromiter(map(len, chunks), np.int64, len(chunks))
        a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
        n_a, n_b = n_a * same, n_b * same
        ends_a, ends_b = _token_ends(self.sizes[a], n_a), _token_ends(self.surface_sizes[b], n_b)
        ends = np.union1d(ends_a, ends_b)
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        shared = ends[(ends_a[in_a] == ends) & (ends_b[in_b] == ends)]
        n_groups, n_links = (np.bincount(x >> 32, minlength=len(chunks)) for x in (shared, ends))
        self.counts.extend(np.full(len(chunks), 5), np.stack([n_a, n_b, n_groups, n_links, ~same], 1).ravel())
        self.pairs.extend(n_links, a[in_a] << 32 | b[in_b])

        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        marked_a = a + self.ids * (shared[group_a] == ends_a)
        marked_b = b + 2 * self.ids * (shared[group_b] == ends_b)
        order = np.argsort(np.append(2 * group_a, 2 * group_b + 1), kind="stable")
        groups = pc.binary_join(list_array(self.written.take(pa.array(np.append(marked_a, marked_b)[order])), n_a + n_b), "")
        self.groups.extend(pc.binary_length(groups).to_numpy(), np.frombuffer("".join(groups.to_pylist()).encode(), np.uint8))


_aligner: list[_Aligner] = []


def _align(batches: Iterator[pa.RecordBatch], settings: str, vocabulary: MergeVocabulary) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    if not _aligner or (_aligner[0].settings, _aligner[0].vocabulary) != (settings, vocabulary):
        _aligner[:] = [_Aligner(settings, vocabulary)]
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for block in changed_blocks(batch.column("text"), _with_space, _BLOCK_BYTES):
            yield from _aligned_block(batch.column("row").slice(block.first, len(block)), block, number)
            number += 1


def _with_space(texts: pa.Array) -> pa.Array:
    return pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise("", texts, " "))


def _aligned_block(rows: pa.Array, block: Block, number: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, then one with the block's links."""
    aligner = _aligner[0]
    chunks, edges = cut(block, _token_edges(block, aligner.vocabulary))
    entries = aligner.chunks.of(chunks)
    counts = aligner.counts.take(entries)[0].reshape(-1, 5)
    differs = sums(counts[:, 4], edges) > 0
    lost = np.repeat(differs, np.diff(edges))
    entries, counts = entries[~lost], counts[~lost]
    edges = np.append(0, np.cumsum(np.where(differs, 0, np.diff(edges))))
    letters, sizes = aligner.groups.take(entries)
    ends = np.cumsum(sums(sizes, edges))
    kept = np.ones(len(letters), bool)
    kept[ends[np.diff(np.append(0, ends)) > 0] - 1] = False  # the separator behind the last group
    offsets = np.append(0, np.cumsum(kept))[np.append(0, ends)].astype(np.int32)
    groups = pa.StringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(letters[kept]))

    pairs, sizes = aligner.pairs.take(entries)
    place = np.repeat(np.arange(len(block)), sums(sizes, edges))
    codes, different = pd.factorize(pairs)
    linked, times = np.unique(place * max(1, len(different)) + codes, return_counts=True)
    places, codes = np.divmod(linked, max(1, len(different)))
    holders = np.bincount(codes, minlength=len(different))
    none = {name: pa.nulls(len(block), pa.list_(kind)) for name, kind in _LINKS.items()}
    yield pa.RecordBatch.from_pydict({
        "block": pa.array(np.full(len(block), number)), "place": pa.array(np.arange(len(block), dtype=np.int32)),
        "row": rows, **{name: pa.array(sums(counts[:, i], edges)) for i, name in enumerate(_COUNTS)},
        "groups": groups, **none})
    links = zip(_LINKS.items(), (different, holders, places, codes, times))
    yield pa.RecordBatch.from_pydict({
        "block": pa.array([number]), "place": pa.nulls(1, pa.int32()), "row": pa.nulls(1, rows.type),
        **{name: pa.nulls(1, pa.int64()) for name in _COUNTS}, "groups": pa.nulls(1, pa.string()),
        **{name: list_array(pa.array(values, kind), np.array([len(values)])) for (name, kind), values in links}})
