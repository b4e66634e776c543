"""Encode and decode texts with a merge-type SentencePiece vocabulary.

An agenda holds the adjacent symbol pairs that form a piece, best score first. Taking
the best pair, joining it and adding its new neighbours until the agenda is empty
gives the pieces of a text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ledgerline.llm.chunks import ChunkNumbers, Lists, cut, flat, sums
from ledgerline.llm.frames import packed, unpacked
from ledgerline.llm.textblocks import changed_blocks, list_array

#: Stands for a space in pieces.
SPACE_MARK = "▁"

#: Ids that one step of decoding joins.
_DECODED_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class MergeVocabulary:
    """A vocabulary file's content; it travels with a job, so that workers need no such file."""

    model: bytes

    @classmethod
    def load(cls, path: str) -> MergeVocabulary:
        """Read a file; raises ValueError for other than merge-type vocabularies with byte pieces."""
        with open(path, "rb") as source:
            found = cls(source.read())
        proto = found._proto
        kinds = {piece.type for piece in proto.pieces}
        normal = proto.normalizer_spec
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback
                or kinds & {proto.SentencePiece.USER_DEFINED, proto.SentencePiece.UNUSED}
                or normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix
                or not normal.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError(f"{path} is no merge-type vocabulary with byte pieces and unchanged texts")
        return found

    def __reduce__(self):  # what is derived from the file is derived anew in each worker
        return MergeVocabulary, (self.model,)

    @cached_property
    def _proto(self) -> ModelProto:
        return ModelProto.FromString(self.model)

    @cached_property
    def merges(self) -> dict[str, tuple[float, int]]:
        """Rank (best first) and id of each ordinary piece, with spaces as such."""
        normal = self._proto.SentencePiece.NORMAL
        return {piece.piece.replace(SPACE_MARK, " "): (-piece.score, number)
                for number, piece in enumerate(self._proto.pieces) if piece.type == normal}

    @cached_property
    def byte_ids(self) -> list[int]:
        """The id that stands for each byte."""
        known = {piece.piece: number for number, piece in enumerate(self._proto.pieces)}
        return [known[f"<0x{byte:02X}>"] for byte in range(256)]

    @cached_property
    def end_id(self) -> int:
        return self._proto.trainer_spec.eos_id

    @cached_property
    def surfaces(self) -> list[bytes]:
        """What each id stands for in a text: control pieces for nothing."""
        kind = self._proto.SentencePiece
        made = []
        for piece in self._proto.pieces:
            if piece.type == kind.BYTE:
                made.append(bytes([int(piece.piece[3:5], 16)]))
            elif piece.type == kind.UNKNOWN:
                made.append(self._proto.trainer_spec.unk_surface.encode())
            else:
                made.append(b"" if piece.type == kind.CONTROL else piece.piece.replace(SPACE_MARK, " ").encode())
        return made

    @cached_property
    def apart(self) -> np.ndarray:
        """Whether no piece has byte x before byte y, at 256 * x + y. No merge joins them then."""
        table = np.ones(1 << 16, bool)
        for piece in self.merges:
            raw = np.frombuffer(piece.encode(), np.uint8).astype(np.int64)
            table[raw[:-1] << 8 | raw[1:]] = False
        table.reshape(256, 256)[:, 0x80:0xC0] = False  # inside a character
        return table

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, whose spaces count as given: none is added in front."""
        merges = self.merges
        end = list(range(1, len(text) + 1))  # symbol i is text[i:end[i]]; 0 once it is joined to another
        before = list(range(-1, len(text) - 1))
        agenda = [(merges[text[i:i + 2]][0], i, i + 2) for i in range(len(text) - 1) if text[i:i + 2] in merges]
        heapq.heapify(agenda)
        while agenda:
            _, left, stop = heapq.heappop(agenda)
            right = end[left]
            if not right or right >= len(text) or end[right] != stop:
                continue  # one of the two was joined to another symbol since
            end[left], end[right] = stop, 0
            if stop < len(text):
                before[stop] = left
                joined = merges.get(text[left:end[stop]])
                if joined:
                    heapq.heappush(agenda, (joined[0], left, end[stop]))
            if left:
                joined = merges.get(text[before[left]:stop])
                if joined:
                    heapq.heappush(agenda, (joined[0], before[left], stop))
        ids, at = [], 0
        while at < len(text):
            piece = text[at:end[at]]
            if piece in merges:
                ids.append(merges[piece][1])
            else:
                ids.extend(self.byte_ids[byte] for byte in piece.encode("utf-8", "replace"))
            at = end[at]
        return ids

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text as ``encode`` gives them, by the sentencepiece library: faster for many texts."""
        # no piece holds a line feed, so what follows one is encoded as if it stood alone
        lead = len(self.library.encode("\n"))
        return [ids[lead:] for ids in self.library.encode(["\n" + text for text in texts], num_threads=1)]

    def as_symbols(self, texts: pa.Array) -> pa.Array:
        """Texts as the vocabulary sees them: a space in front unless empty, and no space marks."""
        texts = pc.fill_null(texts, "")
        spaced = pc.binary_join_element_wise("", pc.replace_substring(texts, SPACE_MARK, " "), " ")
        return pc.if_else(pc.equal(pc.binary_length(texts), 0), "", spaced)


class _Encoder:
    """Ids by chunk. The library encodes the new chunks of each batch as well, as a check."""

    def __init__(self, vocabulary: MergeVocabulary):
        self.vocabulary = vocabulary
        self.chunks = ChunkNumbers(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.ids = Lists(np.int32)

    def _learn(self, new: list[bytes]) -> None:
        texts = [chunk.decode("utf-8", "replace") for chunk in new]
        ids = [self.vocabulary.encode(text) for text in texts]
        if self.vocabulary.encode_all(texts) != ids:
            raise RuntimeError("the sentencepiece library gives other ids for some of the texts")
        self.ids.extend(*flat(ids, np.int32))

    def ids_of(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, one after the other, and how many each has."""
        numbers = self.chunks.of(chunks)  # may make self.ids anew
        return self.ids.take(numbers)


_encoder: list[_Encoder] = []


def encode_texts(documents: DataFrame, vocabulary: MergeVocabulary, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Columns of ``documents`` but the text, and ids (array<int>), which ends with the end id.

    A null or empty text has only the end id. ids replaces a column of the same name.
    Every row is encoded on its own, so ids may repeat or be null. Workers encode each
    different chunk once: texts are cut where no piece could join the bytes on both sides.
    """
    texts = packed(documents, id_col, text_col).select("row", "text")
    row = texts.schema["row"].dataType.simpleString()
    encoded = texts.mapInArrow(lambda batches: _encode(batches, vocabulary), f"row {row}, ids array<int>")
    return unpacked(encoded, ids=F.col("ids"))


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: MergeVocabulary) -> Iterator[pa.RecordBatch]:
    if not _encoder or _encoder[0].vocabulary != vocabulary:
        _encoder[:] = [_Encoder(vocabulary)]
    encoder = _encoder[0]
    for batch in batches:
        for block in changed_blocks(batch.column("text"), vocabulary.as_symbols):
            before = np.ones(len(block.data), bool)
            before[1:] = vocabulary.apart[block.data[:-1].astype(np.int64) << 8 | block.data[1:]]
            chunks, edges = cut(block, before)
            ids, counts = encoder.ids_of(chunks)
            sizes = sums(counts, edges)
            ids = np.insert(ids, np.cumsum(sizes), vocabulary.end_id)
            yield pa.RecordBatch.from_arrays([batch.column("row").slice(block.first, len(block)),
                                              list_array(pa.array(ids), sizes + 1)], ["row", "ids"])


def decode_ids(frame: DataFrame, vocabulary: MergeVocabulary, ids_col: str = "ids") -> DataFrame:
    """``frame`` with decoded, the text that the ids stand for; it replaces a column of that name.

    The space in front of the first piece is left out, as encoding adds it. Bytes that form no
    character become U+FFFD each. Null ids give an empty text; a null or unknown id in a list raises an error.
    """
    others = [F.col(f"`{name}`") for name in frame.columns]
    rows = frame.select(F.struct(*others).alias("row"), F.coalesce(ids_col, F.array().cast("array<int>")).alias("ids"))
    row = rows.schema["row"].dataType.simpleString()
    decoded = rows.mapInArrow(lambda batches: _decode(batches, vocabulary), f"row {row}, decoded string")
    return unpacked(decoded, decoded=F.col("decoded"))


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: MergeVocabulary) -> Iterator[pa.RecordBatch]:
    surfaces = vocabulary.surfaces
    ordinary = {number for _, number in vocabulary.merges.values()}
    plain = [surface.removeprefix(b" ") if number in ordinary else surface for number, surface in enumerate(surfaces)]
    silent = np.array([not surface for surface in surfaces])
    table = pa.array(surfaces + plain, pa.binary())  # the second half is for the first piece of a text
    for batch in batches:
        lists, at = batch.column("ids"), 0
        upto = np.cumsum(lists.value_lengths().to_numpy())
        while at < len(lists):
            stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + _DECODED_AT_ONCE, "right")))
            some = lists.slice(at, stop - at)
            ids, counts = some.flatten().to_numpy().astype(np.int64), some.value_lengths().to_numpy()
            heard = np.append(np.flatnonzero(~silent[ids]), len(ids))
            first = heard[np.searchsorted(heard, np.cumsum(counts) - counts)]
            ids[np.unique(first[first < np.cumsum(counts)])] += len(surfaces)
            raw = pc.binary_join(list_array(table.take(pa.array(ids)), counts), b"")
            try:
                text = raw.cast(pa.string())
            except pa.ArrowInvalid:
                text = pa.array([_readable(x) for x in raw.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row").slice(at, stop - at), text], ["row", "decoded"])
            at = stop


def _readable(raw: bytes) -> str:
    text = raw.decode("utf-8", "surrogateescape")  # one surrogate for each byte that fits nowhere
    return "".join("�" if "\udc80" <= c <= "\udcff" else c for c in text)
