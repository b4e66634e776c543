"""Encoding and decoding against the sentencepiece library, text by text."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.subwords import MergeVocabulary, decode_ids, encode_texts

ODD_TEXTS = [None, "", " ", "  ", "\n", "\t a", "a ", "▁", "▁▁a ▁", "<s>", "</s> <unk>", "<0x41>", "\0", "é́", "漢字かな", "👩‍👩‍👧",
             " 　x", "'s 're", "a" * 5000, "ab " * 30000, "\r\n\r\n"]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    """Random strings of letters, signs and spaces, made up for the test."""
    rng = random.Random(5)
    letters = "aaeetThn  \n.,'\"<>0x1▁éß漢 😀"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(300)]


def test_many_texts_at_once():
    vocabulary = MergeVocabulary.load(model_file())
    texts = [text for text in [*ODD_TEXTS, *made_up_texts()] if text and "▁" not in text]
    assert vocabulary.encode_all(texts) == [vocabulary.encode(text) for text in texts]


def test_same_as_the_library(spark):
    library = SentencePieceProcessor(model_file=model_file())
    texts = [*ODD_TEXTS, *made_up_texts()]
    frame = spark.createDataFrame([(None if i % 50 == 0 else i // 2, t, "x", i) for i, t in enumerate(texts)],
                                  "doc_id long, text string, ids string, row int").repartition(3)
    vocabulary = MergeVocabulary.load(model_file())
    encoded = encode_texts(frame, vocabulary)
    assert encoded.columns == ["doc_id", "row", "ids"]
    rows = decode_ids(encoded, vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row.row] or "", add_eos=True)
        assert row.ids == want and row.decoded == library.decode(want), texts[row.row]


def test_decoding_any_ids(spark):
    library = SentencePieceProcessor(model_file=model_file())
    rng = random.Random(6)
    lists = [[rng.choice([0, 1, 2, 35, 198, 229, 130, rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(rng.randint(0, 12))]
             for _ in range(400)]
    frame = spark.createDataFrame([(i, x) for i, x in enumerate(lists)] + [(len(lists), None)], "n int, ids array<int>")
    for row in decode_ids(frame, MergeVocabulary.load(model_file())).collect():
        assert row.decoded == (library.decode(row.ids) if row.ids else ""), row.ids


def test_empty_table_and_other_vocabularies(spark, tmp_path):
    vocabulary = MergeVocabulary.load(model_file())
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(none, vocabulary), vocabulary).collect() == []
    changed = vocabulary._proto.__class__.FromString(vocabulary.model)
    changed.trainer_spec.model_type = changed.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(changed.SerializeToString())
    with pytest.raises(ValueError, match="no merge-type vocabulary"):
        MergeVocabulary.load(str(tmp_path / "other.model"))
