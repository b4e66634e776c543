"""Packing: a round trip against the tokenizer, and full use of the sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.packing import pack, plan_bins, token_pieces


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sequences_hold_every_token_once(spark):
    rng = random.Random(1)
    letters = "aàbcDEé.,'12 \n\tşİΣ漢"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 120))) for _ in range(150)] + [None, "", "a b " * 200]
    texts += ["<|ENDOFTEXT|>", "x <|endoftext|>Y's <|StartOfText|> z", "DON'T 'sand' '5 .'S 2024 a1b2!?x", "Σ.ΑΣ Σ", "\x1c a\u00a0b\v\fc\r\nd", "e\u0301 \u0301x 1\u0301"]
    frame = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces = token_pieces(frame, tokenizer_file(), capacity=64)
    assert pieces.columns == ["doc_id", "piece", "start", "length", "ids"]
    rows = pack(spark, pieces.repartition(5), capacity=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = sorted((i // 2, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in enumerate(texts))
    sequences, documents = {}, []
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and r.length * 4 == len(r.ids)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert sum(sequences.values()) == sum(len(ids) for _, ids in want)
    whole = {}
    for r in rows:
        if r.piece == 0 and r.length < 64:
            documents.append((r.doc_id, np.frombuffer(bytes(r.ids), "<u4").tolist()))
        else:
            whole.setdefault(r.doc_id, []).append(r)
    assert all(x in want for x in documents)
    assert len(sequences) <= 1.05 * sum(sequences.values()) / 64 + 1


@pytest.mark.parametrize("seed", range(30))
def test_bins_are_few(seed):
    rng = random.Random(seed)
    capacity = 12
    lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 8))]
    histogram = {x: lengths.count(x) for x in lengths}
    bins = plan_bins(histogram, capacity)
    used = {}
    for pattern, times in bins:
        assert sum(x * n for x, n in pattern) <= capacity
        for x, n in pattern:
            used[x] = used.get(x, 0) + n * times
    assert used == histogram

    def fewest(items, rooms):
        if not items:
            return len(rooms)
        best = fewest(items[1:], [*rooms, capacity - items[0]])
        for room in set(rooms):
            if room >= items[0]:
                left = list(rooms)
                left[left.index(room)] -= items[0]
                best = min(best, fewest(items[1:], left))
        return best
    assert sum(times for _, times in bins) <= fewest(sorted(lengths, reverse=True), [])


def test_empty_table(spark):
    assert pack(spark, spark.createDataFrame([], "doc_id long, length long")).count() == 0
