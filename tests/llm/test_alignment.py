"""Groups and links of two tokenizers against a plain comparison of all their tokens."""

from __future__ import annotations

import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from ledgerline.llm.alignment import align_tokens, count_links
from ledgerline.llm.subwords import MergeVocabulary

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_FILE, PIECE_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

ODD_TEXTS = [None, "", " ", "\n\n x", "▁", "a▁b", "<|endoftext|> <|endoftext|>", "x<|endoftext|>y", "don't 'stop' 'S", "漢字 é́ 👩‍👩‍👧",
             " 　x  y", "\x1c\x1f", "1st 22nd a1b2 __x__ == !!", "ab " * 5000, "  two  spaces  ", "\0 a"]


def byte_letters():
    """The letter that stands for each byte in a byte-level vocabulary, learned from the library."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}
    assert set(letters) == set(pre_tokenizers.ByteLevel.alphabet())
    return letters


def tokens_of(text, tokenizer, library, letters):
    """(id, start, end) of each library's tokens, or none where they don't give back the text."""
    if not text:
        return [], []
    coded, ids = tokenizer.encode(" " + text, add_special_tokens=False), library.encode(text)
    surfaces_a = [bytes(letters[c] for c in token) for token in coded.tokens]
    surfaces_b = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
                  else library.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    if not b"".join(surfaces_a) == b"".join(surfaces_b) == (" " + text).encode():
        return [], []

    def spans(ids, surfaces):
        at, out = 0, []
        for i, surface in zip(ids, surfaces):
            out.append((i, at, at + len(surface)))
            at += len(surface)
        return out
    return spans(coded.ids, surfaces_a), spans(ids, surfaces_b)


def test_same_as_comparing_all_tokens(spark):
    rng = random.Random(7)
    letters = "aaeetThn  \n.,'\"<>01▁éß漢 😀"
    texts = ODD_TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(300)] + ["the cat sat"] * 20
    frame = spark.createDataFrame([(None if i % 40 == 0 else i // 2, t, i, "x") for i, t in enumerate(texts)],
                                  "doc_id long, text string, n int, pairs string").repartition(3)
    aligned, links = align_tokens(spark, frame, BYTE_FILE, MergeVocabulary.load(PIECE_FILE))
    got = {r.n: r for r in count_links(aligned, links).collect()}
    assert len(got) == len(texts) and got[0].pairs == "x"

    tokenizer, library = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    tokenizer.encode_special_tokens = True
    sides = [tokens_of(text, tokenizer, library, byte_letters()) for text in texts]
    linked = [[(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)] if len(a) < 2000 else
              [(i, j) for (i, s, e), (j, t, f) in zip(a, b)] for a, b in sides]
    holders = Counter(pair for pairs in linked for pair in set(pairs))
    highest = {}
    for (i, _), n in holders.items():
        highest[i] = max(highest.get(i, 0), n)
    for n, ((a, b), pairs) in enumerate(zip(sides, linked)):
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in (a, b)) if len(a) < 2000 else None)
            start = end
        row = got[n]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(pairs)), texts[n]
        assert row.count_sum == sum(holders[pair] for pair in pairs)
        assert row.n_best == sum(holders[pair] == highest[pair[0]] for pair in pairs)
        if len(a) < 2000:
            assert row.groups == ";".join(groups)


def test_empty_table(spark):
    aligned, links = align_tokens(spark, spark.createDataFrame([], "doc_id long, text string"), BYTE_FILE, MergeVocabulary.load(PIECE_FILE))
    assert count_links(aligned, links).collect() == []
