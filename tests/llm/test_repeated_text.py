"""Cutting repeated passages, against a brute-force version on small rows made up here."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm.repeated_text import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, n_bytes string, spans string"


def brute_force(rows, size=50):
    first: dict[bytes, int] = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        place = doc_id if doc_id is not None else 1 << 70
        for i in range(len(data) - size + 1):
            first[data[i:i + size]] = min(place, first.get(data[i:i + size], place))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        place = doc_id if doc_id is not None else 1 << 70
        gone = [False] * len(data)
        for i in range(len(data) - size + 1):
            if first[data[i:i + size]] < place:
                gone[i:i + size] = [True] * size
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), spans, kept))
    return sorted(out, key=repr)


def made_up_rows(seed: int):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (5, 9, 12, 20, 60)]
    rows = []
    for doc_id in rng.sample(range(1000), 60):
        parts = [text(rng.randint(0, 25)) for _ in range(3)]
        for passage in rng.sample(shared, rng.randint(0, 2)):
            cut = rng.randint(0, len(passage) // 3)
            parts.insert(rng.randint(0, 3), passage[cut:len(passage) - rng.randint(0, 20)])
        rows.append((doc_id, " ".join(parts)))
    rows += [(1001, rows[3][1]), (1002, rows[3][1]), (1002, text(30)), (1003, None), (1004, ""),
             (1005, "a" * 49), (1006, "a" * 50), (1007, "a" * 400), (1008, "ab" * 300), (999_999, "ab" * 40),
             (None, shared[3] + " tail"), (None, shared[3]), (1010, "x" + shared[4] * 8)]
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_as_brute_force(spark, seed):
    rows = made_up_rows(seed)
    frame = spark.createDataFrame([(d, t, "en", "own", None) for d, t in rows], SCHEMA).repartition(5)
    found = remove_repeated_passages(spark, frame)
    assert found.columns == ["doc_id", "lang", "spans", "n_bytes", "kept", "removed"]
    got = sorted(((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in found.collect()), key=repr)
    assert got == brute_force(rows)


def test_long_texts_go_through_in_pieces(spark):
    rng = random.Random(5)
    long = "".join(rng.choice("abcdefgh ") for _ in range(1_200_000))
    rows = [(1, long[500_000:560_000]), (2, long), (3, long[1_100_000:])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [(x.start, x.end) for x in r.removed]
           for r in remove_repeated_passages(spark, frame).select("doc_id", "removed").collect()}
    assert got == {1: [], 2: [(500_000, 560_000)], 3: [(0, 100_000)]}


def test_empty_table(spark):
    assert remove_repeated_passages(spark, spark.createDataFrame([], SCHEMA)).count() == 0
