"""Near-copy components against a brute-force version, on small rows made up here."""

from __future__ import annotations

import random
import re

import pytest

from ledgerline.llm.components import components
from ledgerline.llm.near_copies import keep_one_of_each, link_near_copies
from ledgerline.llm.workspace import Workspace

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(d, shingles(t)) for d, t in rows]
    parent = {d: d for d, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sorted((d, len(s), root(d)) for d, s in sets)


def made_up_rows(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    ids = iter(rng.sample(range(10_000), 500))
    common = text(40)
    rows = []
    for _ in range(12):
        base = text(rng.randint(30, 160))
        for _ in range(rng.randint(2, 14)):  # copies with few or many edits
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            rows.append((next(ids), " ".join(copy[rng.randint(0, 8):])))
    rows += [(next(ids), " ".join(text(rng.randint(0, 60)) + common + text(rng.randint(0, 60)))) for _ in range(30)]
    rows += [(next(ids), " ".join(text(rng.randint(1, 7)))) for _ in range(20)]
    rows += [(next(ids), t) for t in ("Only Three words", "only\tthree  WORDS", "", " \n", None, rows[0][1].upper())]
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_same_as_brute_force(spark, seed):
    rows = made_up_rows(seed)
    frame = spark.createDataFrame([(d, t, "own") for d, t in rows], "doc_id long, text string, n string").repartition(4)
    found = link_near_copies(spark, frame)
    assert found.columns == ["doc_id", "n", "n_shingles", "component_id"]
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == brute_force(rows)


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"t{i}" for i in range(40))
    rows = [(None, text), (7, text + " end"), (None, "alone here"), (7, text + " end"), (9, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in link_near_copies(spark, frame).collect()), key=repr)
    assert found == [(7, 7), (7, 7), (9, 9), (None, 7), (None, None)]


def test_one_of_each_stays(spark):
    rows = made_up_rows(5)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in keep_one_of_each(spark, frame).collect()}
    assert kept == {component for _, _, component in brute_force(rows)}


def test_one_row_stays_whatever_the_ids(spark):
    text = " ".join(f"t{i}" for i in range(40))
    rows = [(7, text), (7, text), (None, text), (9, text + " end"), (7, "alone here"), (None, "no id"), (None, "no id"), (None, None), (3, None), (3, " ")]
    frame = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, name string")
    found = keep_one_of_each(spark, frame)
    assert found.columns == frame.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=repr) == sorted(
        [(7, text), (7, "alone here"), (None, "no id"), (None, None), (3, None), (3, " ")], key=repr)


def test_chain_of_rising_ids(spark):
    work = Workspace(spark, "chain")
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(2001, 2000)], "a long, b long")
    assert {r.id: r.component for r in components(work, links, "chain").collect()} == {i: 0 for i in range(1, 1001)} | {2001: 2000}
    assert len(work._written) < 15


def test_empty_table(spark):
    assert link_near_copies(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
