"""Source mixing: targets against step-by-step sharing, and what each document gives."""

from __future__ import annotations

import random
from collections import Counter

from ledgerline.llm.mixing import mix_sources, repeat_taken

SCHEMA = "doc_id long, text string, source string, target string"


def rows():
    rng = random.Random(4)
    sizes = {None: 30, "a": 5, "b": 200, "é": 40, "z": 3, "Z": 60, "hot": 900}
    ids = iter(range(10_000))
    made = [(next(ids), " ".join(["word"] * rng.randint(0, 30)), source, "x") for source, n in sizes.items() for _ in range(n)]
    return made + [(None, "one two", "a", None), (5, None, "empty", None), made[40], made[40]]


def shared_out(sizes, weights, most):
    """Targets by giving out the total again and again."""
    target = {s: 0.0 for s in sizes}
    left, free = float(sum(sizes.values())), {s for s in sizes if sizes[s]}
    while left > 1e-6 and free:
        total = sum(weights[s] for s in free)
        for s in list(free):
            target[s] += left * weights[s] / total
        left = 0.0
        for s in list(free):
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


def test_targets_and_takings(spark):
    made = rows()
    frame = spark.createDataFrame(made, SCHEMA)
    found = mix_sources(spark, frame.repartition(5)).collect()
    sizes = {}
    for _, text, source, _ in made:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    want = shared_out(sizes, {s: 1 + i % 3 for i, s in enumerate(names)}, 3)
    taken = {}
    for r in found:
        assert abs(r.target - want[r.source]) < 1e-3 and r.source_size == sizes[r.source]
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert len(found) == len(made)
    assert all(abs(taken[s] - want[s]) <= 15 for s in names)
    again = mix_sources(spark, frame.repartition(3)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_rows_repeat_as_taken(spark):
    made = rows() + [(None, "one two three", "few", None)] * 20 + [(1, "other text", "few", None)] * 2
    frame = spark.createDataFrame(made, SCHEMA)
    want = Counter()
    for r in mix_sources(spark, frame).collect():
        want[r.doc_id, r.source] += r.taken
    found = Counter()
    for r in repeat_taken(spark, frame).collect():
        assert tuple(r) in made
        found[r.doc_id, r.source] += len(r.text.split())
    assert found == +want


def test_empty_table(spark):
    assert mix_sources(spark, spark.createDataFrame([], SCHEMA)).count() == 0
