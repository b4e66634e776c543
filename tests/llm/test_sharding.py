"""Shards are balanced, complete and numbered without gaps, also after growth."""

from __future__ import annotations

import random

from ledgerline.llm.sharding import balance, shard_documents


def rows():
    rng = random.Random(3)
    made = [(i, "x" * int(rng.paretovariate(1.2) * 20) + str(i), "s") for i in range(3000)]
    made += [(4000 + i, "the same text " * 10, "hot") for i in range(1500)]
    return made + [(None, None, None), (None, "", None), (7, "ß", "s"), made[3], made[3]]


def test_shards(spark):
    made = rows()
    frame = spark.createDataFrame(made, "doc_id long, text string, shard string").repartition(6)
    found, table = shard_documents(spark, frame, shards=5, slots=512)
    found = found.collect()
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted((d or -1, len((t or "").encode()) + 1) for d, t, _ in made)
    sizes, places = [0] * 5, [[] for _ in range(5)]
    for r in found:
        sizes[r.shard] += r.size
        places[r.shard].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places)
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 5

    grown, newer = shard_documents(spark, frame, shards=6, slots=512, earlier_map=table)
    assert {r.version for r in newer.collect()} == {2}
    before = {(r.virtual_slot, r.lane): r.shard for r in table.collect()}
    moved = [r for r in newer.collect() if before[r.virtual_slot, r.lane] != r.shard]
    assert sum(r.bytes for r in moved) < 0.3 * sum(sizes)
    assert grown.count() == len(made)


def test_equal_texts_stay_together_while_shards_are_even(spark):
    text = "one of many copies " * 10
    made = [(i, "x" * (i % 50) + str(i)) for i in range(8000)]
    total = sum(len(t) + 1 for _, t in made)
    copies = round(total / 9 / len(text))  # half a shard of five
    frame = spark.createDataFrame(made + [(10_000 + i, text) for i in range(copies)], "doc_id long, text string")
    found = shard_documents(spark, frame, shards=5)[0].collect()
    assert len({r.shard for r in found if r.doc_id >= 10_000}) == 1
    sizes = [sum(r.size for r in found if r.shard == shard) for shard in range(5)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 5


def test_balance_keeps_what_fits():
    load = {(i, 0): 10 for i in range(12)}
    now = {(i, 0): i % 3 for i in range(12)}
    assert balance(load, 3, now) == now


def test_empty_table(spark):
    found, table = shard_documents(spark, spark.createDataFrame([], "doc_id long, text string"))
    assert found.count() == table.count() == 0
