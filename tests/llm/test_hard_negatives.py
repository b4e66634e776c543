"""Hard negatives against all pairs in plain Python, and remainder products against integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.hard_negatives import Factor, mine_hard_negatives, residue_products

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def expected(rows, positives, negatives, low, high):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    found = []
    for anchor in (i for i in whole if i % 10 == 0):
        vector, label = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label)
                        for i, (v, other) in whole.items() if i != anchor and len(v) == len(vector))
        for positive, i, _ in [x for x in scores if x[2]][:positives]:
            fits = [x for x in scores if not x[2] and low * -positive <= 100 * -x[0] <= high * -positive][:negatives]
            found += [(anchor, i, n, x[1], -positive, -x[0]) for n, x in enumerate(fits, 1)]
    return sorted(found)


def test_same_as_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.5, 0.25, rng.uniform(-0.3, 1)]) for _ in range(5)], rng.choice([0, 0, 0, 1, 2, 17])) for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[i + 1][2]) for i in range(40)]  # ties
    rows += [(400, [0.5, 0.5], 1), (401, [0.5, 1.0], 1), (402, [0.25, 0.5], 2), (410, [1e6] * 5, 3), (411, [2e6] * 5, 3), (412, [1.5e6] * 5, 4)]
    odd = [(None, [1.0] * 5, 0), (420, None, 0), (430, [1.0] * 5, None), (440, [1.0, None, 1.0, 1.0, 1.0], 0), (450, [float("nan")] * 5, 0),
           (460, [float("inf")] * 5, 0), (470, [], 0), (480, [1e308] * 5, 0)]
    frame = spark.createDataFrame([(*r, "x") for r in [*rows, *rows[:50], *odd]], SCHEMA).repartition(5)
    got = mine_hard_negatives(spark, frame, F.col("vec_id") % 10 == 0, positives=4, negatives=2, window=(40, 90))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 4, 2, 40, 90)


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0], 1, ""), (2, [0.75], 2, "")], SCHEMA)
    asks = F.col("vec_id") == 0
    assert [tuple(r) for r in mine_hard_negatives(spark, frame, asks).collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert mine_hard_negatives(spark, frame.where("vec_id <> 1"), asks).count() == 0  # no positive
    assert mine_hard_negatives(spark, frame.where("false"), asks).count() == 0


@pytest.mark.parametrize("terms, reach", [(1, 2**25), (3, 1000), (64, 256), (64, 2**20), (1500, 100), (2100, 2**19)])
def test_remainders_give_exact_products(terms, reach):
    rng = np.random.default_rng(terms)
    left, right = (rng.integers(-reach, reach, (n, terms), endpoint=True) for n in (7, 9))
    left[0], right[0] = reach, -reach
    assert (residue_products(Factor(left), Factor(right)) == left @ right.T).all()


def test_products_beyond_64_bits_stay_at_the_ends():
    assert residue_products(Factor(np.array([[1e300], [-3.0]])), Factor(np.array([[1e12], [-1.0]]))).tolist() == [
        [2**63 - 1, -2**63], [-3 * 10**12, 3]]
