"""Nearest vectors against all pairs in plain Python."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from ledgerline.llm.search import nearest_vectors


def test_same_as_all_pairs(spark):
    rng = random.Random(1)
    made = [(i, [rng.choice([-0.5, 0.25, 0.3, rng.uniform(-1, 1)]) for _ in range(6)]) for i in range(400)]
    made += [(400 + i, made[i][1]) for i in range(40)]  # ties
    odd = [(500, None), (501, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (502, [float("nan")] * 6), (503, [float("inf")] * 6),
           (None, [1.0] * 6), (510, []), (520, [0.5, 0.5])]
    made.append((600, [3e12, -7e12, 1.5, 2.0, 1e3, 5e11]))
    frame = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>").repartition(5)
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_vectors(
        spark, frame, F.col("vec_id") % 10 == 0, k=7).collect())
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in made}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, n + 1, i, max(-2**63, min(2**63 - 1, -s))) for n, (s, i) in enumerate(scores)]
    assert found == sorted(want)


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(100, [1.0]), (101, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(spark, frame, F.col("vec_id") == 100).collect()] == [(100, 1, 101, 2 * 1024 * 1024)]
    assert nearest_vectors(spark, frame.where("false"), F.lit(True)).count() == 0


def test_plan_does_not_grow_with_the_queries(spark):
    """Vectors of many lengths make many blocks; none of them may be named in the plan."""
    def plan(lengths):
        frame = spark.createDataFrame([(i, [1.0] * (1 + i % lengths)) for i in range(60)], "vec_id long, embedding array<double>")
        analysed = nearest_vectors(spark, frame, F.lit(True))._jdf.queryExecution().analyzed().toString()
        return re.sub(r"[0-9a-f]{12}|\d+", "", analysed)

    assert plan(20) == plan(1)
