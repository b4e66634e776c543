"""Prime factorisation, distinct primes and exact sums of squares."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.functions.primes import factorize
from ledgerline.operators import numeric, relational

FACTORS = {
    12: [2, 2, 3], 13: [13], 14: [2, 7], 15: [3, 5], 16: [2, 2, 2, 2], 17: [17],
    123: [3, 41], 124: [2, 2, 31], 125: [5, 5, 5], 126: [2, 3, 3, 7], 127: [127],
    1234: [2, 617], 1235: [5, 13, 19], 1236: [2, 2, 3, 103], 1237: [1237],
    28: [2, 2, 7], -3: [1], 0: [1], 1: [1], 2: [2],
    2147483647: [2147483647], 2 ** 30: [2] * 30, 65536: [2] * 16,
    2147483646: [2, 3, 3, 7, 11, 31, 151, 331],
}


def is_prime(p):
    return p >= 2 and all(p % d for d in range(2, math.isqrt(p) + 1))


def test_factorize_known_values():
    values = np.array(list(FACTORS), dtype=np.int64)
    assert [list(f) for f in factorize(values)] == list(FACTORS.values())


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(min_value=-10, max_value=2 ** 31 - 1), max_size=30))
def test_factorize_multiplies_back(values):
    for n, f in zip(values, factorize(np.array(values, dtype=np.int64))):
        f = [int(x) for x in f]
        if n < 2:
            assert f == [1]
        else:
            assert math.prod(f) == n and f == sorted(f) and all(is_prime(p) for p in f[:3])


def test_prime_factor_column(spark):
    rows = [(i, n) for i, n in enumerate(list(FACTORS) + [None, 12])]
    df = spark.createDataFrame(rows, "sample_id long, n int")
    got = {r["sample_id"]: r["factors"] for r in numeric.with_prime_factors(df).collect()}
    for i, n in rows:
        assert got[i] == (None if n is None else FACTORS[n])


def test_distinct_primes(spark):
    values = list(range(12, 18)) + list(range(123, 128)) + list(range(1234, 1238))
    df = spark.createDataFrame([(n,) for n in values + [12, None, -4, 1]], "n int")
    got = {r["prime"]: r["n_values"] for r in numeric.distinct_primes(df).collect()}
    assert sorted(got) == [2, 3, 5, 7, 13, 17, 19, 31, 41, 103, 127, 617, 1237]
    assert got[2] == 8  # 12 twice, 14, 16, 124, 126, 1234, 1236
    assert 1 not in got


def test_sum_of_squares_exact(spark):
    big = 2 ** 31 - 1
    df = spark.createDataFrame([(big,)] * 4 + [(-5,), (None,)], "n int")
    r = relational.sum_of_squares(df, "n", exact=True).first()
    assert int(r["sum_squares"]) == 4 * big * big + 25
    assert r["n_values"] == 5
    small = spark.createDataFrame([(i,) for i in range(1, 6)], "n int")
    assert int(relational.sum_of_squares(small, "n", exact=True).first()[0]) == 55
    empty = small.where("false")
    r = relational.sum_of_squares(empty, "n", exact=True).first()
    assert int(r["sum_squares"]) == 0 and r["n_values"] == 0
