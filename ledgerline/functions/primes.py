"""Prime factorisation of 32-bit integers as an Arrow-batched pandas UDF.

Trial division needs a loop with an early exit per value, which Spark SQL's
higher-order functions cannot express without walking every candidate divisor
of every row. Here each Arrow batch is divided by the primes up to 46,341
(the square root of the largest 32-bit integer) one prime at a time across the
whole batch, and rows leave the batch as soon as their remainder is known to be
1 or prime. Spark still splits the rows over tasks; numpy only vectorises
within a batch.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's code with the UDF so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trial divisors must cover sqrt(2**31 - 1) = 46340.95...
_DIVISOR_LIMIT = 46341


_PRIMES: list[np.ndarray] = []


def _small_primes() -> np.ndarray:
    """Primes up to the divisor limit, sieved once per Python worker."""
    if _PRIMES:
        return _PRIMES[0]
    sieve = np.ones(_DIVISOR_LIMIT + 1, dtype=bool)
    sieve[:2] = False
    for i in range(2, int(_DIVISOR_LIMIT ** 0.5) + 1):
        if sieve[i]:
            sieve[i * i::i] = False
    _PRIMES.append(np.nonzero(sieve)[0].astype(np.int64))
    return _PRIMES[0]


def factorize(values: np.ndarray) -> list[np.ndarray]:
    """Ascending prime factors with multiplicity of each value (int64 array).

    Values below 2 give [1], the convention the analyses use for units, zero
    and negatives.
    """
    values = np.asarray(values, dtype=np.int64)
    hit_rows: list[np.ndarray] = []
    hit_primes: list[np.ndarray] = []
    active = np.nonzero(values >= 2)[0]
    rem = values[active].copy()
    for p in _small_primes():
        if active.size == 0:
            break
        done = p * p > rem
        if done.any():
            last = done & (rem > 1)
            hit_rows.append(active[last])
            hit_primes.append(rem[last])
            active, rem = active[~done], rem[~done]
            if active.size == 0:
                break
        hit = rem % p == 0
        while hit.any():
            hit_rows.append(active[hit])
            hit_primes.append(np.full(int(hit.sum()), p, dtype=np.int64))
            rem[hit] //= p
            hit &= rem % p == 0
    last = rem > 1
    hit_rows.append(active[last])
    hit_primes.append(rem[last])

    rows = np.concatenate(hit_rows) if hit_rows else np.empty(0, np.int64)
    primes = np.concatenate(hit_primes) if hit_primes else np.empty(0, np.int64)
    order = np.argsort(rows, kind="stable")  # factors were found in ascending order
    rows, primes = rows[order], primes[order]
    counts = np.bincount(rows, minlength=values.size)
    pieces = np.split(primes, np.cumsum(counts)[:-1]) if values.size else []
    one = np.ones(1, dtype=np.int64)
    return [piece if v >= 2 else one for v, piece in zip(values, pieces)]


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _prime_factors_udf(n: pd.Series) -> pd.Series:
    mask = n.notna().to_numpy()
    out = pd.Series([None] * len(n), dtype=object)
    if mask.any():
        factors = factorize(n[mask].astype("int64").to_numpy())
        out[np.nonzero(mask)[0]] = pd.Series(
            [f.astype(np.int32) for f in factors], dtype=object).to_numpy()
    return out


def prime_factors(n: Column | str) -> Column:
    """array<int> of the prime factors of a 32-bit integer column, ascending.

    Null stays null and every value below 2 gives [1].
    """
    return _prime_factors_udf(F.col(n) if isinstance(n, str) else n)
