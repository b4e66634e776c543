"""Integer jobs: prime factorisation and the distinct primes of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.primes import prime_factors


def with_prime_factors(df: DataFrame, column: str = "n", out: str = "factors") -> DataFrame:
    """Each row with the ascending prime factors of ``column`` (repeats kept)."""
    return df.withColumn(out, prime_factors(column))


def distinct_primes(df: DataFrame, column: str = "n") -> DataFrame:
    """``prime, n_values``: every prime dividing some value >= 2, and how many rows it divides.

    Values repeat, so rows are first counted per distinct value (a partial
    aggregation inside each task) and each distinct value is factorised once;
    the counts then add up per prime.
    """
    values = (df.where(F.col(column) >= 2)
              .groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    per_prime = values.select(F.explode(F.array_distinct(prime_factors("value"))).alias("prime"), "rows")
    return per_prime.groupBy("prime").agg(F.sum("rows").alias("n_values"))
