"""Integer analyses: factorisation, distinct primes, sum of squares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import numeric, relational
from ledgerline.sources.tables import read_table


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "integer_samples", ["sample_id", "n"])


def prime_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sampled integer with its ascending prime factors, repeats kept."""
    return numeric.with_prime_factors(_samples(spark, tables_dir), "n")


# Trial division as a recursive SQL statement: each step divides out the
# current divisor or moves to the next (2, then odd numbers) until the divisor
# passes the square root of the remainder; a remainder above 1 is the last factor.
_FACTORISATION_SQL = """
WITH RECURSIVE f(sample_id, n, rem, d, factors) USING KEY (sample_id) AS (
    SELECT sample_id, n, CAST(n AS BIGINT), CAST(2 AS BIGINT), CAST([] AS INTEGER[])
    FROM integer_samples WHERE n >= 2
  UNION
    SELECT sample_id, n,
           CASE WHEN rem % d = 0 THEN rem // d ELSE rem END,
           CASE WHEN rem % d = 0 THEN d WHEN d = 2 THEN 3 ELSE d + 2 END,
           CASE WHEN rem % d = 0 THEN list_append(factors, CAST(d AS INTEGER)) ELSE factors END
    FROM f WHERE rem > 1 AND d * d <= rem
)
SELECT sample_id, n,
       CASE WHEN rem > 1 THEN list_append(factors, CAST(rem AS INTEGER)) ELSE factors END AS factors
FROM f
"""

PRIME_FACTORS_SQL = f"""
{_FACTORISATION_SQL}
UNION ALL
SELECT sample_id, n, CASE WHEN n IS NULL THEN NULL ELSE [1] END FROM integer_samples
WHERE n IS NULL OR n < 2
"""

DISTINCT_PRIME_FACTORS_SQL = f"""
SELECT prime, COUNT(*) AS n_values
FROM (SELECT unnest(list_distinct(factors)) AS prime FROM ({_FACTORISATION_SQL}))
GROUP BY prime
"""


def distinct_prime_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prime dividing some sample, with the number of samples it divides."""
    return numeric.distinct_primes(_samples(spark, tables_dir), "n")


def integer_sum_of_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of n * n over all non-null samples, and their number."""
    return relational.sum_of_squares(_samples(spark, tables_dir), "n", exact=True)


INTEGER_SUM_OF_SQUARES_SQL = """
SELECT CAST(COALESCE(SUM(CAST(n AS HUGEINT) * n), 0) AS DECIMAL(38,0)) AS sum_squares,
       COUNT(n) AS n_values
FROM integer_samples
"""
