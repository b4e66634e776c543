"""Approximate word statistics in bounded memory per task.

* Vocabulary size: HyperLogLog++ (``approx_count_distinct``), whose sketch is
  a fixed-size register array merged across tasks by the partial aggregation.
* Frequent words: ``approx_top_k``, whose sketch keeps a bounded number of
  counters and merges the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import tokens


def approx_distinct_words(df: DataFrame, line: str = "line", rsd: float = 0.01) -> DataFrame:
    """``approx_words``: estimated number of distinct tokens (relative std. error ``rsd``)."""
    words = df.select(F.explode(tokens(line)).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_words"))


def frequent_words(df: DataFrame, threshold: float = 0.001, line: str = "line",
                   error: float | None = None) -> DataFrame:
    """``word, approx_n`` for every token above ``threshold`` of all N tokens.

    The result holds every word whose count exceeds threshold * N and none at or
    below (threshold - error) * N; counts are too high by at most error * N
    (default threshold / 4). Memory per task is O(1 / error) counters.
    """
    error = threshold / 4 if error is None else error
    if not 0 < error < threshold:
        raise ValueError("error must lie strictly between 0 and threshold")
    most, tracked = math.ceil(2 / threshold), math.ceil(5 / error)
    words = df.select(F.explode(tokens(line)).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {most}, {max(most, tracked)})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (top.select(F.explode("top").alias("w"), "total").where(F.col("w.count") > F.lit(threshold) * F.col("total"))
            .select(F.col("w.item").alias("word"), F.col("w.count").alias("approx_n")))
