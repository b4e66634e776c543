"""Validation splits: a clean table for analysis and a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_split(df: DataFrame, clean_path: str, quarantine_path: str,
                problem: str = "problem") -> tuple[str, str]:
    """Write rows with a null ``problem`` to ``clean_path`` (without the column)
    and the others, with their problem, to ``quarantine_path``, as Parquet.

    Each write is its own scan of the lazy input, and each scan pushes its
    null test on the validated columns down to the Parquet reader; nothing is
    cached, so an executor loss only reruns the affected tasks.
    """
    df.where(F.col(problem).isNull()).drop(problem).write.mode("errorifexists").parquet(clean_path)
    df.where(F.col(problem).isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    return clean_path, quarantine_path


def read_split(spark: SparkSession, clean_path: str, quarantine_path: str,
               problem: str = "problem") -> DataFrame:
    """Both written tables as one, the clean rows with a null ``problem``."""
    quarantine = spark.read.parquet(quarantine_path)
    clean = spark.read.parquet(clean_path).withColumn(problem, F.lit(None).cast("string"))
    return clean.unionByName(quarantine)
