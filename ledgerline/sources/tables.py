"""Parquet tables and SQL over named views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Selecting ``columns`` here, before anything else, keeps the Parquet scan's
    ReadSchema to what the job uses; filters applied later are pushed into the
    scan by Catalyst.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    return df


def typed_records(spark: SparkSession, rows, schema: StructType) -> DataFrame:
    """A typed table from in-memory records (small inline inputs only)."""
    return spark.createDataFrame(rows, schema)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view and run ``sql``.

    The statement goes through the same analyser and optimiser as DataFrame
    code, so filters and projections still reach the scans.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
