"""Analyses of yearly sales figures reported by many sources.

A year has many rows, one per reported figure; totals add all of them,
repeats and negative corrections included, in 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import relational, sales
from ledgerline.sources.tables import read_table

LOOKUP_YEAR = 2019


def _reports(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "annual_reports", columns)


def typed_sales_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (year, euros) records, both 32-bit integers and never null."""
    df = _reports(spark, tables_dir, ["year", "euros"])
    return (df.select(F.col("year").cast("int").alias("year"), F.col("euros").cast("int").alias("euros"))
            .where(F.col("year").isNotNull() & F.col("euros").isNotNull()))


TYPED_SALES_RECORDS_SQL = "SELECT year, euros FROM annual_reports"


def report_year_records(spark: SparkSession, tables_dir: str, year: int = LOOKUP_YEAR) -> DataFrame:
    """Every reported record of one year."""
    return relational.filter_equals(_reports(spark, tables_dir), "year", year)


REPORT_YEAR_RECORDS_SQL = "SELECT report_id, source, year, euros FROM annual_reports WHERE year = 2019"


def report_year_total(spark: SparkSession, tables_dir: str, year: int = LOOKUP_YEAR) -> DataFrame:
    """Total euros of one year over all sources; no row if the year is absent."""
    return sales.year_total(_reports(spark, tables_dir, ["year", "euros"]), year)


REPORT_YEAR_TOTAL_SQL = """
SELECT year, CAST(SUM(euros) AS BIGINT) AS total FROM annual_reports WHERE year = 2019 GROUP BY year
"""


def report_yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total euros and number of records per year."""
    return sales.yearly_totals(_reports(spark, tables_dir, ["year", "euros"]))


REPORT_YEARLY_TOTALS_SQL = """
SELECT year, CAST(SUM(euros) AS BIGINT) AS total, COUNT(*) AS n_records FROM annual_reports GROUP BY year
"""


def report_best_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year with the highest total; ties to the earliest year."""
    return sales.best_group(report_yearly_totals(spark, tables_dir), "year")


REPORT_BEST_YEAR_SQL = """
SELECT year, CAST(SUM(euros) AS BIGINT) AS total FROM annual_reports
GROUP BY year ORDER BY total DESC, year ASC LIMIT 1
"""


def report_largest_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single record with the most euros; ties to the smallest report_id, then year."""
    return relational.largest_record(_reports(spark, tables_dir), "euros", ["report_id", "year"])


REPORT_LARGEST_RECORD_SQL = """
SELECT report_id, source, year, euros FROM annual_reports
ORDER BY euros DESC, report_id ASC, year ASC LIMIT 1
"""
