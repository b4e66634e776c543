"""Analyses of the daily weather history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import relational, stations
from ledgerline.sources.tables import read_table

MEASUREMENTS = ("temp_min_c", "temp_max_c", "precip_mm", "avg_wind_ms")
ANALYSIS_COLUMNS = ("temp_min_c", "temp_max_c", "precip_mm")


def weather_column_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of the main measurements, nulls ignored."""
    df = read_table(spark, tables_dir, "weather_obs", list(MEASUREMENTS))
    return relational.column_ranges(df, MEASUREMENTS)


WEATHER_COLUMN_RANGES_SQL = """
SELECT min(temp_min_c) FILTER (WHERE CAST(temp_min_c AS VARCHAR) NOT IN ('nan', '-nan')) AS min_temp_min_c,
       max(temp_min_c) FILTER (WHERE CAST(temp_min_c AS VARCHAR) NOT IN ('nan', '-nan')) AS max_temp_min_c,
       min(temp_max_c) FILTER (WHERE CAST(temp_max_c AS VARCHAR) NOT IN ('nan', '-nan')) AS min_temp_max_c,
       max(temp_max_c) FILTER (WHERE CAST(temp_max_c AS VARCHAR) NOT IN ('nan', '-nan')) AS max_temp_max_c,
       min(precip_mm) FILTER (WHERE CAST(precip_mm AS VARCHAR) NOT IN ('nan', '-nan')) AS min_precip_mm,
       max(precip_mm) FILTER (WHERE CAST(precip_mm AS VARCHAR) NOT IN ('nan', '-nan')) AS max_precip_mm,
       min(avg_wind_ms) FILTER (WHERE CAST(avg_wind_ms AS VARCHAR) NOT IN ('nan', '-nan')) AS min_avg_wind_ms,
       max(avg_wind_ms) FILTER (WHERE CAST(avg_wind_ms AS VARCHAR) NOT IN ('nan', '-nan')) AS max_avg_wind_ms
FROM weather_obs
"""


def weather_complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows complete (no null or NaN) in the temperature and precipitation columns."""
    return relational.drop_incomplete(read_table(spark, tables_dir, "weather_obs"),
                                      ANALYSIS_COLUMNS)


WEATHER_COMPLETE_ROWS_SQL = """
SELECT * FROM weather_obs
WHERE temp_min_c IS NOT NULL AND CAST(temp_min_c AS VARCHAR) NOT IN ('nan', '-nan')
  AND temp_max_c IS NOT NULL AND CAST(temp_max_c AS VARCHAR) NOT IN ('nan', '-nan')
  AND precip_mm IS NOT NULL AND CAST(precip_mm AS VARCHAR) NOT IN ('nan', '-nan')
"""


def weather_station_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest temperature per station, each day by its report loaded last."""
    columns = ["report_id", "station_id", "obs_date", "loaded_at", "temp_min_c", "temp_max_c"]
    return stations.station_extremes(read_table(spark, tables_dir, "weather_reports", columns))


WEATHER_STATION_EXTREMES_SQL = """
SELECT station_id, MIN(temp_min_c) AS min_temp_c, MAX(temp_max_c) AS max_temp_c, COUNT(DISTINCT obs_date) AS n_days
FROM (SELECT * FROM weather_reports
      QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id, obs_date
                                 ORDER BY loaded_at DESC NULLS LAST, report_id DESC NULLS LAST) = 1)
GROUP BY station_id
"""
