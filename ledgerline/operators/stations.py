"""Figures per weather station from its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_extremes(reports: DataFrame) -> DataFrame:
    """Lowest and highest temperature and number of days of each station.

    Of the reports of a station-day only the one loaded last counts, ties going to the
    highest report_id; its nulls are not filled from earlier reports.
    """
    latest = reports.groupBy("station_id", "obs_date").agg(
        F.max_by(F.struct("temp_min_c", "temp_max_c"), F.struct("loaded_at", "report_id")).alias("report"))
    return latest.groupBy("station_id").agg(
        F.min("report.temp_min_c").alias("min_temp_c"), F.max("report.temp_max_c").alias("max_temp_c"),
        F.count("obs_date").alias("n_days"))
