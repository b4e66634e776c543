"""Every analysis with a SQL statement of its result agrees with DuckDB running that SQL.

Run on the sf0.01 tables and on the small tables with nulls, repeats and
repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from table_helpers import TABLES, data_root, rows_equal
from ledgerline.plans import corpus, integers, points, reports, retail, weather

CASES = [
    (retail.best_selling_days, retail.BEST_SELLING_DAYS_SQL),
    (retail.daily_sales, retail.DAILY_SALES_SQL),
    (retail.line_revenue, retail.LINE_REVENUE_SQL),
    (retail.retail_yearly_revenue, retail.RETAIL_YEARLY_REVENUE_SQL),
    (retail.retail_best_year, retail.RETAIL_BEST_YEAR_SQL),
    (retail.retail_largest_line, retail.RETAIL_LARGEST_LINE_SQL),
    (retail.retail_sales_view, retail.RETAIL_SALES_VIEW_SQL),
    (retail.retail_quantity_squares, retail.RETAIL_QUANTITY_SQUARES_SQL),
    (retail.retail_lines_quarantine, retail.RETAIL_LINES_QUARANTINE_SQL),
    (retail.order_lines_preview, retail.ORDER_LINES_PREVIEW_SQL),
    (retail.combined_best_days, retail.COMBINED_BEST_DAYS_SQL),
    (retail.feed_daily_sales_batch, retail.FEED_DAILY_SALES_BATCH_SQL),
    (retail.retail_top_customers, retail.RETAIL_TOP_CUSTOMERS_SQL),
    (retail.products_bought_together, retail.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (reports.typed_sales_records, reports.TYPED_SALES_RECORDS_SQL),
    (reports.report_year_records, reports.REPORT_YEAR_RECORDS_SQL),
    (reports.report_year_total, reports.REPORT_YEAR_TOTAL_SQL),
    (reports.report_yearly_totals, reports.REPORT_YEARLY_TOTALS_SQL),
    (reports.report_best_year, reports.REPORT_BEST_YEAR_SQL),
    (reports.report_largest_record, reports.REPORT_LARGEST_RECORD_SQL),
    (corpus.first_lines, corpus.FIRST_LINES_SQL),
    (corpus.corpus_line_count, corpus.CORPUS_LINE_COUNT_SQL),
    (corpus.corpus_word_count, corpus.CORPUS_WORD_COUNT_SQL),
    (corpus.non_space_char_count, corpus.NON_SPACE_CHAR_COUNT_SQL),
    (corpus.digit_char_count, corpus.DIGIT_CHAR_COUNT_SQL),
    (corpus.five_letter_word_count, corpus.FIVE_LETTER_WORD_COUNT_SQL),
    (corpus.most_common_five_letter_word, corpus.MOST_COMMON_FIVE_LETTER_WORD_SQL),
    (corpus.tokenize_lines, corpus.TOKENIZE_LINES_SQL),
    (corpus.corpus_word_frequencies, corpus.CORPUS_WORD_FREQUENCIES_SQL),
    (corpus.lyrics_word_counts, corpus.LYRICS_WORD_COUNTS_SQL),
    (corpus.corpus_statistics, corpus.CORPUS_STATISTICS_SQL),
    (corpus.balanced_parentheses, corpus.BALANCED_PARENTHESES_SQL),
    (corpus.unbalanced_lines_by_file, corpus.UNBALANCED_LINES_BY_FILE_SQL),
    (corpus.file_keywords, corpus.FILE_KEYWORDS_SQL),
    (integers.prime_factors, integers.PRIME_FACTORS_SQL),
    (integers.distinct_prime_factors, integers.DISTINCT_PRIME_FACTORS_SQL),
    (integers.integer_sum_of_squares, integers.INTEGER_SUM_OF_SQUARES_SQL),
    (weather.weather_column_ranges, weather.WEATHER_COLUMN_RANGES_SQL),
    (weather.weather_complete_rows, weather.WEATHER_COMPLETE_ROWS_SQL),
    (weather.weather_station_extremes, weather.WEATHER_STATION_EXTREMES_SQL),
    (points.points_feature_ranges, points.POINTS_FEATURE_RANGES_SQL),
    (points.points_minmax_scaled, points.POINTS_MINMAX_SCALED_SQL),
    (points.points_3d_minmax_scaled, points.POINTS_3D_MINMAX_SCALED_SQL),
    (points.points_label_index, points.POINTS_LABEL_INDEX_SQL),
    (points.labelled_features, points.LABELLED_FEATURES_SQL),
    (points.points_quarantine, points.POINTS_QUARANTINE_SQL),
]

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(data_root(), folder)}/{t}.parquet')")
        cons[folder] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, ducks, folder, query, sql):
    result = query(spark, os.path.join(data_root(), folder))
    expected = ducks[folder].sql(sql)
    assert [c.lower() for c in result.columns] == [c.lower() for c in expected.columns]
    rows_equal([tuple(r) for r in result.collect()], expected.fetchall())
