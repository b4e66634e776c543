"""Physical plans keep the shapes the analyses are designed for."""

from __future__ import annotations

import re

from ledgerline.plans import corpus, reports, retail


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> list[str]:
    return re.findall(r"Exchange (\w+)", text)


def test_daily_sales_has_one_shuffle_after_partial_aggregation(spark, tables_dir):
    text = plan(retail.daily_sales(spark, tables_dir))
    assert exchanges(text) == ["hashpartitioning"]
    assert text.count("HashAggregate") == 2
    assert "ReadSchema: struct<quantityordered:int,priceeach:double,orderdate:timestamp_ntz>" in text


def test_lines_per_word_shuffles_once_on_the_word(spark, tables_dir):
    text = plan(corpus.corpus_word_frequencies(spark, tables_dir))
    assert exchanges(text) == ["hashpartitioning"]
    assert "line_id" not in text.split("Exchange")[1].split("\n")[0]


def test_corpus_counts_need_no_shuffle_of_rows(spark, tables_dir):
    for query in (corpus.corpus_word_count, corpus.non_space_char_count, corpus.digit_char_count,
                  corpus.five_letter_word_count, corpus.corpus_line_count):
        text = plan(query(spark, tables_dir))
        assert "Generate" not in text, query.__name__
        assert set(exchanges(text)) <= {"SinglePartition"}, query.__name__
        assert "PushedFilters: [IsNotNull(corpus), EqualTo(corpus,articles)]" in text, query.__name__


def test_no_python_in_relational_queries(spark, tables_dir):
    for query in (retail.best_selling_days, retail.retail_top_customers, reports.report_yearly_totals,
                  corpus.corpus_statistics, corpus.unbalanced_lines_by_file):
        text = plan(query(spark, tables_dir))
        assert "Python" not in text and "ArrowEval" not in text, query.__name__


def test_brackets_are_folded_once(spark, tables_dir):
    for query in (corpus.balanced_parentheses, corpus.unbalanced_lines_by_file):
        optimized = query(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("aggregate(") == 1


def test_customer_names_are_summed_before_normalising(spark, tables_dir):
    assert plan(retail.retail_top_customers(spark, tables_dir)).count("partial_sum") >= 2
