"""Approximate vocabulary size and frequent words stay within their stated error."""

from __future__ import annotations

import os

import pytest

from table_helpers import data_root
from ledgerline.operators import sketches, text
from ledgerline.plans import corpus


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_words_bounds(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    lines = spark.read.parquet(f"{tables_dir}/text_lines.parquet").select("line")
    exact = {r["word"]: r["n"] for r in text.word_frequencies(lines).collect()}
    n_tokens = sum(exact.values())
    got = {r["word"]: r["approx_n"] for r in corpus.approx_frequent_words(spark, tables_dir).collect()}
    for word, n in exact.items():
        if n > 0.001 * n_tokens:
            assert word in got
        if n <= 0.0005 * n_tokens:
            assert word not in got
    for word, approx in got.items():
        assert abs(approx - exact[word]) <= 0.0005 * n_tokens


def test_frequent_words_tiny_error(spark):
    # With a small error every counter survives, so counts are exact.
    df = spark.createDataFrame([("a a b",), ("a c",), ("",)], "line string")
    got = {r["word"]: r["approx_n"] for r in sketches.frequent_words(df, threshold=0.1, error=0.01).collect()}
    assert got == {"a": 3, "b": 1, "c": 1, "": 1}


def test_vocabulary_estimate_within_five_percent(spark, tables_dir):
    exact = corpus.corpus_word_frequencies(spark, tables_dir).count()
    approx = corpus.approx_vocabulary_size(spark, tables_dir).first()["approx_words"]
    assert abs(approx - exact) <= 0.05 * exact


def test_more_words_than_counters(spark):
    df = spark.range(60_000).selectExpr("concat('often word', id, IF(id % 2 = 0, ' half', '')) AS line").repartition(5)
    got = {r["word"]: r["approx_n"] for r in sketches.frequent_words(df, threshold=0.01).collect()}
    assert got.keys() == {"often", "half"}
    assert abs(got["often"] - 60_000) <= 0.0025 * 150_000 and abs(got["half"] - 30_000) <= 0.0025 * 150_000
