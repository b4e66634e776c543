"""Corpus statistics over one-row-per-line tables.

Counting statistics are column expressions summed in a single aggregation,
so any set of them costs one scan and needs no explode; only per-word results
explode tokens, and those aggregate with a map-side partial step that absorbs
very common words before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.brackets import with_bracket_profile
from ledgerline.functions.text import (
    ascii_digit_count,
    is_blank,
    non_space_length,
    token_count,
    tokens,
    words_of_length,
)


def _zero_if_empty(total):
    return F.coalesce(total, F.lit(0).cast("bigint"))


def tokenize(df: DataFrame, line: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``position`` from 1 and ``word``."""
    return (df.select(*keep, F.posexplode(tokens(line)).alias("pos", "word"))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "word"))


def line_count(df: DataFrame) -> DataFrame:
    """``n_lines``: all lines, blank ones included."""
    return df.agg(F.count(F.lit(1)).alias("n_lines"))


def word_count(df: DataFrame, line: str = "line") -> DataFrame:
    """``n_words``: total number of tokens."""
    return df.agg(_zero_if_empty(F.sum(token_count(line))).alias("n_words"))


def non_space_chars(df: DataFrame, line: str = "line") -> DataFrame:
    """``n_chars``: code points other than U+0020."""
    return df.agg(_zero_if_empty(F.sum(non_space_length(line))).alias("n_chars"))


def digit_count(df: DataFrame, line: str = "line") -> DataFrame:
    """``n_digits``: ASCII digit characters."""
    return df.agg(_zero_if_empty(F.sum(ascii_digit_count(line))).alias("n_digits"))


def words_of_length_count(df: DataFrame, line: str = "line", length: int = 5,
                          exclude: Sequence[str] = ()) -> DataFrame:
    """``n_words``: tokens of ``length`` code points not in ``exclude``."""
    picked = words_of_length(tokens(line), length, exclude)
    return df.agg(_zero_if_empty(F.sum(F.size(picked))).alias("n_words"))


def most_common_word(df: DataFrame, line: str = "line", length: int = 5,
                     exclude: Sequence[str] = ()) -> DataFrame:
    """The most frequent token passing the length filter, with its count.

    Ties go to the smallest token; no row when nothing passes.
    """
    words = df.select(F.explode(words_of_length(tokens(line), length, exclude)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(1)


def word_frequencies(df: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every distinct token: ``word, n``."""
    return (df.select(F.explode(tokens(line)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_line_frequencies(df: DataFrame, line: str = "line") -> DataFrame:
    """``word, n, n_lines``: occurrences and number of lines containing each token.

    Each line emits its tokens followed by its distinct tokens
    (``array_distinct``) in one explode; an element's position tells which part
    it came from, so one scan and one shuffle on ``word`` after a map-side
    partial sum give both counts. No distinct aggregate, no lambda, and never
    one shuffled row per (word, line).
    """
    toks = df.select(tokens(line).alias("toks")).select("toks", F.size("toks").alias("k"))
    tagged = toks.select(F.posexplode(F.concat("toks", F.array_distinct("toks"))).alias("pos", "word"), "k")
    return tagged.groupBy("word").agg(
        F.sum((F.col("pos") < F.col("k")).cast("bigint")).alias("n"),
        F.sum((F.col("pos") >= F.col("k")).cast("bigint")).alias("n_lines"))


def corpus_statistics(df: DataFrame, by: Sequence[str] = ("corpus",), line: str = "line",
                      length: int = 5, exclude: Sequence[str] = ("DisCo",)) -> DataFrame:
    """Lines, words, non-space characters, digits, length-filtered words and blank lines.

    All six statistics come out of one scan and one aggregation per group.
    """
    toks = tokens(line)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_lines"),
        _zero_if_empty(F.sum(token_count(line))).alias("n_words"),
        _zero_if_empty(F.sum(non_space_length(line))).alias("n_chars"),
        _zero_if_empty(F.sum(ascii_digit_count(line))).alias("n_digits"),
        _zero_if_empty(F.sum(F.size(words_of_length(toks, length, exclude)))).alias("n_five"),
        F.count(F.when(is_blank(line), 1)).alias("n_blank"),
    )


def balanced_parentheses(df: DataFrame, line: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Per row: ``balanced``, ``single_nest`` and ``n_brackets`` of its round brackets."""
    return with_bracket_profile(df, line, keep)


def unbalanced_lines_by_file(df: DataFrame, by: Sequence[str] = ("corpus", "file_name"),
                             line: str = "line") -> DataFrame:
    """Per file: lines, lines not balanced, and balanced lines with several nests."""
    return (with_bracket_profile(df, line, by)
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(~F.col("balanced"), 1)).alias("n_unbalanced"),
                 F.count(F.when(F.col("balanced") & ~F.col("single_nest"), 1)).alias("n_multi_nest")))


def file_keywords(df: DataFrame, n: int = 10, file: str = "file_name", line: str = "line") -> DataFrame:
    """The ``n`` words of each file that set it apart most, by n * ln((files + 1) / (n_files + 1)).

    Empty tokens don't count. Scores rank to six decimals, ties by the smaller word.
    Words are counted per file before anything else, so a word that every file holds
    costs one row a file.
    """
    counts = (df.select(file, F.explode(tokens(line)).alias("word")).where("word <> ''")
              .groupBy(file, "word").agg(F.count(F.lit(1)).alias("n")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    files = df.agg(F.count_distinct(file)).scalar()
    scored = counts.join(spread, "word").withColumn(
        "score", F.col("n") * F.log((files + 1) / (F.col("n_files") + 1)))
    order = Window.partitionBy(file).orderBy(F.round("score", 6).desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select(file, "rank", "word", "n", "n_files", "score"))
