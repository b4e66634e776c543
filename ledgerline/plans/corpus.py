"""Text analytics over corpora stored one row per line.

The articles corpus is the input of the single-statistic
analyses; word frequencies and bracket checks run over both corpora.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import relational, sketches, text
from ledgerline.sources.tables import read_table

ARTICLES = "articles"
LYRICS = "lyrics"
# Five-letter words are counted without this token (an exact, case-sensitive match).
EXCLUDED_WORDS = ("DisCo",)


def _lines(spark: SparkSession, tables_dir: str, corpus: str | None = None,
           columns=("line",)) -> DataFrame:
    df = read_table(spark, tables_dir, "text_lines")
    if corpus is not None:
        df = df.where(F.col("corpus") == corpus)
    return df.select(*columns)


# Tokens of a line in SQL: trailing spaces dropped; an empty line has one
# empty token and a line of spaces has none; otherwise split at every space.
TOKENS_SQL_EXPR = """CASE WHEN line = '' THEN ['']
            WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END"""


def first_lines(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first lines of the articles corpus by file name, then line number."""
    df = _lines(spark, tables_dir, ARTICLES, ("file_name", "line_no", "line"))
    return relational.preview(df, n, order_by=["file_name", "line_no"])


FIRST_LINES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY file_name, line_no) AS INTEGER) AS rank, file_name, line_no, line
FROM text_lines WHERE corpus = 'articles' QUALIFY rank <= 10
"""


def corpus_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines in the articles corpus."""
    return text.line_count(_lines(spark, tables_dir, ARTICLES))


CORPUS_LINE_COUNT_SQL = "SELECT COUNT(*) AS n_lines FROM text_lines WHERE corpus = 'articles'"


def corpus_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of space-separated words in the articles corpus."""
    return text.word_count(_lines(spark, tables_dir, ARTICLES))


CORPUS_WORD_COUNT_SQL = f"""
SELECT CAST(COALESCE(SUM(len({TOKENS_SQL_EXPR})), 0) AS BIGINT) AS n_words
FROM text_lines WHERE corpus = 'articles'
"""


def non_space_char_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of characters other than U+0020 in the articles corpus."""
    return text.non_space_chars(_lines(spark, tables_dir, ARTICLES))


NON_SPACE_CHAR_COUNT_SQL = """
SELECT CAST(COALESCE(SUM(length(replace(line, ' ', ''))), 0) AS BIGINT) AS n_chars
FROM text_lines WHERE corpus = 'articles'
"""


def digit_char_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ASCII digits in the articles corpus."""
    return text.digit_count(_lines(spark, tables_dir, ARTICLES))


DIGIT_CHAR_COUNT_SQL = """
SELECT CAST(COALESCE(SUM(length(regexp_replace(line, '[^0-9]', '', 'g'))), 0) AS BIGINT) AS n_digits
FROM text_lines WHERE corpus = 'articles'
"""


def five_letter_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of five-character words other than DisCo in the articles corpus."""
    return text.words_of_length_count(_lines(spark, tables_dir, ARTICLES), length=5,
                                      exclude=EXCLUDED_WORDS)


FIVE_LETTER_WORD_COUNT_SQL = f"""
SELECT COUNT(*) AS n_words
FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines WHERE corpus = 'articles')
WHERE length(word) = 5 AND word <> 'DisCo'
"""


def most_common_five_letter_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent five-character word other than DisCo, with its count."""
    return text.most_common_word(_lines(spark, tables_dir, ARTICLES), length=5,
                                 exclude=EXCLUDED_WORDS)


MOST_COMMON_FIVE_LETTER_WORD_SQL = f"""
SELECT word, COUNT(*) AS n
FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines WHERE corpus = 'articles')
WHERE length(word) = 5 AND word <> 'DisCo'
GROUP BY word ORDER BY n DESC, word ASC LIMIT 1
"""


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line of both corpora, with its 1-based position."""
    return text.tokenize(_lines(spark, tables_dir, None, ("line_id", "line")))


TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS word
FROM (SELECT line_id, {TOKENS_SQL_EXPR} AS toks FROM text_lines)
"""


def corpus_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word over both corpora, and how many lines hold it."""
    return text.word_line_frequencies(_lines(spark, tables_dir))


CORPUS_WORD_FREQUENCIES_SQL = f"""
SELECT word, COUNT(*) AS n, COUNT(DISTINCT line_id) AS n_lines
FROM (SELECT line_id, unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines)
GROUP BY word
"""


def lyrics_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word in the lyrics corpus."""
    return text.word_frequencies(_lines(spark, tables_dir, LYRICS))


LYRICS_WORD_COUNTS_SQL = f"""
SELECT word, COUNT(*) AS n
FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines WHERE corpus = 'lyrics')
GROUP BY word
"""


def corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, words, characters, digits, five-letter words and blank lines per corpus."""
    return text.corpus_statistics(_lines(spark, tables_dir, None, ("corpus", "line")),
                                  exclude=EXCLUDED_WORDS)


CORPUS_STATISTICS_SQL = f"""
SELECT corpus,
       COUNT(*) AS n_lines,
       CAST(SUM(len(toks)) AS BIGINT) AS n_words,
       CAST(SUM(length(replace(line, ' ', ''))) AS BIGINT) AS n_chars,
       CAST(SUM(length(regexp_replace(line, '[^0-9]', '', 'g'))) AS BIGINT) AS n_digits,
       CAST(SUM(len(list_filter(toks, lambda t: length(t) = 5 AND t <> 'DisCo'))) AS BIGINT) AS n_five,
       COUNT(*) FILTER (WHERE rtrim(line, ' ') = '') AS n_blank
FROM (SELECT corpus, line, {TOKENS_SQL_EXPR} AS toks FROM text_lines)
GROUP BY corpus
"""


def balanced_parentheses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: whether its round brackets match, form a single nest, and how many there are."""
    return text.balanced_parentheses(_lines(spark, tables_dir, None, ("line_id", "line")))


# Bracket profile per line in SQL: the running depth over the line's ( and )
# characters, its minimum and its final value.
BRACKET_PROFILE_SQL = """
WITH b AS (SELECT line_id, corpus, file_name, regexp_replace(line, '[^()]', '', 'g') AS br FROM text_lines),
     s AS (SELECT line_id, i, CASE WHEN substr(br, i, 1) = '(' THEN 1 ELSE -1 END AS d
           FROM b, range(1, length(br) + 1) r(i)),
     p AS (SELECT line_id, d, SUM(d) OVER (PARTITION BY line_id ORDER BY i
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS depth FROM s),
     m AS (SELECT line_id, MIN(depth) AS low, SUM(d) AS final FROM p GROUP BY line_id)
SELECT b.line_id, b.corpus, b.file_name,
       COALESCE(m.low >= 0 AND m.final = 0, TRUE) AS balanced,
       COALESCE(m.low >= 0 AND m.final = 0, TRUE) AND strpos(b.br, ')(') = 0 AS single_nest,
       CAST(length(b.br) AS INTEGER) AS n_brackets
FROM b LEFT JOIN m USING (line_id)
"""

BALANCED_PARENTHESES_SQL = f"""
SELECT line_id, balanced, single_nest, n_brackets FROM ({BRACKET_PROFILE_SQL})
"""


def unbalanced_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text file: lines, unbalanced lines and balanced lines with several nests."""
    return text.unbalanced_lines_by_file(
        _lines(spark, tables_dir, None, ("corpus", "file_name", "line")))


UNBALANCED_LINES_BY_FILE_SQL = f"""
SELECT corpus, file_name, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE NOT balanced) AS n_unbalanced,
       COUNT(*) FILTER (WHERE balanced AND NOT single_nest) AS n_multi_nest
FROM ({BRACKET_PROFILE_SQL}) GROUP BY corpus, file_name
"""


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words over both corpora (HyperLogLog++)."""
    return sketches.approx_distinct_words(_lines(spark, tables_dir))


def approx_frequent_words(spark: SparkSession, tables_dir: str,
                          threshold: float = 0.001) -> DataFrame:
    """Words above ``threshold`` of all tokens with approximate counts, in bounded memory."""
    return sketches.frequent_words(_lines(spark, tables_dir), threshold)


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best set each text file apart from the others."""
    return text.file_keywords(_lines(spark, tables_dir, None, ("file_name", "line")))


FILE_KEYWORDS_SQL = f"""
WITH counts AS (SELECT file_name, word, COUNT(*) AS n
                FROM (SELECT file_name, unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines)
                WHERE word <> '' GROUP BY 1, 2),
     spread AS (SELECT word, COUNT(*) AS n_files FROM counts GROUP BY 1),
     scored AS (SELECT file_name, word, n, n_files,
                       n * ln(((SELECT COUNT(DISTINCT file_name) FROM text_lines) + 1) / (n_files + 1)) AS score
                FROM counts JOIN spread USING (word))
SELECT file_name, CAST(ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank,
       word, n, n_files, score
FROM scored QUALIFY rank <= 10
"""
