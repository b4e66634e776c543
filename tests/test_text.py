"""Tokeniser, character statistics and bracket checks on hand-made lines."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.text import token_count, tokens
from ledgerline.operators import text


def java_split(line: str) -> list[str]:
    """A space split that keeps leading and inner empties and drops trailing ones."""
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def lines_frame(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")


@pytest.mark.parametrize("line,expected", [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\t", ["a\tb\t"]),
])
def test_tokens_edge_cases(spark, line, expected):
    got = lines_frame(spark, [line]).select(tokens("line")).first()[0]
    assert got == expected


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t😀٣", max_size=12), min_size=1, max_size=8))
def test_tokens_match_classic_split(spark, lines):
    got = [r[0] for r in lines_frame(spark, lines).orderBy("line_id").select(tokens("line")).collect()]
    assert got == [java_split(s) for s in lines]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t", max_size=12), min_size=1, max_size=8))
def test_token_count_equals_token_array_size(spark, lines):
    rows = lines_frame(spark, lines).orderBy("line_id").select(
        token_count("line").alias("c"), F.size(tokens("line")).alias("s")).collect()
    assert [r["c"] for r in rows] == [r["s"] for r in rows] == [len(java_split(x)) for x in lines]


def test_sentence_frequencies(spark):
    sentence = "punk is a rocker sheena is a punk punk she"
    df = lines_frame(spark, [sentence])
    freq = {r["word"]: r["n"] for r in text.word_frequencies(df).collect()}
    assert freq == {"punk": 3, "is": 2, "a": 2, "sheena": 1, "rocker": 1, "she": 1}
    assert text.word_count(df).first()["n_words"] == 10


def test_counts_with_exclusion(spark):
    df = lines_frame(spark, ["DisCo disco table table 12345"])
    assert text.word_count(df).first()[0] == 5
    assert text.non_space_chars(df).first()[0] == 25
    assert text.digit_count(df).first()[0] == 5
    assert text.words_of_length_count(df, length=5, exclude=["DisCo"]).first()[0] == 4
    top = text.most_common_word(df, length=5, exclude=["DisCo"]).first()
    assert (top["word"], top["n"]) == ("table", 2)


def test_code_points_and_digits(spark):
    df = lines_frame(spark, ["a12 ٣ 4", "a😀"])
    assert text.digit_count(df.where("line_id = 0")).first()[0] == 3
    assert text.non_space_chars(df.where("line_id = 1")).first()[0] == 2


def test_empty_input_counts_zero(spark):
    df = lines_frame(spark, []).where("false")
    assert text.word_count(df).first()[0] == 0
    assert text.non_space_chars(df).first()[0] == 0
    assert text.digit_count(df).first()[0] == 0
    assert text.line_count(df).first()[0] == 0
    assert text.most_common_word(df, length=5).count() == 0


def test_word_line_frequencies_against_brute_force(spark):
    lines = ["a b a", "", "  ", "b  b", "c", "a", " a"]
    got = {r["word"]: (r["n"], r["n_lines"]) for r in
           text.word_line_frequencies(lines_frame(spark, lines)).collect()}
    expected = {}
    for line in lines:
        toks = java_split(line)
        for w in toks:
            n, k = expected.get(w, (0, 0))
            expected[w] = (n + 1, k)
        for w in set(toks):
            n, k = expected[w]
            expected[w] = (n, k + 1)
    assert got == expected


def balanced(s):
    depth = 0
    for c in s:
        if c == "(":
            depth += 1
        elif c == ")":
            depth -= 1
            if depth < 0:
                return False
    return depth == 0


def single_nest(s):
    b = "".join(c for c in s if c in "()")
    return balanced(s) and ")(" not in b


@pytest.mark.parametrize("line,bal,single", [
    ("a()", True, True), ("(())", True, True), ("", True, True), ("()()", True, False),
    (")(", False, False), ("(()", False, False), ("())(", False, False), ("[x](y){z}", True, True),
])
def test_brackets(spark, line, bal, single):
    r = text.balanced_parentheses(lines_frame(spark, [line])).first()
    assert (r["balanced"], r["single_nest"]) == (bal, single)
    assert r["n_brackets"] == sum(c in "()" for c in line)


def test_brackets_null_line(spark):
    df = spark.createDataFrame([(1, None)], "line_id long, line string")
    r = text.balanced_parentheses(df).first()
    assert r["balanced"] is None and r["single_nest"] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="()x", max_size=10), min_size=1, max_size=10))
def test_brackets_against_brute_force(spark, lines):
    rows = text.balanced_parentheses(lines_frame(spark, lines)).orderBy("line_id").collect()
    assert [(r["balanced"], r["single_nest"]) for r in rows] == [
        (balanced(s), single_nest(s)) for s in lines]


def test_unbalanced_by_file(spark):
    df = spark.createDataFrame(
        [("c", "f1", "()"), ("c", "f1", "()()"), ("c", "f1", ")("), ("c", "f2", "x")],
        "corpus string, file_name string, line string")
    got = {r["file_name"]: tuple(r)[2:] for r in text.unbalanced_lines_by_file(df).collect()}
    assert got == {"f1": (3, 1, 1), "f2": (1, 0, 0)}


def test_corpus_statistics_equal_single_statistics(spark):
    lines = ["DisCo disco", "", "   ", "a1 b22  Hello", "tab\there  "]
    df = lines_frame(spark, lines).withColumn("corpus", F.lit("x"))
    stats = text.corpus_statistics(df).first()
    assert stats["n_lines"] == 5
    assert stats["n_words"] == text.word_count(df).first()[0]
    assert stats["n_chars"] == text.non_space_chars(df).first()[0]
    assert stats["n_digits"] == 3
    assert stats["n_five"] == 2
    assert stats["n_blank"] == 2
