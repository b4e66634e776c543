"""Judge URLs by pattern rules, indexed by the rarest literal token of each."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.workspace import Workspace

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_words(words: Iterable[str], verdict: str = "block") -> list[tuple[str, str, str]]:
    """Pattern rules for hosts that have one of ``words`` between separators."""
    return [(word, rf"^[^/]*\b\Q{word}\E\b", verdict) for word in words]


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Mapping[str, str],
               patterns: Iterable[tuple[str, str, str]] = (), default: str = "allow",
               url_col: str = "url") -> DataFrame:
    """Columns of ``pages`` with host, path, rule and verdict.

    ``rules`` maps ``host/path`` to a verdict. A rule fits its host and all subdomains
    if the path starts with the rule's, and the longest one wins. URLs without a rule
    go by ``patterns``: (literal, regular expression, verdict), where the expression
    runs on host and path and only fits where the words of the literal occur; of
    several that fit, that with the longest literal wins. All others get ``default``.
    rule is null for both. A null URL, or one without ``://``, has an empty
    host and path. The new columns replace columns of the same name.

    A URL's tokens fetch the rules to try from an index that has each rule once, under
    the token fewest URLs have; no other rule's pattern runs on it.
    """
    work = Workspace(spark, "url-rules")
    others = [F.col(f"`{c}`") for c in pages.columns]
    placed = pages.select(F.struct(*others).alias("row"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"))
    site = F.concat("host", "path")
    sites = work.write(placed.select("host", "path").distinct().withColumn(
        "token", F.explode(F.array_distinct(_tokens(site)))), "tokens")

    # the last token of a host rule may go on in the URL, unless a separator ends it
    listed = spark.createDataFrame(
        [(True, rule, rf"^(?:[^/]*\.)?\Q{rule}\E", verdict, re.sub("[A-Za-z0-9]+$", "", rule))
         for rule, verdict in rules.items()]
        + [(False, literal, pattern, verdict, literal) for literal, pattern, verdict in patterns],
        "by_host boolean, rule string, pattern string, verdict string, literal string")
    words = listed.withColumn("token", F.explode(F.array_distinct(_tokens(F.col("literal")))))
    spread = sites.join(words.select("token").distinct(), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    index = (words.join(spread, "token", "left").groupBy("by_host", "rule", "verdict", "pattern")
             .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")))
    best = (sites.join(index, "token").where(F.regexp_like(site, F.col("pattern"))).groupBy("host", "path")
            .agg(F.max_by(F.struct(F.when(F.col("by_host"), F.col("rule")).alias("rule"), "verdict"),
                          F.struct("by_host", F.length("rule"), "rule")).alias("best")))
    judged = placed.join(best, ["host", "path"], "left")
    made = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("best.rule"),
            "verdict": F.coalesce("best.verdict", F.lit(default))}
    kept = [F.col(f"row.`{c}`").alias(c) for c in pages.columns if c not in made]
    return judged.select(*kept, *(column.alias(name) for name, column in made.items()))


def _tokens(text: Column) -> Column:
    return F.filter(F.split(text, "[^A-Za-z0-9]+"), lambda token: token != "")
