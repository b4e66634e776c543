"""Find licence notices and texts: Dice coefficient over word bigrams against templates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.workspace import Workspace

#: Usual notices and grant paragraphs, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


def scan_licences(spark: SparkSession, documents: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES,
                  percent: int = 80, text_col: str = "text") -> DataFrame:
    """Columns of ``documents`` but the text, with licence, licence_score and licence_matches.

    Every line and every paragraph of the text is a passage, and so is every run of as
    many words as a template has: letters and digits in lower case, all else between
    words. A passage matches a template whose word bigrams give a Dice coefficient of
    ``percent`` % or more; of overlapping runs only the best one does. licence and
    licence_score are those of the best match, ties to the first name, else null;
    licence_matches counts the different passages that match. Null texts match
    nothing. The new columns replace columns of the same name.

    The numbers of bigrams bound the coefficient, so a passage is only compared with
    templates of a similar size, and most passages with none. They also tell how many
    bigrams of a template a run can lack, so runs are only compared around the longest ones.
    """
    work = Workspace(spark, "licences")
    share = percent / 100
    known = spark.createDataFrame(list(templates), "licence string, template string").select(
        "licence", F.size(_words(F.col("template"))).alias("length"), _bigrams(_words(F.col("template"))).alias("template"))
    sizes = work.write(known.withColumn("size", F.explode(F.sequence(
        F.ceil(F.size("template") * share / (2 - share)).cast("int"),
        F.floor(F.size("template") * (2 - share) / share).cast("int")))), "templates")
    longest = sizes.agg(F.max("size")).first()[0] or 0

    others = [F.col(f"`{c}`") for c in documents.columns if c != text_col]
    row = F.struct(*others).alias("row") if others else F.struct(F.lit(None).cast("int").alias("none")).alias("row")
    text = F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}\n]+", " ")
    lines = F.split(text, "\n")
    paragraphs = F.transform(F.split(text, r"\n ?(?:\n ?)+"), lambda p: F.replace(p, F.lit("\n"), F.lit(" ")))
    passages = F.array_distinct(F.transform(F.filter(
        F.concat(lines, paragraphs), lambda p: (F.length(p) >= 3)), lambda p: F.trim(p)))
    found = documents.select(F.xxhash64(F.col(text_col)).alias("text_key"), F.md5(F.col(text_col)).alias("text_md5"),
                             F.explode(passages).alias("passage"))
    spaces = F.length("passage") - F.length(F.replace(F.col("passage"), F.lit(" "), F.lit("")))
    found = found.where((spaces >= 1) & (spaces <= 2 * longest)).withColumn("words", _words(F.col("passage")))
    found = found.where(F.size("words") >= 2).withColumn("bigrams", _bigrams(F.col("words"))).withColumn(
        "size", F.size("bigrams"))
    both = F.size(F.array_intersect("bigrams", "template"))
    score = 2 * both / (F.col("size") + F.size("template"))
    whole = found.join(F.broadcast(sizes), "size").withColumn("score", score).where(F.col("score") >= share)
    columns = ["text_key", "text_md5", "licence", "score", "passage"]
    matches = (whole.select(columns).unionAll(_matching_runs(documents, known, share, text_col).select(columns))
               .groupBy("text_key", "text_md5").agg(
                   F.min(F.struct((-F.col("score")).alias("order"), "licence")).alias("best"),
                   F.count_distinct("passage").alias("matches")))
    judged = (documents.select(row, F.xxhash64(F.col(text_col)).alias("text_key"), F.md5(F.col(text_col)).alias("text_md5"))
              .join(matches, ["text_key", "text_md5"], "left"))
    made = {"licence": F.col("best.licence"), "licence_score": -F.col("best.order"),
            "licence_matches": F.coalesce("matches", F.lit(0)).cast("long")}
    kept = [F.col(f"row.`{c}`").alias(c) for c in documents.columns if c != text_col and c not in made]
    return judged.select(*kept, *(column.alias(name) for name, column in made.items()))


def _matching_runs(documents: DataFrame, known: DataFrame, share: float, text_col: str) -> DataFrame:
    """Runs of a template's length that match it, each the best among those that it overlaps."""
    n = F.size("template")
    by_length = F.sort_array(F.transform("template", lambda b: F.struct((-F.length(b)).alias("order"), b.alias("bigram"))))
    rare = F.slice(by_length, F.lit(1), n - F.ceil(n * share / (2 - share)).cast("int") + 1)["bigram"]
    known = known.where(n > 0).withColumn("rare", rare).withColumn("rare_words", F.transform("rare", lambda b: F.split(b, " ")))
    texts = documents.select(F.xxhash64(F.col(text_col)).alias("text_key"), F.md5(F.col(text_col)).alias("text_md5"),
                             F.lower(F.col(text_col)).alias("lowered"))
    hinted = F.exists("rare_words", lambda pair: F.contains("lowered", pair[0]) & F.contains("lowered", pair[1]))
    near = _computed(texts.join(F.broadcast(known), hinted), "words", _words(F.col("lowered"))).drop("lowered")
    near = _computed(near.where(F.size("words") >= F.col("length")), "pairs", _pairs(F.col("words")))
    near = near.where(F.arrays_overlap("pairs", "rare"))
    places = F.filter(F.transform("pairs", lambda b, i: F.when(F.array_contains("rare", b), i + 1)), F.isnotnull)
    last = F.size("words") - F.col("length") + 1
    starts = F.array_sort(F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(
        F.greatest(F.lit(1), i - F.col("length") + 2), F.least(i, last))))))

    def scored(start: Column) -> Column:
        run = F.slice("pairs", start, F.col("length") - 1)
        score = 2 * F.size(F.array_intersect(run, "template")) / (F.size(F.array_distinct(run)) + n)
        return F.struct(start.alias("start"), score.alias("score"))

    near = _computed(_computed(near, "starts", starts), "runs", F.filter(
        F.transform("starts", scored), lambda run: run["score"] >= share))

    def best(run: Column, i: Column) -> Column:
        around = F.slice("runs", F.greatest(F.lit(1), i + 2 - F.col("length")), 2 * F.col("length"))
        return ~F.exists(around, lambda other: (F.abs(other["start"] - run["start"]) < F.col("length")) & (
            (other["score"] > run["score"]) | ((other["score"] == run["score"]) & (other["start"] < run["start"]))))

    near = near.where(F.size("runs") > 0).withColumn("run", F.explode(F.filter("runs", best)))
    return near.withColumns({"score": F.col("run.score"), "passage": F.array_join(
        F.slice("words", F.col("run.start"), F.col("length")), " ")})


def _computed(frame: DataFrame, name: str, column: Column) -> DataFrame:
    """``frame`` with a column that is computed once a row, not again wherever a later step uses it."""
    return frame.select("*", F.explode(F.array(column)).alias(name))


def _words(text: Column) -> Column:
    clean = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(clean, " "), lambda word: word != "")


def _pairs(words: Column) -> Column:
    """Each word but the last with its successor."""
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def _bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(_pairs(words))
