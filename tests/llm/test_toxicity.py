"""Toxicity learner: accuracy on rows it has not seen; all texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.llm.toxicity import learn_toxicity, score_toxicity


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeiorst") for _ in range(rng.randint(2, 6)))
    bad = ["grumblefoot", "mudbrain", "nastywort"]  # stand-ins for insults
    rows = []
    for i in range(900):
        words = [word() for _ in range(rng.randint(5, 80))]
        toxic = int(rng.random() < 0.3)
        if toxic:
            words.insert(rng.randint(0, len(words)), rng.choice(bad).upper() + rng.choice(["", ",", "!"]))
        rows.append((i, " ".join(words), toxic))
    frame = spark.createDataFrame(rows + [(None, None, None), (901, "", 0), (902, "...", None)],
                                  "doc_id long, text string, score int").repartition(4)
    labels = frame.select("doc_id", F.col("score").alias("toxic"))
    weights = learn_toxicity(spark, frame.select("doc_id", "text"), labels.where("doc_id % 3 <> 0"), rows_per_task=300)
    found = {r.doc_id: r.score for r in score_toxicity(spark, frame, weights).collect()}
    unseen = [(found[i], toxic) for i, _, toxic in rows if i % 3 == 0]
    assert sum((score >= 0.5) == bool(toxic) for score, toxic in unseen) >= 0.97 * len(unseen)
    assert len(found) == 903 and all(0 <= s <= 1 for s in found.values())
    assert found[901] == found[None] == found[902] < 0.5


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    weights = learn_toxicity(spark, empty.drop("toxic"), empty.select("doc_id", "toxic"))
    some = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert [r.score for r in score_toxicity(spark, some, weights).collect()] == [0.5]
