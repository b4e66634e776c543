"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import packed, unpacked
from ledgerline.llm.textblocks import LOWER, Block, block_words, list_array, mix, pair, text_blocks

#: ASCII bytes that are no letter or digit separate words here, so punctuation doesn't hide one.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_PREFILTER = 1 << 20


@dataclass(frozen=True)
class Ftrl:
    """Settings of the learner: rate, smoothing, L1 and L2 strength, passes over a task's rows."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    passes: int = 15


@dataclass(frozen=True)
class Weights:
    """Hashed features in order with their weights, and the intercept."""

    features: np.ndarray
    values: np.ndarray
    intercept: float


def score_toxicity(spark: SparkSession, documents: DataFrame, weights: Weights, text_col: str = "text",
                   id_col: str = "doc_id") -> DataFrame:
    """Columns of ``documents`` but the text, with score, the probability of being toxic.

    The whole text counts; each feature counts once. Null and empty texts get the
    score of the intercept. A column named score is replaced.
    """
    texts = packed(documents, id_col, text_col).select("row", "text")
    row = texts.schema["row"].dataType.simpleString()
    scored = texts.mapInArrow(lambda batches: _score(batches, weights), f"row {row}, score double")
    return unpacked(scored, score=F.col("score"))


def learn_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame, max_rows: int = 20_000,
                   rows_per_task: int = 5_000, settings: Ftrl = Ftrl(), id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> Weights:
    """Learn from the documents that ``labels`` names.

    At most ``max_rows`` labelled rows are used, picked by a hash of their id, so the
    ids are few enough to broadcast and the texts stay where they are. Each task
    learns from about ``rows_per_task`` of them, and the weights are averaged. Null
    labels are ignored; of several labels for an id the largest counts.
    """
    picked = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(max_rows))
    parts = max(1, round(min(max_rows, labels.count()) / rows_per_task))
    texts = documents.select(F.col(id_col).alias("labelled"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    learned = (texts.join(F.broadcast(picked), "labelled").select("labelled", "label", "text")
               .mapInArrow(_features, "labelled long, label double, features array<long>")
               .repartition(parts, F.pmod(F.xxhash64("labelled"), F.lit(parts))).sortWithinPartitions("labelled")
               .mapInArrow(lambda batches: _learn(batches, settings), "feature long, weight double, tasks int"))
    table = (learned.groupBy("feature").agg(F.sum("weight").alias("weight"), F.sum("tasks").alias("tasks"))).toArrow()
    feature, weight = table["feature"].to_pylist(), table["weight"].to_pylist()
    tasks = sum(table["tasks"].to_pylist()) or 1
    intercept = sum(w for f, w in zip(feature, weight) if f is None) / tasks
    known = sorted((f & ((1 << 64) - 1), w / tasks) for f, w in zip(feature, weight) if f is not None)
    return Weights(np.array([f for f, _ in known], np.uint64), np.array([w for _, w in known], np.float64), intercept)


def _found(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Words, word pairs and pairs around one word, with the index of their text."""
    words = block_words(block, _BREAKS, LOWER)
    names, owner = words.names, words.owners()
    features, owners = [mix(names)], [owner]
    for gap in (1, 2):
        same = owner[:-gap] == owner[gap:]
        features.append(mix(pair(names[:-gap], names[gap:]) + np.uint64(gap))[same])
        owners.append(owner[:-gap][same])
    return np.concatenate(features), np.concatenate(owners)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            features, owner = _found(block)
            order = np.lexsort((features, owner))
            features, owner = features[order], owner[order]
            new = np.ones(len(owner), bool)
            new[1:] = (features[1:] != features[:-1]) | (owner[1:] != owner[:-1])
            part = slice(block.first, block.first + len(block))
            yield pa.RecordBatch.from_arrays([
                batch.column("labelled")[part], batch.column("label")[part],
                list_array(pa.array(features[new].view(np.int64)), np.bincount(owner[new], minlength=len(block)))],
                ["labelled", "label", "features"])


def _learn(batches: Iterator[pa.RecordBatch], settings: Ftrl) -> Iterator[pa.RecordBatch]:
    """One task's weights; the row without a feature holds the intercept and counts the task."""
    full = [batch for batch in batches if batch.num_rows]
    if not full:
        return
    rows = pa.Table.from_batches(full)
    lists = rows["features"].combine_chunks()
    labels = rows["label"].to_numpy()
    features, back = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    edges = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    z, n = np.zeros(len(features) + 1), np.zeros(len(features) + 1)  # the last is the intercept
    places = [np.append(back[low:high], len(features)) for low, high in zip(edges[:-1], edges[1:])]

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)

    order = np.random.default_rng(0)
    for _ in range(settings.passes):
        for at in order.permutation(len(places)):
            mine = places[at]
            w, seen = weights(z[mine], n[mine]), n[mine]
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[at]
            z[mine] += error - (np.sqrt(seen + error * error) - np.sqrt(seen)) / settings.alpha * w
            n[mine] = seen + error * error
    w = weights(z, n)
    used = np.flatnonzero(w[:-1])
    yield pa.RecordBatch.from_arrays([
        pa.array([*features[used].tolist(), None], pa.int64()), pa.array(np.append(w[used], w[-1])),
        pa.array([0] * len(used) + [1], pa.int32())], ["feature", "weight", "tasks"])


def _score(batches: Iterator[pa.RecordBatch], weights: Weights) -> Iterator[pa.RecordBatch]:
    maybe = np.zeros(_PREFILTER, bool)
    maybe[(weights.features % np.uint64(_PREFILTER)).astype(np.int64)] = True
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            features, owner = _found(block)
            hit = np.flatnonzero(maybe[(features & np.uint64(_PREFILTER - 1)).astype(np.int64)])
            features, owner = features[hit], owner[hit]
            total = np.full(len(block), weights.intercept)
            if len(hit):
                place = np.minimum(np.searchsorted(weights.features, features), len(weights.features) - 1)
                right = weights.features[place] == features
                once = np.unique(owner[right] * len(weights.features) + place[right])
                np.add.at(total, once // len(weights.features), weights.values[once % len(weights.features)])
            yield pa.RecordBatch.from_arrays([
                batch.column("row").slice(block.first, len(block)), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))],
                ["row", "score"])
