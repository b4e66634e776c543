"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Scores are exact integer products. Matrices are multiplied modulo several small primes,
where single precision suffices, and the Chinese remainder theorem gives back the scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.grid import Best, Vectors, long_products, meet, vector_blocks, whole_components
from ledgerline.llm.workspace import Workspace

#: Labels are dealt to so many teams, so that an anchor meets few rows of other labels in search of positives.
_TEAMS = 16
#: Components that one product sums up. More are multiplied in turns.
_TERMS = 1024
#: Anchors whose scores against a block are held at once.
_ANCHORS = 128
#: Scores below this are put together from remainders without rounding.
_MOST_EXACT = 2.0**52


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels within a window.

    Components become floor(scale * x); a score is the integer product with the anchor, held
    at the ends of the 64-bit range. Higher scores come first, ties by smaller id. An anchor's
    positives are its first ``positives`` other rows of the same label. Its negatives for a
    positive are the first ``negatives`` rows of other labels that score from window[0] to
    window[1] percent of the positive. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score.

    Labels are whole numbers. Rows take no part without an id, label or vector, with an empty
    vector, or with a null, NaN or infinite component; vectors of different length don't meet.
    Of rows that share an id, the one with the smallest label, then vector, counts.
    """
    work = Workspace(spark, "hard-negatives")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          whole_components(F.col(vector_col), scale).alias("v"),
                          F.coalesce(is_anchor, F.lit(False)).alias("asks")).dropna(subset=["id", "label", "v"])
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select(
        "id", F.array("row.label").alias("facts"), "row.v", "row.asks")
    rows = work.write(rows, "rows")
    stored = work.write(vector_blocks(rows, _TEAMS), "stored")
    anchors = rows.where("asks").select("id", "facts", "v")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = meet(work, work.write(vector_blocks(anchors, _TEAMS), "anchors"), stored, partial(_same_label, k=positives),
                "anchor_id long, id long, score long", by_team=True)
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    found = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
    # label, how many positives, then id and score of each, padded to equal length
    pairs = F.flatten(F.transform("found", lambda x: F.array(x["id"], x["score"])))
    padded = F.slice(F.concat(pairs, F.array_repeat(F.lit(0).cast("long"), 2 * positives)), 1, 2 * positives)
    facts = F.concat("facts", F.array(F.size("found").cast("long")), padded)
    asked = anchors.join(found, anchors["id"] == found["anchor_id"]).select("id", facts.alias("facts"), "v")
    hard = meet(work, work.write(vector_blocks(asked), "asked"), stored, partial(_other_label, k=negatives, window=window),
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


@lru_cache(maxsize=8)
def _primes(terms: int) -> list[int]:
    """Odd primes, largest first, whose remainders single precision multiplies and sums without rounding."""
    most = 2 * isqrt(((1 << 24) - 1) // terms) + 1
    sieve = np.ones(most + 1, bool)
    for x in range(3, isqrt(most) + 1, 2):
        sieve[x * x::x] = False
    return [x for x in range(most - 1 + most % 2, 2, -2) if sieve[x]]


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainder of each value that is nearest to zero."""
    return values - prime * np.rint(values / prime)


class Factor:
    """One side of a matrix product: whole numbers and their remainders by small primes."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.float64)
        with np.errstate(over="ignore"):
            self.length = float(np.sqrt(np.square(self.values).sum(axis=1).max(initial=0)))
        self._known: dict[int, np.ndarray] = {}

    def modulo(self, prime: int) -> np.ndarray:
        if prime not in self._known:
            self._known[prime] = _centred(np.fmod(self.values, prime), prime).astype(np.float32)
        return self._known[prime]


def residue_products(left: Factor, right: Factor) -> np.ndarray:
    """The integer product of each row of ``left`` with each row of ``right``.

    No product exceeds that of the longest rows' lengths, which settles how many primes
    are needed. Rows too long for 2**52 take Python's integers instead.
    """
    reach = left.length * right.length * (1 + 1e-9)
    if not reach < _MOST_EXACT:
        return long_products(left.values, right.values)
    terms = min(_TERMS, left.values.shape[1])
    total, product = np.zeros((len(left.values), len(right.values))), 1
    for prime in _primes(terms):
        if product > 2 * reach + 1:
            break
        a, b = left.modulo(prime), right.modulo(prime)
        remainder = _centred(a[:, :terms] @ b[:, :terms].T, prime)
        for at in range(terms, a.shape[1], terms):
            remainder = _centred(remainder + _centred(a[:, at:at + terms] @ b[:, at:at + terms].T, prime), prime)
        # total + product * digit leaves this remainder, and those by the primes before as well
        inverse = pow(product, -1, prime)
        digit = _centred(_centred(remainder - _centred(total, prime), prime) * inverse, prime)
        total += product * digit
        product *= prime
    return total.astype(np.int64)


def _rows_of(held: list[Vectors]) -> list[tuple[Vectors, Factor]]:
    return [(part, Factor(part.values)) for block in held for part in block.slices(_ANCHORS)]


def _same_label(held: list[Vectors], stored: Iterable[Vectors], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best other rows of each anchor's label."""
    anchors = _rows_of(held)
    best = [Best(len(part.ids), k) for part, _ in anchors]
    for block in stored:
        right = Factor(block.values)
        for (part, left), top in zip(anchors, best):
            fits = (part.facts[:, :1] == block.facts[:, 0]) & (part.ids[:, None] != block.ids)
            if fits.any():
                top.offer(residue_products(left, right), block.ids, fits)
    for (part, _), top in zip(anchors, best):
        yield pa.RecordBatch.from_arrays([pa.array(part.ids[top.rows]), pa.array(top.ids), pa.array(top.scores)],
                                         ["anchor_id", "id", "score"])


def _other_label(held: list[Vectors], stored: Iterable[Vectors], k: int, window: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """For each positive of an anchor, the ``k`` best rows of other labels within its window."""
    anchors = _rows_of(held)
    slots = range((anchors[0][0].facts.shape[1] - 2) // 2)
    best = [[Best(len(part.ids), k) for _ in slots] for part, _ in anchors]
    edges = [[_window(part, slot, window) for slot in slots] for part, _ in anchors]
    for block in stored:
        right = Factor(block.values)
        for (part, left), tops, limits in zip(anchors, best, edges):
            scores = residue_products(left, right)
            other = part.facts[:, :1] != block.facts[:, 0]
            for top, (low, high) in zip(tops, limits):
                top.offer(scores, block.ids, other & (scores >= low) & (scores <= high))
    for (part, _), tops in zip(anchors, best):
        for slot, top in enumerate(tops):
            facts = part.facts[top.rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (part.ids[top.rows], facts[:, 2 + 2 * slot], facts[:, 3 + 2 * slot], top.ids, top.scores)],
                ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _window(part: Vectors, slot: int, window: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that fits each anchor's positive; none does where there is no such positive."""
    scores = [int(x) for x in part.facts[:, 3 + 2 * slot]]
    there = part.facts[:, 1] > slot
    low = np.array([-(-window[0] * x // 100) for x in scores], np.int64)
    high = np.array([window[1] * x // 100 for x in scores], np.int64)
    return np.where(there, low, 1)[:, None], np.where(there, high, 0)[:, None]
