"""Exact nearest vectors by inner product: groups of queries meet lanes of stored vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.grid import Best, Vectors, long_products, meet, vector_blocks
from ledgerline.llm.workspace import Workspace

#: Products of vectors' lengths below which a type of number sums all components without rounding.
_EXACT = {np.float32: 2.0**24, np.float64: 2.0**53}
#: Queries whose scores against a block are held at once.
_QUERIES = 128


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest scores of each query among all other ids, ties to the smaller id.

    Components become floor(scale * x); the score is their integer inner product, held
    at the ends of the 64-bit range. Returns query_id, rank (from 1), vec_id, score.
    Rows without an id, without a vector or with a null, NaN or infinite component take
    no part; vectors of different length don't meet. A query that repeats counts once.

    A task holds a group of queries and keeps k rows for each while its share of the stored
    vectors passes by; Spark merges these lists.
    """
    x = F.col(vector_col)
    fine = x.isNotNull() & F.col(id_col).isNotNull() & F.forall(
        x, lambda v: F.coalesce(F.abs(v.cast("double")) < F.lit(float("inf")), F.lit(False)))
    rows = vectors.where(fine).select(F.col(id_col).cast("long").alias("id"), F.array(F.lit(0).cast("long")).alias("facts"),
                                      F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("v"),
                                      is_query.alias("asks"))
    work = Workspace(spark, "nearest")
    stored = work.write(vector_blocks(rows), "stored")
    queries = work.write(vector_blocks(rows.where("asks").select("id", "facts", "v").distinct()), "queries")
    best = meet(work, queries, stored, partial(_nearest, k=k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _length(values: np.ndarray) -> float:
    """Of the longest row."""
    return float(np.sqrt(np.square(values, dtype=np.float64).sum(axis=1).max(initial=0)))


def _nearest(held: list[Vectors], stored: Iterable[Vectors], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best other ids of each query."""
    queries = [part for block in held for part in block.slices(_QUERIES)]
    lengths = [_length(part.values) for part in queries]
    best = [Best(len(part.ids), k) for part in queries]
    for block in stored:
        reach = _length(block.values) * (1 + 1e-9)
        matrices = {}
        for part, length, top in zip(queries, lengths, best):
            # no sum of some of a product's terms exceeds the product of the lengths
            kind = next((kind for kind, most in _EXACT.items() if length * reach < most), None)
            if kind is None:
                scores = long_products(part.values, block.values)
            else:
                if kind not in matrices:
                    matrices[kind] = block.values.astype(kind).T
                scores = part.values.astype(kind) @ matrices[kind]
            top.offer(scores, block.ids, part.ids[:, None] != block.ids)
    for part, top in zip(queries, best):
        yield pa.RecordBatch.from_arrays([pa.array(part.ids[top.rows]), pa.array(top.ids), pa.array(top.scores)],
                                         ["query_id", "vec_id", "score"])
