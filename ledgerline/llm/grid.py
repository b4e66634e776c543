"""Let every query vector meet every stored vector, on a grid of tasks.

Queries form groups that one task can hold, stored vectors form lanes that pass by.
A stored vector is sent once for each group of queries, a query once for each lane.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.workspace import Workspace

#: Bytes of a block's vectors.
_BLOCK_BYTES = 1 << 20
#: Bytes of queries that a task holds, on average, while stored blocks pass by.
_HELD_BYTES = 1 << 25
#: Bytes of stored vectors that pass by a group of queries in one task.
_LANE_BYTES = 1 << 28

_BLOCK = "block long, team int, dim int, ids binary, facts binary, kind string, vectors binary"
_TILE = ["dim", "team", "group", "lane"]


@dataclass
class Vectors:
    """Vectors of one length, as whole numbers, with their ids and some facts about each."""

    ids: np.ndarray
    facts: np.ndarray
    values: np.ndarray

    def slices(self, size: int) -> Iterator[Vectors]:
        for at in range(0, len(self.ids), size):
            yield Vectors(self.ids[at:at + size], self.facts[at:at + size], self.values[at:at + size])


#: Gets the held queries and the stored blocks that pass by; yields rows of the result.
Select = Callable[[list[Vectors], Iterable[Vectors]], Iterator[pa.RecordBatch]]


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x, as double; null if one is null, NaN or infinite, then or before."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fine = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(fine, F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)))


def vector_blocks(rows: DataFrame, teams: int = 1) -> DataFrame:
    """Blocks of ``rows`` (id long, facts array<long>, v array<double> of whole numbers).

    ``facts`` has the same length in all rows. With several teams, a block holds only
    rows whose first facts leave the same remainder. Write the result before its use in
    ``meet``, so that a task that runs again finds the same blocks.
    """
    return rows.select("id", "facts", "v").mapInArrow(lambda batches: _blocks(batches, teams), _BLOCK)


def _blocks(batches: Iterator[pa.RecordBatch], teams: int) -> Iterator[pa.RecordBatch]:
    waiting: dict[tuple[int, int], list[Vectors]] = {}
    number = TaskContext.get().partitionId() << 32

    def made(key: tuple[int, int]) -> pa.RecordBatch:
        nonlocal number
        parts = waiting.pop(key)
        ids, facts, values = (np.concatenate([getattr(x, name) for x in parts]) for name in ("ids", "facts", "values"))
        reach = np.abs(values).max(initial=0)
        kind = next((k for k in ("int16", "int32") if reach <= np.iinfo(k).max), "float64")
        number += 1
        return pa.RecordBatch.from_pydict({
            "block": pa.array([number]), "team": pa.array([key[1]], pa.int32()), "dim": pa.array([key[0]], pa.int32()),
            "ids": pa.array([ids.tobytes()], pa.binary()), "facts": pa.array([facts.tobytes()], pa.binary()),
            "kind": pa.array([kind]), "vectors": pa.array([values.astype(kind).tobytes()], pa.binary())})

    for batch in batches:
        ids = batch.column("id").to_numpy()
        facts = batch.column("facts").flatten().to_numpy().reshape(len(ids), -1) if len(ids) else np.zeros((0, 1), np.int64)
        sizes = batch.column("v").value_lengths().to_numpy().astype(np.int64)
        values, starts = batch.column("v").flatten().to_numpy(), np.cumsum(sizes) - sizes
        team = facts[:, 0] % teams
        for dim, of in {(int(d), int(t)) for d, t in zip(sizes, team) if d}:
            mine = np.flatnonzero((sizes == dim) & (team == of))
            for some in np.array_split(mine, -(-len(mine) * dim * 2 // _BLOCK_BYTES)):
                parts = waiting.setdefault((dim, of), [])
                parts.append(Vectors(ids[some], facts[some], values[starts[some][:, None] + np.arange(dim)]))
                if sum(x.values.size for x in parts) * 2 >= _BLOCK_BYTES:
                    yield made((dim, of))
    for key in list(waiting):
        yield made(key)


def meet(work: Workspace, queries: DataFrame, stored: DataFrame, select: Select, schema: str,
         by_team: bool = False) -> DataFrame:
    """What ``select`` makes of each group of queries and each lane of stored vectors.

    Both are written tables of ``vector_blocks``. Vectors of different length don't meet;
    with ``by_team`` only vectors of one team do.
    """
    if not by_team:
        queries, stored = queries.withColumn("team", F.lit(0)), stored.withColumn("team", F.lit(0))
    groups = -(-_most(queries) // _HELD_BYTES) or 1
    lanes = max(-(-_most(stored) // _LANE_BYTES), -(-2 * work.spark.sparkContext.defaultParallelism // groups))
    content = ["ids", "facts", "kind", "vectors"]
    held = queries.select("dim", "team", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int").alias("group"),
                          F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.lit(0).alias("turn"), "block", *content)
    passing = stored.select("dim", "team", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
                            F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int").alias("lane"), F.lit(1).alias("turn"), "block", *content)
    tiles = held.unionAll(passing).repartition(groups * lanes, *_TILE).sortWithinPartitions(*_TILE, "turn", "block")
    return tiles.mapInArrow(lambda batches: _meet(batches, select), schema)


def _most(blocks: DataFrame) -> int:
    """Bytes of the largest team's vectors."""
    sizes = blocks.groupBy("dim", "team").agg(F.sum(F.octet_length("vectors")).alias("bytes"))
    return sizes.agg(F.max("bytes")).first()[0] or 0


def _meet(batches: Iterator[pa.RecordBatch], select: Select) -> Iterator[pa.RecordBatch]:
    def read() -> Iterator[tuple[tuple, int, Vectors]]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                ids, facts = (np.frombuffer(one[name].as_buffer(), np.int64) for name in ("ids", "facts"))
                values = np.frombuffer(one["vectors"].as_buffer(), one["kind"].as_py())
                yield (tuple(one[name].as_py() for name in _TILE), one["turn"].as_py(),
                       Vectors(ids, facts.reshape(len(ids), -1), values.reshape(len(ids), -1)))

    for _, tile in groupby(read(), key=lambda block: block[0]):
        held: list[Vectors] = []
        for _, turn, block in tile:
            if turn:
                if held:
                    yield from select(held, chain([block], (other for _, _, other in tile)))
                break
            held.append(block)


class Best:
    """The ``k`` highest scores of each of some rows, ties to the smaller id."""

    def __init__(self, rows: int, k: int):
        self.k = k
        self.rows, self.scores, self.ids = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(rows, np.iinfo(np.int64).min)

    def offer(self, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """Take in a matrix of whole scores of any type by row and id, as far as ``fits`` allows."""
        fits = fits & (scores >= self.least.astype(scores.dtype)[:, None])
        if np.count_nonzero(fits) > 4 * self.k * len(scores) and scores.shape[1] > self.k:
            ranked = np.where(fits, scores, np.iinfo(np.int64).min)
            fits &= scores >= np.partition(ranked, -self.k, axis=1)[:, -self.k, None]
        row, column = np.nonzero(fits)
        if not len(row):
            return
        rows, found, ids = (np.append(*both) for both in (
            (self.rows, row), (self.scores, scores[row, column].astype(np.int64)), (self.ids, ids[column])))
        order = np.lexsort((ids, ~found, rows))  # ~x falls as x rises, for every 64-bit x
        rows = rows[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        order = order[rank < self.k]
        last = rank == self.k - 1
        self.rows, self.scores, self.ids = rows[rank < self.k], found[order], ids[order]
        self.least[rows[last]] = self.scores[np.flatnonzero(last[rank < self.k])]


def long_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Products of whole numbers of any size, held at the ends of the 64-bit range."""
    exact = np.vectorize(int, otypes=[object])
    if not len(queries) or not len(vectors):
        return np.zeros((len(queries), len(vectors)), np.int64)
    return np.clip(exact(queries) @ exact(vectors).T, -(1 << 63), (1 << 63) - 1).astype(np.int64)
