"""Connected components of a link table, by contraction with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.workspace import Workspace


def components(work: Workspace, links: DataFrame, name: str) -> DataFrame:
    """(id, component) of every id that reaches a smaller one; component is the smallest.

    ``links`` has a and b. In each pass an id moves to its smallest neighbour, and from
    there on as far as moves lead: each jump doubles the way, so that a chain whose ids
    rise by thousands of links takes some ten jumps. Links between different places make
    the next pass. A hub is a partial aggregate, never one task's list.
    """
    links = work.write(_between(links), f"{name}-links-0")
    placed, turn = links.select(F.col("a").alias("id"), F.col("b").alias("component")).where("false"), 0
    while not links.isEmpty():
        turn += 1
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = _followed(work, both.groupBy("a").agg(F.min("b").alias("to")).where("to < a").toDF("id", "to"), f"{name}-moves-{turn}")
        at, then = move.toDF("a", "to_a"), move.toDF("b", "to_b")
        after = links.join(at, "a", "left").join(then, "b", "left").select(
            F.coalesce("to_a", "a").alias("a"), F.coalesce("to_b", "b").alias("b"))
        links = work.write(_between(after), f"{name}-links-{turn}")
        moved = placed.join(move.toDF("component", "to"), "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        placed = work.write(moved.unionAll(move.toDF("id", "component")), f"{name}-placed-{turn}") if turn > 1 else move.toDF("id", "component")
        work.drop(f"{name}-links-{turn - 1}")
    return placed


def _followed(work: Workspace, move: DataFrame, name: str) -> DataFrame:
    """Moves (id, to) that end where no move starts."""
    jumps = 0
    while True:
        move = work.write(move, f"{name}-{jumps}")
        further = move.join(move.toDF("to", "then"), "to")
        if further.isEmpty():
            return move
        jumps += 1
        move = move.join(move.toDF("to", "then"), "to", "left").select("id", F.coalesce("then", "to").alias("to"))


def _between(links: DataFrame) -> DataFrame:
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())
