"""Shard documents through a fixed number of virtual slots and a stored slot-to-shard map."""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.workspace import Workspace

#: Share by which a shard may exceed the mean before equal texts are separated.
_TOLERANCE = 0.01

#: A slot, or a lane of one that is too heavy to stay whole.
Unit = tuple[int, int]


def shard_documents(spark: SparkSession, documents: DataFrame, shards: int = 8, slots: int = 4096,
                    earlier_map: DataFrame | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Spread ``documents`` over ``shards`` so that their bytes are nearly equal.

    Returns the other columns with size (bytes of the text plus one), text_crc32,
    virtual_slot, shard and place (gapless from 0 within the shard), and the map
    (version, virtual_slot, lane, shard, bytes, documents). Given an ``earlier_map``,
    units stay where it has them unless the balance needs a move, and its version
    goes up by one. Slots hash the text, so equal texts stay together. Only where the
    balance can't be met otherwise, the heaviest slot of the fullest shard is dealt out
    in lanes by id. A null text has no bytes. The new columns replace columns of the same name.
    """
    work = Workspace(spark, "sharding")
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = work.write(documents.select(
        F.struct(*others).alias("row"), F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.pmod(F.xxhash64(text), F.lit(slots)).cast("int").alias("slot")), "sized")

    weights = sized.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    mean = max(1.0, sum(r["n"] for r in weights) / slots)
    lanes = [(r["slot"], math.ceil(r["n"] / (4 * mean))) for r in weights]  # at most 5/4 a slot in all
    in_lanes = sized.join(F.broadcast(spark.createDataFrame(lanes, "slot int, lanes int")), "slot").withColumn(
        "lane", F.pmod(F.xxhash64("id", "crc"), "lanes").cast("int"))
    units = {(r["slot"], r["lane"]): (r["bytes"], r["n"]) for r in in_lanes.groupBy("slot", "lane").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()}
    now, version = {}, 1
    if earlier_map is not None:
        for r in earlier_map.collect():  # as many rows as there are units
            now[(r["virtual_slot"], r["lane"])] = r["shard"]
            version = max(version, r["version"] + 1)
    groups, home = _homes(units, shards, now)

    rows, places = [], [0] * shards
    for key, members in sorted(groups.items()):
        for unit in members:
            rows.append((version, *unit, home[key], *units[unit], places[home[key]]))
            places[home[key]] += units[unit][1]
    table = work.write(spark.createDataFrame(
        rows, "version int, virtual_slot int, lane int, shard int, bytes long, documents long, before long"), "map")
    mapped = F.broadcast(table.select(F.col("virtual_slot").alias("slot"), "lane", "shard", "before"))
    order = Window.partitionBy("slot", "lane").orderBy("id", "crc", "size")
    placed = in_lanes.withColumn("nth", F.row_number().over(order) - 1).join(mapped, ["slot", "lane"])
    made = {"size": F.col("size"), "text_crc32": F.col("crc"), "virtual_slot": F.col("slot"), "shard": F.col("shard"),
            "place": (F.col("before") + F.col("nth")).cast("long")}
    kept = [F.col(f"row.`{c}`").alias(c) for c in documents.columns if c != text_col and c not in made]
    return placed.select(*kept, *(column.alias(name) for name, column in made.items())), table.drop("before")


def _homes(units: dict[Unit, tuple[int, int]], shards: int, now: dict[Unit, int]) -> tuple[dict[Unit, list[Unit]], dict[Unit, int]]:
    """Units that stay together, by their first one, and the shard of each such group.

    All lanes of a slot stay together at first. While a shard exceeds the mean by more than
    _TOLERANCE, its heaviest slot with several lanes is split.
    """
    split: set[int] = set()
    most = (1 + _TOLERANCE) * sum(size for size, _ in units.values()) / shards
    while True:
        groups: dict[Unit, list[Unit]] = {}
        for slot, lane in sorted(units):
            groups.setdefault((slot, lane if slot in split else -1), []).append((slot, lane))
        load = {key: sum(units[u][0] for u in members) for key, members in groups.items()}
        home = balance(load, shards, {key: now[members[0]] for key, members in groups.items() if members[0] in now})
        total = [0] * shards
        for key, shard in home.items():
            total[shard] += load[key]
        fullest = total.index(max(total))
        heavy = [(load[key], key[0]) for key, members in groups.items() if home[key] == fullest and len(members) > 1]
        if total[fullest] <= most or not heavy:
            return groups, home
        split.add(max(heavy)[1])


def balance(load: dict[Unit, int], shards: int, now: dict[Unit, int]) -> dict[Unit, int]:
    """A shard for each unit: units in ``now`` move only from shards above the mean, lightest first."""
    mean = sum(load.values()) / shards
    home = {unit: shard for unit, shard in now.items() if unit in load and shard < shards}
    total = [0] * shards
    for unit, shard in home.items():
        total[shard] += load[unit]
    for unit in sorted(home, key=lambda u: (load[u], u)):
        if total[home[unit]] > mean * 1.001 + load[unit] / 2:
            total[home.pop(unit)] -= load[unit]
    lightest = [(size, shard) for shard, size in enumerate(total)]
    heapq.heapify(lightest)
    for unit in sorted(load.keys() - home.keys(), key=lambda u: (-load[u], u)):
        size, home[unit] = heapq.heappop(lightest)
        heapq.heappush(lightest, (size + load[unit], home[unit]))
    return home
