"""Mix sources to target weights (Efraimidis-Spirakis sampling)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import packed, unpacked
from ledgerline.llm.textblocks import SPACE, text_blocks, word_spans
from ledgerline.llm.workspace import Workspace

_BUCKETS = 4096


def mix_sources(spark: SparkSession, documents: DataFrame, weights: Sequence[float] = (1, 2, 3),
                max_repeats: int = 3, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Columns of ``documents`` but the text, with size, source_size, target and taken.

    A document's size is its number of words. Sources, by code point and null last,
    take the ``weights`` in turn and share the total size by them; a target stops at
    ``max_repeats`` times its source's size and the excess goes to the others. A
    source gives all its documents as often as the target holds them whole. The rest
    is drawn by exponential keys, where the share of letters in a text weighs it:
    documents in key order up to the budget, to the nearest whole document. taken
    counts the words of all copies.

    Equal input gives equal output, whatever its partitions. Empty texts have size 0
    and are never taken. The new columns replace columns of the same name.
    """
    work = Workspace(spark, "mixing")
    texts = packed(documents, id_col, text_col)
    row = texts.schema["row"].dataType.simpleString()
    sized = texts.select("id", "text_key", "row", "text").mapInArrow(
        _sizes, f"id long, text_key long, row {row}, size long, quality double")
    even = (F.pmod(F.xxhash64("id", "text_key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    key = -F.log(even) / F.col("quality")
    sized = work.write(sized.select("id", "row", "size", F.col(f"row.`{source_col}`").cast("string").alias("source"),
                                    key.alias("key"))
                       .withColumn("bucket", F.floor(_BUCKETS * F.col("key") / (1 + F.col("key"))).cast("int")), "sized")

    plan = _targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0)).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))

    # the bucket of keys in which each source's budget ends
    by_key = Window.partitionBy("source").orderBy("bucket")
    buckets = (sized.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
               .withColumn("upto", F.sum("size").over(by_key)))
    last = (plan.join(buckets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .where("upto >= budget").groupBy("source").agg(F.min(F.struct("bucket", "upto", "size")).alias("end")))
    plan = work.write(
        plan.join(last.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
            F.col("source").alias("of"), "source_size", "target", "epochs", F.col("end.bucket").alias("last"),
            (F.col("budget") - F.col("end.upto") + F.col("end.size")).alias("left")), "plan")

    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of")), "left")
    edge = F.col("bucket") == F.col("last")
    outside = placed.where(~F.coalesce(edge, F.lit(False))).withColumn(
        "drawn", F.coalesce(F.col("bucket") < F.col("last"), F.lit(False)))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("key", "id")
                                .rowsBetween(Window.unboundedPreceding, -1))
    inside = placed.where(edge).withColumn(
        "drawn", F.coalesce(before, F.lit(0)) + F.col("size") / 2 <= F.col("left"))
    both = outside.unionByName(inside)
    return unpacked(both, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"),
                    taken=(F.col("size") * (F.col("epochs") + F.col("drawn").cast("int"))).cast("long"))


def _targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Share the total by weight below each source's cap: one row a source throughout.

    Sources that reach their cap come first by cap per weight; the level of the others
    is what these leave, by the weight that is left.
    """
    every = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    cap = F.lit(max_repeats) * F.col("source_size")
    earlier = Window.orderBy("fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    gone, weighed = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("cap", "weight"))
    level = (F.sum("source_size").over(every) - gone) / (F.sum("weight").over(every) - weighed)
    ranked = (sources.withColumn("weight", weight).withColumn("cap", cap).withColumn("fill", F.col("cap") / F.col("weight"))
              .withColumn("level", level))
    final = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(every)["level"]
    return ranked.withColumn("final", final).select(
        "source", "source_size",
        F.least(F.col("cap").cast("double"), F.coalesce(F.col("final") * F.col("weight"), F.col("cap").cast("double")))
        .alias("target"))


def repeat_taken(spark: SparkSession, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", **options) -> DataFrame:
    """``documents`` as the mix takes them: each row as often as its text is taken.

    Whole rows travel through the mix, so ids may repeat or be missing.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    mixed = mix_sources(spark, documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                                F.col(source_col).alias("source"), row.alias("document")),
                        id_col="id", text_col="text", source_col="source", **options)
    copies = (F.col("taken") / F.col("size")).cast("int")
    return mixed.where("taken > 0").select("document", F.explode(F.sequence(F.lit(1), copies))).select("document.*")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each text, and the share of letters in them as its quality."""
    letter = np.zeros(256, np.int64)
    letter[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            starts, _ = word_spans(block)
            letters, inside = (np.append(0, np.cumsum(x)) for x in (letter[block.data], ~SPACE[block.data]))
            share = np.diff(letters[block.offsets]) / np.maximum(np.diff(inside[block.offsets]), 1)
            part = slice(block.first, block.first + len(block))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name)[part] for name in ("id", "text_key", "row")]
                + [pa.array(np.diff(np.searchsorted(starts, block.offsets)).astype(np.int64)),
                   pa.array(np.maximum(share, 0.05))], ["id", "text_key", "row", "size", "quality"])
