"""Join documents whose word shingles overlap by Jaccard (grouped prefix join).

A document's shingles are ordered from rare to frequent. Two similar documents then
share a shingle in their prefixes, the first quarter or so. Documents with the same
size and prefix form a group; groups that share a prefix shingle are compared, and
then their members. The work that a large group of copies would cause is avoided,
not cut: members are compared with the most central one first, and only pairs that
this leaves unconnected are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.frames import packed, unpacked
from ledgerline.llm.shared_keys import batch_marks, shared_keys
from ledgerline.llm.textblocks import Block, block_words, list_array, mix, pair, text_blocks, word_windows
from ledgerline.llm.workspace import Workspace

#: Documents without an id get one from here on, by their text.
_NAMELESS = 1 << 62

#: Beyond the prefix, so many more shingles in a hundred tell a partner from a shared passage.
_EXTRA = 10

#: Bits of a set's sketch, each the parity of the shingles that fall on it.
_SKETCH = 2048


def link_near_copies(spark: SparkSession, documents: DataFrame, percent: int = 75, words: int = 5,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns of ``documents`` but the text, with n_shingles and component_id.

    Words are maximal runs of non-space bytes, A-Z in lower case. A text's set holds
    its distinct runs of ``words`` words, or its whole word sequence if that is
    shorter. Texts link when their sets share at least ``percent`` per cent of their
    union; component_id is the smallest id reachable by links. No link is missed.

    A null or empty text has no shingles and no links. Rows with the same id count
    as one document. A document without an id can link others; its component_id is
    null if it reaches no id. The two new columns replace columns of the same name.
    """
    work = Workspace(spark, "near-copies")
    texts = packed(documents, id_col, text_col)
    texts = texts.withColumn("id", F.when(F.col(f"row.`{id_col}`").isNull(), F.lit(_NAMELESS) + F.shiftrightunsigned(
        "text_key", 2)).otherwise(F.col("id")))
    row = texts.schema["row"].dataType.simpleString()
    made = work.write(texts.select("id", "row", "text").mapInArrow(
        lambda batches: _signatures(batches, percent, words),
        f"id long, row {row}, n int, set_a long, set_b long, keys array<long>, marks array<byte>"), "signatures")
    slim = work.write(made.drop("keys", "marks"), "sizes")
    candidates = _candidates(work, made, slim, percent)
    work.drop("signatures")
    found = components(work, _links(work, texts, slim, candidates, percent, words), "final")
    placed = slim.select("id", "row", "n").join(found, "id", "left")
    component = F.coalesce("component", "id")
    return unpacked(placed, n_shingles=F.col("n").cast("long"),
                    component_id=F.when(component < _NAMELESS, component))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, percent: int = 75, words: int = 5,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near copies: that of the smallest id.

    Texts decide, not ids: rows that share an id stay if their texts differ, repeated
    rows go, and a row without an id stays if none of its copies has one. Rows without
    a word are no copies of each other and all stay.
    """
    work = Workspace(spark, "copies")
    row, order = F.struct(*(F.col(f"`{c}`") for c in documents.columns)), F.struct(F.col(id_col).isNull(), F.col(id_col))
    has_words = F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # one row for each text, under a name made from it
    named = documents.where(has_words).select(F.shiftrightunsigned(F.xxhash64(text_col), 2).alias("name"),
                                              order.alias("order"), row.alias("row"))
    texts = work.write(named.groupBy("name").agg(F.min_by("row", "order").alias("row")), "texts")
    linked = link_near_copies(spark, texts.select("name", F.col(f"row.`{text_col}`").alias("text"), F.col(f"row.`{id_col}`").alias("id")),
                              percent, words, "name", "text")
    first = linked.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "name")).alias("first"))
    kept = texts.join(first.select("first.name"), "name", "left_semi").select("row.*")
    return kept.unionAll(documents.where(~has_words))


def _different_sets(slim: DataFrame) -> DataFrame:
    """One id for each set."""
    return slim.where("n > 0").groupBy("n", "set_a", "set_b").agg(F.min("id").alias("id"))


def _candidates(work: Workspace, made: DataFrame, slim: DataFrame, percent: int) -> DataFrame:
    """Ids of the sets that may have a partner: it would leave them only so many shingles of their own."""
    keys = made.select("id", F.explode(F.arrays_zip("keys", "marks")).alias("x")).select(
        "id", F.col("x.keys").alias("key"), F.col("x.marks").alias("mark"))
    shared = shared_keys(keys).groupBy("id").count()
    least = F.lit(1) + F.floor(F.lit(percent) * F.col("n") / 100 * _EXTRA / 100)
    return work.write(_different_sets(slim).join(shared, "id").where(F.col("count") >= least).select("id").distinct(),
                      "candidates")


def _links(work: Workspace, texts: DataFrame, slim: DataFrame, candidates: DataFrame, percent: int,
           words: int) -> DataFrame:
    """Links (a, b) that connect all that is similar."""
    equal = (slim.where("n > 0").select("n", "set_a", "set_b", F.col("id").alias("a"))
             .join(_different_sets(slim).withColumnRenamed("id", "b"), ["n", "set_a", "set_b"])
             .where("a <> b").select("a", "b"))
    full = work.write(texts.select("id", "text").join(candidates, "id", "left_semi").mapInArrow(
        lambda batches: _sets(batches, words), "id long, n int, sketch binary, shingles array<long>"), "sets")

    # order each set from rare to frequent; shingles that only one set holds come first
    each = full.select("id", "n", F.explode("shingles").alias("key"))
    held = each.groupBy("key").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    ranked = each.join(held, "key").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("df", "key"))).alias("ranked"))
    own = F.col("n") - F.size("ranked")
    spread = (own + F.aggregate("ranked.df", F.lit(0).cast("long"), lambda total, df: total + df)) / F.col("n")
    length = F.col("n") - _least_overlap(F.col("n"), percent) + 1 - own
    ranked = work.write(ranked.where(length > 0).select(
        "id", "n", own.alias("own"), spread.alias("spread"), F.col("ranked.key").alias("keys"),
        F.slice("ranked.key", F.lit(1), F.least(length, F.size("ranked")).cast("int")).alias("prefix"))
        .withColumn("prefix_key", F.xxhash64("prefix")), "ranked")

    # groups: same size, same prefix; the most central member speaks for all
    group = ["n", "own", "prefix_key"]
    heads = ranked.groupBy(*group).agg(F.max(F.struct("spread", F.col("id").alias("head"), "prefix")).alias("h"))
    heads = heads.select(*group, "h.*")
    members = work.write(ranked.select("id", *group).join(heads.select(*group, "head"), group), "members")
    tokens = work.write(heads.select("head", "spread", F.posexplode("prefix").alias("place", "key")), "tokens")

    # the most central group of a shingle holds what most others hold; then what this leaves apart
    centre = tokens.groupBy("key").agg(F.max(F.struct("spread", "head")).alias("c"))
    spokes = tokens.join(centre, "key").select(F.col("head").alias("a"), F.col("c.head").alias("b"))
    inner = members.select(F.col("id").alias("a"), F.col("head").alias("b"))
    near = work.write(_similar(spokes.unionAll(inner), ranked, percent), "central-links")
    placed = components(work, near, "central")
    labelled = work.write(members.join(placed, "id", "left").select(
        "id", "n", "own", "head", F.coalesce("component", "id").alias("part")), "labelled")
    # a pair can share no more than the shingles from its first common one on
    placed = tokens.select("head", "key", "place").join(labelled, "head").withColumn(
        "behind", F.col("n") - F.col("own") - F.col("place"))
    apart = placed.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y")
    sketches = full.select("id", "sketch").dropDuplicates(["id"])
    rest = (placed.join(apart.select("key"), "key").join(sketches, "id").select("key", "id", "n", "behind", "part", "sketch")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(lambda batches: _pairs_apart(batches, percent), "a long, b long"))
    last = work.write(_similar(rest, ranked, percent), "other-links")
    return equal.unionAll(near).unionAll(last)


def _least_overlap(n: Column, percent: int) -> Column:
    """Shingles that a set of n must share with any partner."""
    return F.ceil(F.lit(percent) * n / 100)


def _similar(pairs: DataFrame, ranked: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, judged on the whole sets."""
    pairs = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    left = ranked.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("keys").alias("keys_a"))
    right = ranked.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("keys").alias("keys_b"))
    both = F.size(F.array_intersect("keys_a", "keys_b"))
    return (pairs.join(left, "a").join(right, "b").withColumn("both", both)
            .where(F.lit(100) * F.col("both") >= F.lit(percent) * (F.col("n_a") + F.col("n_b") - F.col("both")))
            .select("a", "b"))


def _shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a block, sorted within each text, and their number by text."""
    found = block_words(block)
    names, first = word_windows(found, words)
    owner = np.searchsorted(found.offsets, first, "right") - 1
    for size in range(1, words):  # texts below the window are one shingle
        short = np.flatnonzero(found.counts == size)
        if len(short):
            at = found.offsets[short]
            name = found.names[at]
            for step in range(1, size):
                name = pair(name, found.names[at + step])
            names, owner = np.append(names, mix(name)), np.append(owner, short)
    if len(owner) and (np.diff(owner) < 0).any():
        order = np.argsort(owner, kind="stable")
        names, owner = names[order], owner[order]
    edges = np.searchsorted(owner, np.arange(len(block) + 1)).tolist()
    for low, high in zip(edges[:-1], edges[1:]):
        names[low:high].sort()
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
    return names[new], np.bincount(owner[new], minlength=len(block))


def _signatures(batches: Iterator[pa.RecordBatch], percent: int, words: int) -> Iterator[pa.RecordBatch]:
    """Size and name of each set, and its smallest shingles.

    Similar sets of n share all but (100 - percent) % of them; _EXTRA % more are
    taken, so that a single shared passage makes no candidate.
    """
    for batch in batches:
        counts, sums, keys, taken = [], [], [np.zeros(0, np.uint64)], []
        for block in text_blocks(batch.column("text")):
            names, n = _shingles(block, words)
            edges = np.append(0, np.cumsum(n))
            totals = []
            for salt in (0x1B873593, 0x5BD1E995):
                running = np.zeros(len(names) + 1, np.uint64)
                np.cumsum(mix(names ^ np.uint64(salt)), out=running[1:])
                totals.append((running[edges[1:]] - running[edges[:-1]]).view(np.int64))
            take = np.where(n > 0, n - (percent * n + 99) // 100 + 1 + n * _EXTRA // 100, 0)
            take = np.minimum(take, n)
            place = np.arange(len(names)) - np.repeat(edges[:-1], n)
            keys.append(names[place < np.repeat(take, n)])
            counts.append(n)
            sums.append(totals)
            taken.append(take)
        if not counts:
            continue
        key, take = np.concatenate(keys).view(np.int64), np.concatenate(taken)
        set_a, set_b = (np.concatenate([x[i] for x in sums]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), batch.column("row"), pa.array(np.concatenate(counts).astype(np.int32)),
            pa.array(set_a), pa.array(set_b), list_array(pa.array(key), take),
            list_array(pa.array(batch_marks(key)), take)],
            ["id", "row", "n", "set_a", "set_b", "keys", "marks"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            names, n = _shingles(block, words)
            bit = np.repeat(np.arange(len(block)), n) * _SKETCH + (names % np.uint64(_SKETCH)).astype(np.int64)
            odd = np.packbits(np.bincount(bit, minlength=len(block) * _SKETCH) % 2 == 1).tobytes()
            size = _SKETCH // 8
            yield pa.RecordBatch.from_arrays([
                batch.column("id").slice(block.first, len(block)), pa.array(n.astype(np.int32)),
                pa.array([odd[at:at + size] for at in range(0, len(odd), size)], pa.binary()),
                list_array(pa.array(names.view(np.int64)), n)], ["id", "n", "sketch", "shingles"])


def _pairs_apart(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs with a common prefix shingle in different components that sizes don't rule out."""
    names = ["key", "id", "n", "behind", "part", "sketch"]
    rows = {name: np.zeros(0, np.int64) for name in names} | {"sketch": np.zeros((0, _SKETCH // 64), np.uint64)}
    for batch in batches:
        if not batch.num_rows:
            continue
        for name in names[:-1]:
            rows[name] = np.append(rows[name], batch.column(name).to_numpy().astype(np.int64))
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64)
        rows["sketch"] = np.concatenate([rows["sketch"], sketch.reshape(-1, _SKETCH // 64)])
        edges = np.flatnonzero(np.diff(rows["key"])) + 1
        at = 0
        for edge in edges.tolist():  # the last key may go on in the next batch
            yield from _pairs_of_key({name: rows[name][at:edge] for name in names}, percent)
            at = edge
        rows = {name: rows[name][at:] for name in names}
    yield from _pairs_of_key(rows, percent)


def _pairs_of_key(rows: dict[str, np.ndarray], percent: int) -> Iterator[pa.RecordBatch]:
    n, part, ids, sketch = rows["n"], rows["part"], rows["id"], rows["sketch"]
    behind = rows["behind"]
    parts, inverse, sizes = np.unique(part, return_inverse=True, return_counts=True)
    if len(parts) < 2:
        return
    # the largest component needs no comparison with itself, so it only stands on one side
    others = np.flatnonzero(inverse != np.argmax(sizes))
    step = max(1, 200_000 // len(n))
    for at in range(0, len(others), step):
        one = others[at:at + step, None]
        most = np.minimum(behind[one], behind[None, :])
        fits = 100 * most >= percent * (n[one] + n[None, :] - most)
        i, j = np.nonzero(fits & (part[one] != part[None, :]))
        # each odd bit of two sketches together stands for a shingle that only one set has
        apart = np.bitwise_count(sketch[one[i, 0]] ^ sketch[j]).sum(axis=1, dtype=np.int64)
        both = (n[one[i, 0]] + n[j] - apart) // 2
        near = 100 * both >= percent * (n[one[i, 0]] + n[j] - both)
        i, j = i[near], j[near]
        if len(i):
            yield pa.RecordBatch.from_arrays([pa.array(ids[one[i, 0]]), pa.array(ids[j])], ["a", "b"])
