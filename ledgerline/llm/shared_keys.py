"""Find keys that more than one document holds, in one shuffle and without hot tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks of a row within the batch that made it: its key is alone, the first of several, a later one.
ALONE, FIRST, LATER = 0, 1, 2


def batch_marks(keys: np.ndarray) -> np.ndarray:
    """ALONE, FIRST or LATER for each key of one batch."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    marks = np.zeros(len(keys), np.int8)
    marks[order[:-1][same]] = FIRST
    marks[order[1:][same]] = LATER
    return marks


def shared_keys(rows: DataFrame) -> DataFrame:
    """Rows (id, key) of the keys that occur in two rows or more.

    ``rows`` has id, key and mark (see ``batch_marks``). A LATER row is known to
    repeat, so it goes to any task; the others meet by key. A key that most
    documents hold thus sends one row per batch, not per document, to its task.
    """
    target = F.when(F.col("mark") == LATER, F.xxhash64("id", "key")).otherwise(F.col("key"))
    return (rows.repartition(target).sortWithinPartitions("key")
            .mapInArrow(_repeated, "id long, key long"))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = keys = np.zeros(0, np.int64)
    marks = np.zeros(0, np.int8)
    before: int | None = None  # key of the last row judged

    def judged(upto: int) -> pa.RecordBatch:
        same = keys[1:] == keys[:-1]
        keep = marks > 0
        keep[1:] |= same
        keep[:-1] |= same
        if before is not None and len(keys):
            keep[0] |= keys[0] == before
        keep = keep[:upto]
        return pa.RecordBatch.from_arrays([pa.array(ids[:upto][keep]), pa.array(keys[:upto][keep])],
                                          ["id", "key"])

    for batch in batches:
        if not batch.num_rows:
            continue
        new = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "key", "mark")]
        ids, keys, marks = (np.concatenate(x) for x in zip((ids, keys, marks), new))
        upto = len(keys) - 1  # the last row waits for its successor
        if upto:
            yield judged(upto)
            before = int(keys[upto - 1])
            ids, keys, marks = ids[upto:], keys[upto:], marks[upto:]
    if len(keys):
        yield judged(len(keys))
