"""Uniform handling of the documents that operators take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Place of documents without an id: behind all others.
NO_ID = (1 << 63) - 1


def packed(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` (null: last), ``text`` (null: empty), ``text_key`` and ``row``, all other columns.

    Extra columns travel inside ``row``, so none can clash with a working column.
    The text and its hash tell apart documents that share an id.
    """
    others = [F.col(f"`{name}`") for name in documents.columns if name != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).cast("long").alias("id"),
                            text.alias("text"), F.xxhash64(text).alias("text_key"),
                            F.struct(*others).alias("row"))


def unpacked(frame: DataFrame, **made: Column) -> DataFrame:
    """Columns of ``row``, then those in ``made``, which replace columns of the same name."""
    kept = [F.col(f"row.`{name}`").alias(name) for name in frame.schema["row"].dataType.names
            if name not in made]
    return frame.select(*kept, *(column.alias(name) for name, column in made.items()))
