"""Feature preparation: usable-row filters, min-max scaling, label indexing.

Fitted ranges are model-sized and the only thing computed on the driver; the
per-row work is plain column arithmetic that stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.relational import not_missing
from ledgerline.session import new_work_path


def usable_rows(df: DataFrame, features: Sequence[str], label: str | None = None) -> DataFrame:
    """Rows whose features are non-null and not NaN (and whose label is non-null)."""
    cond = None
    for c in features:
        cond = not_missing(c) if cond is None else cond & not_missing(c)
    if label is not None:
        cond = cond & F.col(label).isNotNull()
    return df.where(cond)


@dataclass(frozen=True)
class Ranges:
    """Fitted minimum and maximum of each feature."""

    lows: dict[str, float | None]
    highs: dict[str, float | None]

    def scaled(self, column: str, source: Column | None = None) -> Column:
        """(x - min) / (max - min), or 0.5 for a constant feature."""
        x = F.col(column) if source is None else source
        lo, hi = self.lows[column], self.highs[column]
        if lo is None or hi is None:
            return F.lit(None).cast("double")
        if hi == lo:
            return F.when(x.isNotNull(), F.lit(0.5))
        return (x - F.lit(lo)) / F.lit(hi - lo)

    def unscale(self, column: str, value: float) -> float:
        """min + s (max - min): a scaled coordinate back in original units."""
        lo, hi = self.lows[column], self.highs[column]
        return lo + value * (hi - lo)


def fit_ranges(df: DataFrame, features: Sequence[str]) -> Ranges:
    """Minimum and maximum of each feature in one aggregation (NaN ignored)."""
    aggs = []
    for c in features:
        value = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.min(value).alias(f"lo_{c}"), F.max(value).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    return Ranges({c: row[f"lo_{c}"] for c in features}, {c: row[f"hi_{c}"] for c in features})


def minmax_scale(df: DataFrame, features: Sequence[str], ranges: Ranges | None = None,
                 suffix: str = "_scaled") -> tuple[DataFrame, Ranges]:
    """Add ``<feature><suffix>`` columns scaled to [0, 1]; returns the fitted ranges too."""
    ranges = ranges or fit_ranges(df, features)
    return df.select("*", *[ranges.scaled(c).alias(f"{c}{suffix}") for c in features]), ranges


_DICTIONARY_SCHEMA = T.StructType([
    T.StructField("label", T.StringType(), False),
    T.StructField("label_index", T.DoubleType(), False),
    T.StructField("n", T.LongType(), False),
])


def label_dictionary(df: DataFrame, label: str) -> DataFrame:
    """``label, label_index, n``: labels numbered from 0.0 by falling frequency.

    Equal counts are ordered by the label itself (binary, i.e. code-point,
    order). The sorted counts are numbered with per-partition offsets
    (``zipWithIndex``), so no task holds all labels, and written to the shared
    folder: a join then knows the dictionary's size and broadcasts it while it
    is small, whatever the size of the other side.
    """
    spark = df.sparkSession
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    ordered = counts.orderBy(F.col("n").desc(), F.col("label").asc())
    numbered = ordered.rdd.zipWithIndex().map(lambda pair: (pair[0][0], float(pair[1]), pair[0][1]))
    path = new_work_path(spark, "labels")
    spark.createDataFrame(numbered, _DICTIONARY_SCHEMA).write.parquet(path)
    return spark.read.schema(_DICTIONARY_SCHEMA).parquet(path)


def join_dictionary(df: DataFrame, dictionary: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner join to a stored dictionary."""
    right = dictionary.withColumnRenamed(right_key, "__dict_key")
    return df.join(right, df[left_key] == right["__dict_key"], "inner").drop("__dict_key")


def index_labels(df: DataFrame, label: str, out: str = "label_index") -> DataFrame:
    """Add the frequency-ranked index of ``label`` (rows with a null label are dropped)."""
    dictionary = label_dictionary(df, label).select("label", F.col("label_index").alias(out))
    return join_dictionary(df, dictionary, label, "label")


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns, in the order given, into one ML vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=out).transform(df)
