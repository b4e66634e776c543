"""General relational building blocks: projection, lookup, cleaning, top-k, union."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_cast(df: DataFrame, columns: Mapping[str, tuple[str, str | None]]) -> DataFrame:
    """Keep, cast and rename columns: ``{out_name: (source, type_or_None)}``."""
    return df.select(*[
        (F.col(src).cast(t) if t else F.col(src)).alias(out)
        for out, (src, t) in columns.items()])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """All rows whose ``column`` equals ``value``; pushed into the scan."""
    return df.where(F.col(column) == F.lit(value))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in ``subset`` (all columns if None); infinities stay."""
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def not_missing(column: str) -> Column:
    """Non-null and, for floating columns, not NaN."""
    return F.col(column).isNotNull() & ~F.isnan(F.col(column))


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows under ``order``, with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its
    own n best rows and only those n x tasks rows meet in one place, so there
    is no global sort. The rank is numbered over the n survivors only.
    """
    best = df.orderBy(*order).limit(n)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows in key order with a rank from 1; arbitrary rows without a key."""
    if not order_by:
        return df.limit(n)
    order = [F.col(c).asc_nulls_last() for c in order_by]
    ranked = top_n(df, n, order)
    return ranked.select("rank", *df.columns)


def largest_record(df: DataFrame, amount: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """The single row with the largest ``amount``; ties by ascending ``tie_break``."""
    order = [F.col(amount).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.where(F.col(amount).isNotNull()).orderBy(*order).limit(1)


def combine_sources(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping every row (UNION ALL)."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def column_ranges(df: DataFrame, columns: Iterable[str], skip_nan: bool = True) -> DataFrame:
    """One row of ``min_<c>`` and ``max_<c>`` per column, in one aggregation.

    Spark orders NaN above every number, so NaN is masked out for the extremes.
    """
    aggs = []
    for c in columns:
        value = F.when(~F.isnan(F.col(c)), F.col(c)) if skip_nan else F.col(c)
        aggs += [F.min(value).alias(f"min_{c}"), F.max(value).alias(f"max_{c}")]
    return df.agg(*aggs)


def sum_of_squares(df: DataFrame, column: str, by: Sequence[str] = (),
                   exact: bool = False) -> DataFrame:
    """Sum of ``column`` squared (nulls skipped) and row count, overall or per group.

    Squares are taken in 64 bits. ``exact`` sums them as DECIMAL(38,0) for
    totals that may pass 2**63; otherwise the BIGINT sum fails loudly on
    overflow under ANSI mode rather than wrapping.
    """
    x = F.col(column).cast("bigint")
    square = (x * x).cast("decimal(38,0)") if exact else x * x
    zero = F.lit(0).cast("decimal(38,0)") if exact else F.lit(0).cast("bigint")
    aggs = [F.coalesce(F.sum(square), zero).alias("sum_squares")]
    if by:
        return df.groupBy(*by).agg(*aggs, F.count(F.lit(1)).alias("n_rows"))
    return df.agg(*aggs, F.count(F.col(column)).alias("n_values"))
