"""Round-bracket structure of a text value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_bracket_profile(df: DataFrame, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns with balanced, single_nest and n_brackets for the ( and ) of ``text``.

    Only round brackets matter. ``balanced``: the running depth never drops
    below zero and ends at zero (no brackets is balanced). ``single_nest``:
    balanced and, with everything else removed, no ")(" occurs, so the brackets
    form one nest such as "((()))". Null text gives nulls. One left-to-right
    fold per value keeps the depth and its minimum; each step is a projection of
    its own, so the fold runs once, and not at all for text without brackets.
    """
    brackets = F.col("__brackets")
    steps = F.transform(F.split(brackets, ""), lambda c: F.when(c == "(", 1).when(c == ")", -1).otherwise(0))
    folded = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("low")),
        lambda acc, d: F.struct((acc["depth"] + d).alias("depth"),
                                F.least(acc["low"], acc["depth"] + d).alias("low")))
    level = df.select(*keep, F.regexp_replace(text, r"[^()]", "").alias("__brackets")).select(
        *keep, "__brackets", F.when(F.length(brackets) > 0, folded).alias("__level"))
    balanced = F.when(F.length(brackets) == 0, True).otherwise(
        (F.col("__level.depth") == 0) & (F.col("__level.low") >= 0))
    return (level.select(*keep, "__brackets", balanced.alias("balanced"))
            .select(*keep, "balanced", (F.col("balanced") & ~F.contains(brackets, F.lit(")("))).alias("single_nest"),
                    F.length(brackets).alias("n_brackets")))
