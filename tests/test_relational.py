"""Generic operators: projection and casts, typed records, previews, scaling round trips, splits."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import features, quality, relational
from ledgerline.sources.tables import sql_over_views, typed_records


def test_project_cast_renames_and_casts(spark):
    df = spark.createDataFrame([("1", 2.5, "x")], "a string, b double, c string")
    out = relational.project_cast(df, {"a_int": ("a", "int"), "b": ("b", None)})
    assert out.columns == ["a_int", "b"]
    assert out.schema["a_int"].dataType == T.IntegerType()
    assert tuple(out.first()) == (1, 2.5)


def test_typed_records_and_sql_over_views(spark):
    schema = T.StructType([T.StructField("year", T.IntegerType(), False),
                           T.StructField("euros", T.IntegerType(), False)])
    sales = typed_records(spark, [(2019, 50), (2019, 75), (2020, 1)], schema)
    got = sql_over_views(spark, "SELECT year, SUM(euros) AS total FROM sales GROUP BY year ORDER BY year",
                         sales=sales).collect()
    assert [tuple(r) for r in got] == [(2019, 125), (2020, 1)]


def test_preview_orders_and_ranks(spark):
    df = spark.createDataFrame([(3, 1), (1, 2), (1, 1), (2, 9)], "k long, j int")
    got = [tuple(r) for r in relational.preview(df, 3, order_by=["k", "j"]).collect()]
    assert got == [(1, 1, 1), (2, 1, 2), (3, 2, 9)]
    assert relational.preview(df, 10).count() == 4
    assert relational.preview(df.where("false"), 3, order_by=["k"]).count() == 0


def test_drop_incomplete_keeps_infinities(spark):
    df = spark.createDataFrame([(1.0, float("inf")), (None, 1.0), (float("nan"), 1.0), (2.0, None)],
                               "x double, y double")
    got = relational.drop_incomplete(df, ["x"]).collect()
    assert sorted((r["x"], r["y"]) for r in got if r["y"] is not None) == [(1.0, float("inf"))]
    assert len(got) == 2


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=20))
def test_unscale_inverts_scale(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    scaled, ranges = features.minmax_scale(df, ["x"])
    for r in scaled.collect():
        assert 0.0 <= r["x_scaled"] <= 1.0
        if ranges.highs["x"] != ranges.lows["x"]:
            assert ranges.unscale("x", r["x_scaled"]) == pytest.approx(r["x"], rel=1e-9, abs=1e-6)
        else:
            assert r["x_scaled"] == 0.5 and ranges.unscale("x", 0.5) == r["x"]


def test_split_writes_two_tables(spark):
    base = tempfile.mkdtemp(prefix="ledgerline-split-")
    df = spark.createDataFrame([(1, None), (2, "missing_price"), (3, None)], "id long, problem string")
    clean, quarantine = quality.write_split(df, os.path.join(base, "clean"), os.path.join(base, "q"))
    assert sorted(r["id"] for r in spark.read.parquet(clean).collect()) == [1, 3]
    assert "problem" not in spark.read.parquet(clean).columns
    assert [tuple(r) for r in spark.read.parquet(quarantine).collect()] == [(2, "missing_price")]
    both = quality.read_split(spark, clean, quarantine).orderBy("id")
    assert [tuple(r) for r in both.collect()] == [(1, None), (2, "missing_price"), (3, None)]


def test_column_ranges_skip_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (-2.0,)], "a double")
    r = relational.column_ranges(df, ["a"]).first()
    assert (r["min_a"], r["max_a"]) == (-2.0, 1.0)
    empty = relational.column_ranges(df.where(F.col("a").isNull()), ["a"]).first()
    assert (empty["min_a"], empty["max_a"]) == (None, None)
