"""Customer segments: features against SQL, and segments that no customer would leave."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from ledgerline.operators.clustering import segment
from ledgerline.plans import retail
from table_helpers import data_root, rows_equal


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_features_and_nearest_centres(spark, folder):
    path = os.path.join(data_root(), folder)
    found = retail.customer_segments(spark, path)
    assert found.columns == ["customer", "recency_days", "n_orders", "revenue", "segment"]
    rows = found.collect()
    lines = duckdb.connect()
    lines.sql(f"CREATE VIEW order_lines AS SELECT * FROM read_parquet('{path}/order_lines.parquet')")
    rows_equal([tuple(r)[:4] for r in rows], lines.sql(retail.CUSTOMER_ACTIVITY_SQL).fetchall())

    features = np.array([tuple(r)[1:4] for r in rows], float)
    features = (features - features.min(axis=0)) / (features.max(axis=0) - features.min(axis=0))
    segments = np.array([r.segment for r in rows])
    assert set(segments) == set(range(5))
    centres = np.array([features[segments == s].mean(axis=0) for s in range(5)])
    distance = np.linalg.norm(features[:, None] - centres, axis=2)
    assert (distance[np.arange(len(rows)), segments] <= distance.min(axis=1) + 1e-3).all()
    revenue = [np.mean([r.revenue for r in rows if r.segment == s]) for s in range(5)]
    assert revenue == sorted(revenue)


def test_few_rows(spark):
    schema = "name string, x double, y double"
    assert segment(spark.createDataFrame([], schema), ["x", "y"], 5, by="x").columns == ["name", "x", "y", "segment"]
    one = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 1.0)], schema)
    assert {r.segment for r in segment(one, ["x", "y"], 5, by="x").collect()} == {0}
    three = spark.createDataFrame([("a", 1.0, 1.0), ("b", 3.0, 1.0), ("c", 2.0, 1.0), ("d", 2.0, 1.0)], schema)
    assert {r["name"]: r.segment for r in segment(three, ["x", "y"], 5, by="x").collect()} == {"a": 0, "c": 1, "d": 1, "b": 2}
