"""Where the test tables are, and how to compare results with them."""

from __future__ import annotations

import math
import os

TABLES = ["order_lines", "order_feed", "annual_reports", "weather_obs", "weather_reports",
          "points_2d", "points_3d", "text_lines", "integer_samples"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return normalise(value.item())
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_equal(spark_rows, duck_rows, rel=1e-9):
    """Compare two row multisets, floats with relative tolerance."""
    a = sorted((tuple(normalise(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(normalise(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v or (u is None and v is None), (x, y)
