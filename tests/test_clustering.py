"""Scaling, label indexing, k-means and silhouettes on small point sets and the test tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from table_helpers import data_root
from ledgerline.operators import clustering, features
from ledgerline.plans import points

# Four well separated groups of (a, b) with a third coordinate and a label.
GROUPS = [
    ([(0, 0), (0, 20), (2, 0), (2, 20)], 0, "Ok", (1, 10, 0)),
    ([(20, 0), (20, 20), (22, 0), (22, 20)], 10, "Ok", (21, 10, 10)),
    ([(0, 100), (1, 110), (2, 120)], 20, "Fatal", (1, 110, 20)),
    ([(20, 100), (22, 120)], 30, "Fatal", (21, 110, 30)),
]


@pytest.fixture(scope="module")
def small_points(spark):
    rows = [(float(a), float(b), float(c), label)
            for pts, c, label, _ in GROUPS for a, b in pts]
    return spark.createDataFrame(rows, "a double, b double, c double, LABEL string")


def test_centres_in_original_units(small_points):
    got = clustering.kmeans_centres(small_points, ["a", "b", "c"], 4).orderBy("cluster").collect()
    expected = sorted((g[3], len(g[0])) for g in GROUPS)
    assert len(got) == 4
    for row, (centre, n) in zip(got, expected):
        assert (row["a"], row["b"], row["c"]) == pytest.approx(centre, abs=1e-9)
        assert row["n_points"] == n


def test_sweep_peaks_at_the_planted_groups(small_points):
    rows = clustering.silhouette_sweep(small_points, ["a", "b"], 2, 6).orderBy("k").collect()
    assert [r["k"] for r in rows] == [2, 3, 4, 5, 6]
    best = max(rows, key=lambda r: r["silhouette"] or -1)
    assert best["k"] == 4
    assert best["silhouette"] == pytest.approx(0.963503, abs=1e-6)


def test_label_scores_on_small_points(small_points):
    scores = clustering.label_cluster_scores(small_points, ["a", "b"], "LABEL", 4).orderBy("cluster").collect()
    # Ok is the commoner label (index 0), so each cluster's total counts its Fatal points.
    assert [(r["a"], r["b"], r["n_points"], r["label_total"]) for r in scores] == [
        (pytest.approx(1.0), pytest.approx(10.0), 4, 0.0), (pytest.approx(1.0), pytest.approx(110.0), 3, 3.0),
        (pytest.approx(21.0), pytest.approx(10.0), 4, 0.0), (pytest.approx(21.0), pytest.approx(110.0), 2, 2.0)]
    top = clustering.top_label_clusters(
        clustering.label_cluster_scores(small_points, ["a", "b"], "LABEL", 4), ["a", "b"], 2).collect()
    assert [(r["rank"], round(r["a"]), round(r["b"]), r["label_total"]) for r in top] == [
        (1, 1, 110, 3.0), (2, 21, 110, 2.0)]


def test_constant_feature_scales_to_half(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (None, 5.0), (float("nan"), 1.0)], "a double, b double")
    scaled, ranges = features.minmax_scale(features.usable_rows(df, ["a", "b"]), ["a", "b"])
    rows = scaled.orderBy("a").collect()
    assert [r["b_scaled"] for r in rows] == [0.5, 0.5]
    assert [r["a_scaled"] for r in rows] == [0.0, 1.0]
    assert ranges.unscale("b", 0.5) == 5.0


def test_label_dictionary_ties_by_label(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "LABEL string")
    got = {r["label"]: (r["label_index"], r["n"]) for r in features.label_dictionary(df, "LABEL").collect()}
    assert got == {"c": (0.0, 2), "a": (1.0, 1), "b": (2.0, 1)}


def brute_silhouette(x: np.ndarray, groups: np.ndarray) -> float:
    scores = []
    for i in range(len(x)):
        d = ((x - x[i]) ** 2).sum(axis=1)
        own = groups == groups[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        p = d[own].sum() / (own.sum() - 1)
        q = min(d[groups == g].mean() for g in set(groups) if g != groups[i])
        scores.append(0.0 if p == q == 0 else (q - p) / max(p, q))
    return float(np.mean(scores))


def test_silhouette_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.random(), rnd.random(), float(rnd.choice([0, 1, 2]))) for _ in range(60)]
    rows.append((0.5, 0.5, 3.0))  # a group of one point scores 0
    df = spark.createDataFrame(rows, "x double, y double, g double")
    feats = features.assemble(df, ["x", "y"], clustering.VECTOR)
    got = clustering.silhouette(feats, "g")
    arr = np.array(rows)
    assert got == pytest.approx(brute_silhouette(arr[:, :2], arr[:, 2]), rel=1e-9)


def test_silhouette_needs_two_groups(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.2, 0.0)], "x double, g double")
    assert clustering.silhouette(features.assemble(df, ["x"], clustering.VECTOR), "g") is None


def check_local_optimum(scaled: np.ndarray, centres: np.ndarray, tol: float = 1e-3):
    """Every centre lies within tol of the mean of the points nearest to it; none is empty."""
    nearest = ((scaled[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    for j, centre in enumerate(centres):
        members = scaled[nearest == j]
        assert len(members) > 0
        assert np.all(np.abs(members.mean(axis=0) - centre) <= tol)
    return nearest


def _scaled_array(rows, cols):
    return np.array([[r[f"{c}_scaled"] for c in cols] for r in rows])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("dims", [2, 3])
def test_kmeans_centres_are_a_local_optimum(spark, folder, dims):
    tables_dir = os.path.join(data_root(), folder)
    cols = ["a", "b"] if dims == 2 else ["a", "b", "c"]
    scaled_rows = (points.points_minmax_scaled if dims == 2 else points.points_3d_minmax_scaled)(
        spark, tables_dir).collect()
    lows = {c: min(r[c] for r in scaled_rows) for c in cols}
    highs = {c: max(r[c] for r in scaled_rows) for c in cols}
    centres = (points.kmeans_centers_2d if dims == 2 else points.kmeans_centers_3d)(
        spark, tables_dir).orderBy("cluster").collect()
    assert len(centres) == points.K
    keys = [tuple(r[c] for c in cols) for r in centres]
    assert keys == sorted(keys)
    scaled_centres = np.array([[(r[c] - lows[c]) / (highs[c] - lows[c]) for c in cols] for r in centres])
    nearest = check_local_optimum(_scaled_array(scaled_rows, cols), scaled_centres)
    assert [int((nearest == j).sum()) for j in range(points.K)] == [r["n_points"] for r in centres]


def test_kmeans_assignment_is_nearest_centre(spark, tables_dir):
    assigned = {r["point_id"]: r["cluster"] for r in points.kmeans_assign_2d(spark, tables_dir).collect()}
    scaled_rows = points.points_minmax_scaled(spark, tables_dir).collect()
    assert set(assigned) == {r["point_id"] for r in scaled_rows}
    x = _scaled_array(scaled_rows, ["a", "b"])
    labels = np.array([assigned[r["point_id"]] for r in scaled_rows])
    centres = np.array([x[labels == j].mean(axis=0) for j in range(points.K)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(np.sqrt(own) <= np.sqrt(d.min(axis=1)) + 1e-3)
    order = [tuple(c) for c in centres]
    assert order == sorted(order)


def test_label_totals_and_top_clusters(spark, tables_dir):
    totals = points.cluster_label_totals(spark, tables_dir).orderBy("cluster").collect()
    assert sum(r["n_points"] for r in totals) == points.labelled_features(spark, tables_dir).count()
    top = points.fatal_cluster_centers(spark, tables_dir).orderBy("rank").collect()
    best = sorted(totals, key=lambda r: (-r["label_total"], r["cluster"]))[:2]
    assert [(r["a"], r["b"]) for r in top] == [(r["a"], r["b"]) for r in best]


def test_sweep_rows(spark, tables_dir):
    rows = points.silhouette_sweep(spark, tables_dir).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(points.SWEEP_LOW, points.SWEEP_HIGH + 1))
    assert all(-1 <= r["silhouette"] <= 1 for r in rows)


def test_silhouette_by_label_matches_brute_force(spark, tables_dir):
    got = points.silhouette_by_label(spark, tables_dir).first()["silhouette"]
    labelled = points.labelled_features(spark, tables_dir).collect()
    # The grouping is the label; scaling over these same usable rows.
    x = np.array([[r["a_scaled"], r["b_scaled"]] for r in labelled])
    g = np.array([r["label_index"] for r in labelled])
    assert got == pytest.approx(brute_silhouette(x, g), rel=1e-9)


def test_dictionary_numbers_every_label(spark):
    labels = ["b", "a", "c", "c", "d", "d", "d", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "point_id long, LABEL string")
    got = {r["label"]: r["label_index"] for r in features.label_dictionary(df, "LABEL").collect()}
    assert got == {"d": 0.0, "c": 1.0, "a": 2.0, "b": 3.0}
    indexed = {r["point_id"]: r["label_index"] for r in features.index_labels(df, "LABEL").collect()}
    assert indexed == {i: got[v] for i, v in enumerate(labels) if v is not None}


def test_points_stay_where_they_are_in_the_label_join(spark, tables_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # below the points, above the dictionary
    try:
        points_2d = spark.read.parquet(f"{tables_dir}/points_2d.parquet")
        joined = features.index_labels(points_2d, "LABEL")
        joined.count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan
    assert "Exchange hashpartitioning" not in plan


def test_unfinished_fit_is_an_error(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITER", 1)
    with pytest.raises(RuntimeError, match="converge"):
        points.kmeans_centers_2d(spark, tables_dir)


def test_label_clusters_are_a_local_optimum(spark, tables_dir):
    rows = points.labelled_features(spark, tables_dir).collect()
    cols = ["a", "b", "label_index"]
    lows = {c: min(r[c] for r in rows) for c in cols}
    highs = {c: max(r[c] for r in rows) for c in cols}
    x = np.array([[r["a_scaled"], r["b_scaled"], r["label_scaled"]] for r in rows])
    totals = points.cluster_label_totals(spark, tables_dir).orderBy("cluster").collect()
    centres = np.array([[(r[c if c != "label_index" else "label_coord"] - lows[c]) / (highs[c] - lows[c])
                         for c in cols] for r in totals])
    nearest = check_local_optimum(x, centres)
    labels = np.array([r["label_index"] for r in rows])
    for j, r in enumerate(totals):
        assert r["n_points"] == int((nearest == j).sum())
        assert r["label_total"] == pytest.approx(labels[nearest == j].sum())


def test_few_points_and_empty_ranges(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (1.0, 1.0), (0.0, 1.0)], "a double, b double")
    centres = clustering.kmeans_centres(df, ["a", "b"], 5).collect()
    assert 1 <= len(centres) <= 3
    assert sum(r["n_points"] for r in centres) == 4
    with pytest.raises(ValueError):
        clustering.kmeans(df, ["a", "b"], 1)
    one = spark.createDataFrame([(0.5, 0.5), (0.5, 0.5)], "a double, b double")
    feats, fitted = clustering.kmeans(one, ["a", "b"], 2)
    assert clustering.silhouette(clustering.assign(fitted, feats)) is None


def test_empty_sweep_range(spark, tables_dir):
    assert points.silhouette_sweep(spark, tables_dir, low=5, high=4).count() == 0
