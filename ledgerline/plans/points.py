"""Labelled-point analyses: feature ranges, scaling, label indexing, k-means, silhouettes.

Usable rows have every feature non-null and not NaN (and, where the label is
used, a non-null label); they are selected before anything is fitted, so dirty
rows never reach a fitting stage. Scaling is min-max over the usable rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import clustering, features, quality, relational, sales
from ledgerline.session import new_work_path
from ledgerline.sources.tables import read_table

K = 5
SWEEP_LOW, SWEEP_HIGH = 2, 6
SEED = 1
XY = ("a", "b")
XYZ = ("a", "b", "c")
# The label whose points a cluster's risk score counts in the indicator variant.
TARGET_LABEL = "Fatal"


def _points(spark: SparkSession, tables_dir: str, dims: int = 2) -> DataFrame:
    return read_table(spark, tables_dir, "points_2d" if dims == 2 else "points_3d")


def _scaled(df: DataFrame, cols: Sequence[str]):
    usable = features.usable_rows(df, cols)
    return features.minmax_scale(usable, cols)


def points_feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of a and b over all points, nulls and NaN ignored."""
    return relational.column_ranges(_points(spark, tables_dir).select(*XY), XY)


# In the SQL statements NaN is tested on the value's text form: some engines
# fold isnan() to false from Parquet column statistics, which leave NaN out.
POINTS_FEATURE_RANGES_SQL = """
SELECT min(a) FILTER (WHERE CAST(a AS VARCHAR) NOT IN ('nan', '-nan')) AS min_a, max(a) FILTER (WHERE CAST(a AS VARCHAR) NOT IN ('nan', '-nan')) AS max_a,
       min(b) FILTER (WHERE CAST(b AS VARCHAR) NOT IN ('nan', '-nan')) AS min_b, max(b) FILTER (WHERE CAST(b AS VARCHAR) NOT IN ('nan', '-nan')) AS max_b
FROM points_2d
"""


def points_minmax_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2-D points' coordinates rescaled to [0, 1] over the usable rows."""
    scaled, _ = _scaled(_points(spark, tables_dir).select("point_id", *XY), XY)
    return scaled.select("point_id", *XY, *[f"{c}_scaled" for c in XY])


POINTS_MINMAX_SCALED_SQL = """
WITH u AS (SELECT point_id, a, b FROM points_2d
           WHERE a IS NOT NULL AND CAST(a AS VARCHAR) NOT IN ('nan', '-nan') AND b IS NOT NULL AND CAST(b AS VARCHAR) NOT IN ('nan', '-nan')),
     r AS (SELECT min(a) lo_a, max(a) hi_a, min(b) lo_b, max(b) hi_b FROM u)
SELECT point_id, a, b,
       CASE WHEN hi_a = lo_a THEN 0.5 ELSE (a - lo_a) / (hi_a - lo_a) END AS a_scaled,
       CASE WHEN hi_b = lo_b THEN 0.5 ELSE (b - lo_b) / (hi_b - lo_b) END AS b_scaled
FROM u, r
"""


def points_3d_minmax_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3-D points' coordinates rescaled to [0, 1] over the usable rows."""
    scaled, _ = _scaled(_points(spark, tables_dir, 3).select("point_id", *XYZ), XYZ)
    return scaled.select("point_id", *XYZ, *[f"{c}_scaled" for c in XYZ])


POINTS_3D_MINMAX_SCALED_SQL = """
WITH u AS (SELECT point_id, a, b, c FROM points_3d
           WHERE a IS NOT NULL AND CAST(a AS VARCHAR) NOT IN ('nan', '-nan') AND b IS NOT NULL AND CAST(b AS VARCHAR) NOT IN ('nan', '-nan')
             AND c IS NOT NULL AND CAST(c AS VARCHAR) NOT IN ('nan', '-nan')),
     r AS (SELECT min(a) lo_a, max(a) hi_a, min(b) lo_b, max(b) hi_b, min(c) lo_c, max(c) hi_c FROM u)
SELECT point_id, a, b, c,
       CASE WHEN hi_a = lo_a THEN 0.5 ELSE (a - lo_a) / (hi_a - lo_a) END AS a_scaled,
       CASE WHEN hi_b = lo_b THEN 0.5 ELSE (b - lo_b) / (hi_b - lo_b) END AS b_scaled,
       CASE WHEN hi_c = lo_c THEN 0.5 ELSE (c - lo_c) / (hi_c - lo_c) END AS c_scaled
FROM u, r
"""


def points_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct label with its count and its index by falling frequency."""
    return features.label_dictionary(_points(spark, tables_dir).select("LABEL"), "LABEL").select(
        "label", "label_index", "n")


POINTS_LABEL_INDEX_SQL = """
SELECT LABEL AS label, CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, LABEL) - 1 AS DOUBLE) AS label_index,
       COUNT(*) AS n
FROM points_2d WHERE LABEL IS NOT NULL GROUP BY LABEL
"""


def _labelled(spark: SparkSession, tables_dir: str):
    usable = features.usable_rows(_points(spark, tables_dir).select("point_id", *XY, "LABEL"), XY, "LABEL")
    indexed = features.index_labels(usable, "LABEL", "label_index")
    return features.minmax_scale(indexed, (*XY, "label_index"))


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable points with the label index as a third feature, all three scaled to [0, 1]."""
    scaled, _ = _labelled(spark, tables_dir)
    return scaled.select("point_id", *XY, "label_index", "a_scaled", "b_scaled",
                         F.col("label_index_scaled").alias("label_scaled"))


LABELLED_FEATURES_SQL = """
WITH u AS (SELECT point_id, a, b, LABEL FROM points_2d
           WHERE a IS NOT NULL AND CAST(a AS VARCHAR) NOT IN ('nan', '-nan') AND b IS NOT NULL AND CAST(b AS VARCHAR) NOT IN ('nan', '-nan') AND LABEL IS NOT NULL),
     d AS (SELECT LABEL, CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, LABEL) - 1 AS DOUBLE) AS label_index
           FROM u GROUP BY LABEL),
     x AS (SELECT u.point_id, u.a, u.b, d.label_index FROM u JOIN d USING (LABEL)),
     r AS (SELECT min(a) lo_a, max(a) hi_a, min(b) lo_b, max(b) hi_b,
                  min(label_index) lo_l, max(label_index) hi_l FROM x)
SELECT point_id, a, b, label_index,
       CASE WHEN hi_a = lo_a THEN 0.5 ELSE (a - lo_a) / (hi_a - lo_a) END AS a_scaled,
       CASE WHEN hi_b = lo_b THEN 0.5 ELSE (b - lo_b) / (hi_b - lo_b) END AS b_scaled,
       CASE WHEN hi_l = lo_l THEN 0.5 ELSE (label_index - lo_l) / (hi_l - lo_l) END AS label_scaled
FROM x, r
"""


def point_problems(df: DataFrame) -> DataFrame:
    """Each point with its first problem: missing_feature, nan_feature, missing_label, or null."""
    problem = sales.first_problem([
        (F.col("a").isNull() | F.col("b").isNull(), "missing_feature"),
        (F.isnan("a") | F.isnan("b"), "nan_feature"),
        (F.col("LABEL").isNull(), "missing_label"),
    ])
    return df.withColumn("problem", problem)


def points_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean points and quarantined points (with their problem) as two tables.

    Returns both tables read back as one.
    """
    flagged = point_problems(_points(spark, tables_dir).select("point_id", *XY, "LABEL"))
    base = new_work_path(spark, "points-split")
    clean, quarantine = quality.write_split(flagged, f"{base}/clean", f"{base}/quarantine")
    return quality.read_split(spark, clean, quarantine)


POINTS_QUARANTINE_SQL = """
SELECT point_id, a, b, LABEL,
       CASE WHEN a IS NULL OR b IS NULL THEN 'missing_feature'
            WHEN CAST(a AS VARCHAR) IN ('nan', '-nan') OR CAST(b AS VARCHAR) IN ('nan', '-nan') THEN 'nan_feature'
            WHEN LABEL IS NULL THEN 'missing_label' END AS problem
FROM points_2d
"""


def _cluster(spark: SparkSession, tables_dir: str, cols: Sequence[str], k: int):
    df = _points(spark, tables_dir, len(cols)).select("point_id", *cols)
    return clustering.kmeans(df, cols, k, SEED)


def kmeans_assign_2d(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Each usable 2-D point with its k-means cluster, clusters numbered by centre (a, b)."""
    feats, fitted = _cluster(spark, tables_dir, XY, k)
    return clustering.assign(fitted, feats).select("point_id", "cluster")


def _centres(spark: SparkSession, tables_dir: str, cols: Sequence[str], k: int) -> DataFrame:
    df = _points(spark, tables_dir, len(cols)).select(*cols)
    return clustering.kmeans_centres(df, cols, k, SEED)


def kmeans_centers_2d(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """k-means centres of the scaled 2-D points in original units, with their sizes."""
    return _centres(spark, tables_dir, XY, k)


def kmeans_centers_3d(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """k-means centres of the scaled 3-D points in original units, with their sizes."""
    return _centres(spark, tables_dir, XYZ, k)


def _label_scores(spark: SparkSession, tables_dir: str, k: int, target: str | None, name: str) -> DataFrame:
    df = _points(spark, tables_dir).select(*XY, "LABEL")
    return clustering.label_cluster_scores(df, XY, "LABEL", k, SEED, target, name)


def cluster_label_totals(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Clusters of (a, b, label index): centres, sizes and the sum of the label index."""
    return _label_scores(spark, tables_dir, k, None, "label_total")


def fatal_cluster_centers(spark: SparkSession, tables_dir: str, k: int = K, n: int = 2) -> DataFrame:
    """Centres (a, b) of the clusters with the highest label-index totals, highest first."""
    return clustering.top_label_clusters(cluster_label_totals(spark, tables_dir, k), XY, n, "label_total")


def fatal_indicator_centers(spark: SparkSession, tables_dir: str, k: int = K, n: int = 2) -> DataFrame:
    """As fatal_cluster_centers, scoring clusters by their number of Fatal points."""
    scores = _label_scores(spark, tables_dir, k, TARGET_LABEL, "fatal_points")
    return clustering.top_label_clusters(scores, XY, n, "fatal_points")


def silhouette_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the scaled (a, b) points grouped by their label."""
    usable = features.usable_rows(_points(spark, tables_dir).select("point_id", *XY, "LABEL"), XY, "LABEL")
    indexed = features.index_labels(usable, "LABEL", "group")
    feats, _ = clustering.scaled_features(indexed, XY)
    score = clustering.silhouette(feats, "group")
    schema = T.StructType([T.StructField("silhouette", T.DoubleType(), True)])
    return spark.createDataFrame([(score,)], schema)


def silhouette_sweep(spark: SparkSession, tables_dir: str, low: int = SWEEP_LOW,
                     high: int = SWEEP_HIGH) -> DataFrame:
    """For each k in [low, high], k-means on the scaled 2-D points and its silhouette."""
    return clustering.silhouette_sweep(_points(spark, tables_dir).select(*XY), XY, low, high, SEED)


def kmeans_silhouette_3d(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Silhouette of the k-means clustering of the scaled 3-D points."""
    feats, fitted = _cluster(spark, tables_dir, XYZ, k)
    score = clustering.silhouette(clustering.assign(fitted, feats), n_clusters=len(fitted.centres))
    schema = T.StructType([T.StructField("k", T.IntegerType(), False),
                           T.StructField("silhouette", T.DoubleType(), True)])
    return spark.createDataFrame([(k, score)], schema)
