"""k-means clustering and silhouette scoring on scaled features (MLlib).

Fitting is MLlib's distributed Lloyd iteration: each pass broadcasts the k
centres and tree-aggregates per-cluster sums, so only k x d numbers move per
iteration. Centres come back to the driver (model-sized), are reported in the
original units, and clusters are renumbered by ascending centre coordinates
so the numbering does not depend on initialisation order.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.features import Ranges, assemble, index_labels, minmax_scale, usable_rows
from ledgerline.operators.relational import top_n

VECTOR = "features"
RAW_CLUSTER = "raw_cluster"

# Lloyd iterations run until no centre moves more than TOLERANCE (scaled
# units), so the reported centres are the means of their points. A fit that
# takes MAX_ITER passes has not converged and is an error.
MAX_ITER = 10_000
TOLERANCE = 1e-5


@dataclass
class Clustering:
    """A fitted model with its centres ordered and unscaled."""

    model: KMeansModel
    scaled_columns: list[str]
    original_columns: list[str]
    # (new cluster number, MLlib index, centre in original units, centre scaled)
    centres: list[tuple[int, int, tuple[float, ...], tuple[float, ...]]]

    def relabel(self) -> F.Column:
        """Column mapping MLlib's prediction to the ordered cluster number."""
        by_raw = {raw: new for new, raw, _, _ in self.centres}
        mapping = F.array(*[F.lit(by_raw[i]) for i in range(len(by_raw))])
        return F.element_at(mapping, F.col(RAW_CLUSTER) + 1).cast("int")


def fit_kmeans(features: DataFrame, scaled_columns: Sequence[str], original_columns: Sequence[str],
               ranges: Ranges, k: int, seed: int = 1) -> Clustering:
    """Fit k-means (k-means|| start, ``seed``) on ``scaled_columns`` of ``features``.

    ``features`` must already hold the assembled ``features`` vector column.
    Centres are unscaled with ``ranges`` and numbered by ascending original
    coordinates, first to last.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    model = KMeans(k=k, seed=seed, maxIter=MAX_ITER, tol=TOLERANCE, featuresCol=VECTOR,
                   predictionCol=RAW_CLUSTER).fit(features)
    if model.summary.numIter >= MAX_ITER:
        raise RuntimeError(f"k-means did not converge in {MAX_ITER} passes")
    centres = []
    for raw, centre in enumerate(model.clusterCenters()):
        scaled = tuple(float(v) for v in centre)
        original = tuple(ranges.unscale(c, v) for c, v in zip(original_columns, scaled))
        centres.append((raw, original, scaled))
    # Scaling is increasing, so scaled order is original order; rounding to
    # 1e-9 scaled units lets coordinates equal up to float noise tie.
    centres.sort(key=lambda item: tuple(round(v, 9) for v in item[2]))
    ordered = [(new, raw, orig, scaled) for new, (raw, orig, scaled) in enumerate(centres)]
    return Clustering(model, list(scaled_columns), list(original_columns), ordered)


def assign(clustering: Clustering, features: DataFrame) -> DataFrame:
    """``features`` plus ``cluster``: the ordered number of each row's nearest centre."""
    return (clustering.model.transform(features)
            .withColumn("cluster", clustering.relabel())
            .drop(RAW_CLUSTER))


def centres_frame(spark: SparkSession, clustering: Clustering, counts: dict[int, int],
                  names: Sequence[str] | None = None) -> DataFrame:
    """One row per centre: ``cluster``, coordinates in original units, ``n_points``."""
    names = list(names or clustering.original_columns)
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType(), False)]
        + [T.StructField(n, T.DoubleType(), True) for n in names]
        + [T.StructField("n_points", T.LongType(), False)])
    rows = [(new, *orig, int(counts.get(new, 0))) for new, _, orig, _ in clustering.centres]
    return spark.createDataFrame(rows, schema)


def cluster_sizes(assigned: DataFrame) -> dict[int, int]:
    """Points per cluster (k rows come back to the driver)."""
    return {r["cluster"]: r["n"] for r in
            assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}


def silhouette(assigned: DataFrame, cluster: str = "cluster", vector: str = VECTOR,
               n_clusters: int | None = None) -> float | None:
    """Mean silhouette by squared Euclidean distance; None with fewer than two clusters.

    MLlib computes it in closed form from per-cluster counts, sums and sums
    of squared norms, so no pairs of points are ever formed. ``n_clusters``,
    when known (the number of fitted centres), saves probing the data.
    """
    if n_clusters is not None and n_clusters < 2:
        return None
    evaluator = ClusteringEvaluator(featuresCol=vector, predictionCol=cluster,
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    try:
        return float(evaluator.evaluate(assigned.withColumn(cluster, F.col(cluster).cast("double"))))
    except Exception as exc:
        if "greater than one" in str(exc):
            return None
        raise


def scaled_features(df: DataFrame, cols: Sequence[str], label: str | None = None):
    """Usable rows of ``df`` with ``<c>_scaled`` columns and the vector; returns (features, ranges).

    The result is not cached: MLlib caches the compact vectors it iterates
    over for the duration of a fit, and later passes rescan the input.
    """
    scaled, ranges = minmax_scale(usable_rows(df, cols, label), cols)
    return assemble(scaled, [f"{c}_scaled" for c in cols], VECTOR), ranges


def kmeans(df: DataFrame, cols: Sequence[str], k: int, seed: int = 1):
    """Scale ``cols`` over the usable rows and fit k-means; returns (features, clustering)."""
    feats, ranges = scaled_features(df, cols)
    return feats, fit_kmeans(feats, [f"{c}_scaled" for c in cols], cols, ranges, k, seed)


def kmeans_centres(df: DataFrame, cols: Sequence[str], k: int, seed: int = 1) -> DataFrame:
    """``cluster``, centre coordinates in original units and ``n_points``."""
    feats, fitted = kmeans(df, cols, k, seed)
    sizes = cluster_sizes(assign(fitted, feats))
    return centres_frame(df.sparkSession, fitted, sizes)


def segment(df: DataFrame, cols: Sequence[str], k: int, by: str, tries: int = 10) -> DataFrame:
    """``df`` with ``segment``, its k-means cluster on scaled ``cols``, numbered by ascending mean of ``by``.

    ``df`` should be a stored table, as it is read several times. A start that leaves a
    cluster empty is given up for the next seed, unless there are too few different rows.
    """
    possible = min(k, df.select(*cols).distinct().limit(k).count())
    if possible < 2:
        return df.withColumn("segment", F.lit(0))
    for seed in range(1, tries + 1):
        feats, fitted = kmeans(df, cols, possible, seed)
        assigned = assign(fitted, feats)
        means = {r["cluster"]: r["mean"] for r in assigned.groupBy("cluster").agg(F.avg(by).alias("mean")).collect()}
        if len(means) == possible:
            break
    order = sorted(means, key=lambda cluster: (means[cluster], cluster))
    number = F.create_map(*(F.lit(x) for place, cluster in enumerate(order) for x in (cluster, place)))
    return assigned.select(*df.columns, number[F.col("cluster")].alias("segment"))


def label_cluster_scores(df: DataFrame, cols: Sequence[str], label: str, k: int, seed: int = 1,
                         target: str | None = None, score_name: str = "label_total") -> DataFrame:
    """Cluster on scaled ``cols`` plus the frequency-ranked label index, then score clusters.

    The label index (0.0 for the commonest label, 1.0 for the next, ...) is a
    third feature, scaled like the others. Each cluster's score is the sum of
    the label index over its points (with two labels: how many carry the
    rarer one) or, with ``target``, the number of points whose label equals
    it. Returns ``cluster``, the centre in original units (``cols`` and
    ``label_coord``), ``n_points`` and the score.
    """
    usable = usable_rows(df, cols, label)
    indexed = index_labels(usable, label, "label_index")
    feature_cols = [*cols, "label_index"]
    feats, ranges = scaled_features(indexed, feature_cols)
    fitted = fit_kmeans(feats, [f"{c}_scaled" for c in feature_cols], feature_cols, ranges, k, seed)
    score = F.col("label_index") if target is None else F.when(F.col(label) == target, 1.0).otherwise(0.0)
    stats = {r["cluster"]: (r["n"], r["s"]) for r in assign(fitted, feats).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("s")).collect()}
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType(), False)]
        + [T.StructField(c, T.DoubleType(), True) for c in [*cols, "label_coord"]]
        + [T.StructField("n_points", T.LongType(), False), T.StructField(score_name, T.DoubleType(), True)])
    rows = [(new, *orig, int(stats.get(new, (0, 0.0))[0]), float(stats.get(new, (0, 0.0))[1] or 0.0))
            for new, _, orig, _ in fitted.centres]
    return df.sparkSession.createDataFrame(rows, schema)


def top_label_clusters(scores: DataFrame, cols: Sequence[str], n: int = 2,
                       score_name: str = "label_total") -> DataFrame:
    """The ``n`` clusters with the highest score, highest first (ties to the lower number)."""
    order = [F.col(score_name).desc(), F.col("cluster").asc()]
    return top_n(scores, n, order).select("rank", "cluster", *cols, score_name)


def silhouette_sweep(df: DataFrame, cols: Sequence[str], low: int, high: int,
                     seed: int = 1, parallelism: int = 4) -> DataFrame:
    """``k, silhouette`` for every k from ``low`` to ``high`` (both included, k >= 2).

    The scaled feature table is defined once; each fit caches its own vectors
    while it iterates. Up to ``parallelism`` values of k are fitted at once
    from driver threads (as MLlib's model selection does), so small fits share
    the cluster instead of queueing. A clustering with fewer than two
    non-empty clusters scores null.
    """
    feats, ranges = scaled_features(df, cols)
    scaled_cols = [f"{c}_scaled" for c in cols]

    def score(k: int) -> tuple[int, float | None]:
        fitted = fit_kmeans(feats, scaled_cols, cols, ranges, k, seed)
        return k, silhouette(assign(fitted, feats), n_clusters=len(fitted.centres))

    ks = list(range(max(low, 2), high + 1))
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(ks) or 1))) as pool:
        rows = list(pool.map(score, ks))
    schema = T.StructType([T.StructField("k", T.IntegerType(), False),
                           T.StructField("silhouette", T.DoubleType(), True)])
    return df.sparkSession.createDataFrame(rows, schema)
