"""Lightweight models on a series table: dose prediction, scout detection and protocol clustering.

Each model is fitted from fixed-size aggregates over all rows, and applied as a
column expression or a lookup join.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radlake.fields import SERIES_KEY
from radlake.frames import join_null_safe
from radlake.functions.exclusions import has_label, scout_free
from radlake.functions.normalize import contains_any
from radlake.functions.sql import literal
from radlake.operators.selection import select_series
from radlake.sources.scratch import materialize

TECHNIQUE_SETTINGS = ("kvp", "xray_tube_current", "exposure_time")
MR_TIMING_FEATURES = ("ln(repetition_time)", "ln(echo_time)", "flip_angle")

# The heuristic that sets the scout prior, and the prior's weight as a pseudocount of labelled series.
SCOUT_HEURISTIC = "(instance_count <= 5 AND slice_thickness > 50) IS TRUE"
_RULE_WEIGHT = 5

_VARIANCE_EPSILON = 1e-20
_MAX_ITERATIONS = 500

Point = Sequence[float]


def _select_positive_series(
    series_df: DataFrame, modality: str, columns: Sequence[str]
) -> DataFrame:
    all_positive = F.expr(" AND ".join(f"{column} > 0" for column in columns))
    return select_series(series_df, modality, where=all_positive & scout_free())


def fit_least_squares(
    df: DataFrame, target: Column, predictors: Sequence[Column]
) -> Column:
    """Fit a linear regression with an intercept in one pass, and return the prediction column.

    Constant and collinear predictors are allowed; the fitted values are still unique.
    """
    col_names = [f"v{i}" for i in range(len(predictors) + 1)]
    col_pairs = itertools.product(col_names, repeat=2)
    means, covariances = (
        df.select(*(column.cast("double") for column in (*predictors, target)))
        .toDF(*col_names)
        .selectExpr(
            f"array({', '.join(f'coalesce(avg({a}), 0)' for a in col_names)})",
            f"array({', '.join(f'coalesce(covar_pop({a}, {b}), 0)' for a, b in col_pairs)})",
        )
        .first()
    )
    cov_matrix = np.reshape(covariances, (len(col_names), len(col_names)))
    variances = np.diag(cov_matrix)[:-1]
    scale = np.array([0.0 if v < _VARIANCE_EPSILON else v**-0.5 for v in variances])
    corr_matrix = cov_matrix[:-1, :-1] * np.outer(scale, scale)
    coefficients = (
        scale
        * np.linalg.lstsq(corr_matrix, scale * cov_matrix[:-1, -1], rcond=1e-12)[0]
    )
    terms = (
        float(coef) * (x - mean)
        for coef, x, mean in zip(coefficients, predictors, means)
    )
    return sum(terms, F.lit(means[-1]))


def predict_doses(series_df: DataFrame) -> DataFrame:
    """Compare each CT dose with the prediction from a log-linear model of its technique settings."""
    ct_df = _select_positive_series(series_df, "CT", ["ctdi_vol", *TECHNIQUE_SETTINGS])
    is_head = F.when(
        contains_any("body_part_examined", ["HEAD", "BRAIN"]), 1.0
    ).otherwise(0.0)
    log_prediction = fit_least_squares(
        ct_df, F.ln("ctdi_vol"), [*map(F.ln, TECHNIQUE_SETTINGS), is_head]
    )
    predictions_df = ct_df.select(
        *SERIES_KEY, "ctdi_vol", F.exp(log_prediction).alias("expected_ctdi")
    )
    return predictions_df.withColumn(
        "dose_ratio", F.try_divide("ctdi_vol", "expected_ctdi")
    )


def score_scouts(series_df: DataFrame, is_held_out: Column) -> DataFrame:
    """Estimate the probability that each CT series is a scout, without label or protocol name features.

    Series are bucketed by instance count and slice thickness on a log2 scale. A
    bucket's score is the scout rate among its labelled series, excluding those that
    match ``is_held_out``, smoothed towards the heuristic prior for sparse buckets.
    """

    def bucket_by_log2(column: str) -> Column:
        return F.expr(
            f"IF({column} > 0, greatest(least(floor(log2({column})), 12), -4), NULL)"
        )

    features = {
        "count_band": bucket_by_log2("instance_count"),
        "thickness_band": bucket_by_log2("slice_thickness"),
        "prior": F.expr(f"IF({SCOUT_HEURISTIC}, 0.95D, 0.05D)"),
    }
    features_df = select_series(series_df, "CT").select(
        *SERIES_KEY,
        F.when(has_label(), True)
        .when(F.get("image_type", 2) == "AXIAL", False)
        .alias("known_scout"),
        is_held_out.eqNullSafe(True).alias("is_held_out"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    smoothed_rate_expr = f"(count_if(known_scout) + {_RULE_WEIGHT} * prior) / (count(*) + {_RULE_WEIGHT})"
    model_df = (
        features_df.filter("known_scout IS NOT NULL AND NOT is_held_out")
        .groupBy(*features)
        .agg(F.expr(smoothed_rate_expr).alias("learned"))
    )
    # Safe to broadcast: the buckets are clamped, so the model has at most 18 * 18 * 2 rows.
    return (
        join_null_safe(features_df, F.broadcast(model_df), list(features), "left")
        .withColumn("scout_score", F.coalesce("learned", "prior"))
        .withColumn("predicted_scout", F.col("scout_score") >= 0.5)
        .drop("learned", *features)
    )


def _find_nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the ``squared_distance`` and ``cluster_id`` of the centroid nearest to ``point``."""

    def build_squared_distance(centroid: Point) -> str:
        deltas = (
            f"(point[{axis}] - {literal(float(x))})" for axis, x in enumerate(centroid)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    candidates_sql = ", ".join(
        f"struct({build_squared_distance(centroid)} AS squared_distance, {cluster_id} AS cluster_id)"
        for cluster_id, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({candidates_sql}))")


def _refine_centroids(
    points_df: DataFrame, centroids: list[Point], k: int, tolerance: float
) -> list[Point]:
    """Update centroids until each is within ``tolerance`` of its cluster mean and no cluster is empty.

    MLlib guarantees neither. If there are fewer than ``k`` clusters, a new one is seeded
    with the point farthest from its centroid among clusters with more than one point.
    """
    axes = range(len(centroids[0]))
    weighted_means_sql = ", ".join(
        f"sum(weight * point[{axis}]) / sum(weight)" for axis in axes
    )
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            points_df.withColumn("nearest", _find_nearest_centroid(centroids))
            .groupBy("nearest.cluster_id")
            .agg(
                F.expr(f"array({weighted_means_sql}) AS mean"),
                F.expr(
                    "IF(count(*) > 1, max(struct(nearest.squared_distance, point)), NULL) AS rim"
                ),
            )
            .take(k)
        )
        new_centroids = [cluster.mean for cluster in sorted(clusters)]
        farthest_points = [cluster.rim for cluster in clusters if cluster.rim]
        if len(clusters) < k and farthest_points:
            new_centroids.append(max(farthest_points).point)
        elif all(
            math.dist(c.mean, centroids[c.cluster_id]) <= tolerance for c in clusters
        ):
            return centroids
        centroids = new_centroids
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes")


def cluster_mr_timings(
    series_df: DataFrame, k: int = 6, tolerance: float = 0.02, seed: int = 0
) -> DataFrame:
    """Cluster non-scout MR series with k-means on their standardized timing features.

    Scanners reuse a limited set of settings, so the model is fitted on the distinct
    points, weighted by series count. No point ends up more than twice
    ``tolerance`` closer to another cluster's mean than to its own.
    """
    mr_df = _select_positive_series(
        series_df, "MR", ["repetition_time", "echo_time", "flip_angle"]
    )
    feature_stats = mr_df.selectExpr(
        *(
            f"struct(min({x}), IF(min({x}) < max({x}), stddev_pop({x}), 1))"
            for x in MR_TIMING_FEATURES
        )
    ).first()
    scaled_exprs = (
        f"({x} - {literal(minimum)}) / {literal(stddev)}"
        for x, (minimum, stddev) in zip(MR_TIMING_FEATURES, feature_stats)
    )
    features_df = mr_df.withColumn("point", F.expr(f"array({', '.join(scaled_exprs)})"))
    points_df = materialize(
        features_df.groupBy("point").agg(F.count("*").alias("weight")), "points"
    )
    centroids = [row.point for row in points_df.take(k + 1)] or [
        [0.0] * len(MR_TIMING_FEATURES)
    ]
    if len(centroids) > k:
        kmeans = KMeans(k=k, weightCol="weight", tol=tolerance, seed=seed)
        kmeans_model = kmeans.fit(
            points_df.withColumn("features", array_to_vector(F.col("point")))
        )
        centroids = _refine_centroids(
            points_df, kmeans_model.clusterCenters(), k, tolerance
        )
    return features_df.select(
        *SERIES_KEY, _find_nearest_centroid(centroids)["cluster_id"].alias("cluster_id")
    )
