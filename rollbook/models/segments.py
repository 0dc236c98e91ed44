"""Cluster students into attendance segments with k-means."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from rollbook.functions.attendance import EXCUSED, TARDY, UNEXCUSED
from rollbook.functions.expressions import column_map, literal, aliased_columns
from rollbook.sources.storage import materialize_with_metrics

Centroid = tuple[float, ...]

_SHARE_FEATURES = {
    "tardy_share": TARDY,
    "excused_share": EXCUSED,
    "unexcused_share": UNEXCUSED,
}
# Clustering has converged once every centroid is within this distance of its cluster's mean.
_CONVERGENCE_TOLERANCE = 0.002
_MAX_STEPS = 200


def segment_students(
    periods: DataFrame,
    academic_year: int,
    num_segments: int = 5,
    min_periods: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Return each student's ``segment`` and tardy, excused and unexcused period shares for a year.

    Segments are numbered from 1 in ascending order of their summed mean shares, so segment 1 has
    the best attendance. No segment is empty unless there are fewer distinct profiles than segments.
    """
    share_exprs = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in _SHARE_FEATURES.items()
    }
    profiles, num_students = materialize_with_metrics(
        periods.filter(f"academic_year = {academic_year:d} AND student_id IS NOT NULL")
        .groupBy("student_id")
        .agg(*aliased_columns(**share_exprs, periods="count(*)"))
        .filter(f"periods >= {min_periods:d}")
        .drop("periods"),
        "count(*)",
    )
    if not num_students:
        return profiles.withColumns(column_map(segment="bigint(NULL)"))
    features = VectorAssembler(
        inputCols=list(_SHARE_FEATURES), outputCol="features"
    ).transform(profiles)
    model = KMeans(
        k=num_segments, seed=seed, tol=_CONVERGENCE_TOLERANCE / 10, maxIter=100
    ).fit(features)
    centroids = _refine_centroids(
        profiles, [tuple(c.tolist()) for c in model.clusterCenters()], num_segments
    )
    nearest_expr = _nearest_centroid(sorted(centroids, key=sum))
    return profiles.withColumns(
        column_map(segment=f"bigint({nearest_expr}.centre + 1)")
    )


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Continue k-means from MLlib's centroids until convergence, reseeding empty clusters.

    MLlib may stop at its iteration limit or leave a cluster empty. An empty cluster is reseeded at
    the point furthest from its nearest centroid. Every iteration reduces the squared error.
    """
    coordinates = ", ".join(_SHARE_FEATURES)
    for _ in range(_MAX_STEPS):
        clusters = (
            points.withColumns(column_map(nearest=_nearest_centroid(centroids)))
            .groupBy("nearest.centre")
            .agg(
                *aliased_columns(
                    mean=f"array({', '.join(f'avg({name})' for name in _SHARE_FEATURES)})",
                    furthest=f"max(struct(nearest.distance, {coordinates}))",
                    is_mixed=f"min(struct({coordinates})) != max(struct({coordinates}))",
                )
            )
            .collect()
        )
        means = [tuple(cluster.mean) for cluster in clusters]
        furthest_points = [cluster.furthest for cluster in clusters if cluster.is_mixed]
        if len(clusters) < num_clusters and furthest_points:
            centroids = [*means, tuple(max(furthest_points))[1:]]
        elif all(
            math.dist(centroids[c.centre], c.mean) <= _CONVERGENCE_TOLERANCE
            for c in clusters
        ):
            return [centroids[cluster.centre] for cluster in clusters]
        else:
            centroids = means
    raise ArithmeticError(f"segments did not settle in {_MAX_STEPS} steps")


def _nearest_centroid(centroids: list[Centroid]) -> str:
    """Return a SQL struct of the nearest centroid's squared ``distance`` and index (``centre``)."""
    candidates = []
    for index, centroid in enumerate(centroids):
        squared_diffs = (
            f"pow({name} - {literal(value)}, 2)"
            for name, value in zip(_SHARE_FEATURES, centroid)
        )
        candidates.append(
            f"named_struct('distance', {' + '.join(squared_diffs)}, 'centre', {index})"
        )
    return f"array_min(array({', '.join(candidates)}))"
