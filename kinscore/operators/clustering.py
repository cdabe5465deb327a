"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    get,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    when,
)

from kinscore.functions.measures import coalesce_zero
from kinscore.operators.frames import union_by_name
from kinscore.operators.joins import attach_summary
from kinscore.session import run_concurrently
from kinscore.sources.scratch import materialize

log = logging.getLogger(__name__)

Point = Sequence[float]

# Feature columns used for clustering. Segments are numbered in order of the last one.
COORDINATES = ("recency_days", "active_days", "spend")

# A centroid has converged once it moves less than this many standard deviations.
TOLERANCE = 1e-3
MAX_ITERATIONS = 200


def refit_segments(
    measures: DataFrame, formats: Sequence[str], num_segments: int = 6, seed: int = 42
) -> DataFrame:
    """Cluster each store format's customers by k-means on their standardised log measures.

    Returns each customer's ``segment``, numbered by ascending spend, and ``distance`` to the segment's mean.
    No segment is empty; a format with too few distinct points gets one segment per point.
    """
    points = materialize(
        _standardise_measures(
            materialize(measures.select("customer_id", "store_format", *COORDINATES))
        )
    )

    def cluster_store_format(store_format: str) -> DataFrame:
        format_points = points.filter(col("store_format") == store_format)
        centroids, means = _finalise_centroids(
            format_points, _fit_k_means(format_points, num_segments, seed), num_segments
        )
        segment_mean = get(lit(means).cast("array<array<double>>"), "segment")
        distance = sqrt(
            sum(
                (col("point")[axis] - segment_mean[axis]) ** 2
                for axis in range(len(COORDINATES))
            )
        )
        return _assign_clusters(format_points, centroids).select(
            "customer_id", "store_format", "segment", distance.alias("distance")
        )

    return union_by_name(
        run_concurrently(measures.sparkSession, cluster_store_format, formats)
    )


def _standardise_measures(measures: DataFrame) -> DataFrame:
    log_measures = measures.withColumns({name: log1p(name) for name in COORDINATES})
    scaling_stats = log_measures.groupBy("store_format").agg(
        *(avg(name).alias(f"{name}_mean") for name in COORDINATES),
        *(
            when(F.min(name) < F.max(name), stddev_pop(name)).alias(f"{name}_spread")
            for name in COORDINATES
        ),
    )
    point = array(
        *(
            coalesce_zero((col(name) - col(f"{name}_mean")) / col(f"{name}_spread"))
            for name in COORDINATES
        )
    )
    return attach_summary(log_measures, scaling_stats, ["store_format"]).select(
        "customer_id", "store_format", point.alias("point")
    )


def _fit_k_means(points: DataFrame, num_segments: int, seed: int) -> list[Point]:
    if points.isEmpty():
        return []
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    model = KMeans(
        k=num_segments, seed=seed, tol=TOLERANCE, maxIter=MAX_ITERATIONS
    ).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add ``segment``, the index of the nearest centroid, and ``gap``, the squared distance to it."""
    squared_distances = [
        sum((col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid))
        for centroid in centroids
    ]
    distances_df = points.withColumn(
        "gaps", array(*squared_distances).cast("array<double>")
    ).withColumn("gap", array_min("gaps"))
    return distances_df.withColumn(
        "segment", (array_position("gaps", col("gap")) - 1).cast("int")
    )


def _finalise_centroids(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> tuple[list[Point], list[Point]]:
    """Return centroids with no empty clusters and the exact cluster means, both in ascending order of spend.

    MLlib may return fewer centroids than requested, or an empty cluster. In that case, the point farthest from its
    centroid seeds a new cluster. Usually no cluster is missing and a single pass is enough.
    """
    mean_expr = array(*(avg(col("point")[axis]) for axis in range(len(COORDINATES))))
    for _ in range(MAX_ITERATIONS):
        cluster_stats = (
            _assign_clusters(points, centroids)
            .groupBy("segment")
            .agg(mean_expr.alias("mean"), F.max("gap").alias("reach"))
            .take(num_segments)
        )
        centroid_mean_pairs = sorted(
            ((centroids[row.segment], row.mean) for row in cluster_stats),
            key=lambda pair: pair[1][::-1],
        )
        max_squared_distance = max((row.reach for row in cluster_stats), default=0.0)
        if any(
            math.dist(centroid, mean) > TOLERANCE
            for centroid, mean in centroid_mean_pairs
        ):
            centroids = [row.mean for row in cluster_stats]
        elif len(cluster_stats) < num_segments and max_squared_distance > 1e-24:
            farthest_point = (
                _assign_clusters(points, centroids)
                .orderBy(desc("gap"), "point")
                .first()
                .point
            )
            centroids = [*(row.mean for row in cluster_stats), farthest_point]
        else:
            break
    else:
        log.warning(
            "the segments had not settled after %d passes; their centres are approximate",
            MAX_ITERATIONS,
        )
    return [centroid for centroid, _ in centroid_mean_pairs], [
        mean for _, mean in centroid_mean_pairs
    ]
