"""Similarity search and clustering on normalised country case curves."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    row_number,
    sqrt,
    struct,
    transform,
    unix_date,
    zip_with,
)

from epipanel.functions.arithmetic import clamp_non_negative
from epipanel.functions.dates import month_start, week_start
from epipanel.operators.neighbours import nearest_neighbours
from epipanel.session import run_concurrently
from epipanel.storage.workspace import checkpointed

MIN_CASES = 1000
SEARCH_RADIUS = 0.35

_KMEANS_RESTARTS = 3
_MISPLACED_SHARE = 0.01
_CURVE_TOLERANCE = 1e-12


def build_case_curves(
    days: DataFrame, period: Column, min_cases: int = MIN_CASES
) -> DataFrame:
    """Return ``total_cases`` and a ``curve`` of cases per period for each country.

    Negative daily counts are treated as 0, and countries with fewer than ``min_cases`` are dropped.
    All curves cover the same periods: those in which at least one remaining country has cases.
    """
    period_totals = days.groupBy("country", unix_date(period).alias("period")).agg(
        F.sum(clamp_non_negative(col("cases"))).alias("cases")
    )
    countries = checkpointed(
        period_totals.filter(col("cases") > 0)
        .groupBy("country")
        .agg(
            F.sum("cases").alias("total_cases"),
            map_from_entries(collect_list(struct("period", "cases"))).alias(
                "by_period"
            ),
        )
        .filter(col("total_cases") >= min_cases)
    )
    # Safe to collect: there is at most one row per calendar period.
    periods = countries.select(explode(map_keys("by_period"))).distinct().collect()
    time_axis = lit(sorted(start for (start,) in periods)).cast("array<int>")
    curve = transform(
        time_axis, lambda start: coalesce(col("by_period")[start], lit(0.0))
    )
    return countries.select("country", "total_cases", curve.alias("curve"))


def find_similar_case_curves(
    days: DataFrame, num_neighbours: int = 3, reach: float = SEARCH_RADIUS
) -> DataFrame:
    """Return each country's nearest neighbours by cosine similarity of weekly case curves.

    The search is approximate: the default ``reach`` finds nearly all true neighbours, and 1 finds
    all of them. The returned similarities are always exact.
    """
    curves = build_case_curves(days, week_start("date")).withColumn(
        "length", _l2_norm(col("curve"))
    )
    unit_vector = transform("curve", lambda cases: cases / col("length"))
    points = curves.select(col("country").alias("id"), unit_vector.alias("vector"))
    pairs = nearest_neighbours(points, num_neighbours, reach).select(
        col("id").alias("country"),
        "neighbour",
        clamp_non_negative(1 - col("distance") ** 2 / 2).alias("similarity"),
    )
    rank_window = Window.partitionBy("country").orderBy(desc("similarity"), "neighbour")
    rank = row_number().over(rank_window).alias("neighbour_rank")
    return pairs.select("country", rank, "neighbour", "similarity")


def cluster_case_curves(days: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster countries with k-means on each month's share of their total cases.

    ``distance`` is the Euclidean distance to the cluster centroid. No cluster is left empty,
    provided there are enough distinct curves.
    """
    shares = transform("curve", lambda cases: cases / col("total_cases"))
    curves = checkpointed(
        build_case_curves(days, month_start("date")).withColumn("curve", shares)
    )
    centroids = [] if curves.isEmpty() else _fit_centroids(curves, num_clusters)
    # MLlib may stop before convergence or leave a cluster empty; one iteration usually rules out
    # both. Each further iteration reduces the sum of squared distances, so the loop terminates.
    while True:
        labelled, centroids = _assign_clusters(curves, centroids)
        misplaced_share, max_distance, farthest_curve = labelled.agg(
            avg(col("misplaced").cast("int")),
            F.max("distance"),
            max_by("curve", "distance"),
        ).first()
        if 0 < len(centroids) < num_clusters and max_distance > _CURVE_TOLERANCE:
            centroids.append(farthest_curve)
        elif not centroids or misplaced_share <= _MISPLACED_SHARE:
            return labelled.select("country", "total_cases", "cluster", "distance")


def _fit_centroids(curves: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, ordered by how early cases occur."""
    features = curves.select(array_to_vector("curve").alias("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=30, tol=1e-3).fit(features)

    models = run_concurrently(
        curves.sparkSession, [partial(fit, seed) for seed in range(_KMEANS_RESTARTS)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(
        best_model.clusterCenters(), key=lambda centroid: -centroid.cumsum().sum()
    )
    return [centroid.tolist() for centroid in centroids]


def _assign_clusters(
    curves: DataFrame, centroids: Sequence[list[float]]
) -> tuple[DataFrame, list[list[float]]]:
    """Assign each curve to its nearest centroid, then recompute the centroids and distances."""
    nearest_index = array_position("distances", array_min("distances")) - 1
    labelled = curves.withColumn(
        "distances", _distances_to_centroids(centroids)
    ).withColumn("cluster", nearest_index.cast("int"))
    mean_curve = vector_to_array(Summarizer.mean(array_to_vector("curve")))
    means = dict(sorted(labelled.groupBy("cluster").agg(mean_curve).collect()))
    position = array_position(lit(list(means)).cast("array<int>"), col("cluster")).cast(
        "int"
    )
    with_distances = (
        labelled.withColumn("distances", _distances_to_centroids(list(means.values())))
        .withColumn("distance", element_at("distances", position))
        .withColumn(
            "misplaced", col("distance") > array_min("distances") + _CURVE_TOLERANCE
        )
    )
    return with_distances, list(means.values())


def _distances_to_centroids(centroids: Sequence[list[float]]) -> Column:
    def distance_to(centroid: Column) -> Column:
        return _l2_norm(zip_with("curve", centroid, lambda x, y: x - y))

    return transform(lit(list(centroids)).cast("array<array<double>>"), distance_to)


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
