"""Cluster series by the magnitude and direction of their returns, using k-means.

A few outlier series give k-means many poor local optima, so it needs many initialisations. These run on a grid summary
whose size doesn't grow with the number of series. Lloyd's algorithm then refines the best result over all series.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    median,
    stddev_pop,
    struct,
    when,
)

from barwright.analytics.returns import split_returns_by_length
from barwright.scale.scratch import materialize
from barwright.scale.sequences import RunningAggregate, Sequences

_FEATURES = ["typical_move", "up_share"]
_AXES = ["x", "y"]
_N_INITIALISATIONS = 48

# Grid cells per standard deviation near the mean; further out, cell width grows in proportion to the distance.
_CELLS_PER_DEVIATION = 24

# Refinement stops when at most this fraction of the series would still change cluster.
_CONVERGENCE_TOLERANCE = 0.001


def _compute_counts_and_median(returns: DataFrame) -> DataFrame:
    return returns.groupBy("series_id").agg(
        count("*").alias("n"),
        count_if(col("log_return") > 0).alias("n_up"),
        median(F.abs("log_return")).alias("typical_move"),
    )


def _compute_counts_and_median_by_rank(returns: DataFrame) -> DataFrame:
    """Compute the counts and median using running counts to find the middle ranks, so no task holds a whole series."""
    abs_returns = returns.withColumn("size", F.abs("log_return"))
    value_counts = abs_returns.groupBy("series_id", "size").agg(
        count("*").alias("n"), count_if(col("log_return") > 0).alias("n_up")
    )
    ranked = Sequences.of(
        value_counts, ["series_id"], ["size"], measured_on=abs_returns
    ).running(
        n_below=RunningAggregate("sum", col("n"), include_current=False),
        n_above=RunningAggregate("sum", col("n"), reverse=True, include_current=False),
    )
    is_middle = F.abs(col("n_below") - col("n_above")) <= col("n")
    return ranked.rows.groupBy("series_id").agg(
        F.sum("n").alias("n"),
        F.sum("n_up").alias("n_up"),
        avg(when(is_middle, col("size"))).alias("typical_move"),
    )


def compute_return_features(bars: DataFrame, min_returns: int) -> DataFrame:
    """Compute each series' exact median absolute return (`typical_move`) and fraction of up bars (`up_share`)."""
    short_series, long_series = split_returns_by_length(bars)
    stats = _compute_counts_and_median(short_series)
    if long_series is not None:
        stats = stats.unionByName(_compute_counts_and_median_by_rank(long_series))
    up_share = (col("n_up") / col("n")).alias("up_share")
    return stats.where(col("n") >= min_returns).select(
        "series_id", "typical_move", up_share
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    moments = features.agg(
        *[struct(avg(name), stddev_pop(name)) for name in _FEATURES]
    ).first()
    scaled = [
        (col(name) - mean) / stddev if stddev else col(name) * 0.0
        for name, (mean, stddev) in zip(_FEATURES, moments, strict=True)
    ]
    return features.withColumns(dict(zip(_AXES, scaled, strict=True)))


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Fit distinct, weighted points from one k-means++ initialisation and return the cost and centroids."""
    rng = np.random.default_rng(seed)
    centroids = np.empty((0, points.shape[1]))
    sampling_weights = weights
    while len(centroids) < n_clusters and sampling_weights.any():
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * ((points[:, None] - centroids) ** 2).sum(
            axis=2
        ).min(axis=1)
    best_cost = np.inf
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cost = weights @ distances.min(axis=1)
        if cost >= best_cost:
            return cost, centroids
        member_weights = weights * (
            distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
        )
        member_weights = member_weights[member_weights.any(axis=1)]
        best_cost = cost
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)


def _initialise_centroids(points: DataFrame, n_clusters: int) -> list[list[float]]:
    cells = points.groupBy(
        *[floor(asinh(axis) * _CELLS_PER_DEVIATION) for axis in _AXES]
    )
    cells = cells.agg(*[avg(axis).alias(axis) for axis in _AXES], count("*").alias("n"))
    summary = cells.select(*_AXES, "n").toArrow().to_pandas().sort_values(_AXES)
    cell_means = summary[_AXES].to_numpy()
    weights = summary["n"].to_numpy(float)
    costs, centroid_sets = zip(
        *(
            _fit_weighted_kmeans(cell_means, weights, n_clusters, seed)
            for seed in range(_N_INITIALISATIONS)
        ),
        strict=True
    )
    return centroid_sets[np.argmin(costs)].tolist()


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's index as `cluster`."""
    candidates = [
        struct(
            ((col("x") - x) ** 2 + (col("y") - y) ** 2).alias("distance"),
            lit(index).alias("cluster"),
        )
        for index, (x, y) in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _refine_clusters(
    points: DataFrame, centroids: list[list[float]], n_clusters: int
) -> Column:
    """Run Lloyd's algorithm and return each series' cluster, with clusters numbered by their minimum `series_id`."""
    point = array(*_AXES)
    while True:
        nearest = _find_nearest_centroid(centroids)
        clusters = points.groupBy(nearest["cluster"].alias("cluster")).agg(
            array(*map(avg, _AXES)).alias("mean"),
            F.min("series_id").alias("lowest"),
            F.sum(nearest["distance"]).alias("cost"),
            array(F.min(point), F.max(point)).alias("ends"),
        )
        clusters = sorted(clusters.collect(), key=lambda cluster: cluster.lowest)
        means = [cluster.mean for cluster in clusters]
        splittable = [
            cluster for cluster in clusters if cluster.ends[0] != cluster.ends[1]
        ]
        if len(clusters) < n_clusters and splittable:
            cluster_to_split = max(splittable, key=lambda cluster: cluster.cost)
            centroids = [
                cluster.mean for cluster in clusters if cluster is not cluster_to_split
            ] + cluster_to_split.ends
            continue
        ordered_ids = lit([cluster.cluster for cluster in clusters])
        cluster_no = (array_position(ordered_ids, nearest["cluster"]) - 1).cast("int")
        if (
            points.agg(
                avg(
                    (cluster_no != _find_nearest_centroid(means)["cluster"]).cast("int")
                )
            ).first()[0]
            <= _CONVERGENCE_TOLERANCE
        ):
            return cluster_no
        centroids = means


def cluster_series(
    bars: DataFrame, n_clusters: int = 4, min_returns: int = 30
) -> DataFrame:
    """Return each series' two features and its `cluster_no`.

    With fewer than `n_clusters` distinct points, each point forms its own cluster.
    """
    points = _standardise_features(
        materialize(compute_return_features(bars, min_returns))
    )
    cluster_no = (
        lit(0)
        if points.isEmpty()
        else _refine_clusters(
            points, _initialise_centroids(points, n_clusters), n_clusters
        )
    )
    return points.select("series_id", *_FEATURES, cluster_no.alias("cluster_no"))
