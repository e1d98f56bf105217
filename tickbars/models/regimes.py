"""Market regimes: k-means clusters of symbol-hours."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.numbers import truncating_divide
from tickbars.functions.times import HOUR, period_start
from tickbars.operators.series import compute_minute_returns
from tickbars.plans.scans import with_row_numbers, series_sum
from tickbars.plans.slices import assign_balanced_slices
from tickbars.workspace import materialize

FEATURE_COLUMNS = ("return_count", "volatility", "up_share")

# Each axis of the grid summary has about twice this many cells, finest around the mean.
_CELLS_PER_SIDE = 16

# Standardized points within this squared distance of each other are treated as identical.
_SQUARED_DISTANCE_TOLERANCE = 1e-18


def cluster_regimes(
    candles: DataFrame,
    num_clusters: int = 4,
    min_returns: int = 10,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign each symbol-hour a ``regime`` by activity, volatility and share of positive returns.

    Lloyd's algorithm is initialized from equal-sized volatility buckets, so the result is
    deterministic and never fits worse than that initial split. Most iterations run on a bounded
    grid summary, and only the last few on the full data. Iteration stops once the fraction of
    points closer to another cluster's centroid than to their own is at most ``tolerance``.
    """
    points = _standardize_features(_build_hourly_features(candles, min_returns))
    regime, _ = _find_nearest_centroid(_compute_initial_centroids(points, num_clusters))
    stats = _summarize_clusters(points, regime, regime, F.lit(0.0))
    while stats:
        centroids = {row.regime: row.centre for row in stats}
        new_regime, squared_distance = _find_nearest_centroid(centroids)
        new_stats = _summarize_clusters(points, new_regime, regime, squared_distance)
        outlier = max(row.outlier for row in new_stats)
        if (
            len(centroids) < num_clusters
            and outlier.misfit > _SQUARED_DISTANCE_TOLERANCE
        ):
            # Reseed an empty cluster with the point farthest from its centroid.
            centroids[min(set(range(num_clusters)) - set(centroids))] = outlier.point
            new_regime, squared_distance = _find_nearest_centroid(centroids)
            new_stats = _summarize_clusters(
                points, new_regime, regime, squared_distance
            )
        elif sum(row.moved for row in new_stats) <= tolerance * sum(
            row.size for row in new_stats
        ):
            break
        regime, stats = new_regime, new_stats
    return points.select(
        "symbol", "hour_start", *FEATURE_COLUMNS, regime.cast("int").alias("regime")
    )


def _build_hourly_features(candles: DataFrame, min_returns: int) -> DataFrame:
    minute_return = F.col("log_return")
    return materialize(
        compute_minute_returns(candles)
        .groupBy("symbol", period_start("start_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.avg(minute_return * minute_return)).alias("volatility"),
            F.avg((minute_return > 0).cast("double")).alias("up_share"),
        )
        .filter(F.col("return_count") >= min_returns)
    )


def _standardize_features(hourly_features: DataFrame) -> DataFrame:
    """Add a ``point`` column with the features scaled to zero mean and unit variance."""
    means, stddevs = hourly_features.agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)),
        F.array(*map(F.stddev_pop, FEATURE_COLUMNS)),
    ).first()
    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    )
    return hourly_features.withColumn("point", F.array(*z_scores))


def _compute_initial_centroids(
    points: DataFrame, num_clusters: int
) -> dict[int, list[float]]:
    """Run weighted k-means on the points pre-aggregated by grid cell and initial cluster."""
    sort_keys = ["volatility", "symbol", "hour_start"]
    features = [F.col("point")[axis] for axis in range(len(FEATURE_COLUMNS))]
    initial_cluster = truncating_divide(
        F.col("position") * num_clusters, F.col("hours")
    )
    cells = (
        with_row_numbers(
            assign_balanced_slices(points, *sort_keys),
            [],
            sort_keys,
            hours=series_sum(F.lit(1)),
        )
        .groupBy(
            initial_cluster.alias("group"),
            *(F.floor(_CELLS_PER_SIDE * F.tanh(x / 2)) for x in features)
        )
        .agg(F.count("*").alias("size"), F.array(*map(F.avg, features)).alias("mean"))
        .select("group", "size", "mean")
        .collect()
    )
    if not cells:
        return {0: [0.0] * len(FEATURE_COLUMNS)}

    labels, sizes, means = map(np.array, zip(*cells))
    inertia = np.inf
    while True:
        cluster_masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [
                np.average(means[mask], axis=0, weights=sizes[mask])
                for mask in cluster_masks
            ]
        )
        distances = ((means[:, None] - centroids) ** 2).sum(axis=2)
        labels, previous_inertia, inertia = (
            distances.argmin(axis=1),
            inertia,
            sizes @ distances.min(axis=1),
        )
        if inertia >= previous_inertia:
            return dict(enumerate(centroids.tolist()))


def _find_nearest_centroid(centroids: dict[int, list[float]]) -> tuple[Column, Column]:
    """Return the label of the nearest centroid and the squared distance to it."""
    point, labels = F.col("point"), sorted(centroids)
    distances = [
        sum((point[axis] - value) ** 2 for axis, value in enumerate(centroids[label]))
        for label in labels
    ]
    min_distance = F.array_min(F.array(*distances))
    nearest_index = F.array_position(F.array(*distances), min_distance).cast("int")
    return F.element_at(F.lit(np.array(labels)), nearest_index), min_distance


def _summarize_clusters(
    points: DataFrame, regime: Column, previous_regime: Column, squared_distance: Column
) -> list:
    """Collect each cluster's size, centroid, count of newly assigned points and farthest point."""
    features = [F.col("point")[axis] for axis in range(len(FEATURE_COLUMNS))]
    farthest_point = F.array(*(F.max_by(feature, "misfit") for feature in features))
    return (
        points.withColumns(
            {"regime": regime, "previous": previous_regime, "misfit": squared_distance}
        )
        .groupBy("regime")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, features)).alias("centre"),
            F.count_if(F.col("regime") != F.col("previous")).alias("moved"),
            F.struct(
                F.max("misfit").alias("misfit"), farthest_point.alias("point")
            ).alias("outlier"),
        )
        .collect()
    )
