"""Outlier-resistant hourly reference prices, computed by iterative sigma clipping.

Trades are first counted per distinct price level. Symbol-hours within the per-task level limit are
clipped to convergence in a single task. Larger groups stay distributed and take one aggregation
per iteration. Both paths give the same result.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.times import HOUR, period_start
from tickbars.operators.series import select_usable_trades
from tickbars.plans.joins import lookup_join
from tickbars.workspace import materialize

_GROUP_KEYS = ["symbol", "hour_start"]
_RESULT_SCHEMA = """
    symbol string, hour_start timestamp, trades bigint, kept bigint, rounds int,
    reference_price double
"""

# Fraction of the mean added to the threshold so that floating-point error can't clip equal prices.
_CLIP_TOLERANCE = 1e-9


def sigma_clip_prices(
    trades: DataFrame, num_stddevs: float = 3.0, max_levels_per_task: int = 50_000
) -> DataFrame:
    """Compute the sigma-clipped mean price per symbol and hour.

    Each iteration removes all prices more than ``num_stddevs`` sample standard deviations from
    the mean of the remaining prices, until no outliers are left.
    """
    levels = materialize(
        select_usable_trades(trades, "price")
        .distinct()
        .groupBy("symbol", period_start("timestamp", HOUR).alias("hour_start"), "price")
        .count()
    )
    large_groups = (
        levels.groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("levels"),
            F.sum("count").alias("trades"),
            (F.sum(F.col("price") * F.col("count")) / F.sum("count")).alias("mean"),
        )
        .filter(F.col("levels") > max_levels_per_task)
    )
    if large_groups.isEmpty():
        return _clip_in_tasks(levels, num_stddevs)
    large_groups = materialize(large_groups)
    small_group_levels = lookup_join(
        levels, large_groups, _GROUP_KEYS, spread="price", how="anti"
    )
    large_group_levels = materialize(
        lookup_join(levels, large_groups, _GROUP_KEYS, spread="price", how="semi")
    )
    large_group_results = _clip_distributed(
        large_group_levels, large_groups, num_stddevs
    )
    return _clip_in_tasks(small_group_levels, num_stddevs).unionByName(
        large_group_results
    )


def _clip_in_tasks(levels: DataFrame, num_stddevs: float) -> DataFrame:
    def clip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_clip_batch(batch, num_stddevs) for batch in batches)

    groups = levels.groupBy(*_GROUP_KEYS).agg(
        F.collect_list(F.struct("price", "count")).alias("levels")
    )
    return groups.mapInArrow(clip_partition, _RESULT_SCHEMA)


def _clip_batch(batch: pa.RecordBatch, num_stddevs: float) -> pa.RecordBatch:
    """Run vectorized sigma clipping over all symbol-hours in a batch."""
    levels = batch["levels"].flatten()
    group_ids = np.repeat(np.arange(len(batch)), batch["levels"].value_lengths())
    prices = levels.field("price").to_numpy()
    counts = levels.field("count").to_numpy()
    trade_counts = np.bincount(group_ids, counts)
    iterations = np.zeros(len(batch), np.int32)
    while True:
        inlier_counts = np.bincount(group_ids, counts)
        mean = np.bincount(group_ids, counts * prices) / inlier_counts
        deviation = np.abs(prices - mean[group_ids])
        variance = np.bincount(group_ids, counts * deviation**2) / np.maximum(
            inlier_counts - 1, 1
        )
        is_outlier = (
            deviation
            > (num_stddevs * np.sqrt(variance) + _CLIP_TOLERANCE * mean)[group_ids]
        )
        if not is_outlier.any():
            break
        iterations[np.unique(group_ids[is_outlier])] += 1
        group_ids = group_ids[~is_outlier]
        prices = prices[~is_outlier]
        counts = counts[~is_outlier]
    return pa.record_batch(
        {
            **{name: batch[name] for name in _GROUP_KEYS},
            "trades": trade_counts.astype(np.int64),
            "kept": inlier_counts.astype(np.int64),
            "rounds": iterations,
            "reference_price": mean,
        }
    )


def _clip_distributed(
    levels: DataFrame, groups: DataFrame, num_stddevs: float
) -> DataFrame:
    """Sigma-clip the given groups, tracking inliers only by their price range across iterations."""
    price, weight, mean, inlier_count = map(F.col, ("price", "count", "mean", "kept"))
    # Center the moments on the previous mean to avoid catastrophic cancellation.
    offset = price - mean
    mean_shift = F.sum(weight * offset) / F.sum(weight)
    sum_of_squares = (
        F.sum(weight * offset * offset) - F.sum(weight) * mean_shift * mean_shift
    )
    variance = F.greatest("scatter", F.lit(0.0)) / F.greatest(
        inlier_count - 1, F.lit(1)
    )
    threshold = num_stddevs * F.sqrt(variance) + _CLIP_TOLERANCE * mean
    has_converged = (F.col("low") >= mean - threshold) & (
        F.col("high") <= mean + threshold
    )

    active_groups = groups.withColumns({"low": F.lit(0.0), "high": F.lit(np.inf)})
    results = []
    for iteration in count():
        stats = materialize(
            lookup_join(levels, active_groups, _GROUP_KEYS, spread="price")
            .filter(price.between(F.col("low"), F.col("high")))
            .groupBy(*_GROUP_KEYS, "trades")
            .agg(
                F.sum(weight).alias("kept"),
                (F.first(mean) + mean_shift).alias("mean"),
                sum_of_squares.alias("scatter"),
                F.min(price).alias("low"),
                F.max(price).alias("high"),
            )
        )
        result_columns = (
            F.lit(iteration).alias("rounds"),
            mean.alias("reference_price"),
        )
        results.append(
            stats.filter(has_converged).select(
                *_GROUP_KEYS, "trades", inlier_count, *result_columns
            )
        )
        active_groups = stats.filter(~has_converged).withColumns(
            {
                "low": F.greatest("low", mean - threshold),
                "high": F.least("high", mean + threshold),
            }
        )
        if active_groups.isEmpty():
            return reduce(DataFrame.unionByName, results)
