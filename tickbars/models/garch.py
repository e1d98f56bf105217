"""GARCH(1,1) volatility per symbol, fitted by Gaussian maximum likelihood.

Variance targeting fixes the long-run variance at the mean squared return. The conditional variance
blends that constant with an exponentially weighted moving average (EWMA) of past squared returns:

    variance = (1 - blend) * long_run + blend * ewma,    alpha = blend * (1 - beta)

Parameters are found by grid search over (beta, blend). The EWMA state for every beta is propagated
once from each block of returns to the next. Blocks are then scored in parallel, log-likelihoods
are summed per symbol, and the grid is refined around each symbol's best point.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.numbers import finite_or_null, floor_divide
from tickbars.operators.series import compute_sliced_returns, with_positions
from tickbars.plans.joins import lookup_join
from tickbars.plans.scans import series_sum
from tickbars.workspace import materialize

# Grid size and bounds. Beta and blend must stay below 1 for the long-run variance to exist. At the
# largest beta, shocks persist for a million returns, or about two years of one-minute data.
_MEMORY_STEPS, _LONGEST_MEMORY = 512, 1e6
_WEIGHT_STEPS, _MAX_BLEND = 192, 0.999

# The first pass spans the whole grid. Later passes search within _REACH strides of the best point.
_STRIDES, _REACH = (16, 4, 1), 6

_SERIES_COLUMNS = ["symbol", "status", "return_count"]
_SCORES_SCHEMA = """
    symbol string, status string, return_count bigint, long_run_variance double, memory bigint,
    weight bigint, log_likelihood double, next_variance double
"""


def forecast_garch_variance(
    candles: DataFrame, horizon: int = 60, min_returns: int = 100, block: int = 16_384
) -> DataFrame:
    """Fit each symbol's parameters and forecast its variance over the next minute and ``horizon``.

    One-minute returns are treated as consecutive, ignoring time gaps. Each symbol with a return
    gets one row. Its ``status`` is ``fitted``, ``never_moves`` or ``too_few_returns``; the last two
    fall back to a constant variance. The block size ``block`` does not affect the results.
    """
    blocks = materialize(_build_return_blocks(candles, min_returns, block))
    blocks = blocks.join(
        materialize(_compute_initial_states(blocks, block)), ["symbol", "block"], "left"
    )
    best_fits = _grid_search(blocks, _STRIDES[0])
    for stride in _STRIDES[1:]:
        grid_centres = best_fits.select("symbol", "memory", "weight")
        best_fits = _grid_search(
            lookup_join(blocks, grid_centres, ["symbol"], spread="block"), stride
        )

    beta = _beta(F.col("memory"))
    alpha = _blend(F.col("weight")) * (1 - beta)
    persistence = alpha + beta
    long_run = F.col("long_run_variance")
    excess_variance = (
        (F.col("next_variance") - long_run)
        * (1 - persistence**horizon)
        / (1 - persistence)
    )
    return best_fits.select(
        "symbol",
        "return_count",
        (long_run * (1 - persistence)).alias("omega"),
        alpha.alias("alpha"),
        beta.alias("beta"),
        finite_or_null("log_likelihood").alias("log_likelihood"),
        long_run,
        "next_variance",
        (horizon * long_run + excess_variance).alias("horizon_variance"),
        "status",
    )


def _beta(memory_index):
    """Convert a grid index to beta, with shock decay times spaced evenly on a log scale."""
    return 1 - _LONGEST_MEMORY ** (-memory_index / _MEMORY_STEPS)


def _blend(weight_index):
    return _MAX_BLEND * weight_index / _WEIGHT_STEPS


def _build_return_blocks(candles: DataFrame, min_returns: int, block: int) -> DataFrame:
    """Return one row per symbol and block, with the ordered squared returns in ``squares``."""
    squared_return = F.col("log_return") ** 2
    n_returns = F.col("return_count")
    sum_squares = F.col("total")
    returns = with_positions(
        compute_sliced_returns(candles),
        return_count=series_sum(F.lit(1)),
        total=series_sum(squared_return),
    )
    status = F.when(sum_squares == 0, "never_moves").when(
        n_returns < min_returns, "too_few_returns"
    )
    ordered_squares = F.sort_array(
        F.collect_list(F.struct("position", squared_return.alias("square")))
    )
    return (
        returns.withColumn("status", status.otherwise("fitted"))
        .groupBy(*_SERIES_COLUMNS, floor_divide("position", block).alias("block"))
        .agg(
            (F.first(sum_squares) / n_returns).alias("long_run_variance"),
            ordered_squares["square"].alias("squares"),
            (F.max("position") == n_returns - 1).alias("is_last"),
        )
    )


def _compute_initial_states(blocks: DataFrame, block_size: int) -> DataFrame:
    """Compute the initial EWMA per beta (``averages``) for every block except a symbol's first."""
    betas = _beta(np.arange(_MEMORY_STEPS + 1))

    def compute_decayed_totals(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scaled_squares = (
                block.squares / block.long_run_variance for block in batch.itertuples()
            )
            totals = [
                (1 - betas) * np.polyval(squares, betas) for squares in scaled_squares
            ]
            yield batch[["symbol", "block"]].assign(averages=totals)

    def propagate_state(totals: pd.DataFrame) -> pd.DataFrame:
        totals = totals.sort_values("block")
        states = [np.ones_like(betas)]
        for total in totals["averages"]:
            states.append(betas**block_size * states[-1] + total)
        return totals.assign(block=totals["block"] + 1, averages=states[1:])

    state_schema = "symbol string, block bigint, averages array<double>"
    non_final_blocks = blocks.where(~F.col("is_last") & (F.col("status") == "fitted"))
    totals = non_final_blocks.mapInPandas(compute_decayed_totals, state_schema)
    return totals.groupBy("symbol").applyInPandas(propagate_state, state_schema)


def _grid_search(blocks: DataFrame, stride: int) -> DataFrame:
    """Find each symbol's maximum-likelihood grid point, near ``memory`` and ``weight`` if given."""

    def score_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat(_score_block(block, stride) for block in batch.itertuples())

    # At zero weight, all memory values have the same likelihood, so break ties by the smallest.
    sort_keys = ("log_likelihood", -F.col("memory"))
    fit = F.struct(*sort_keys, "memory", "weight", "next_variance", "long_run_variance")
    return (
        blocks.mapInPandas(score_partition, _SCORES_SCHEMA)
        .groupBy(*_SERIES_COLUMNS, "memory", "weight")
        .agg(
            F.sum("log_likelihood").alias("log_likelihood"),
            F.sum("next_variance").alias("next_variance"),
            F.first("long_run_variance").alias("long_run_variance"),
        )
        .groupBy(*_SERIES_COLUMNS)
        .agg(F.max(fit).alias("fit"))
        .select(*_SERIES_COLUMNS, "fit.*")
    )


def _get_grid_axis(block, axis_name: str, max_index: int, stride: int) -> np.ndarray:
    """Return the grid indices to evaluate along one axis."""
    if block.status != "fitted":
        return np.zeros(1, np.int64)
    if not hasattr(block, axis_name):
        return np.arange(0, max_index + 1, stride)
    candidates = getattr(block, axis_name) + stride * np.arange(-_REACH, _REACH + 1)
    return np.unique(np.clip(candidates, 0, max_index))


def _score_block(block, stride: int) -> pd.DataFrame:
    """Compute log-likelihood per grid point, plus the next variance for a symbol's last block."""
    memory_indices = _get_grid_axis(block, "memory", _MEMORY_STEPS, stride)
    weight_indices = _get_grid_axis(block, "weight", _WEIGHT_STEPS, stride)
    long_run = block.long_run_variance
    betas = _beta(memory_indices)[:, None]
    scaled_squares = block.squares / (long_run or 1)
    initial_state = (
        np.ones(len(memory_indices))
        if block.averages is None
        else block.averages[memory_indices]
    )

    # A prefix scan with doubling offsets turns column t into the EWMA before return t.
    ewma = np.hstack([initial_state[:, None], (1 - betas) * scaled_squares])
    offset = 1
    while offset < ewma.shape[1]:
        ewma[:, offset:] += betas**offset * ewma[:, :-offset]
        offset *= 2

    losses, next_variances = [], []
    for blend in _blend(weight_indices):
        variances = 1 - blend + blend * ewma
        losses.append(
            (np.log(variances[:, :-1]) + scaled_squares / variances[:, :-1]).sum(axis=1)
        )
        next_variances.append(block.is_last * long_run * variances[:, -1])
    constant = (
        len(scaled_squares) * np.log(2 * np.pi * long_run) if long_run else -np.inf
    )
    return pd.DataFrame(
        {
            **{name: getattr(block, name) for name in _SERIES_COLUMNS},
            "long_run_variance": long_run,
            "memory": np.tile(memory_indices, len(weight_indices)),
            "weight": np.repeat(weight_indices, len(memory_indices)),
            "log_likelihood": -0.5 * (constant + np.ravel(losses)),
            "next_variance": np.ravel(next_variances),
        }
    )
